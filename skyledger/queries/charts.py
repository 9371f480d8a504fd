"""Queries for the exploratory charts (one per chart) and a preview of the raw table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.analysis import charts
from skyledger.operators.preparation import Analysis, prepare_and_analyse
from skyledger.queries import duckdb_sql as sql
from skyledger.sources.tables import read_table


def _run_chart_analysis(
    spark: SparkSession, data_dir: str, analysis: Analysis
) -> DataFrame:
    return prepare_and_analyse(read_table(spark, data_dir, "daily_weather"), analysis)


def _make_quartile_analysis(build_table: Callable[[DataFrame], DataFrame]) -> Analysis:
    return lambda df, hot_keys: build_table(
        charts.with_season_quartiles(df, hot_keys=hot_keys)
    )


def first_days_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest raw rows for each station."""
    return charts.get_earliest_days(read_table(spark, data_dir, "daily_weather"), 10)


FIRST_DAYS_PREVIEW_SQL = f"""
    SELECT station_id,
           (row_number() OVER (PARTITION BY station_id
                               ORDER BY date NULLS LAST, {sql.format_each("{0} NULLS LAST")}))::INT
               AS position,
           date, {sql.MEASURE_LIST}
    FROM {sql.RAW_DAYS} QUALIFY position <= 10
"""


def daily_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's cleaned daily mean temperatures, numbered in date order."""
    return _run_chart_analysis(
        spark,
        data_dir,
        lambda df, hot_keys: charts.temperature_series(df, hot_keys=hot_keys),
    )


DAILY_TEMPERATURE_SERIES_SQL = f"""
    SELECT station_id,
           row_number() OVER (PARTITION BY station_id ORDER BY date, temperature_2m_mean)
               AS position,
           date, temperature_2m_mean
    FROM {sql.CLEANED_DAYS} WHERE date IS NOT NULL
"""


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's mean temperature by calendar month, across all years."""
    return _run_chart_analysis(spark, data_dir, lambda df, _: charts.climatology(df))


MONTHLY_CLIMATOLOGY_SQL = f"""
    SELECT station_id, month(date)::INT AS month, count(*) AS row_count,
           avg(temperature_2m_mean) AS mean_temperature
    FROM {sql.CLEANED_DAYS} WHERE date IS NOT NULL GROUP BY ALL
"""


def yearly_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's total precipitation by year."""
    return _run_chart_analysis(
        spark, data_dir, lambda df, _: charts.rainfall_by_year(df)
    )


YEARLY_RAINFALL_SQL = f"""
    SELECT station_id, year(date)::INT AS year, count(*) AS row_count,
           coalesce(sum(precipitation_sum), 0) AS precipitation_total
    FROM {sql.CLEANED_DAYS} WHERE date IS NOT NULL GROUP BY ALL
"""


def rain_category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days per station and rain category, ranked by descending frequency."""
    return _run_chart_analysis(
        spark, data_dir, lambda df, _: charts.rain_class_counts(df)
    )


RAIN_CATEGORY_FREQUENCY_SQL = f"""
    SELECT station_id, rain_category, count(*) AS day_count,
           (row_number() OVER (PARTITION BY station_id ORDER BY day_count DESC, rain_category))::INT
               AS position
    FROM {sql.enrich_days_sql(sql.CLEANED_DAYS)} GROUP BY station_id, rain_category
"""


def season_temperature_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles, whiskers and outlier counts of mean temperature per station and season."""
    boxplot_stats = _run_chart_analysis(
        spark, data_dir, _make_quartile_analysis(charts.season_boxes)
    )
    return boxplot_stats.filter(col("value_count") > 0)


_FENCED_DAYS = f"""(
    SELECT station_id, date, season, temperature_2m_mean, q,
           CASE WHEN temperature_2m_mean < q[1] - 1.5 * (q[3] - q[1]) - 1e-9 THEN 'low'
                WHEN temperature_2m_mean > q[3] + 1.5 * (q[3] - q[1]) + 1e-9 THEN 'high' END AS side
    FROM (SELECT *, quantile_cont(temperature_2m_mean, [0.25, 0.5, 0.75])
                        OVER (PARTITION BY station_id, season) AS q
          FROM {sql.enrich_days_sql(sql.CLEANED_DAYS)} WHERE temperature_2m_mean IS NOT NULL))"""

SEASON_TEMPERATURE_BOXPLOT_SQL = f"""
    SELECT station_id, season,
           list_position({sql.SEASONS}, season)::INT AS season_order,
           count(*) AS value_count, q[1] AS q1, q[2] AS q2, q[3] AS q3,
           min(temperature_2m_mean) FILTER (side IS NULL) AS whisker_low,
           max(temperature_2m_mean) FILTER (side IS NULL) AS whisker_high,
           count(side) AS outlier_count
    FROM {_FENCED_DAYS} GROUP BY ALL
"""


def season_temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that fall outside the whiskers of their station's seasonal box plot."""
    return _run_chart_analysis(
        spark, data_dir, _make_quartile_analysis(charts.season_outliers)
    )


SEASON_TEMPERATURE_OUTLIERS_SQL = (
    f"SELECT * EXCLUDE (q) FROM {_FENCED_DAYS} WHERE side IS NOT NULL"
)
