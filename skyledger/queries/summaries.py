"""Queries that clean and enrich the raw daily table and aggregate it by month and season."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from skyledger.analysis.charts import latest_months
from skyledger.functions.calendar import year_and_month
from skyledger.operators import cleaning
from skyledger.operators.cleaning import clean
from skyledger.operators.enrichment import enrich
from skyledger.operators.frames import sort_summary
from skyledger.operators.preparation import prepare_and_analyse
from skyledger.operators.summaries import FILE_SUMMARISER
from skyledger.queries import duckdb_sql as sql
from skyledger.schemas import STATION_KEY, STATION_MONTH_KEY
from skyledger.sources.tables import read_table


def clean_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw daily table and impute nulls with per-station medians."""
    return clean(read_table(spark, data_dir, "daily_weather"))


CLEAN_DAILY_WEATHER_SQL = f"SELECT * FROM {sql.CLEANED_DAYS}"


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the daily table, imputing nulls with approximate medians (rank error within 0.1%)."""
    return clean(read_table(spark, data_dir, "daily_weather"), accuracy=2000)


def cleaning_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates removed, null counts and imputed values per station and measure."""
    return cleaning.profile_cleaning(read_table(spark, data_dir, "daily_weather"))


CLEANING_PROFILE_SQL = f"""
    SELECT station_id, measure, sum(copies)::BIGINT AS rows_in, rows_in - count(*) AS rows_removed,
           count(*) - count(value) AS null_count, median(value) AS median_value,
           if(median_value IS NULL, 0, null_count) AS filled_count
    FROM (SELECT *, count(*) AS copies FROM {sql.RAW_DAYS} GROUP BY ALL)
    UNPIVOT INCLUDE NULLS (value FOR measure IN ({sql.MEASURE_LIST}))
    GROUP BY station_id, measure
"""


def enrich_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date parts, season, temperature range and rain category to every raw daily row."""
    return enrich(read_table(spark, data_dir, "daily_weather"))


ENRICH_DAILY_WEATHER_SQL = f"SELECT * FROM {sql.enrich_days_sql(sql.RAW_DAYS)}"


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned temperature, rain and sunshine by station and month, in time order."""
    raw_df = read_table(spark, data_dir, "daily_weather")
    monthly_df = prepare_and_analyse(raw_df, lambda df, _: FILE_SUMMARISER.by_month(df))
    return sort_summary(monthly_df, *STATION_MONTH_KEY)


MONTHLY_SUMMARY_SQL = f"""
    SELECT * FROM {sql.monthly(sql.CLEANED_DAYS, sql.HALF_EVEN)} ORDER BY station_id, year, month
"""


def seasonal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned temperature and rain by station and season across all years."""
    raw_df = read_table(spark, data_dir, "daily_weather")
    seasonal_df = prepare_and_analyse(
        raw_df, lambda df, _: FILE_SUMMARISER.by_season(df)
    )
    return sort_summary(seasonal_df, *STATION_KEY, "season")


SEASONAL_SUMMARY_SQL = f"""
    SELECT * FROM {sql.seasonal(sql.CLEANED_DAYS, sql.HALF_EVEN)} ORDER BY station_id, season
"""


def latest_six_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest six monthly summary rows per station, numbered from oldest to newest."""
    raw_df = read_table(spark, data_dir, "daily_weather")
    return prepare_and_analyse(
        raw_df, lambda df, _: latest_months(FILE_SUMMARISER.by_month(df), 6)
    )


LATEST_SIX_MONTHS_SQL = f"""
    SELECT *, (row_number() OVER (PARTITION BY station_id ORDER BY year, month))::INT AS position
    FROM (FROM {sql.monthly(sql.CLEANED_DAYS, sql.HALF_EVEN)}
          QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY year DESC, month DESC) <= 6)
"""


def pooled_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all stations into one monthly series, imputing nulls with global medians."""
    raw_df = read_table(spark, data_dir, "daily_weather")
    value_counts_df = cleaning.pooled_value_counts(
        raw_df, trunc("date", "month").alias("date")
    )
    weighted_summariser = replace(FILE_SUMMARISER, weight="weight")
    return weighted_summariser.by_month(
        value_counts_df.withColumns(year_and_month()), keys=()
    )


POOLED_MONTHLY_SUMMARY_SQL = f"""
    SELECT * FROM {sql.monthly(sql.clean_days_sql(sql.RAW_DAYS, group=""), sql.HALF_EVEN, keys="")}
"""
