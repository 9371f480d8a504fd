"""Per-station time series queries: gap filling, climate statistics, spells and records."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from skyledger.analysis import climate, events, series
from skyledger.analysis.normals import clipped_normals
from skyledger.operators.station_days import get_non_null_days, aggregate_station_days
from skyledger.queries import duckdb_sql as sql
from skyledger.schemas import MEASURES, TEMPERATURES
from skyledger.sources.tables import read_table


def interpolate_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperatures to daily rows, interpolating gaps of up to 7 days."""
    raw_df = read_table(spark, data_dir, "daily_weather")
    return series.fill_short_gaps(get_non_null_days(raw_df, "temperature"))


INTERPOLATE_TEMPERATURE_GAPS_SQL = f"""
    WITH known AS (
        FROM {sql.STATION_DAYS} WHERE temperature IS NOT NULL
    ), calendar AS (
        SELECT station_id,
               unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
        FROM known GROUP BY station_id
    )
    SELECT c.station_id, day AS date,
           CASE WHEN a.date = day THEN a.temperature
                WHEN b.date - a.date <= 8 THEN a.temperature
                    + (b.temperature - a.temperature) * (day - a.date) / (b.date - a.date)
           END AS temperature,
           if(a.date = day, 'observed', if(b.date - a.date <= 8, 'interpolated', 'missing'))
               AS origin
    FROM calendar c
    ASOF JOIN known a ON c.station_id = a.station_id AND day >= a.date
    ASOF JOIN known b ON c.station_id = b.station_id AND day <= b.date
"""


def rolling_30_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 30-day mean temperature and total rainfall per station and day."""
    raw_df = read_table(spark, data_dir, "daily_weather")
    return series.rolling_weather(
        aggregate_station_days(raw_df, "temperature", "rain"), 30
    )


ROLLING_30_DAY_WEATHER_SQL = f"""
    SELECT station_id, date, (count(temperature) OVER period)::INT AS temperature_days,
           avg(temperature) OVER period AS mean_temperature,
           (count(rain) OVER period)::INT AS rain_days, sum(rain) OVER period AS rain_total
    FROM {sql.STATION_DAYS}
    WINDOW period AS (PARTITION BY station_id ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
"""


def monthly_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly mean temperature with its normal and the previous year."""
    raw_df = read_table(spark, data_dir, "daily_weather")
    return climate.monthly_anomalies(get_non_null_days(raw_df, "temperature"))


MONTHLY_TEMPERATURE_ANOMALIES_SQL = f"""
    WITH months AS (
        SELECT station_id, year(date)::INT AS year, month(date)::INT AS month,
               count(*)::INT AS day_count, avg(temperature) AS mean_temperature,
               any_value(usual) AS normal
        FROM (SELECT *, avg(temperature) OVER (PARTITION BY station_id, month(date)) AS usual
              FROM {sql.STATION_DAYS} WHERE temperature IS NOT NULL)
        GROUP BY ALL
    )
    SELECT m.*, m.mean_temperature - m.normal AS anomaly,
           m.mean_temperature - past.mean_temperature AS change_from_last_year
    FROM months m LEFT JOIN months past
        ON past.station_id = m.station_id AND past.month = m.month AND past.year = m.year - 1
"""


def yearly_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly frost days, summer days, tropical nights, heavy-rain days and degree days."""
    raw_df = read_table(spark, data_dir, "daily_weather")
    return climate.yearly_indices(
        aggregate_station_days(raw_df, "high", "low", "temperature", "rain")
    )


YEARLY_CLIMATE_INDICES_SQL = f"""
    SELECT station_id, year(date)::INT AS year, count(*)::INT AS day_count,
           (count(*) FILTER (low < 0))::INT AS frost_days,
           (count(*) FILTER (high > 25))::INT AS summer_days,
           (count(*) FILTER (low > 20))::INT AS tropical_nights,
           (count(*) FILTER (rain >= 30))::INT AS heavy_rain_days,
           coalesce(sum(18 - temperature) FILTER (temperature < 18), 0) AS heating_degree_days,
           coalesce(sum(temperature - 18) FILTER (temperature > 18), 0) AS cooling_degree_days
    FROM {sql.STATION_DAYS} GROUP BY ALL
"""


def clipped_temperature_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature normals per station, sigma clipping until convergence."""
    return clipped_normals(read_table(spark, data_dir, "daily_weather"))


CLIPPED_TEMPERATURE_NORMALS_SQL = f"""
    WITH RECURSIVE passes AS (
        SELECT station_id, month(date)::INT AS month, count(*) AS value_count, 0 AS rounds,
               list(value) AS kept
        FROM (SELECT DISTINCT station_id, date, temperature_2m_mean AS value FROM {sql.DATED_DAYS})
        WHERE value IS NOT NULL GROUP BY station_id, month
        UNION ALL
        SELECT station_id, month, value_count, rounds + 1, fewer FROM (
            SELECT *, [value FOR value IN kept IF abs(value - mean) <= reach] AS fewer
            FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-9 AS reach
                  FROM passes))
        WHERE len(fewer) < len(kept)
    )
    SELECT station_id, month, value_count, len(kept) AS kept_count, rounds,
           list_avg(kept) AS mean_temperature, list_stddev_pop(kept) AS standard_deviation
    FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY station_id, month)
"""


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the six measures for each station."""
    return climate.correlations(read_table(spark, data_dir, "daily_weather"))


_PAIRED_READINGS = " UNION ALL ".join(
    f"""SELECT station_id, '{a}' AS measure_a, '{b}' AS measure_b,
               {a} + 0 * {b} AS a, {b} + 0 * {a} AS b
        FROM readings""" for a, b in combinations(MEASURES, 2)
)

MEASURE_CORRELATIONS_SQL = f"""
    WITH readings AS (
        SELECT DISTINCT station_id, date,
            {sql.format_each("if({0} BETWEEN -90 AND 60, {0}, NULL) AS {0}", TEMPERATURES)},
            if(precipitation_sum BETWEEN 0 AND 2000, precipitation_sum, NULL) AS precipitation_sum,
            if(wind_speed_10m_max BETWEEN 0 AND 410, wind_speed_10m_max, NULL)
                AS wind_speed_10m_max,
            if(sunshine_hours BETWEEN 0 AND 24, sunshine_hours, NULL) AS sunshine_hours
        FROM {sql.RAW_DAYS}
    )
    SELECT station_id, measure_a, measure_b, count(a) AS pair_count,
           if(count(a) >= 3 AND min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL)
               AS correlation
    FROM ({_PAIRED_READINGS}) GROUP BY ALL
"""


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more consecutive dry days, ranked by length within each station."""
    return events.find_dry_spells(
        get_non_null_days(read_table(spark, data_dir, "daily_weather"), "rain")
    )


DRY_SPELLS_SQL = f"""
    SELECT station_id, min(date) AS spell_start, max(date) AS spell_end, count(*)::INT AS day_count,
           (row_number() OVER (PARTITION BY station_id ORDER BY day_count DESC, spell_start))::INT
               AS position
    FROM (SELECT *, {sql.consecutive_run_id()} AS run FROM {sql.STATION_DAYS} WHERE rain = 0)
    GROUP BY station_id, run HAVING day_count >= 10
"""


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days with highs above the station's 95th percentile."""
    return events.find_heat_waves(
        get_non_null_days(read_table(spark, data_dir, "daily_weather"), "high")
    )


HEAT_WAVES_SQL = f"""
    WITH days AS {sql.STATION_DAYS}, thresholds AS (
        SELECT station_id,
               list(high ORDER BY high NULLS LAST)[(95 * count(high) + 99) // 100] AS threshold
        FROM days GROUP BY station_id HAVING count(high) >= 365
    )
    SELECT station_id, min(date) AS wave_start, max(date) AS wave_end, count(*)::INT AS day_count,
           threshold, max(high) AS peak, first(date ORDER BY high DESC, date) AS peak_date
    FROM (SELECT *, {sql.consecutive_run_id()} AS run
          FROM days JOIN thresholds USING (station_id) WHERE high > threshold)
    GROUP BY station_id, threshold, run HAVING day_count >= 3
"""


def record_breaking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a station broke its own record for heat, cold or rain."""
    raw_df = read_table(spark, data_dir, "daily_weather")
    return events.find_records(aggregate_station_days(raw_df, "high", "low", "rain"))


RECORD_BREAKING_DAYS_SQL = f"""
    WITH scored AS (
        SELECT *, if(kind = 'cold', value, -value) AS mildness
        FROM {sql.STATION_DAYS} UNPIVOT (value FOR kind IN (high AS heat, low AS cold, rain))
    )
    SELECT station_id, kind, date, value, record.value AS previous_record,
           record.date AS previous_date
    FROM (SELECT *, min(struct_pack(mildness, date, value)) OVER earlier AS record,
                 count(*) OVER earlier AS history
          FROM scored
          WINDOW earlier AS (PARTITION BY station_id, kind ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    WHERE history >= 365 AND mildness < record.mildness
"""
