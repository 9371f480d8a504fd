"""Data quality queries that find invalid or missing data in the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegralType, StringType

from skyledger.operators.proximity import nearest_neighbours
from skyledger.operators.station_days import get_non_null_days
from skyledger.plans.ingest import QUARANTINED_DAYS, quarantine_implausible_days
from skyledger.plans.workspace import Workspace
from skyledger.quality import coverage, model_checks, rules, screening
from skyledger.quality.reconciliation import reconcile_months
from skyledger.queries import duckdb_sql as sql
from skyledger.sources.tables import TABLE_SCHEMAS, read_table

# Default run date for coverage checks.
AUDIT_DATE = date(2026, 2, 15)
# Tables that rules in `check_rules` may reference.
CHECKED_TABLES = ("stations", "daily_weather", "daily_revisions", "archive_responses")


def station_inventory(
    spark: SparkSession, data_dir: str, run_date: date = AUDIT_DATE
) -> DataFrame:
    """Report row counts and freshness for every station in `stations` or `daily_weather`."""
    stations_df = read_table(spark, data_dir, "stations")
    return coverage.build_coverage_report(
        stations_df, read_table(spark, data_dir, "daily_weather"), run_date
    )


STATION_INVENTORY_SQL = f"""
    SELECT station_id, count(s.station_id) > 0 AS listed, count(d.station_id) AS row_count,
           row_count - count(date) AS undated_rows, count(DISTINCT date) AS day_count,
           min(date) AS first_date, max(date) AS last_date,
           (DATE '{AUDIT_DATE}' - 1 - last_date)::INT AS days_behind
    FROM stations s FULL JOIN daily_weather d USING (station_id) GROUP BY station_id
"""


def missing_date_ranges(
    spark: SparkSession, data_dir: str, run_date: date = AUDIT_DATE
) -> DataFrame:
    """Find the missing date ranges to backfill for each station in `stations`."""
    stations_df = read_table(spark, data_dir, "stations")
    return coverage.find_missing_ranges(
        stations_df, read_table(spark, data_dir, "daily_weather"), run_date
    )


MISSING_DATE_RANGES_SQL = f"""
    WITH missing AS (
        SELECT station_id, unnest(range(coalesce(start_date, DATE '2020-01-01'),
                                        DATE '{AUDIT_DATE}', INTERVAL 1 DAY))::DATE AS date
        FROM stations
        EXCEPT
        SELECT station_id, date FROM {sql.RAW_DAYS} WHERE coalesce({sql.MEASURE_LIST}) IS NOT NULL
    )
    SELECT station_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS day_count
    FROM (SELECT *, {sql.consecutive_run_id()} AS run FROM missing) GROUP BY station_id, run
"""


def backfill_request_urls(
    spark: SparkSession, data_dir: str, run_date: date = AUDIT_DATE
) -> DataFrame:
    """Build backfill requests for the missing dates, merging nearby gaps into one request."""
    gaps_df = missing_date_ranges(spark, data_dir, run_date)
    return coverage.build_backfill_requests(
        read_table(spark, data_dir, "stations"), gaps_df
    )


BACKFILL_REQUEST_URLS_SQL = f"""
    WITH gaps AS ({MISSING_DATE_RANGES_SQL}), openings AS (
        SELECT station_id, gap_start FROM gaps
        QUALIFY coalesce(
            gap_start - lag(gap_end) OVER (PARTITION BY station_id ORDER BY gap_start) > 31, true)
    ), ranges AS (
        SELECT station_id, openings.gap_start AS first_day, max(gap_end) AS last_day,
               sum(day_count)::BIGINT AS missing_days
        FROM gaps ASOF JOIN openings USING (station_id, gap_start) GROUP BY ALL
    )
    SELECT station_id, first_day AS start_date, last_day AS end_date, missing_days,
           {sql.URL_AND_PROBLEM}
    FROM ranges JOIN stations USING (station_id)
"""


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days that fail the daily models' not-null checks and need repair."""
    return model_checks.count_nulls_per_day(
        read_table(spark, data_dir, "daily_weather")
    )


NOT_NULL_VIOLATIONS_SQL = f"""
    SELECT if(column_name = 'temp_range', 'intermediate', 'staging') AS model, column_name,
           station_id, date, count(*) AS null_rows
    FROM (SELECT station_id, date, temperature_2m_max AS temp_max, temperature_2m_min AS temp_min,
                 precipitation_sum, temp_max - temp_min AS temp_range
          FROM {sql.DATED_DAYS})
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (temp_max, temp_min, precipitation_sum, temp_range))
    WHERE value IS NULL GROUP BY ALL
"""


def repeated_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate station-days, distinguishing exact duplicates from conflicting readings."""
    return model_checks.find_duplicate_days(
        read_table(spark, data_dir, "daily_weather")
    )


REPEATED_DATE_VIOLATIONS_SQL = f"""
    SELECT station_id, date, count(*) AS row_count,
           count(DISTINCT [{sql.MEASURE_LIST}]) AS distinct_rows, distinct_rows > 1 AS conflicting
    FROM {sql.DATED_DAYS} GROUP BY station_id, date HAVING row_count > 1
"""


def _read_checked_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in CHECKED_TABLES}


def accepted_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that violate accepted-value rules, with a row count for each."""
    rules_df = read_table(spark, data_dir, "check_rules")
    return rules.find_unaccepted_values(rules_df, _read_checked_tables(spark, data_dir))


_CELL_TEXT = {DoubleType(): "if(isfinite({0}), {0} + 0, NULL)::VARCHAR"}
_ALL_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, station_id,
               {_CELL_TEXT.get(field.dataType, "{0}::VARCHAR").format(field.name)} AS value
        FROM {table}""" for table in CHECKED_TABLES for field in TABLE_SCHEMAS[table]
)
_ALL_COLUMNS = ", ".join(
    str((table, field.name, isinstance(field.dataType, (StringType, IntegralType))))
    for table in CHECKED_TABLES
    for field in TABLE_SCHEMAS[table]
)
_CHECKED_CELLS = f"""
    runnable AS (
        FROM check_rules
        JOIN (VALUES {_ALL_COLUMNS}) known (table_name, column_name, listable)
            USING (table_name, column_name)
        WHERE check_kind IN ('not_null', 'unique') OR (check_kind = 'accepted_values' AND listable)
    ), cells AS (
        FROM runnable JOIN ({_ALL_CELLS}) USING (table_name, column_name)
    ), unaccepted AS (
        SELECT rule_id, value, count(*) AS row_count FROM cells
        WHERE check_kind = 'accepted_values' AND value IS NOT NULL
          AND list_contains(accepted, value) IS NOT TRUE
        GROUP BY ALL
    )"""

ACCEPTED_VALUE_VIOLATIONS_SQL = f"WITH {_CHECKED_CELLS} SELECT * FROM unaccepted"


def rule_driven_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the check rules and return each one's status (pass, fail, invalid) and failure count."""
    rules_df = read_table(spark, data_dir, "check_rules")
    results_df = rules.run_rules(rules_df, _read_checked_tables(spark, data_dir))
    return results_df.select("rule_id", "status", "failures")


RULE_DRIVEN_CHECKS_SQL = f"""
    WITH {_CHECKED_CELLS}, failed AS (
        SELECT rule_id FROM cells WHERE check_kind = 'not_null' AND value IS NULL
        UNION ALL
        SELECT rule_id FROM cells WHERE check_kind = 'unique'
        GROUP BY rule_id, value, if(per_station, station_id, NULL) HAVING count(value) > 1
        UNION ALL
        SELECT rule_id FROM unaccepted
    )
    SELECT rule_id, if(failures IS NULL, 'invalid', if(failures = 0, 'pass', 'fail')) AS status,
           failures
    FROM check_rules LEFT JOIN (
        SELECT rule_id, count(failed.rule_id) AS failures
        FROM runnable LEFT JOIN failed USING (rule_id) GROUP BY rule_id
    ) USING (rule_id)
"""


def reconcile_summary_with_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monthly summary (cleaned data) against the monthly mart (raw data)."""
    return reconcile_months(read_table(spark, data_dir, "daily_weather"))


RECONCILE_SUMMARY_WITH_MART_SQL = f"""
    SELECT station_id, year, month, s.row_count AS summary_rows, m.row_count AS mart_rows,
           s.temp_media AS summary_temp, m.temp_media AS mart_temp,
           s.precipitacion_total AS summary_rain, m.precipitacion_total AS mart_rain,
           s.dias_con_lluvia AS summary_rainy_days, m.dias_con_lluvia AS mart_rainy_days,
           summary_temp IS NOT DISTINCT FROM mart_temp AND summary_rain = mart_rain
               AND summary_rainy_days = mart_rainy_days AS agrees
    FROM {sql.monthly(sql.CLEANED_DAYS, sql.HALF_EVEN, further="count(*) AS row_count")} s
    JOIN {sql.monthly(sql.RAW_DAYS, sql.HALF_AWAY, further="count(*) AS row_count")} m
        USING (station_id, year, month)
"""


def quarantine_implausible_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw rows into valid and quarantined; return quarantined rows with failure reasons."""
    warehouse = Workspace.fresh(spark, "quarantine").warehouse
    quarantine_implausible_days(read_table(spark, data_dir, "daily_weather"), warehouse)
    return warehouse.read(QUARANTINED_DAYS)


QUARANTINE_IMPLAUSIBLE_ROWS_SQL = f"""
    SELECT *, concat_ws(',',
        if(date IS NULL, 'no_date', NULL),
        if(temperature_2m_max NOT BETWEEN -90 AND 60 OR temperature_2m_min NOT BETWEEN -90 AND 60
           OR temperature_2m_mean NOT BETWEEN -90 AND 60, 'temperature', NULL),
        if(temperature_2m_min > temperature_2m_max, 'min_above_max', NULL),
        if(precipitation_sum NOT BETWEEN 0 AND 2000, 'precipitation', NULL),
        if(wind_speed_10m_max NOT BETWEEN 0 AND 410, 'wind', NULL),
        if(sunshine_hours NOT BETWEEN 0 AND 24, 'sunshine', NULL)) AS reasons
    FROM {sql.RAW_DAYS} WHERE reasons <> ''
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that reported exactly the same value for five or more consecutive days."""
    return screening.find_stuck_readings(read_table(spark, data_dir, "daily_weather"))


STUCK_SENSOR_RUNS_SQL = f"""
    WITH agreed AS (
        SELECT station_id, date, measure, min(reading) AS value
        FROM {sql.DATED_DAYS} UNPIVOT (reading FOR measure IN (
            temperature_2m_max, temperature_2m_min, temperature_2m_mean, wind_speed_10m_max))
        GROUP BY ALL HAVING count(DISTINCT reading) = 1
    )
    SELECT station_id, measure, min(date) AS run_start, max(date) AS run_end,
           count(*)::INT AS day_count, value
    FROM (SELECT *, {sql.consecutive_run_id("station_id, measure, value")} AS run FROM agreed)
    GROUP BY station_id, measure, value, run HAVING day_count >= 5
"""


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days whose temperature is over 8 degrees from the nearest stations' median."""
    daily_df = get_non_null_days(
        read_table(spark, data_dir, "daily_weather"), "temperature"
    )
    neighbours_df = nearest_neighbours(read_table(spark, data_dir, "stations"))
    return screening.find_spatial_outliers(daily_df, neighbours_df)


NEIGHBOUR_TEMPERATURE_CHECK_SQL = f"""
    WITH days AS {sql.STATION_DAYS}
    SELECT own.station_id, own.date, own.temperature,
           count(other.temperature)::INT AS neighbour_count,
           median(other.temperature) AS neighbour_median,
           own.temperature - neighbour_median AS deviation
    FROM days own JOIN {sql.NEIGHBOURS} n USING (station_id)
    JOIN days other ON other.station_id = n.neighbour_id AND other.date = own.date
    GROUP BY own.station_id, own.date, own.temperature
    HAVING neighbour_count >= 3 AND abs(deviation) > 8 + 1e-9
"""
