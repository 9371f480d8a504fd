"""Ingestion queries: archive API requests, responses and landed CSV files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.ingest import INGESTED_DAYS, ingest_files
from skyledger.plans.workspace import Workspace
from skyledger.queries import duckdb_sql as sql
from skyledger.schemas import ARCHIVE_VARIABLES
from skyledger.sources.archive import build_archive_requests, summarise_call_outcomes
from skyledger.sources.csv_files import validate_files, parse_lines
from skyledger.sources.documents import (
    diff_latest_responses,
    response_report,
    validate_responses,
)
from skyledger.sources.tables import read_payloads, read_table

# Default run date for archive requests.
FETCH_DATE = date(2026, 3, 15)


def archive_request_urls(
    spark: SparkSession, data_dir: str, run_date: date = FETCH_DATE
) -> DataFrame:
    """Return each station's request URL for all days before `run_date`, or its validation error."""
    return build_archive_requests(read_table(spark, data_dir, "stations"), run_date)


ARCHIVE_REQUEST_URLS_SQL = f"""
    SELECT station_id, first_day AS start_date, last_day AS end_date, {sql.URL_AND_PROBLEM}
    FROM (SELECT *, coalesce(start_date, DATE '2020-01-01') AS first_day,
                 DATE '{FETCH_DATE}' - 1 AS last_day
          FROM stations)
"""


def fetch_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fetches per station and day: failures by type and whether a retry succeeded."""
    return summarise_call_outcomes(read_table(spark, data_dir, "archive_responses"))


FETCH_RUN_OUTCOMES_SQL = f"""
    SELECT station_id, {sql.to_utc("fetched_at")}::DATE AS run_date, count(*) AS calls,
           count(*) FILTER (outcome = 'timeout') AS timeouts,
           count(*) FILTER (outcome = 'network_error') AS network_errors,
           count(*) FILTER (outcome = 'http_error') AS http_errors,
           first(outcome ORDER BY fetched_at, response_id) AS first_outcome,
           last(outcome ORDER BY fetched_at, response_id) AS last_outcome,
           first_outcome <> 'ok' AND last_outcome = 'ok' AS recovered
    FROM (SELECT *, if(http_status IS NULL, if(elapsed_ms >= 30000, 'timeout', 'network_error'),
                       if(http_status = 200, 'ok', 'http_error')) AS outcome
          FROM archive_responses)
    GROUP BY station_id, run_date
"""


def _validated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_responses(read_payloads(spark, data_dir, "archive_responses"))


def validate_archive_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each recorded response, returning 'ok' with its date range or a failure reason."""
    return response_report(_validated_responses(spark, data_dir))


VALIDATE_ARCHIVE_RESPONSES_SQL = f"""
    SELECT response_id, station_id, verdict,
           len(dates) AS row_count, list_min(dates) AS first_date, list_max(dates) AS last_date
    FROM (SELECT *, (if(verdict = 'ok', document, NULL) ->> '$.daily.time[*]')::DATE[] AS dates
          FROM {sql.VALIDATED_RESPONSES})
"""


def archive_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values added, corrected or removed between each station's last two valid responses."""
    return diff_latest_responses(_validated_responses(spark, data_dir))


ARCHIVE_REFETCH_CHANGES_SQL = f"""
    WITH sent AS (
        UNPIVOT (FROM {sql.RESPONSE_DAYS} WHERE date IS NOT NULL
                 QUALIFY position = max(position) OVER (PARTITION BY response_id, date))
        ON {sql.format_each("{0}", ARCHIVE_VARIABLES)} INTO NAME variable VALUE value
    )
    SELECT station_id, date, variable,
           max(value) FILTER (age = 2) AS old_value, max(value) FILTER (age = 1) AS new_value,
           if(old_value IS NULL, 'added', if(new_value IS NULL, 'removed', 'corrected')) AS change
    FROM sent
    WHERE station_id IN (SELECT station_id FROM {sql.VALIDATED_RESPONSES}
                         WHERE verdict = 'ok' GROUP BY station_id HAVING count(*) > 1)
    GROUP BY station_id, date, variable HAVING old_value IS DISTINCT FROM new_value
"""


def validate_raw_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's normalised header, validation result and, if valid, row count."""
    return validate_files(parse_lines(read_payloads(spark, data_dir, "raw_csv_files")))


VALIDATE_RAW_CSV_FILES_SQL = f"""
    SELECT station_id, verdict, array_to_string(names, ',') AS header,
           if(verdict = 'ok', len(data), NULL) AS row_count
    FROM {sql.VALIDATED_FILES}
"""


def ingest_raw_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files with varying schemas into one typed raw table, quarantining invalid files."""
    warehouse = Workspace.fresh(spark, "ingest").warehouse
    ingest_files(read_payloads(spark, data_dir, "raw_csv_files"), warehouse)
    return warehouse.read(INGESTED_DAYS)


INGEST_RAW_CSV_FILES_SQL = f"SELECT * FROM {sql.with_sunshine_in_hours(sql.FILE_DAYS)}"
