"""End-to-end batch jobs that run on recorded API responses and landed files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import report, transform
from skyledger.plans.drill import run_restart_drill
from skyledger.plans.etl import run_etl
from skyledger.plans.extract import Extraction, read_raw_csv
from skyledger.plans.ingest import transformed_files
from skyledger.plans.models import MONTHLY_MART, SEASONAL_MART
from skyledger.plans.refresh import refresh
from skyledger.plans.workspace import Workspace
from skyledger.queries import duckdb_sql as sql
from skyledger.queries.ingestion import FETCH_DATE
from skyledger.sources.archive import RecordedArchive
from skyledger.sources.tables import read_payloads, read_table

_CLEANED_ANSWERS = sql.clean_days_sql(sql.EXTRACTED_DAYS)
_CLEANED_FILES = sql.with_sunshine_in_hours(sql.clean_days_sql(sql.FILE_DAYS))


def _recorded_extraction(spark: SparkSession, data_dir: str) -> Extraction:
    source = RecordedArchive(read_table(spark, data_dir, "archive_responses"))
    return Extraction(read_table(spark, data_dir, "stations"), source)


def extract_to_raw_csv(
    spark: SparkSession, data_dir: str, run_date: date = FETCH_DATE
) -> DataFrame:
    """Write each listed station's latest valid response to raw CSV and return the written rows."""
    workspace = Workspace.fresh(spark, "extract")
    _recorded_extraction(spark, data_dir).run(workspace, run_date)
    return read_raw_csv(workspace)


EXTRACT_TO_RAW_CSV_SQL = f"SELECT * FROM {sql.EXTRACTED_DAYS}"


def transform_to_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform landed files into daily, monthly and seasonal CSV and return the daily rows."""
    workspace = Workspace.fresh(spark, "transform")
    files_df = read_payloads(spark, data_dir, "raw_csv_files")
    with transformed_files(files_df, workspace.warehouse) as processed:
        transform.write_processed(processed, workspace)
    return transform.read_processed(workspace).daily


TRANSFORM_TO_PROCESSED_FILES_SQL = (
    f"SELECT * FROM {sql.enrich_days_sql(_CLEANED_FILES)}"
)


def transform_and_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the three warehouse tables from landed files and return the seasonal table."""
    warehouse = Workspace.fresh(spark, "load").warehouse
    transform.create_tables(warehouse)
    with transformed_files(
        read_payloads(spark, data_dir, "raw_csv_files"), warehouse
    ) as processed:
        transform.load_tables(processed, warehouse)
    return warehouse.read(transform.SEASONAL_TABLE)


TRANSFORM_AND_LOAD_TABLES_SQL = (
    f"SELECT * FROM {sql.seasonal(_CLEANED_FILES, sql.HALF_EVEN)}"
)


def extract_transform_load_run(
    spark: SparkSession, data_dir: str, run_date: date = FETCH_DATE
) -> DataFrame:
    """Run the full ETL pipeline and return the loaded monthly table."""
    workspace = Workspace.fresh(spark, "etl")
    run_etl(_recorded_extraction(spark, data_dir), workspace, run_date)
    return workspace.warehouse.read(transform.MONTHLY_TABLE)


EXTRACT_TRANSFORM_LOAD_RUN_SQL = (
    f"SELECT * FROM {sql.monthly(_CLEANED_ANSWERS, sql.HALF_EVEN)}"
)


def daily_refresh(
    spark: SparkSession, data_dir: str, run_date: date = FETCH_DATE
) -> DataFrame:
    """Run the daily job, including models and data quality checks, and return the monthly mart."""
    workspace = Workspace.fresh(spark, "refresh")
    refresh(_recorded_extraction(spark, data_dir), workspace, run_date)
    return workspace.warehouse.read(MONTHLY_MART)


DAILY_REFRESH_SQL = f"SELECT * FROM {sql.monthly(_CLEANED_ANSWERS, sql.HALF_AWAY)}"


def daily_refresh_restart(
    spark: SparkSession, data_dir: str, run_date: date = FETCH_DATE
) -> DataFrame:
    """Interrupt the daily job mid-load, restart it and return the resulting seasonal mart."""
    workspace = Workspace.fresh(spark, "restart")
    run_restart_drill(_recorded_extraction(spark, data_dir), workspace, run_date)
    return workspace.warehouse.read(SEASONAL_MART)


_DATED_ANSWERS = f"(FROM {_CLEANED_ANSWERS} WHERE date IS NOT NULL)"
DAILY_REFRESH_RESTART_SQL = (
    f"SELECT * FROM {sql.seasonal(_DATED_ANSWERS, sql.HALF_AWAY)}"
)


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed files, build the five chart tables from them and return an overview."""
    workspace = Workspace.fresh(spark, "report")
    transform.transform_to_files(
        read_table(spark, data_dir, "daily_weather"), workspace
    )
    return report.build_overview(report.write_chart_tables(workspace))


EXPLORATORY_REPORT_SQL = f"""
    WITH days AS {sql.enrich_days_sql(sql.CLEANED_DAYS)}
    SELECT station_id, 'month_mean' AS chart, month::VARCHAR AS label,
           avg(temperature_2m_mean) AS value
    FROM days WHERE date IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT station_id, 'year_rain', year::VARCHAR, coalesce(sum(precipitation_sum), 0)
    FROM days WHERE date IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT station_id, 'rain_days', rain_category, count(*) FROM days GROUP BY ALL
    UNION ALL
    SELECT station_id, unnest(['season_q1', 'season_median', 'season_q3']), season,
           unnest(quantile_cont(temperature_2m_mean, [0.25, 0.5, 0.75]))
    FROM days GROUP BY station_id, season
"""
