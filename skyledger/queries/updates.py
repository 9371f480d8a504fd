"""Incremental updates that apply revisions and refetched histories without a full reload."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.revisions import split_by_arrival_time, build_version_history
from skyledger.plans.incremental import (
    IncrementalMart,
    RevisionMerger,
    StationHistoryTable,
)
from skyledger.plans.workspace import Workspace
from skyledger.queries import duckdb_sql as sql
from skyledger.schemas import RAW_DAYS
from skyledger.sources.tables import read_table
from skyledger.storage import new_folder_path

HISTORY_TABLE = "analytics.revision_history"


def upsert_daily_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the revision feed into the daily table in batches and return the updated table."""
    merger = RevisionMerger(spark, new_folder_path(spark, "revision_merge"))
    merger.days.create(read_table(spark, data_dir, "daily_weather"))
    for batch_df in split_by_arrival_time(
        read_table(spark, data_dir, "daily_revisions"), "received_at", 3
    ):
        merger.apply(batch_df)
    return merger.days.read().select(*RAW_DAYS.names, "revision_id")


UPSERT_DAILY_REVISIONS_SQL = f"""
    WITH winners AS {sql.LATEST_REVISIONS}
    SELECT *, NULL::BIGINT AS revision_id
    FROM {sql.RAW_DAYS} ANTI JOIN winners USING (station_id, date)
    UNION ALL
    SELECT station_id, date, {sql.MEASURE_LIST}, revision_id FROM winners
"""


def incremental_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly mart, then recompute only the station-months affected by revisions."""
    raw_df = read_table(spark, data_dir, "daily_weather")
    mart = IncrementalMart(spark, new_folder_path(spark, "monthly_mart"))
    mart.publish(raw_df)
    mart.update(raw_df, read_table(spark, data_dir, "daily_revisions"))
    return mart.read()


_REVISED_MART = sql.monthly(
    f"({UPSERT_DAILY_REVISIONS_SQL})",
    sql.HALF_AWAY,
    further="count(revision_id) > 0 AS refreshed",
)
INCREMENTAL_MONTHLY_MART_SQL = f"SELECT * FROM {_REVISED_MART}"


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each station-day with its validity interval (SCD Type 2)."""
    warehouse = Workspace.fresh(spark, "history").warehouse
    warehouse.publish_table(
        HISTORY_TABLE,
        build_version_history(read_table(spark, data_dir, "daily_revisions")),
    )
    return warehouse.read(HISTORY_TABLE)


REVISION_HISTORY_SQL = f"""
    WITH issues AS (
        SELECT *, [{sql.MEASURE_LIST}] AS state FROM {sql.REVISIONS} WHERE date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY station_id, date, issued_at ORDER BY revision_id DESC) = 1
    ), openings AS (
        FROM issues
        QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY station_id, date ORDER BY issued_at)
    )
    SELECT station_id, date, (row_number() OVER in_turn)::INT AS version, revision_id,
           {sql.MEASURE_LIST}, issued_at AS valid_from, lead(issued_at) OVER in_turn AS valid_to,
           valid_to IS NULL AS is_current
    FROM openings WINDOW in_turn AS (PARTITION BY station_id, date ORDER BY issued_at)
"""


def reload_refetched_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored history of refetched stations, leaving other stations unchanged."""
    table = StationHistoryTable(spark, new_folder_path(spark, "station_histories"))
    table.create(read_table(spark, data_dir, "daily_weather"))
    table.reload(read_table(spark, data_dir, "archive_responses"))
    return table.read()


RELOAD_REFETCHED_STATIONS_SQL = f"""
    WITH fetched AS (
        SELECT station_id, date, {sql.FINITE_MEASURES} FROM {sql.RESPONSE_DAYS} WHERE age = 1
    )
    SELECT *, false AS reloaded FROM {sql.RAW_DAYS} ANTI JOIN fetched USING (station_id)
    UNION ALL
    SELECT *, true FROM fetched
"""
