"""Queries that replay a recorded feed through each streaming job, stopping after every batch."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import duckdb_sql as sql
from skyledger.sources.tables import read_table
from skyledger.storage import new_folder_path
from skyledger.streaming.archive import ArchiveIngest
from skyledger.streaming.monitors import FeedOutageMonitor, FeedQualityMonitor
from skyledger.streaming.revisions import (
    EnrichedRevisions,
    HeavyRainAlerts,
    LatestDays,
    LiveMonthlyMart,
)


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming archive responses into an append-only table, quarantining invalid ones."""
    job = ArchiveIngest(spark, new_folder_path(spark, "archive_ingest"))
    return job.replay(read_table(spark, data_dir, "archive_responses"))


STREAM_ARCHIVE_INGEST_SQL = f"""
    SELECT response_id, position, station_id, date, {sql.MEASURE_LIST} FROM {sql.RESPONSE_DAYS}
"""


def stream_enrich_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the revision feed and add season, temperature range and rain category."""
    job = EnrichedRevisions(spark, new_folder_path(spark, "enriched_revisions"))
    return job.replay(read_table(spark, data_dir, "daily_revisions"))


STREAM_ENRICH_REVISIONS_SQL = f"""
    SELECT DISTINCT revision_id, station_id, date, {sql.MEASURE_LIST}, {sql.SEASON} AS season,
           {sql.temp_range(sql.HALF_AWAY)} AS temp_range,
           {sql.rain_category("ifnull(precipitation_sum, 0)")} AS rain_category
    FROM {sql.REVISIONS} WHERE date IS NOT NULL
"""


def stream_latest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest revision for each station-day from the feed."""
    job = LatestDays(spark, new_folder_path(spark, "latest_days"))
    return job.replay(read_table(spark, data_dir, "daily_revisions"))


STREAM_LATEST_DAILY_SQL = f"SELECT * FROM {sql.LATEST_REVISIONS}"


def stream_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly aggregates using only the latest revision of each station-day."""
    job = LiveMonthlyMart(spark, new_folder_path(spark, "live_monthly_mart"))
    return job.replay(read_table(spark, data_dir, "daily_revisions"))


_LIVE_MART = sql.monthly(
    sql.LATEST_REVISIONS, sql.HALF_AWAY, further="count(*)::INT AS day_count"
)
STREAM_MONTHLY_MART_SQL = f"SELECT * FROM {_LIVE_MART}"


def stream_heavy_rain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one heavy rain alert per station-day; withdraw it if revised below the threshold."""
    stations_df = read_table(spark, data_dir, "stations")
    job = HeavyRainAlerts(
        spark, new_folder_path(spark, "heavy_rain_alerts"), stations_df
    )
    return job.replay(read_table(spark, data_dir, "daily_revisions"))


STREAM_HEAVY_RAIN_ALERTS_SQL = f"""
    SELECT station_id, date, district, first_issued_at, peak_rain, precipitation_sum AS latest_rain,
           if(latest_rain >= 30, 'standing', 'withdrawn') AS status
    FROM (SELECT station_id, date, min(issued_at) AS first_issued_at,
                 max(precipitation_sum) AS peak_rain
          FROM {sql.REVISIONS} WHERE precipitation_sum >= 30 GROUP BY ALL)
    JOIN {sql.LATEST_REVISIONS} USING (station_id, date) LEFT JOIN stations USING (station_id)
"""


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly feed metrics: volume, redeliveries, and late, undated or incomplete rows."""
    job = FeedQualityMonitor(spark, new_folder_path(spark, "feed_quality"))
    return job.replay(read_table(spark, data_dir, "daily_revisions"))


STREAM_FEED_QUALITY_SQL = f"""
    SELECT date_trunc('hour', issued_at) AS hour_start, count(*) AS deliveries,
           count(DISTINCT revision_id) AS revisions,
           count(DISTINCT revision_id) FILTER (date IS NULL) AS undated,
           count(DISTINCT revision_id) FILTER (
               temperature_2m_max + temperature_2m_min + precipitation_sum IS NULL) AS incomplete,
           count(DISTINCT revision_id) FILTER (received_at > issued_at + INTERVAL 24 HOURS) AS late
    FROM {sql.REVISIONS} GROUP BY ALL
"""


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station feed outages longer than 36 hours and report when each feed resumed."""
    job = FeedOutageMonitor(spark, new_folder_path(spark, "feed_outages"))
    return job.replay(read_table(spark, data_dir, "daily_revisions"))


STREAM_FEED_OUTAGES_SQL = f"""
    SELECT station_id, silent_since, resumed_at, micros // 1000000 AS silent_seconds
    FROM (SELECT station_id, issued_at AS silent_since,
                 lead(issued_at) OVER (PARTITION BY station_id ORDER BY issued_at) AS resumed_at,
                 epoch_us(coalesce(resumed_at, max(issued_at) OVER ())) - epoch_us(issued_at)
                     AS micros
          FROM (SELECT DISTINCT station_id, issued_at FROM {sql.REVISIONS}))
    WHERE micros > 36 * 3600e6
"""
