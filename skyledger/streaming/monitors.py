"""Revision feed monitors: hourly data quality metrics and station outage detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    floor,
    isnull,
    lead,
    lit,
    unix_seconds,
)
from pyspark.sql.types import StructType

from skyledger.functions.calendar import SECONDS_PER_HOUR, seconds_between, utc_hour
from skyledger.functions.numeric import finite_or_null
from skyledger.operators.frames import cached
from skyledger.operators.skew import broadcast_if_small
from skyledger.schemas import RAIN, STATION_KEY, TEMP_MAX, TEMP_MIN
from skyledger.sinks.partitioned import AppendOnlyTable, by_station, by_week_of
from skyledger.sinks.updatable import UpdatableTable, upsert_by_key
from skyledger.streaming.revisions import RevisionJob

_ERROR_TYPES = ("undated", "incomplete", "late")
_HOURS_PER_WEEK = 7 * 24


class FeedQualityMonitor(RevisionJob):
    """Counts deliveries, distinct revisions and revisions with errors per UTC hour of issue.

    A ledger records the delivery count per revision and batch. The hours affected by a batch are
    recomputed from the ledger, so redeliveries and replayed batches are not double-counted.
    """

    _LEDGER = (
        "hour_start timestamp, revision_id long, batch_id long, deliveries long, "
        "undated boolean, incomplete boolean, late boolean"
    )
    _HOURS = (
        "hour_start timestamp, deliveries long, revisions long, "
        "undated long, incomplete long, late long"
    )

    def __init__(self, spark: SparkSession, base_dir: str, late_after_hours: int = 24):
        super().__init__(spark, base_dir)
        self._late_after_seconds = late_after_hours * SECONDS_PER_HOUR
        ledger_schema, hourly_schema = map(
            StructType.fromDDL, (self._LEDGER, self._HOURS)
        )
        partitioning = by_week_of("hour_start")
        merge_fn = upsert_by_key(["hour_start"])
        self._ledger = AppendOnlyTable(
            spark, f"{base_dir}/ledger", ledger_schema, partitioning
        )
        self._hours = UpdatableTable(
            spark, f"{base_dir}/hours", hourly_schema, partitioning, merge_fn
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch to the ledger and recompute the counts for the affected hours."""
        entries_df = self._entries(batch_df).withColumn(
            "batch_id", lit(batch_id).cast("long")
        )
        with cached(entries_df):
            weeks = self._ledger.insert_new(entries_df, ["revision_id", "batch_id"])
            hours_df = entries_df.select("hour_start").distinct()
            affected_hours_df = broadcast_if_small(
                hours_df, row_count=len(weeks) * _HOURS_PER_WEEK
            )
            ledger_df = self._ledger.read(weeks).join(
                affected_hours_df, "hour_start", "left_semi"
            )
            self._hours.update(self._count_hours(ledger_df))

    def read(self) -> DataFrame:
        """Read the hourly counts. Hours without data are omitted."""
        return self._hours.read()

    def _entries(self, batch_df: DataFrame) -> DataFrame:
        is_incomplete = (
            finite_or_null(TEMP_MAX).isNull()
            | finite_or_null(TEMP_MIN).isNull()
            | finite_or_null(RAIN).isNull()
        )
        return batch_df.groupBy(
            utc_hour("issued_at").alias("hour_start"),
            "revision_id",
            isnull("date").alias("undated"),
            is_incomplete.alias("incomplete"),
            (
                seconds_between("issued_at", "received_at") > self._late_after_seconds
            ).alias("late"),
        ).agg(count("*").alias("deliveries"))

    @staticmethod
    def _count_hours(ledger_df: DataFrame) -> DataFrame:
        total_deliveries = F.sum("deliveries").alias("deliveries")
        revisions_df = ledger_df.groupBy(
            "hour_start", "revision_id", *_ERROR_TYPES
        ).agg(total_deliveries)
        return revisions_df.groupBy("hour_start").agg(
            total_deliveries,
            count("*").alias("revisions"),
            *(count_if(error_type).alias(error_type) for error_type in _ERROR_TYPES),
        )


class FeedOutageMonitor(RevisionJob):
    """Tracks outages: periods over `silence_hours` in which a station issued no revisions.

    Stores each station's activity sessions instead of every issue time. A late row extends, merges
    or adds sessions, which shortens, removes or splits the outages between them. The gap after a
    station's last session is measured up to the feed's latest issue time and has no `resumed_at`.
    """

    _SPELLS = "station_id long, active_since timestamp, silent_since timestamp, resumed_at timestamp"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        silence_hours: int = 36,
        buckets: int = 8,
    ):
        super().__init__(spark, base_dir)
        self._silence_seconds = silence_hours * SECONDS_PER_HOUR
        schema = StructType.fromDDL(self._SPELLS)
        partitioning = by_station(buckets)
        self._spells = UpdatableTable(
            spark, f"{base_dir}/spells", schema, partitioning, self._join_spans
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate a batch into activity intervals and merge them into the stored sessions."""
        # A time bucket is too short to contain an outage, so only its min and max issue times matter.
        # This caps each station at one row per time bucket, regardless of its input volume.
        time_bucket = floor(unix_seconds("issued_at") / self._silence_seconds)
        intervals_df = batch_df.groupBy(*STATION_KEY, time_bucket).agg(
            F.min("issued_at").alias("active_since"),
            F.max("issued_at").alias("silent_since"),
        )
        self._spells.update(
            intervals_df.withColumn("resumed_at", lit(None).cast("timestamp"))
        )

    def read(self) -> DataFrame:
        """Read the outages."""
        sessions_df = self._spells.read().drop("active_since")
        max_issued_at = sessions_df.select(F.max("silent_since")).scalar()
        gap_seconds = seconds_between(
            "silent_since", coalesce("resumed_at", max_issued_at)
        )
        outages_df = sessions_df.filter(gap_seconds > self._silence_seconds)
        return outages_df.withColumn("silent_seconds", floor(gap_seconds))

    def _join_spans(self, sessions_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
        """Merge stored sessions and new intervals that overlap or are within the gap threshold."""
        columns = [*STATION_KEY, "active_since", "silent_since"]
        window = Window.partitionBy(*STATION_KEY).orderBy(
            "active_since", "silent_since"
        )
        previous_end = F.max("silent_since").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            seconds_between(previous_end, "active_since") > self._silence_seconds
        )
        return (
            sessions_df.select(columns)
            .union(intervals_df.select(columns))
            .withColumn("opens_spell", is_new_session)
            .withColumn("spell", count_if("opens_spell").over(window))
            .groupBy(*STATION_KEY, "spell")
            .agg(
                F.min("active_since").alias("active_since"),
                F.max("silent_since").alias("silent_since"),
            )
            .withColumn("resumed_at", lead("active_since").over(window))
        )
