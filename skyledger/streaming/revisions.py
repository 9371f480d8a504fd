"""Streaming jobs that incrementally update weather tables from the daily revision feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import IntegerType, StructField, StructType

from skyledger.functions.calendar import year_and_month
from skyledger.functions.conventions import WAREHOUSE_CONVENTIONS
from skyledger.functions.weather import HEAVY_RAIN_MM
from skyledger.operators.models import apply_daily_models
from skyledger.operators.revisions import REVISED_DAYS, filter_dated_revisions
from skyledger.operators.skew import broadcast_if_small
from skyledger.operators.summaries import MART_SUMMARISER
from skyledger.schemas import (
    ENRICHED_DAYS,
    MONTHLY_SUMMARY,
    RAIN,
    RAW_DAYS,
    REVISIONS,
    STATION_DAY_KEY,
    STATION_MONTH_KEY,
    TEMP_MAX,
    TEMP_MIN,
)
from skyledger.sinks.partitioned import BY_YEAR, AppendOnlyTable, by_week_of, by_year_of
from skyledger.sinks.revisable import DailyRevisionTable
from skyledger.sinks.updatable import UpdatableTable, upsert_by_key
from skyledger.storage import materialize_with_count
from skyledger.streaming.feed import FeedJob


class RevisionJob(FeedJob):
    """Base class for jobs that consume the revision feed."""

    schema = REVISIONS
    arrival_column = "received_at"


class EnrichedRevisions(RevisionJob):
    """Appends each dated revision once, enriched with season, temperature range and rain category.

    A redelivery has the same issue time as the original, so deduplication only scans the ids in
    that week's partition. It relies on the output table alone, with no separate state to grow.
    """

    _ADDED = ("season", "temp_range", "rain_category")

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        schema = StructType(
            [*REVISED_DAYS, *(ENRICHED_DAYS[name] for name in self._ADDED)]
        )
        self._table = AppendOnlyTable(
            spark, f"{base_dir}/revisions", schema, by_week_of("issued_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Enrich and append the revisions that are not already in the table."""
        rain_sql = f"coalesce({RAIN}, 0D)"
        attributes_sql = WAREHOUSE_CONVENTIONS.day_attributes_sql(
            "date", TEMP_MAX, TEMP_MIN, rain_sql
        )
        derived_columns = {name: expr(attributes_sql[name]) for name in self._ADDED}
        enriched_df = (
            filter_dated_revisions(batch_df).distinct().withColumns(derived_columns)
        )
        self._table.insert_new(enriched_df, ["revision_id"])

    def read(self) -> DataFrame:
        """Read the enriched revisions."""
        return self._table.read().select("revision_id", *RAW_DAYS.names, *self._ADDED)


class LatestDays(RevisionJob):
    """Maintains the latest revision per station-day in a periodically compacted table."""

    def __init__(
        self, spark: SparkSession, base_dir: str, batches_per_compaction: int = 20
    ):
        super().__init__(spark, base_dir)
        self.days = DailyRevisionTable(
            spark, f"{base_dir}/days", batches_per_compaction
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. An older revision never overwrites a newer stored one."""
        self.days.upsert(batch_df)

    def read(self) -> DataFrame:
        """Read the current values of every station-day."""
        return self.days.read()


class LiveMonthlyMart(RevisionJob):
    """Maintains the monthly mart from the latest daily records, with their count in `day_count`.

    A corrected value cannot be retracted from a max aggregate, so each station-month affected by
    a batch is recomputed from its stored daily records (at most 31).
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        schema = StructType([*MONTHLY_SUMMARY, StructField("day_count", IntegerType())])
        self._latest = LatestDays(spark, base_dir)
        merge_fn = upsert_by_key(STATION_MONTH_KEY)
        self._months = UpdatableTable(
            spark, f"{base_dir}/months", schema, BY_YEAR, merge_fn
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the daily records, then recompute the affected station-months."""
        self._latest.apply(batch_df, batch_id)
        revisions_df = filter_dated_revisions(batch_df).withColumns(year_and_month())
        affected_df = revisions_df.select(*STATION_MONTH_KEY).distinct()
        year_months = self._latest.days.partitions_of(revisions_df)
        daily_df = apply_daily_models(self._latest.days.read(year_months))
        monthly_df = MART_SUMMARISER.by_month(
            daily_df.join(affected_df, affected_df.columns, "semi"), with_row_count=True
        )
        self._months.update(
            monthly_df.withColumn("day_count", col("row_count").cast("int"))
        )

    def read(self) -> DataFrame:
        """Read the monthly mart."""
        return self._months.read()


class HeavyRainAlerts(RevisionJob):
    """Maintains one alert per station-day that was ever reported with heavy rain.

    An alert is 'standing' while the day's latest revision reports heavy rain, and 'withdrawn'
    otherwise. A heavy-rain revision may arrive after its correction, so the latest daily records
    are stored in a separate table, which is queried only for the alerts affected by a batch.
    """

    _ALERTS = (
        "station_id long, date date, district string, first_issued_at timestamp, "
        "peak_rain double, latest_rain double, status string"
    )

    def __init__(self, spark: SparkSession, base_dir: str, stations: DataFrame):
        super().__init__(spark, base_dir)
        self._districts = stations.select("station_id", "district")
        self._days = DailyRevisionTable(spark, f"{base_dir}/days")
        schema = StructType.fromDDL(self._ALERTS)
        merge_fn = upsert_by_key(STATION_DAY_KEY)
        self._alerts = UpdatableTable(
            spark, f"{base_dir}/alerts", schema, by_year_of("date"), merge_fn
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the alerts raised or changed by a batch."""
        self._days.upsert(batch_df)
        affected_df, row_count = materialize_with_count(
            self._touched_alerts(filter_dated_revisions(batch_df))
        )
        if not row_count:
            return
        status = when(col(RAIN) >= HEAVY_RAIN_MM, "standing").otherwise("withdrawn")
        self._alerts.update(
            self._days.read(self._days.partitions_of(affected_df))
            .join(broadcast_if_small(affected_df, row_count), list(STATION_DAY_KEY))
            .join(self._districts, "station_id", "left")
            .withColumns({"latest_rain": col(RAIN), "status": status})
        )

    def read(self) -> DataFrame:
        """Read all alerts."""
        return self._alerts.read()

    def _touched_alerts(self, revisions_df: DataFrame) -> DataFrame:
        """Return `first_issued_at` and `peak_rain` for each revised station-day with an alert."""
        columns = [*STATION_DAY_KEY, "first_issued_at", "peak_rain"]
        existing_df = (
            self._alerts.read()
            .join(revisions_df, list(STATION_DAY_KEY), "semi")
            .select(columns)
        )
        heavy_rain_df = revisions_df.filter(col(RAIN) >= HEAVY_RAIN_MM).select(
            *STATION_DAY_KEY, "issued_at", RAIN
        )
        agg_exprs = F.min("first_issued_at"), F.max("peak_rain")
        return (
            existing_df.union(heavy_rain_df)
            .groupBy(*STATION_DAY_KEY)
            .agg(*agg_exprs)
            .toDF(*columns)
        )
