"""Incremental table updates between full refreshes. Every update is idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, collect_list, isnull, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from skyledger import storage
from skyledger.functions.calendar import year_and_month
from skyledger.functions.weather import finite_measures
from skyledger.operators.models import monthly_mart
from skyledger.operators.revisions import filter_dated_revisions, get_latest_revisions
from skyledger.operators.skew import join_lookup
from skyledger.schemas import (
    MONTHLY_SUMMARY,
    RAW_DAYS,
    REVISIONS,
    STATION_KEY,
    STATION_MONTH_KEY,
)
from skyledger.sinks.partitioned import BY_YEAR, by_station
from skyledger.sinks.revisable import DailyRevisionTable
from skyledger.sinks.updatable import (
    UpdatableTable,
    replace_groups_by_key,
    upsert_by_key,
)
from skyledger.sources.answers import get_latest_responses
from skyledger.sources.documents import unpack_days


def _add_boolean_field(schema: StructType, name: str) -> StructType:
    return StructType([*schema, StructField(name, BooleanType())])


class RevisionMerger:
    """Upserts batches of revisions into the `days` table and quarantines those with a null date."""

    def __init__(self, spark: SparkSession, folder: str):
        self.days = DailyRevisionTable(spark, f"{folder}/days")
        self._spark = spark
        self._quarantine = storage.make_folder(spark, f"{folder}/quarantine")

    def apply(self, revisions_df: DataFrame) -> None:
        """Merge one batch of revisions."""
        revisions_df.filter(isnull("date")).write.parquet(
            self._quarantine, mode="append"
        )
        self.days.upsert(revisions_df)

    def read_quarantine(self) -> DataFrame:
        """Read the quarantined revisions, deduplicated."""
        return self._spark.read.schema(REVISIONS).parquet(self._quarantine).distinct()


class IncrementalMart:
    """A stored monthly mart in which `refreshed` marks the station-months that were revised."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = _add_boolean_field(MONTHLY_SUMMARY, "refreshed")
        self._table = UpdatableTable(
            spark, folder, schema, BY_YEAR, upsert_by_key(STATION_MONTH_KEY)
        )

    def publish(self, raw_df: DataFrame) -> None:
        """Build the full mart from raw daily rows."""
        self._table.overwrite(monthly_mart(raw_df).withColumn("refreshed", lit(False)))

    def update(self, raw_df: DataFrame, revisions_df: DataFrame) -> None:
        """Rebuild only the station-months that have revisions.

        `revisions_df` must contain all revisions for those months since `raw_df` was loaded.
        """
        latest_df = storage.materialize(
            get_latest_revisions(filter_dated_revisions(revisions_df))
        )
        affected_months_df, affected_count = storage.materialize_with_count(
            latest_df.withColumns(year_and_month())
            .groupBy(*STATION_MONTH_KEY)
            .agg(collect_list("date").alias("revised_dates"))
        )
        days_df = raw_df.withColumns(year_and_month())
        affected_days_df = join_lookup(
            days_df, affected_months_df, affected_count, STATION_MONTH_KEY, "inner"
        )
        unrevised_df = affected_days_df.filter(
            ~array_contains("revised_dates", col("date"))
        )
        current_df = unrevised_df.select(*RAW_DAYS.names).unionByName(
            latest_df.select(*RAW_DAYS.names)
        )
        self._table.update(monthly_mart(current_df).withColumn("refreshed", lit(True)))

    def read(self) -> DataFrame:
        """Read the mart."""
        return self._table.read()


class StationHistoryTable:
    """A daily table in which whole stations are replaced; `reloaded` marks their new rows.

    A reload writes only the new rows and takes effect atomically. Each station belongs to one of
    `buckets` partitions, which are compacted individually.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        schema = _add_boolean_field(RAW_DAYS, "reloaded")
        merge_strategy = replace_groups_by_key(STATION_KEY)
        self._table = UpdatableTable(
            spark, folder, schema, by_station(buckets), merge_strategy
        )

    def create(self, raw_df: DataFrame) -> None:
        """Write the initial table."""
        self._table.overwrite(self._stored_form(raw_df, reloaded=False))

    def reload(self, responses_df: DataFrame) -> None:
        """Replace each station's rows with its latest valid response, unless it has no days."""
        fetched_df = unpack_days(get_latest_responses(responses_df))
        self._table.update(self._stored_form(fetched_df, reloaded=True))

    def read(self) -> DataFrame:
        """Read the table."""
        return self._table.read()

    @staticmethod
    def _stored_form(days_df: DataFrame, reloaded: bool) -> DataFrame:
        reloaded_flag = {"reloaded": lit(reloaded)}
        return days_df.select(*RAW_DAYS.names).withColumns(
            finite_measures() | reloaded_flag
        )
