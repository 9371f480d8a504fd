"""A daily table where the latest revision replaces all existing rows for its station-day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from skyledger.functions.weather import finite_measures
from skyledger.operators.revisions import (
    REVISED_DAYS,
    REVISION_ORDER,
    filter_dated_revisions,
    get_latest_revisions,
)
from skyledger.schemas import STATION_DAY_KEY
from skyledger.sinks.partitioned import by_month_of
from skyledger.sinks.updatable import UpdatableTable


class DailyRevisionTable(UpdatableTable):
    """Daily rows partitioned by month. Keeps the latest revision regardless of arrival order."""

    def __init__(
        self, spark: SparkSession, folder: str, batches_per_compaction: int = 20
    ):
        partitioning = by_month_of("date")
        super().__init__(
            spark, folder, REVISED_DAYS, partitioning, _merge, batches_per_compaction
        )

    def create(self, raw_df: DataFrame) -> None:
        """Create or overwrite the table from raw daily rows, with a null `revision_id`."""
        null_cols = {
            name: lit(None).cast(REVISED_DAYS[name].dataType) for name in REVISION_ORDER
        }
        self.overwrite(raw_df.withColumns(finite_measures() | null_cols))

    def upsert(self, revisions_df: DataFrame) -> None:
        """Upsert revisions with a non-null date, never overwriting a newer revision.

        Idempotent and atomic: a replayed or failed batch leaves the table's rows unchanged.
        """
        self.update(get_latest_revisions(filter_dated_revisions(revisions_df)))


def _merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
    join_keys = list(STATION_DAY_KEY)
    matched_df = stored.filter(isnotnull("revision_id")).join(
        changes, join_keys, "left_semi"
    )
    latest_df = get_latest_revisions(matched_df.unionByName(changes.drop("version")))
    return stored.join(changes, join_keys, "left_anti").unionByName(latest_df)
