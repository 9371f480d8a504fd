"""Revision feed operators: the latest revision and the version history of each station-day."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.types import StructType

from skyledger.functions.weather import finite_measures
from skyledger.operators.frames import top_n_per_group
from skyledger.operators.ordering import OrderedGroups, apply_to_ordered_groups
from skyledger.operators.skew import HotKeys
from skyledger.schemas import MEASURES, REVISIONS, STATION_DAY_KEY

# Sorts a day's revisions from oldest to newest, regardless of arrival time.
REVISION_ORDER = ("issued_at", "revision_id")

REVISED_DAYS = StructType(
    [
        REVISIONS[name]
        for name in (*STATION_DAY_KEY, "revision_id", "issued_at", *MEASURES)
    ]
)


def filter_dated_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return revisions with a non-null date, in the `REVISED_DAYS` schema with finite measures."""
    dated_df = revisions_df.filter(col("date").isNotNull())
    return dated_df.withColumns(finite_measures()).select(*REVISED_DAYS.names)


def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the latest revision per station-day, regardless of input order or duplicates."""
    newest_first = [desc(name) for name in REVISION_ORDER]
    return top_n_per_group(revisions_df, STATION_DAY_KEY, newest_first, 1).drop(
        "position"
    )


def build_version_history(revisions_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each station-day, with a validity period per version.

    Ties on `issued_at` keep the highest `revision_id`. A revision that changes no measure creates
    no version. `valid_to` is the next version's `valid_from`, or null for the current version.
    """
    deduplicated_df = top_n_per_group(
        filter_dated_revisions(revisions_df),
        [*STATION_DAY_KEY, "issued_at"],
        [desc("revision_id")],
        1,
    )

    def assign_versions(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        measures = struct(*MEASURES)
        df = groups.previous(df, "before", measures).filter(
            ~measures.eqNullSafe(col("before"))
        )
        df = groups.running_total(df, "version", lit(1))
        return groups.following(df, "valid_to", col("issued_at"))

    hot_keys = HotKeys.find(revisions_df, STATION_DAY_KEY)
    return apply_to_ordered_groups(
        deduplicated_df, hot_keys, ["issued_at"], assign_versions
    ).select(
        *STATION_DAY_KEY,
        col("version").cast("int"),
        "revision_id",
        *MEASURES,
        col("issued_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def split_by_arrival_time(
    feed_df: DataFrame, arrival_col: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split a recorded feed into `num_batches` equal intervals of `arrival_col`, earliest first."""
    arrival_micros = unix_micros(arrival_col)
    first, last = feed_df.agg(
        zeroifnull(F.min(arrival_micros)), zeroifnull(F.max(arrival_micros))
    ).first()
    interval = (last - first) // num_batches + 1
    for start in range(first, first + num_batches * interval, interval):
        bounds = (
            timestamp_micros(lit(micros)) for micros in (start, start + interval - 1)
        )
        yield feed_df.filter(col(arrival_col).between(*bounds))
