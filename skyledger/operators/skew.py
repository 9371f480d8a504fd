"""Hot key detection and skew-aware joins.

A real station has a few thousand rows, so the fastest plan shuffles the table once by station and
does all other work within partitions. But one id, such as the default id of unlabelled feeds, can
account for a third of the table. Operators therefore use `HotKeys` to detect skewed keys and route
only their rows to a second plan that spreads them over the cluster. Both plans give the same result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, grouping_id, struct

from skyledger.operators.frames import literal_table
from skyledger.storage import materialize, materialize_with_count

HOT_KEY_ROWS_SETTING = "spark.skyledger.hotKeyRows"
BROADCAST_ROWS_SETTING = "spark.skyledger.broadcastRows"
PARTITION_ROWS_SETTING = "spark.skyledger.partitionRows"
_DEFAULTS = {
    HOT_KEY_ROWS_SETTING: 200_000,
    BROADCAST_ROWS_SETTING: 500_000,
    PARTITION_ROWS_SETTING: 500_000,
}

# Expected sample size for a key at the hot key threshold, which gives an error of about 3%.
_SAMPLE_ROWS_AT_THRESHOLD = 1000
# Up to this many hot keys are selected with a filter, which can be pushed down to the file scan.
_MAX_FILTER_KEYS = 32

Plan = Callable[[DataFrame], DataFrame]


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def get_max_rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return _get_int_setting(df, HOT_KEY_ROWS_SETTING)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about `row_count` rows by `keys`, targeting `spark.skyledger.partitionRows` per task.

    Spark sizes partitions by compressed bytes and caps their number at
    `spark.sql.shuffle.partitions`, so a task's hash tables and sorts would grow with the table.
    Spark chooses the partition count only when one partition per core is enough.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    num_waves = math.ceil(
        row_count / (parallelism * _get_int_setting(df, PARTITION_ROWS_SETTING))
    )
    return (
        df.repartition(num_waves * parallelism, *keys)
        if num_waves > 1
        else df.repartition(*keys)
    )


def is_broadcastable(df: DataFrame, row_count: int) -> bool:
    """Return whether `row_count` narrow rows are within `spark.skyledger.broadcastRows`."""
    return row_count <= _get_int_setting(df, BROADCAST_ROWS_SETTING)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame of at most `row_count` rows if it is within the threshold."""
    return broadcast(df) if is_broadcastable(df, row_count) else df


def materialise_lookup(df: DataFrame) -> DataFrame:
    """Prepare a narrow lookup table for a join with a larger table that may have hot keys.

    The lookup is materialised, and broadcast if small. Otherwise it becomes a plain scan, which
    adaptive query execution (AQE) needs to split skewed join partitions: it cannot do so when one
    side comes directly from an aggregation on the join keys.
    """
    return broadcast_if_small(*materialize_with_count(df))


def join_null_safe(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `df` to `groups_df` on `keys` using null-safe equality."""
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(groups_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, row_count: int, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `df` to a narrow lookup of at most `row_count` rows, without shuffling hot key rows."""
    if is_broadcastable(lookup_df, row_count):
        return df.join(broadcast(lookup_df), list(keys), how)
    hot_keys = HotKeys.find(df, keys)
    return hot_keys.route(
        df,
        ordinary=lambda ordinary_df: ordinary_df.join(lookup_df, list(keys), how),
        hot=lambda hot_df: hot_df.join(
            materialise_lookup(hot_keys.split(lookup_df)[1]), list(keys), how
        ),
    )


def materialise_and_join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Materialise and count the lookup table, then join it using `join_lookup`."""
    return join_lookup(df, *materialize_with_count(lookup_df), keys, how)


@dataclass(frozen=True)
class HotKeys:
    """The values of `keys` that have more than `spark.skyledger.hotKeyRows` rows in a table.

    They remain valid for any derived table that does not add rows per key. Without key columns,
    the table is a single group that is always treated as hot. `row_count` is the estimated size of
    the whole table, or 0 if no estimate was made.
    """

    keys: tuple[str, ...]
    values: DataFrame | None = None
    condition: Column | None = None
    all_hot: bool = False
    row_count: int = 0

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], largest: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by sampling, in one Spark job that reads only the key columns.

        The estimate affects only the choice of plan and the number of tasks. Every row is
        processed either way. The job is skipped if `largest`, an upper bound on the rows per key,
        is within the hot key threshold.
        """
        keys = tuple(keys)
        threshold = get_max_rows_per_task(df)
        if not keys or (largest is not None and largest <= threshold):
            return cls(keys)
        fraction = _SAMPLE_ROWS_AT_THRESHOLD / max(threshold, _SAMPLE_ROWS_AT_THRESHOLD)
        sample_df = df.select(*keys).sample(fraction, seed=0)
        counts_df = sample_df.groupingSets([keys, ()], *keys).agg(
            F.count("*").alias("count"), (grouping_id() > 0).alias("is_total")
        )
        hot_and_total_df = counts_df.filter(
            col("is_total") | (col("count") > threshold * fraction)
        )

        broadcast_limit = _get_int_setting(df, BROADCAST_ROWS_SETTING)
        collected = hot_and_total_df.select(struct(*keys), "count", "is_total").take(
            broadcast_limit + 2
        )
        hot_values = [key for key, _, is_total in collected if not is_total]
        if len(hot_values) > broadcast_limit:
            hot_keys_df = materialize(
                hot_and_total_df.filter(~col("is_total")).select(*keys)
            )
            return cls(keys, hot_keys_df, row_count=round(sample_df.count() / fraction))
        row_count = round(
            sum(count for _, count, is_total in collected if is_total) / fraction
        )
        if not hot_values:
            return cls(keys, row_count=row_count)
        broadcast_keys_df = broadcast(
            literal_table(df.sparkSession, hot_values, sample_df.schema)
        )
        condition = (
            _matches_any_key(hot_values)
            if len(hot_values) <= _MAX_FILTER_KEYS
            else None
        )
        return cls(keys, broadcast_keys_df, condition, row_count=row_count)

    def shuffle(self, df: DataFrame) -> DataFrame:
        """Repartition by the keys, scaling the partition count to the estimated table size."""
        return repartition_by_row_count(df, self.keys, self.row_count)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the ordinary keys, and those of the keys in `values`."""
        if self.condition is not None:
            return df.filter(~self.condition), df.filter(self.condition)
        return tuple(
            join_null_safe(df, self.values, self.keys, how) for how in ("anti", "semi")
        )

    def route(self, df: DataFrame, *, ordinary: Plan, hot: Plan) -> DataFrame:
        """Apply `hot` to rows with hot keys and `ordinary` to the rest, then union the results."""
        if self.all_hot or not self.keys:
            return hot(df)
        if self.values is None:
            return ordinary(df)
        ordinary_df, hot_df = self.split(df)
        return ordinary(ordinary_df).unionByName(hot(hot_df))

    def on_each_side(
        self, df: DataFrame, plan: Callable[[DataFrame, "HotKeys"], DataFrame]
    ) -> DataFrame:
        """Split `df` once and apply a chain of operators to each side, with that side's hot keys.

        Only the final results are unioned, so the ordinary side keeps its partitioning throughout.
        """
        return self.route(
            df,
            ordinary=lambda ordinary_df: plan(
                ordinary_df, HotKeys(self.keys, row_count=self.row_count)
            ),
            hot=lambda hot_df: plan(hot_df, HotKeys(self.keys, all_hot=True)),
        )

    def in_one_shuffle(self, df: DataFrame, aggregate: Plan) -> DataFrame:
        """Apply a chain of groupings that all include the keys, shuffling ordinary keys only once.

        Hot keys are left to Spark's own plan, which combines rows before each of its shuffles.
        """
        return self.route(
            df,
            ordinary=lambda ordinary_df: aggregate(self.shuffle(ordinary_df)),
            hot=aggregate,
        )


def _matches_any_key(keys: Sequence[Row]) -> Column:
    def matches_key(key: Row) -> Column:
        return reduce(
            and_, (col(name).eqNullSafe(value) for name, value in key.asDict().items())
        )

    return reduce(or_, map(matches_key, keys))
