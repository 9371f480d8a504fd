"""Running totals, lag and lead over ordered groups of any size.

A window function processes each group in a single task, which is what `WholeGroups` does.
`SlicedGroups` provides the same operations for hot keys: it range-partitions rows into evenly sized
slices, applies a window within each slice, and carries one summary row per slice across boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from skyledger.functions.numeric import quote_identifier
from skyledger.operators.skew import HotKeys, materialise_lookup, join_null_safe
from skyledger.storage import materialize

_SLICE_COL = "_slice"
_CARRY_COL = "_carried"


@dataclass(frozen=True)
class WholeGroups:
    """Window operations by `keys`, ascending by `order`, for groups that fit in a single task."""

    keys: Sequence[str]
    order: Sequence[str]

    def running_total(self, df: DataFrame, name: str, weight: Column) -> DataFrame:
        """Add the cumulative sum of `weight` within each group, including the current row."""
        cumulative_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(name, F.sum(weight).over(cumulative_window))

    def previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's `value` (lag), or null for a group's first row."""
        return df.withColumn(name, lag(value).over(self._window()))

    def following(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's `value` (lead), or null for a group's last row."""
        return df.withColumn(name, lead(value).over(self._window()))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)


@dataclass(frozen=True)
class SlicedGroups:
    """Like `WholeGroups`, for rows already partitioned by `cut`. Values must not be null."""

    keys: Sequence[str]
    order: Sequence[str]

    def cut(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and tag each with its slice id.

        The result is materialised because Spark resamples range boundaries on every evaluation. The
        row hash lets a boundary fall between rows that tie on `order`.
        """
        row_hash = xxhash64(*map(quote_identifier, df.columns))
        partitioned_df = df.repartitionByRange(*self.keys, *self.order, row_hash)
        return materialize(partitioned_df.withColumn(_SLICE_COL, spark_partition_id()))

    def running_total(self, df: DataFrame, name: str, weight: Column) -> DataFrame:
        """Add the cumulative sum of `weight` within each group, including the current row."""
        preceding_slices = self._slices().rowsBetween(Window.unboundedPreceding, -1)
        df = self._carry(df, F.sum(F.sum(weight)).over(preceding_slices))
        df = self._within_slices().running_total(df, name, weight)
        return df.withColumn(name, col(name) + zeroifnull(_CARRY_COL)).drop(_CARRY_COL)

    def previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's `value` (lag), or null for a group's first row."""
        last_value = max_by(value, struct(*self.order))
        df = self._carry(df, lag(last_value).over(self._slices()))
        df = self._within_slices().previous(df, name, value)
        return df.withColumn(name, coalesce(name, _CARRY_COL)).drop(_CARRY_COL)

    def following(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's `value` (lead), or null for a group's last row."""
        first_value = min_by(value, struct(*self.order))
        df = self._carry(df, lead(first_value).over(self._slices()))
        df = self._within_slices().following(df, name, value)
        return df.withColumn(name, coalesce(name, _CARRY_COL)).drop(_CARRY_COL)

    def _within_slices(self) -> WholeGroups:
        return WholeGroups((*self.keys, _SLICE_COL), self.order)

    def _slices(self) -> WindowSpec:
        """Return a window over each group's slice summaries (at most one row per partition)."""
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COL)

    def _carry(self, df: DataFrame, carry_expr: Column) -> DataFrame:
        slice_keys = (*self.keys, _SLICE_COL)
        carry_df = df.groupBy(*slice_keys).agg(carry_expr.alias(_CARRY_COL))
        return join_null_safe(df, materialise_lookup(carry_df), slice_keys, "inner")


OrderedGroups = WholeGroups | SlicedGroups


def apply_to_ordered_groups(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str],
    transform: Callable[[DataFrame, OrderedGroups], DataFrame],
) -> DataFrame:
    """Apply `transform` to the groups of `hot_keys.keys`, splitting hot groups into slices."""
    whole_groups = WholeGroups(hot_keys.keys, order_by)
    sliced_groups = SlicedGroups(hot_keys.keys, order_by)
    return hot_keys.route(
        df,
        ordinary=lambda ordinary_df: transform(ordinary_df, whole_groups),
        hot=lambda hot_df: transform(sliced_groups.cut(hot_df), sliced_groups).drop(
            _SLICE_COL
        ),
    )
