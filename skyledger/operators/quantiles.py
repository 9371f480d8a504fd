"""Exact per-group quantiles for groups of any size, added as columns to each group's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    first,
    floor,
    lit,
    percentile,
    percentile_approx,
    when,
)

from skyledger.functions.numeric import quote_identifier
from skyledger.operators.ordering import SlicedGroups
from skyledger.operators.skew import HotKeys, materialise_lookup, join_null_safe
from skyledger.storage import materialize, materialize_with_count


class Quantiles:
    """Computes the quantiles `levels` of each of `columns`, grouped by `keys` and ignoring nulls.

    Quantiles are linearly interpolated at sorted position (n - 1) * level. If `accuracy` is given,
    they are approximated with a sketch instead. Its relative rank error is 1 / accuracy, rounded up
    to a whole position, and so at most 2 / accuracy.
    """

    def __init__(
        self,
        keys: Sequence[str],
        columns: Sequence[str],
        levels: Sequence[float],
        accuracy: int | None = None,
    ):
        self._keys = list(keys)
        self._series = [*keys, "_output"]
        self._levels = list(levels)
        self._accuracy = accuracy
        self._outputs = {
            column: f"_quantiles_{index}" for index, column in enumerate(columns)
        }

    def of(self, column: str, level: float) -> Column:
        """Return one previously attached quantile, which is null if the group has no values."""
        return col(self._outputs[column])[self._levels.index(level)]

    def attach_to_small_groups(self, df: DataFrame) -> DataFrame:
        """Add the quantile columns using a window function. `df` must not contain hot keys."""
        window = Window.partitionBy(*self._keys)
        return df.withColumns(
            {
                name: self._built_in(column).over(window)
                for column, name in self._outputs.items()
            }
        )

    def attach_to_large_groups(self, df: DataFrame) -> DataFrame:
        """Add the quantile columns without sending all of a group's rows or values to one task."""
        if not self._outputs:
            return df
        df = materialize(df)
        quantiles_df = self._sketched(df) if self._accuracy else self._counted(df)
        if self._keys:
            return join_null_safe(
                df, materialise_lookup(quantiles_df), self._keys, "left"
            )
        global_quantiles = quantiles_df.first().asDict()
        return df.withColumns(
            {
                name: lit(values).cast("array<double>")
                for name, values in global_quantiles.items()
            }
        )

    def of_counted_values(
        self, counts_df: DataFrame, max_rows: int
    ) -> dict[str, list[float] | None]:
        """Return each column's global (ungrouped) quantiles, computed from its value counts.

        `counts_df` has at most `max_rows` rows of (column index, value, frequency).
        """
        output_names = lit(list(self._outputs.values()))
        counts_df = counts_df.toDF("_column", "_value", "_copies").dropna()
        totals_df = counts_df.groupBy(
            output_names[col("_column")].alias("_output"), "_value"
        ).agg(F.sum("_copies").alias("_copies"))
        quantiles_row = self._from_counts(totals_df, max_rows).first()
        return {column: quantiles_row[name] for column, name in self._outputs.items()}

    def _built_in(self, column: str) -> Column:
        if self._accuracy:
            return percentile_approx(
                quote_identifier(column), self._levels, self._accuracy
            )
        return percentile(quote_identifier(column), self._levels)

    def _sketched(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(
            *(
                self._built_in(column).alias(name)
                for column, name in self._outputs.items()
            )
        )

    def _counted(self, df: DataFrame) -> DataFrame:
        """Compute exact quantiles from the counts of each group's distinct values.

        Readings with one decimal place yield only a few thousand counts. Distributed ranking is
        needed only for groups with too many distinct values for one task.
        """
        columns = [
            col(quote_identifier(column)).alias(name)
            for column, name in self._outputs.items()
        ]
        counts_df, row_count = materialize_with_count(
            df.unpivot(self._keys, columns, "_output", "_value")
            .filter(col("_value").isNotNull())
            .groupBy(*self._series, "_value")
            .agg(count("*").alias("_copies"))
        )
        return self._from_counts(counts_df, row_count)

    def _from_counts(self, counts_df: DataFrame, max_rows: int) -> DataFrame:
        return (
            HotKeys.find(counts_df, self._series, largest=max_rows)
            .route(
                counts_df, ordinary=self._from_few_counts, hot=self._from_many_counts
            )
            .groupBy(*self._keys)
            .pivot("_output", list(self._outputs.values()))
            .agg(first("_quantiles"))
        )

    def _from_few_counts(self, counts_df: DataFrame) -> DataFrame:
        quantiles = percentile("_value", self._levels, col("_copies"))
        return counts_df.groupBy(*self._series).agg(quantiles.alias("_quantiles"))

    def _from_many_counts(self, counts_df: DataFrame) -> DataFrame:
        sliced_groups = SlicedGroups(self._series, ["_value"])
        counts_df = sliced_groups.cut(counts_df)
        sizes_df = materialise_lookup(
            counts_df.groupBy(*self._series).agg(F.sum("_copies").alias("_size"))
        )
        with_sizes_df = join_null_safe(counts_df, sizes_df, self._series, "inner")
        return (
            sliced_groups.running_total(with_sizes_df, "_rank", col("_copies"))
            .groupBy(*self._series, "_size")
            .agg(array(*map(_interpolate_quantile, self._levels)).alias("_quantiles"))
            .drop("_size")
        )


def _interpolate_quantile(level: float) -> Column:
    """Aggregate ranked values into one quantile, interpolating as Spark's `percentile` does."""
    position = (col("_size") - 1) * level
    low_index = floor(position)
    high_index = ceil(position)
    low, high = (
        F.min(when(col("_rank") > index, col("_value")))
        for index in (low_index, high_index)
    )
    return when(low == high, low).otherwise(
        (high_index - position) * low + (position - low_index) * high
    )
