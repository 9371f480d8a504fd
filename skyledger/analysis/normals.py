"""Sigma-clipped monthly temperature normals that are robust to spikes and error sentinel values.

Values more than three standard deviations from their group's mean are dropped iteratively until
convergence. Clipping operates on counts of distinct values. Low-cardinality groups are clipped as
an array within a single row; larger groups use repeated distributed passes.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    collect_list,
    greatest,
    lit,
    month,
    sqrt,
    struct,
    transform,
    when,
)

from skyledger.functions.numeric import array_sum, finite_or_null
from skyledger.operators.frames import union_all
from skyledger.operators.skew import HotKeys, materialise_lookup, broadcast_if_small
from skyledger.schemas import STATION_KEY, STATION_DAY_KEY, TEMP_MEAN
from skyledger.storage import materialize, materialize_with_count

_GROUP_KEYS = ["station_id", "month"]
_STAT_COLUMNS = [
    "value_count",
    "kept_count",
    "rounds",
    "mean_temperature",
    "standard_deviation",
]
_CLIP_SIGMAS = 3
_TOLERANCE = 1e-9


def clipped_normals(raw: DataFrame) -> DataFrame:
    """Return each station's sigma-clipped mean temperature by calendar month across all years.

    Values are deduplicated per station-day. `rounds` counts the iterations that dropped a value.
    """
    readings = raw.select(
        *STATION_DAY_KEY, finite_or_null(TEMP_MEAN).alias("value")
    ).dropna()
    hot_keys = HotKeys.find(raw, STATION_KEY)
    return hot_keys.route(
        readings,
        ordinary=lambda df: _clip_with_arrays(_count_values(hot_keys.shuffle(df))),
        hot=_clip_skewed_stations,
    )


def _clip_skewed_stations(readings: DataFrame) -> DataFrame:
    counts = materialize(_count_values(readings))
    return HotKeys.find(counts, _GROUP_KEYS).route(
        counts, ordinary=_clip_with_arrays, hot=_clip_iteratively
    )


def _count_values(readings: DataFrame) -> DataFrame:
    return (
        readings.distinct()
        .groupBy(*STATION_KEY, month("date").alias("month"), "value")
        .count()
    )


def _is_within_clip_bounds(residual: Column, stddev: Column) -> Column:
    return F.abs(residual) <= _CLIP_SIGMAS * stddev + _TOLERANCE


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `func` references it. Also works inside lambdas."""
    return transform(array(value), func)[0]


def _clip_with_arrays(counts: DataFrame) -> DataFrame:
    """Collect each group's value counts into an array and sigma-clip it with `F.aggregate`."""

    def clip_once(state: Column, _: Column) -> Column:
        mean = state["mean_temperature"]
        stddev = state["standard_deviation"]
        inliers = F.filter(
            state["values"],
            lambda item: _is_within_clip_bounds(item["value"] - mean, stddev),
        )
        next_state = _let(
            inliers, lambda values: _describe(values, state["rounds"] + 1)
        )
        return when(_is_within_clip_bounds(state["furthest"], stddev), state).otherwise(
            next_state
        )

    # Every iteration but the last drops a value, so one iteration per element is always enough.
    values = col("values")
    return (
        counts.groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("count").alias("value_count"),
            collect_list(struct("value", "count")).alias("values"),
        )
        .withColumn("state", aggregate(values, _describe(values, lit(0)), clip_once))
        .select(*_GROUP_KEYS, "value_count", "state.*")
        .select(*_GROUP_KEYS, *_STAT_COLUMNS)
    )


def _describe(values: Column, iterations: Column) -> Column:
    """Build the clipping state: a struct of the remaining value counts and their statistics."""
    total_count = array_sum(values["count"])

    def weighted_mean(func: Callable[[Column], Column]) -> Column:
        weighted = transform(values, lambda item: func(item["value"]) * item["count"])
        return array_sum(weighted) / total_count

    def build_state(mean: Column) -> Column:
        variance = weighted_mean(lambda value: (value - mean) * (value - mean))
        extreme_deviations = array_max(values["value"]) - mean, mean - array_min(
            values["value"]
        )
        return struct(
            values.alias("values"),
            total_count.cast("long").alias("kept_count"),
            iterations.alias("rounds"),
            mean.alias("mean_temperature"),
            sqrt(variance).alias("standard_deviation"),
            greatest(*extreme_deviations).alias("furthest"),
        )

    return _let(weighted_mean(lambda value: value), build_state)


def _clip_iteratively(counts: DataFrame) -> DataFrame:
    """Aggregate and filter the counts in each iteration, reprocessing only unconverged groups."""
    weight = col("count")
    residual = col("value") - col("mean_temperature")
    stddev = col("standard_deviation")
    group_sizes = counts.groupBy(*_GROUP_KEYS).agg(F.sum(weight).alias("value_count"))
    converged = []
    for iteration in count():
        mean = (F.sum(col("value") * weight) / F.sum(weight)).alias("mean_temperature")
        stats, group_count = materialize_with_count(
            counts.join(
                materialise_lookup(counts.groupBy(*_GROUP_KEYS).agg(mean)), _GROUP_KEYS
            )
            .groupBy(*_GROUP_KEYS, "mean_temperature")
            .agg(
                F.sum(weight).alias("kept_count"),
                lit(iteration).alias("rounds"),
                sqrt(F.sum(residual**2 * weight) / F.sum(weight)).alias(
                    "standard_deviation"
                ),
                F.max(F.abs(residual)).alias("furthest"),
            )
        )
        has_converged = _is_within_clip_bounds(col("furthest"), stddev)
        converged.append(stats.filter(has_converged))
        unconverged = stats.filter(~has_converged)
        if unconverged.isEmpty():
            break
        with_stats = counts.join(
            broadcast_if_small(unconverged, group_count), _GROUP_KEYS
        )
        counts = materialize(
            with_stats.filter(_is_within_clip_bounds(residual, stddev)).select(
                *counts.columns
            )
        )
    return (
        union_all(converged)
        .join(group_sizes, _GROUP_KEYS)
        .select(*_GROUP_KEYS, *_STAT_COLUMNS)
    )
