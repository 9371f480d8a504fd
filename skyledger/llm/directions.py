"""Compute the mean direction of each group of vectors and filter by angular distance to it.

Each row must have a finite, non-zero `vector`, and vectors in a group must have the same dimension.
Components are partially aggregated before any shuffle, so groups can be arbitrarily large.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    ceil,
    col,
    collect_list,
    greatest,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from skyledger.functions.numeric import array_sum
from skyledger.operators.frames import compute_once
from skyledger.operators.skew import join_lookup
from skyledger.storage import materialize

# Well above the rounding error of a double-precision cosine similarity.
_MARGIN = 1e-9
_COMPONENTS_PER_NARROW_ROW = 8


def mean_directions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's `keys` and the centroid of its unit vectors as `centre`."""
    return (
        _with_unit_vectors(df)
        .select(*keys, posexplode("unit").alias("axis", "component"))
        .groupBy(*keys, "axis")
        .agg(avg("component").alias("mean"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("axis", "mean")))["mean"].alias("centre"))
    )


def filter_near_mean_direction(
    df: DataFrame, keys: Sequence[str], max_angle: float
) -> DataFrame:
    """Keep rows within `max_angle` radians of their group's mean direction, with a safety margin."""
    centroids = materialize(mean_directions(df, keys))
    row_equivalents = ceil(size("centre") / _COMPONENTS_PER_NARROW_ROW)
    lookup_size = centroids.agg(zeroifnull(F.sum(row_equivalents))).first()[0]
    return (
        _with_unit_vectors(join_lookup(df, centroids, lookup_size, keys, "inner"))
        .filter(
            _dot("unit", "centre")
            > (math.cos(max_angle) + _MARGIN) * _l2_norm("centre")
        )
        .select(df.columns)
    )


def _with_unit_vectors(df: DataFrame) -> DataFrame:
    # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
    max_abs = greatest(array_max("unit"), -array_min("unit"))
    df = df.withColumn("unit", col("vector").cast("array<double>"))
    for scale in (max_abs, _l2_norm("unit")):
        df = compute_once(df, "scale", scale)
        df = compute_once(df, "unit", transform("unit", lambda x: x / col("scale")))
    return df.drop("scale")


def _dot(left_col: str, right_col: str) -> Column:
    return array_sum(zip_with(left_col, right_col, lambda x, y: x * y))


def _l2_norm(vector_col: str) -> Column:
    return sqrt(_dot(vector_col, vector_col))
