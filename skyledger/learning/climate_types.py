"""K-means clustering of stations by their annual temperature and rainfall cycle."""

import math
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    lit,
    month,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from skyledger.functions.numeric import array_sum
from skyledger.operators.frames import cached, run_concurrently
from skyledger.schemas import STATION_KEY
from skyledger.storage import materialize

_MONTHS = 12
_PROFILE_LENGTH = 2 * _MONTHS
# Means of identical series can differ by floating-point error, which must not count as variance.
_SIGNIFICANT_DECIMALS = 9

Centres = list[list[float]]


def climate_clusters(
    daily_df: DataFrame, count: int = 8, restarts: int = 4
) -> DataFrame:
    """Assign each station that has `temperature` and `rain` in all twelve months to a cluster.

    `cluster_id` is the smallest station id in the cluster, and `distance` is the Euclidean distance
    from the station's standardised profile to the cluster centre. The best of `restarts` runs is
    refined until no cluster is empty and assignments converge. If there are at most `count`
    distinct profiles, each forms its own cluster.
    """
    rounded = transform("profile", lambda value: F.round(value, _SIGNIFICANT_DECIMALS))
    profiles_df = _standardise(materialize(_build_profiles(daily_df))).withColumn(
        "rounded", rounded
    )
    distinct_profiles = [
        row.rounded for row in profiles_df.select("rounded").distinct().take(count + 1)
    ]
    if len(distinct_profiles) <= count:
        profile_lookup = lit(distinct_profiles).cast("array<array<double>>")
        assigned_df = profiles_df.withColumn(
            "prediction", array_position(profile_lookup, col("rounded"))
        )
    else:
        converged_centres = refine_centres(
            profiles_df, _fit_best_centres(profiles_df, count, restarts), count
        )
        assigned_df = profiles_df.withColumn(
            "prediction", _nearest_centre(converged_centres)["cluster"]
        )

    # Safe to broadcast: there are at most `count` centres.
    centres_df = assigned_df.groupBy("prediction").agg(
        F.min("station_id").alias("cluster_id"),
        _aggregate_elementwise("avg").alias("centre"),
    )
    squared_diffs = zip_with("profile", "centre", lambda a, b: (a - b) ** 2)
    return assigned_df.join(broadcast(centres_df), "prediction").select(
        "station_id", "cluster_id", sqrt(array_sum(squared_diffs)).alias("distance")
    )


def _aggregate_elementwise(agg_func: str, column: str = "profile") -> Column:
    """Aggregate profile arrays element-wise across rows."""
    return array(
        *(expr(f"{agg_func}({column}[{index}])") for index in range(_PROFILE_LENGTH))
    )


def _build_profiles(daily_df: DataFrame) -> DataFrame:
    """Build each station's `profile`: mean temperature and mean rain, interleaved in month order."""
    monthly_means = struct("month", array("temperature", "rain").alias("means"))
    return (
        daily_df.groupBy(*STATION_KEY, month("date").alias("month"))
        .agg(avg("temperature").alias("temperature"), avg("rain").alias("rain"))
        .dropna()
        .groupBy(*STATION_KEY)
        .agg(flatten(sort_array(collect_list(monthly_means))["means"]).alias("profile"))
        .filter(size("profile") == _PROFILE_LENGTH)
        # Profiles are far smaller than the daily data, and k-means scans each partition repeatedly.
        .hint("rebalance")
    )


def _standardise(profiles_df: DataFrame) -> DataFrame:
    means, stddevs = profiles_df.agg(
        _aggregate_elementwise("avg"), _aggregate_elementwise("stddev_pop")
    ).first()

    def to_z_score(value: Column, index: Column) -> Column:
        mean, stddev = (
            lit(stats).cast("array<double>")[index] for stats in (means, stddevs)
        )
        has_variance = stddev > 10**-_SIGNIFICANT_DECIMALS
        return when(has_variance, (value - mean) / stddev).otherwise(0.0)

    return profiles_df.withColumn("profile", transform("profile", to_z_score))


def _fit_best_centres(profiles_df: DataFrame, count: int, restarts: int) -> Centres:
    """Fit `restarts` k-means models concurrently and return the lowest-cost model's centres."""

    def fit(features_df: DataFrame, seed: int) -> tuple[float, Centres]:
        model = KMeans(k=count, seed=seed, initSteps=3, maxIter=100).fit(features_df)
        return model.summary.trainingCost, [
            centre.tolist() for centre in model.clusterCenters()
        ]

    with cached(
        profiles_df.select(array_to_vector(col("rounded")).alias("features"))
    ) as features_df:
        fit_tasks = [partial(fit, features_df, seed) for seed in range(restarts)]
        return min(run_concurrently(profiles_df.sparkSession, fit_tasks))[1]


def refine_centres(profiles_df: DataFrame, centres: Centres, count: int) -> Centres:
    """Run Lloyd's algorithm until it converges with `count` non-empty clusters.

    Requires more than `count` distinct `rounded` profiles. An empty or missing cluster is reseeded
    with the profile farthest from its assigned centre. Every iteration lowers the cost.
    """
    previous_cost = math.inf
    while True:
        clusters = (
            profiles_df.select("rounded", inline(array(_nearest_centre(centres))))
            .groupBy("cluster")
            .agg(
                _aggregate_elementwise("avg", "rounded").alias("mean"),
                F.sum("cost").alias("cost"),
                F.max(struct("cost", "rounded")).alias("farthest"),
            )
            .collect()
        )
        new_centres = [cluster.mean for cluster in sorted(clusters)]
        cost = sum(cluster.cost for cluster in clusters)
        if len(new_centres) < count:
            new_centres.append(max(cluster.farthest for cluster in clusters).rounded)
        elif cost >= previous_cost or np.allclose(
            new_centres, centres, rtol=0, atol=1e-12
        ):
            return centres
        centres, previous_cost = new_centres, cost


def _nearest_centre(centres: Centres) -> Column:
    """Return a struct of the nearest centre's squared distance (`cost`) and index (`cluster`)."""

    def squared_distance_to(centre: Column, index: Column) -> Column:
        squared_diffs = zip_with("rounded", centre, lambda a, b: (a - b) ** 2)
        return struct(array_sum(squared_diffs).alias("cost"), index.alias("cluster"))

    return array_min(transform(lit(centres), squared_distance_to))
