"""Test skew-aware operators against brute-force results and check their partition balance."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, rand, spark_partition_id, when

from skyledger.operators.cleaning import clean
from skyledger.operators.ordering import apply_to_ordered_groups
from skyledger.operators.quantiles import Quantiles
from skyledger.operators.skew import HOT_KEY_ROWS_SETTING, HotKeys
from skyledger.schemas import STATION_KEY
from skyledger.session import override_conf
from tests.support import HOT_KEY_SETTINGS, assert_rows, collect_rows, table

QUANTILE_LEVELS = [0.0, 0.25, 0.5, 0.9, 1.0]


@pytest.fixture
def many_partitions(spark):
    with override_conf(spark, HOT_KEY_SETTINGS | {"spark.sql.shuffle.partitions": "9"}):
        yield


def skewed_table(spark, num_rows):
    """Return distinct rows, with a third assigned to station 0 and the rest to 999 other stations."""
    station_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(num_rows).select(
        station_id.alias("station_id"), rand(1).alias("value")
    )


def test_only_keys_above_threshold_are_hot(spark):
    assert collect_rows(
        HotKeys.find(skewed_table(spark, 900_000), STATION_KEY).values
    ) == [(0,)]
    assert HotKeys.find(skewed_table(spark, 300_000), STATION_KEY).values is None


def test_each_row_is_routed_to_one_plan_without_broadcasts(spark, without_broadcasts):
    df = table(spark, "key int", [(1,)] * 5 + [(None,)] * 4 + [(2,)] * 3)
    with override_conf(spark, {HOT_KEY_ROWS_SETTING: "3"}):
        routed_df = HotKeys.find(df, ["key"]).route(
            df,
            ordinary=lambda subset_df: subset_df.withColumn("hot", lit(False)),
            hot=lambda subset_df: subset_df.withColumn("hot", lit(True)),
        )
    assert_rows(routed_df, [(1, True)] * 5 + [(None, True)] * 4 + [(2, False)] * 3)


def test_clean_distributes_hot_key_across_partitions(spark, many_partitions):
    with override_conf(spark, {HOT_KEY_ROWS_SETTING: "1000"}):
        cleaned_df = clean(skewed_table(spark, 90_000))
    counts_df = (
        cleaned_df.groupBy(spark_partition_id(), "station_id")
        .count()
        .filter("station_id = 0")
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 30_060
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_large_group_quantiles_match_numpy(spark, many_partitions, keys):
    rng = random.Random(2)
    rows = [(1, rng.gauss(0, 1e6), float(rng.randrange(3))) for _ in range(500)]
    rows += [(None, rng.random(), None) for _ in range(40)] + [
        (2, 7.0, None),
        (3, None, None),
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row[: len(keys)]].append(row)

    def compute_expected(group, column_index):
        values = [row[column_index] for row in group if row[column_index] is not None]
        return (
            np.quantile(values, QUANTILE_LEVELS).tolist()
            if values
            else [None] * len(QUANTILE_LEVELS)
        )

    quantiles = Quantiles(keys, ["a", "b"], QUANTILE_LEVELS)
    quantiles_df = quantiles.attach_to_large_groups(
        table(spark, "key int, a double, b double", rows)
    )
    assert_rows(
        quantiles_df.select(
            *keys,
            *(quantiles.of(name, level) for name in "ab" for level in QUANTILE_LEVELS),
        ),
        [
            (*key, *compute_expected(g, 1), *compute_expected(g, 2))
            for key, g in groups.items()
            for _ in g
        ],
    )


def test_running_total_lag_and_lead_span_slice_boundaries(spark, many_partitions):
    rng = random.Random(3)
    weights = {
        key: rng.choices(range(9), k=size) for key, size in ((1, 200), (2, 2), (3, 9))
    }
    rows = [
        (key, position, weight)
        for key in weights
        for position, weight in enumerate(weights[key])
    ]
    rng.shuffle(rows)

    def add_window_columns(subset_df, groups):
        subset_df = groups.running_total(subset_df, "total", col("weight"))
        subset_df = groups.previous(subset_df, "before", col("weight"))
        return groups.following(subset_df, "after", col("weight"))

    df = table(spark, "key int, at int, weight int", rows)
    assert_rows(
        apply_to_ordered_groups(
            df, HotKeys.find(df, ["key"]), ["at"], add_window_columns
        ),
        [
            (key, position, *values)
            for key, w in weights.items()
            for position, values in enumerate(
                zip(w, accumulate(w), [None, *w], [*w[1:], None])
            )
        ],
    )
