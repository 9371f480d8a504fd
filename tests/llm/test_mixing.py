"""Tests for source mixing: hand-computed targets and sampling properties."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from skyledger.llm.mixing import Mixer
from skyledger.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from skyledger.session import override_conf
from tests.llm.support import with_clashing_columns
from tests.support import (
    HOT_KEY_SETTINGS,
    NAN,
    NO_BROADCAST_SETTINGS,
    assert_rows,
    collect_rows,
    table,
)


def corpus(spark, rows):
    return table(spark, "doc_id long, text string, source string", rows)


def make_docs_with_sizes(sizes):
    source_size_pairs = [
        (source, size) for source, doc_sizes in sizes.items() for size in doc_sizes
    ]
    return [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(source_size_pairs)
    ]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Of 1000 words, B is allocated 333, capped at 30. Then é is allocated 485, capped at 420.
    sizes = {"B": [10], "a": [10] * 30, "b": [10] * 45, "é": [10] * 14, None: [10] * 10}
    allocations = Mixer((5, 2, 1)).allot(
        with_clashing_columns(corpus(spark, make_docs_with_sizes(sizes)))
    )
    source_stats = allocations.groupBy("source", "source_size", "target").agg(
        F.sum(col("size") * col("copies")), F.min("copies"), F.max("copies")
    )
    expected = [
        ("B", 10, 30.0, 30, 3, 3),
        ("a", 300, 220.0, 220, 0, 1),
        ("b", 450, 110.0, 110, 0, 1),
        ("é", 140, 420.0, 420, 3, 3),
        (None, 100, 220.0, 220, 2, 3),
    ]
    assert_rows(source_stats, expected)


def test_sample_is_prefix_closest_to_target_regardless_of_partitioning(spark):
    rows = make_docs_with_sizes(
        {"hot": [n % 37 for n in range(600)], "cold": [n % 11 for n in range(700)]}
    )
    mixer = Mixer({"hot": 1, "cold": 2})
    baseline = collect_rows(mixer.allot(corpus(spark, rows)))
    with override_conf(spark, HOT_KEY_SETTINGS | NO_BROADCAST_SETTINGS):
        assert_rows(mixer.allot(corpus(spark, rows[::-1]).repartition(7)), baseline)
    for source, max_doc_size in (("hot", 36), ("cold", 10)):
        source_rows = [row for row in baseline if row[1] == source]
        assert (
            abs(sum(row[2] * row[5] for row in source_rows) - source_rows[0][4])
            <= max_doc_size / 2
        )

    larger_sample = collect_rows(
        Mixer(mixer.weights, share=1.1).allot(corpus(spark, rows))
    )
    assert all(
        before[5] <= after[5]
        for before, after in zip(sorted(baseline), sorted(larger_sample))
    )


def test_sampling_is_weighted_by_quality(spark):
    qualities = [3.0, 1.0, None, NAN, 0.0]
    rows = [(n, "word", "only", qualities[n % 5]) for n in range(20_000)]
    docs = table(spark, "doc_id long, text string, source string, rating double", rows)
    mixed = Mixer([1], share=0.1, quality=lambda: col("rating")).mix(docs)
    rating_counts = Counter(
        rating for (rating,) in collect_rows(mixed.select("rating"))
    )
    assert rating_counts.keys() == {3.0, 1.0} and rating_counts.total() == 2000
    # A document with weight w is excluded with probability exp(-w * cutoff).
    assert 1 - rating_counts[3.0] / 4000 == pytest.approx(
        (1 - rating_counts[1.0] / 4000) ** 3, abs=0.04
    )


def test_null_source_is_distinct_from_empty_string(spark):
    allocations = Mixer({"": 1, None: 3}).allot(
        corpus(spark, make_docs_with_sizes({"": [2], None: [2]}))
    )
    assert_rows(
        allocations.select("source", "source_size", "target"),
        [("", 2, 1.0), (None, 2, 3.0)],
    )


@pytest.mark.parametrize("hot", ["hot", None])
def test_hot_source_avoids_partition_skew_above_broadcast_limit(spark, hot):
    rows = make_docs_with_sizes(
        {hot: [3] * 2000} | {f"s{n}": [3] * 4 for n in range(100)}
    )
    docs = with_clashing_columns(corpus(spark, rows)).repartition(8)
    mixer = Mixer([1], share=3)
    limits = {BROADCAST_ROWS_SETTING: "50", HOT_KEY_ROWS_SETTING: "100"}
    with override_conf(spark, HOT_KEY_SETTINGS | NO_BROADCAST_SETTINGS | limits):
        mixed = mixer.mix(docs)
        assert_rows(mixed, with_clashing_columns(corpus(spark, rows * 3)))
        partition_sizes = Counter(collect_rows(mixed.select(spark_partition_id())))
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_upsampling_replicates_entire_rows(spark):
    upsampled_rows = [
        (1, "a b", "small"),
        (1, "a b", "small"),
        (None, "c", "small"),
        (2, None, "small"),
    ]
    excluded_rows = [
        (3, "w " * 200_000, "unnamed"),
        (4, "", "wordless"),
        (5, "x", None),
    ]
    docs = with_clashing_columns(corpus(spark, upsampled_rows + excluded_rows))
    mixed = Mixer({"small": 1, "wordless": 1}).mix(docs)
    assert mixed.columns == docs.columns
    assert_rows(mixed, with_clashing_columns(corpus(spark, upsampled_rows * 3)))
