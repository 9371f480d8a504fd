"""Tests for embedding near-duplicate detection, checked against all-pairs cosine similarity."""

import numpy as np
import pytest

from skyledger.llm import tiles
from skyledger.llm.embeddings import EmbeddingDeduplicator
from skyledger.llm.quantisation import Quantiser, learn_rotation, normalise_rows
from skyledger.session import override_conf
from tests.llm.support import brute_force_components, with_clashing_columns
from tests.support import (
    INF,
    NAN,
    NO_BROADCAST_SETTINGS,
    assert_rows,
    collect_rows,
    table,
)


def embeddings_table(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_clashing_columns(table(spark, schema, rows))


def rotate_vectors(vectors, cosines, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalise_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def test_learned_rotation_balances_bits_and_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    centred = rng.normal(size=(2000, 16)) * np.geomspace(3, 0.2, 16)
    rotation = learn_rotation(centred, rng)
    assert rotation.T @ rotation == pytest.approx(np.eye(16), abs=1e-5)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    assert np.abs(centred @ rotation).sum() > np.abs(centred @ random_rotation).sum()

    codes = Quantiser.fit(centred + 2, 8, 0.93, 0.99, seed=0).substrings(centred + 2)
    assert np.abs((codes & 1).mean(axis=0) - 0.5).max() < 0.1


@pytest.mark.parametrize("dimensions, offset", [(64, 0.0), (200, 1.0), (3, 0.0)])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimensions, offset):
    rng = np.random.default_rng(dimensions)
    anchors = normalise_rows(rng.normal(size=(800, dimensions)) + offset)
    vectors = np.vstack(
        [anchors, rotate_vectors(anchors, rng.uniform(0.92, 0.945, 800), rng)]
    )
    rows = [
        (vec_id, (vector * (1 + vec_id)).tolist(), 0)
        for vec_id, vector in enumerate(vectors)
    ]
    groups = sorted(
        collect_rows(EmbeddingDeduplicator().groups(embeddings_table(spark, rows)))
    )

    actual_degrees = np.array([n_links for _, n_links, _ in groups])
    expected_degrees = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.97 * expected_degrees.sum()


def test_dense_cluster_and_edge_cases_match_brute_force(
    spark, without_broadcasts, either_plan
):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=16)
    cluster_rows = [
        (n, (centre + 0.02 * rng.normal(size=16)).tolist(), n % 2)
        for n in range(10, 130)
    ]
    invalid_vectors = [None, [], [0.0] * 16, [None, 1.0], [NAN, 1.0], [-INF, 1.0]]
    singleton_rows = [
        (200 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)
    ]
    singleton_rows += [(n, centre.tolist(), None) for n in (1, 2)]
    edge_case_rows = [
        (None, centre.tolist(), 0),
        (3, [1e300, 2e300], 0),
        (4, [1e-300, 2e-300], 0),
    ]
    rows = (
        cluster_rows
        + cluster_rows[:3]
        + edge_case_rows
        + [(5, [1.0, 2.0, 0.0], 0), (6, (-centre).tolist(), 0)]
    )

    def is_near_duplicate(a, b):
        (_, x, x_label), (_, y, y_label) = rows[a], rows[b]
        comparable = x_label == y_label and len(x) == len(y)
        return comparable and np.dot(*normalise_rows(np.array([x, y]))) >= 0.93

    ids = [row[0] for row in rows]
    expected = [
        (vec_id, *group)
        for vec_id, group in zip(ids, brute_force_components(ids, is_near_duplicate))
    ]
    expected += [(vec_id, 0, vec_id) for vec_id, _, _ in singleton_rows]
    deduplicator = EmbeddingDeduplicator(block_size=16, sample_size=100)
    assert_rows(
        deduplicator.groups(embeddings_table(spark, rows + singleton_rows)), expected
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_SETTINGS])
def test_cliques_with_border_points_and_duplicates_match_brute_force(spark, settings):
    rng = np.random.default_rng(2)
    centres = np.repeat(normalise_rows(rng.normal(size=(2, 24))), 150, axis=0)
    # The cosine of half the threshold angle is 0.982, so some vectors fall outside that radius.
    vectors = rotate_vectors(centres, rng.uniform(0.975, 1, 300), rng)
    vectors = np.vstack(
        [vectors, vectors[:5], normalise_rows(rng.normal(size=(50, 24)))]
    )
    scales = [1e300, 1e-300, 1.0]
    rows = [
        (n, (vector * scales[n % 3]).tolist(), 0) for n, vector in enumerate(vectors)
    ]
    groups = brute_force_components(
        range(len(rows)), lambda a, b: vectors[a] @ vectors[b] >= 0.93
    )
    with override_conf(spark, settings):
        result_df = EmbeddingDeduplicator(recall=1, block_size=8).groups(
            embeddings_table(spark, rows)
        )
        assert_rows(
            result_df, [(vec_id, *group) for vec_id, group in enumerate(groups)]
        )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    cluster_size = 12_000
    relative_tile_costs = []
    centres = np.repeat(normalise_rows(rng.normal(size=(1, 32))), cluster_size, axis=0)
    near_duplicates = rotate_vectors(centres, np.full(cluster_size, 0.9995), rng)
    vectors = np.vstack([near_duplicates, rng.normal(size=(2 * cluster_size, 32))])

    def spy_by_tile(members_df, original_by_tile=tiles.by_tile):
        tile_sizes = collect_rows(members_df.groupBy("tile").count())
        relative_tile_costs.extend((size / cluster_size) ** 2 for _, size in tile_sizes)
        return original_by_tile(members_df)

    monkeypatch.setattr(tiles, "by_tile", spy_by_tile)
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    groups_df = EmbeddingDeduplicator(block_size=64).groups(
        embeddings_table(spark, rows)
    )
    linked_counts_df = (
        groups_df.filter("n_links > 0").groupBy("n_links", "component_id").count()
    )
    assert_rows(linked_counts_df, [(cluster_size - 1, 0, cluster_size)])
    # Without clique detection, the cluster's pairs would be compared in nearly every hash table.
    assert sum(relative_tile_costs) < 2
