"""Tests for the quality classifier: NumPy reference checks and accuracy on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic,
    text_statistics,
)
from tests.llm.support import documents, random_words, with_clashing_columns
from tests.support import assert_rows, collect_rows, table


def labelled_texts(start_id, count):
    """Yield synthetic (doc_id, text, label) rows: 1 if clean, 0 if symbol-heavy or repetitive."""
    for doc_id in range(start_id, start_id + count):
        words = random_words(doc_id, 20 + doc_id % 90)
        noisy_text = {0: "$$$ ".join(words), 1: " ".join(words[:2] * 30)}.get(
            doc_id % 5
        )
        yield doc_id, noisy_text or " ".join(words), int(noisy_text is None)


def labels_table(spark, rows):
    return with_clashing_columns(table(spark, "doc_id long, quality int", rows))


def test_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1).of(points)[:, :-1]
    distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(np.exp(-distances / 2), abs=0.04)


def test_isotonic_regression_matches_max_min_formula():
    y, weights = np.random.default_rng(0).random((2, 25))

    def weighted_mean(first, last):
        return np.average(y[first : last + 1], weights=weights[first : last + 1])

    expected = [
        max(
            min(weighted_mean(first, last) for last in range(i, 25))
            for first in range(i + 1)
        )
        for i in range(25)
    ]
    assert fit_isotonic(np.arange(25), y, weights)[1] == pytest.approx(expected)


def test_fit_matches_ridge_solution_despite_duplicate_null_and_unmatched_labels(spark):
    ids, texts, targets = zip(*labelled_texts(0, 200))
    labels = [*zip(ids, targets), (7, targets[7]), (8, None), (None, 0), (999, 0)]
    docs = documents(
        spark, [*zip(ids, texts), (None, "no id"), (500, "no label")]
    ).repartition(5)
    model = fit_quality_model(
        docs, labels_table(spark, labels), n_features=32, penalty=0.5
    )

    features = model.features.of(text_statistics(pa.array(texts)))
    penalties = np.diag([0.5] * 32 + [0])
    expected = np.linalg.solve(features.T @ features + penalties, features.T @ targets)
    assert model.weights == pytest.approx(expected, abs=1e-6)


def test_scores_held_out_and_edge_case_texts(spark):
    ids, texts, targets = zip(*labelled_texts(0, 600))
    docs = with_clashing_columns(documents(spark, zip(ids, texts)))
    model = fit_quality_model(
        docs, labels_table(spark, zip(ids, targets)), max_labels=300
    )

    held_out = list(labelled_texts(1000, 100)) * 2
    filtered = model.keep(
        with_clashing_columns(documents(spark, (row[:2] for row in held_out))), 0.7
    )
    assert_rows(
        filtered,
        with_clashing_columns(documents(spark, (r[:2] for r in held_out if r[2]))),
    )

    long_text = " ".join(random_words(1, 100_000))
    edge_cases = documents(
        spark, enumerate([None, "", long_text, long_text + " $$$" * 300_000])
    )
    null_score, empty_score, long_score, noisy_suffix_score = (
        score for (score,) in collect_rows(edge_cases.select(model.score()))
    )
    assert (
        0 <= null_score == empty_score <= 1
        and 0 <= noisy_suffix_score <= 1
        and long_score != noisy_suffix_score
    )


@pytest.mark.parametrize(
    "labels, score", [([], 1.0), ([(1, 0)], 0.0), ([(1, 0), (1, 1)], 0.5)]
)
def test_uninformative_labels_produce_constant_score(spark, labels, score):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs, labels_table(spark, labels))
    assert_rows(docs.select(model.score()), [(score,), (score,)])
