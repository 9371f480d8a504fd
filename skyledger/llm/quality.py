"""Quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features approximate a Gaussian kernel, which makes the fit linear: each partition
computes partial sums of the normal equations, and a fixed-size system is solved. The equations are
aggregated per fold, so every example gets an out-of-fold score. Isotonic regression on those scores
maps ridge scores to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from skyledger.llm.arrays import (
    from_matrix,
    segment_sums,
    slice_texts,
    to_matrix,
    to_utf8_buffers,
)
from skyledger.llm.sampling import bounded_sample
from skyledger.llm.words import Words, sort_and_deduplicate_segments
from skyledger.llm.workers import limit_batch_bytes
from skyledger.operators.skew import broadcast_if_small
from skyledger.storage import materialize_with_count

# Byte classes whose relative frequencies are measured. All other bytes form one extra class.
_BYTE_CLASSES = (
    ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    ascii_uppercase.encode(),
    digits.encode(),
    b" \t\r",
    b"\n",
    b".,;:'\"()-",
    b"!?",
)
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
NUM_STATISTICS = len(_BYTE_CLASSES) + 8

_NUM_FOLDS = 3
# Ridge scores are binned on this grid for calibration, to bound the data collected to the driver.
_GRID_STEP = 1 / 200
_GRID_LOW = -1.0
_GRID_HIGH = 2.0


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `NUM_STATISTICS` values per text, all zeros for null or empty texts."""
    chunks = [
        _compute_statistics(texts[text_slice]) for text_slice in slice_texts(texts)
    ]
    return np.vstack([np.zeros((0, NUM_STATISTICS)), *chunks])


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffers(texts)
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8)
    class_counts = [
        np.bincount(ids, minlength=len(_BYTE_CLASSES) + 1)
        for ids in np.split(class_ids, offsets[1:-1])
    ]

    words = Words.of(texts)
    trigrams = words.shingles(3)
    word_counts = np.diff(words.offsets)
    total_word_lengths = segment_sums(words.lengths, words.offsets)
    word_stats = [
        segment_sums(words.lengths <= 3, words.offsets),
        segment_sums(words.lengths == 1, words.offsets),
        segment_sums(words.lengths >= 20, words.offsets),
        word_counts
        - np.diff(sort_and_deduplicate_segments(words.hashes, words.offsets)[1]),
        np.diff(trigrams.offsets)
        - np.diff(sort_and_deduplicate_segments(trigrams.hashes, trigrams.offsets)[1]),
    ]
    # Square root and log transforms stabilise the variance of the ratios and counts.
    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(np.diff(offsets), 1)[:, None]),
            np.sqrt(word_stats / np.maximum(word_counts, 1)).T,
            np.log1p(word_counts),
            np.log1p(total_word_lengths / np.maximum(word_counts, 1)),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features approximating a Gaussian kernel, plus a trailing intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample `n_features` features for a kernel with the given bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Return one row of features per row of statistics."""
        features = np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a document's quality label is 1, using only its text.

    Texts are never truncated, null is treated as empty text, and identical texts get the same
    score. Statistics are clipped to the `ranges` seen in training, so an unusually long text is
    scored like the longest training examples.
    """

    ranges: np.ndarray
    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the calibrated score of a text column, from 0 to 1."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            raw_scores = (
                self.features.of(text_statistics(texts).clip(*self.ranges))
                @ self.weights
            )
            # Round off floating-point noise that depends on how the rows were batched.
            return pa.array(
                np.interp(raw_scores, self.ridge_scores, self.probabilities).round(9)
            )

        return quality_score(text)

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to documents that score at least `threshold`, with all columns unchanged."""
        return docs.filter(self.score() >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    penalty: float = 0.3,
    max_labels: int = 400_000,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents whose `doc_id` has a `quality` label of 0 or 1.

    At most `max_labels` ids are sampled, by hash. Labels with nulls or no matching document are
    ignored, and multiple labels for one id are averaged. If all labels have the same value, every
    text gets that score. With no labels or no documents, every score defaults to 1. Duplicate
    documents each count as a training example. Other columns in either table are ignored,
    regardless of their names.
    """
    limit_batch_bytes(docs.sparkSession)
    examples, num_examples = materialize_with_count(
        _build_training_examples(docs, labels, max_labels)
    )
    if not num_examples:
        features = FourierFeatures.draw(np.ones(NUM_STATISTICS), 1, seed)
        return QualityModel(np.zeros(2), features, np.zeros(2), np.zeros(1), np.ones(1))

    columns = [col("statistics")[i] for i in range(NUM_STATISTICS)]
    aggregates = (
        array(*map(agg_func, columns)) for agg_func in (stddev_pop, F.min, F.max)
    )
    stddevs, *ranges = examples.agg(*aggregates).first()
    # Scale so that two typical documents are about one bandwidth apart.
    bandwidths = np.maximum(stddevs, 0.05) * np.sqrt(2 * NUM_STATISTICS)
    features = FourierFeatures.draw(bandwidths, n_features, seed)

    fold_grams = _normal_equations(examples, features)
    total_gram = fold_grams.sum(axis=0)
    out_of_fold_weights = np.array(
        [_solve_ridge(total_gram - gram, penalty) for gram in fold_grams]
    )
    calibration = fit_isotonic(
        *_score_histogram(examples, features, out_of_fold_weights)
    )
    return QualityModel(
        np.array(ranges), features, _solve_ridge(total_gram, penalty), *calibration
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    targets, num_targets = materialize_with_count(
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    sampled_targets = bounded_sample(targets, "doc_id", num_targets, max_labels)

    @arrow_udf("array<double>")
    def extract_statistics(texts: pa.Array) -> pa.Array:
        return from_matrix(text_statistics(texts))

    # Assign folds by text hash so that duplicate texts cannot leak across folds.
    fold = pmod(xxhash64("text"), lit(_NUM_FOLDS))
    return (
        docs.select("doc_id", "text")
        .join(
            broadcast_if_small(sampled_targets, min(num_targets, max_labels)), "doc_id"
        )
        .select(
            extract_statistics("text").alias("statistics"), "target", fold.alias("fold")
        )
    )


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Return each fold's Gram matrix of the features, with the target appended as a column."""
    dim = len(features.phases) + 2
    upper_indices = np.triu_indices(dim)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_grams = np.zeros((_NUM_FOLDS, dim, dim))
        for batch in batches:
            rows = np.column_stack(
                [features.of(to_matrix(batch["statistics"])), batch["target"]]
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                partial_grams[fold] += fold_rows.T @ fold_rows
        if partial_grams.any():
            cells = np.concatenate(
                [gram[np.triu_indices(dim)] for gram in partial_grams]
            )
            yield pa.record_batch(
                {"cell": np.arange(len(cells), dtype=np.int32), "sum": cells}
            )

    cells = examples.mapInArrow(sum_partition, "cell int, sum double").groupBy("cell")
    totals = (
        cells.agg(F.sum("sum").alias("sum")).toArrow().sort_by("cell")["sum"].to_numpy()
    )
    fold_grams = np.zeros((_NUM_FOLDS, dim, dim))
    for gram, values in zip(fold_grams, totals.reshape(_NUM_FOLDS, -1)):
        gram[upper_indices] = gram.T[upper_indices] = values
    return fold_grams


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the ridge weights, leaving the intercept effectively unregularised."""
    penalties = np.r_[np.full(len(gram) - 2, penalty), 1e-9]
    return np.linalg.solve(gram[:-1, :-1] + np.diag(penalties), gram[:-1, -1])


def _score_histogram(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> list[np.ndarray]:
    """Return the out-of-fold score bins in ascending order, with their mean targets and counts."""

    @arrow_udf("long")
    def compute_score_bin(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = (features.of(to_matrix(statistics)) * weights[folds.to_numpy()]).sum(
            axis=1
        )
        return pa.array(
            np.rint(scores.clip(_GRID_LOW, _GRID_HIGH) / _GRID_STEP).astype(np.int64)
        )

    scored = examples.withColumn(
        "score", compute_score_bin("statistics", "fold") * _GRID_STEP
    )
    histogram = scored.groupBy("score").agg(avg("target"), count("*")).toArrow()
    return [column.to_numpy() for column in histogram.sort_by("score")]


def fit_isotonic(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the presorted `x` and a non-decreasing fit to `y`, using pool adjacent violators."""
    pools = []
    for pool in np.column_stack([y * weights, weights, np.ones(len(y))]):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    weighted_sums, total_weights, pool_sizes = np.transpose(pools)
    return x, np.repeat(weighted_sums / total_weights, pool_sizes.astype(np.int64))
