"""Near-duplicate embedding detection using multi-index Hamming search and exact reranking.

Each substring of a vector's binary code assigns it to one bucket. Two vectors form a candidate pair
in the first table where they share a bucket, if their full codes are within the Hamming radius.
Only codes are shuffled initially; original vectors are joined only where they have a candidate.

A large cluster of near-duplicates creates a hot bucket in every table. Vectors within half the
threshold angle of the cluster's mean form a clique, so their links are counted without comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    concat_ws,
    count,
    desc,
    exists,
    forall,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    xxhash64,
)

from skyledger.llm import tiles
from skyledger.llm.arrays import from_matrix, to_matrix
from skyledger.llm.directions import mean_directions, filter_near_mean_direction
from skyledger.llm.quantisation import Quantiser, normalise_rows
from skyledger.llm.sampling import bounded_sample
from skyledger.operators.skew import broadcast_if_small, materialise_and_join_lookup
from skyledger.storage import materialize, materialize_with_count

# Target number of vectors per bucket for the largest label; determines the substring length.
_BUCKET_SIZE = 16
_MIN_BITS = 6


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Links rows of `vec_id`, `embedding` and `label` by cosine similarity within each label.

    Every link has a double-precision cosine similarity of at least `threshold`. The index is sized
    to achieve `recall` for pairs exactly at the threshold; recall is higher for more similar pairs.
    It is fitted on at most `sample_size` vectors, but every vector is indexed and queried.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite component. Vectors of different dimensions never link. Otherwise, identical vectors
    with the same label, including duplicate rows, always link. Null ids sort last. Empty input
    gives an empty result, and extra columns are ignored, regardless of their names.

    `block_size` is the size threshold for splitting a bucket. It does not affect results.
    """

    threshold: float = 0.93
    recall: float = 0.99
    sample_size: int = 8192
    block_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError("threshold and recall must be in (0, 1]")

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Return `vec_id`, `n_links` and `component_id`, the connected component's smallest id."""
        items = materialize(_prepare_items(embeddings))
        valid_items = items.filter(col("fingerprint").isNotNull())
        exact_groups, n_groups = materialize_with_count(
            tiles.collapse_exact_duplicates(valid_items)
        )
        deduped = items.join(
            broadcast_if_small(exact_groups.select("node", "copies"), n_groups), "node"
        )
        quantiser = self._fit(deduped)
        index = _build_index(deduped, quantiser)
        block_counts = index.groupBy("bucket").agg(
            ceil(count("*") / self.block_size).alias("blocks")
        )
        link_summaries = tiles.count_links_with_cliques(
            index,
            block_counts,
            compare=lambda tiled: self._rerank(
                _filter_candidate_codes(tiled, quantiser), deduped, quantiser
            ),
            find_cliques=lambda hot_bucket_members: self._cliques(
                hot_bucket_members, deduped
            ),
        )
        components = tiles.components_with_link_counts(link_summaries)
        grouped = tiles.with_duplicate_groups(
            items.select("id", "fingerprint", "node"), exact_groups, components
        )
        return grouped.select(col("id").alias("vec_id"), "n_links", "component_id")

    def _fit(self, vectors: DataFrame) -> Quantiser:
        """Fit the quantiser on vectors with the same dimension as the largest label group."""
        scope_counts = vectors.groupBy("scope", size("vector").alias("length")).count()
        if (
            largest_scope := scope_counts.orderBy(desc("count"), "length").first()
        ) is None:
            return Quantiser(np.zeros(1), np.zeros((1, 0)), tables=1, bits=0, radius=0)
        same_dim_vectors = vectors.filter(size("vector") == largest_scope["length"])
        sample = bounded_sample(
            same_dim_vectors, "fingerprint", same_dim_vectors.count(), self.sample_size
        )
        matrix = to_matrix(sample.select("vector").toArrow()["vector"].combine_chunks())
        bits = max((largest_scope["count"] // _BUCKET_SIZE).bit_length(), _MIN_BITS)
        return Quantiser.fit(matrix, bits, self.threshold, self.recall, self.seed)

    def _cliques(self, hot_bucket_members: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return `node`, `copies` and `clique` for vectors in hot buckets that form cliques.

        Each vector is assigned to its first hot bucket (`home`). A near-duplicate cluster can span
        several such buckets, so they are merged by recursing on their centroids, a far smaller table.
        """
        threshold_angle = math.acos(self.threshold)
        assignments = hot_bucket_members.groupBy("node").agg(
            min_by("bucket", "table").alias("home")
        )
        assigned_vectors = materialize(vectors.join(assignments, "node"))
        shared_buckets = assigned_vectors.groupBy("home").count().filter("count > 1")
        centroids = mean_directions(assigned_vectors, ["home", "scope"]).join(
            shared_buckets, "home", "semi"
        )
        centroid_groups = replace(self, threshold=math.cos(threshold_angle / 4)).groups(
            centroids.selectExpr(
                "home AS vec_id", "centre AS embedding", "scope AS label"
            )
        )
        cliques = centroid_groups.selectExpr("vec_id AS home", "component_id AS clique")
        clique_candidates = materialise_and_join_lookup(
            assigned_vectors, cliques, ["home"], "inner"
        )
        clique_members = filter_near_mean_direction(
            clique_candidates, ["clique"], threshold_angle / 2
        )
        return clique_members.select("node", "copies", "clique")

    def _rerank(
        self, candidates: DataFrame, vectors: DataFrame, quantiser: Quantiser
    ) -> DataFrame:
        """Return link summaries for candidates whose exact cosine similarity meets the threshold."""

        def iter_verified_pairs(batch: pa.RecordBatch) -> Iterator[tiles.Pairs]:
            for offset, tile in tiles.iter_tiles(batch):
                unit_vectors = normalise_rows(to_matrix(tile["vector"]))
                similarities = unit_vectors @ unit_vectors.T
                for left, right in _iter_candidate_pairs(tile, quantiser.radius):
                    is_match = similarities[left, right] >= self.threshold
                    yield offset + left[is_match], offset + right[is_match]

        def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in tiles.rebatch_by_tile(batches):
                nodes = batch["node"].to_numpy()
                copies = batch["copies"].to_numpy()
                yield tiles.summarise_links(nodes, copies, iter_verified_pairs(batch))

        candidate_vectors = candidates.join(
            vectors.select("node", "copies", "vector"), "node"
        )
        return tiles.by_tile(candidate_vectors).mapInArrow(rerank, tiles.FINDINGS)


def _prepare_items(embeddings: DataFrame) -> DataFrame:
    """Assign each row a `node` id, a blocking key (`scope`) and, if valid, a `fingerprint`."""
    vector, label = col("embedding"), col("label")
    is_valid = (
        label.isNotNull()
        & forall(vector, lambda component: F.abs(component) < float("inf"))
        & exists(vector, lambda component: component != 0)
    )
    hashes = (F.hex(xxhash64(lit(salt), label, vector)) for salt in range(2))
    return embeddings.select(
        col("vec_id").cast("long").alias("id"),
        monotonically_increasing_id().alias("node"),
        when(is_valid, concat_ws(":", *hashes)).alias("fingerprint"),
        xxhash64(label, size(vector)).alias("scope"),
        vector.alias("vector"),
    )


def _build_index(vectors: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Return each vector's `node` and `code`, with its `bucket` in every `table`."""

    @arrow_udf("array<int>")
    def encode_vectors(column: pa.Array) -> pa.Array:
        codes = np.zeros((len(column), quantiser.tables), np.int32)
        dims = pc.list_value_length(column).to_numpy()
        for dim in np.unique(dims):
            mask = dims == dim
            codes[mask] = quantiser.substrings(to_matrix(column.filter(mask)))
        return from_matrix(codes)

    encoded = materialize(
        vectors.select("node", "scope", encode_vectors("vector").alias("code"))
    )
    return encoded.select("*", posexplode("code").alias("table", "substring")).select(
        "node", "code", "table", xxhash64("scope", "table", "substring").alias("bucket")
    )


def _filter_candidate_codes(tiled: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Keep each vector's code only in the tiles where it is part of a candidate pair."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tiles.rebatch_by_tile(batches):
            has_candidate = np.zeros(batch.num_rows, bool)
            for left, right in _iter_candidate_pairs(batch, quantiser.radius):
                has_candidate[left] = has_candidate[right] = True
            yield batch.filter(has_candidate)

    return tiled.mapInArrow(filter_batches, tiled.schema)


def _iter_candidate_pairs(batch: pa.RecordBatch, radius: int) -> Iterator[tiles.Pairs]:
    """Yield pairs within the Hamming radius, only from the first table in which they collide.

    Pairs in the same clique are already known to link and are skipped.
    """
    codes = to_matrix(batch["code"])
    tables = batch["table"].to_numpy()
    cliques = batch["clique"].to_numpy()
    for left, right in tiles.iter_tile_pairs(batch):
        is_cross_clique = cliques[left] != cliques[right]
        left = left[is_cross_clique]
        right = right[is_cross_clique]
        diff_bits = codes[left] ^ codes[right]
        is_candidate = np.bitwise_count(diff_bits).sum(axis=1) <= radius
        is_candidate &= (diff_bits == 0).argmax(axis=1) == tables[left]
        yield left[is_candidate], right[is_candidate]
