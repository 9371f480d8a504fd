"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

Each shingle toggles one hashed bit in its set's signature. Shared shingles cancel out when two
signatures are XORed, so the popcount gives an upper bound on the overlap. Sets are compared only
within tiles of their size band, where this bound prunes nearly every pair. The remaining pairs are
verified by intersecting sorted arrays.

Tiling entire bands would be quadratic in the corpus size, so the join runs in two tiled stages:

1. Screening shuffles only signatures. Each set in a band is hash-partitioned into parts small
   enough for a 128-bit signature; if two sets meet the threshold, so does at least one pair of
   their parts. Those parts must share one of their rarest shingles (prefix filtering), so tiles are
   keyed by band and prefix shingle. Pairs that pass the bound are merged into candidate components.
2. Verification shuffles only the texts in a candidate component, and tiles each component.

No stage produces false negatives. Exact duplicates are collapsed first, and a large group of
near-duplicates is connected in linear time. The cost is quadratic in the group size only when
counting links, and only for members that are far from the centre of their group.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
)

from skyledger.llm import tiles
from skyledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    ranges,
    segment_sums,
    slice_texts,
)
from skyledger.llm.documents import (
    DOCUMENT_KEY,
    join_documents,
    fingerprint_documents,
    filter_documents_by_key,
)
from skyledger.llm.words import Words, sort_and_deduplicate_segments
from skyledger.llm.workers import limit_batch_bytes
from skyledger.operators.skew import broadcast_if_small
from skyledger.storage import materialize, materialize_with_count

# Maximum set size of each band, and maximum average number of shingles per part.
_BAND_LIMITS = 2 * 4 ** np.arange(16)
_PART_SIZE = 128
# Size of the fixed hash table that counts repeated shingles.
_NUM_COUNTERS = 1 << 22
# Sample one in this many texts to estimate which screening buckets need splitting.
_PLANNING_STRIDE = 16
# Shingle budget per block member; larger sets count as more than one member.
_SHINGLES_PER_MEMBER = 1000

_SKETCH_SCHEMA = """
    id long, fingerprint binary, size long,
    parts array<struct<size: int, low_bits: long, high_bits: long, buckets: array<long>>>
"""


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Texts are split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit
    hash. A text with fewer than `width` words yields a single shingle of all its words. A text that
    is null or has no words yields no shingles and is never linked, even to its duplicates. Texts
    are never truncated, and the threshold is inclusive. Duplicate rows are treated like any other
    exact duplicates. Null ids sort last. Empty input produces an empty result, and columns other
    than `doc_id` and `text` are ignored regardless of their names.

    `block_size` is the number of members at which a bucket is split. It does not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    block_size: int = 512

    def __post_init__(self) -> None:
        if self.width < 1 or self.block_size < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width and block_size must be positive, and threshold in (0, 1]"
            )

    def groups(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and optionally `n_links` per document.

        `component_id` is the smallest id in the document's connected component, including its own.
        """
        columns = [
            "doc_id",
            "n_shingles",
            "component_id",
            *(["n_links"] if count_links else []),
        ]
        return self._grouped(docs, count_links).select(columns)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each duplicate group, preserving all columns."""
        linked = self._grouped(docs, count_links=False).filter("group_size > 1")
        linked = materialize(linked.select(*DOCUMENT_KEY, "is_first"))
        deduplicated = filter_documents_by_key(
            docs, linked.filter("NOT is_first"), "anti"
        )
        # The anti join also drops a group's first row if its key is duplicated; restore one copy.
        dropped_keys, count = materialize_with_count(
            linked.groupBy(*DOCUMENT_KEY)
            .agg((bool_or("is_first") & (F.count("*") > 1)).alias("lost"))
            .filter("lost")
        )
        if not count:
            return deduplicated
        dropped_docs = filter_documents_by_key(docs, dropped_keys, "semi")
        return deduplicated.union(dropped_docs.dropDuplicates(["doc_id", "text"]))

    def _grouped(self, docs: DataFrame, count_links: bool) -> DataFrame:
        limit_batch_bytes(docs.sparkSession)
        texts = fingerprint_documents(docs)
        sketches = self._sketches(texts)
        exact_groups, count = materialize_with_count(
            tiles.collapse_exact_duplicates(sketches.filter("size > 0"))
        )
        representatives = broadcast_if_small(
            exact_groups.select("node", "copies"), count
        )
        unique_sketches = sketches.join(representatives, "node")
        candidates = unique_sketches.drop("parts").join(
            self._screen(unique_sketches), "node"
        )
        labels = self._verify(texts, candidates, count_links)
        items = sketches.select(
            "id", "fingerprint", "node", col("size").alias("n_shingles")
        )
        return tiles.with_duplicate_groups(
            items, exact_groups, labels
        ).withColumnRenamed("id", "doc_id")

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _reaches(
        self, sizes_a: np.ndarray, sizes_b: np.ndarray, min_diff: np.ndarray
    ) -> np.ndarray:
        """Check which pairs can meet the threshold, given a symmetric difference >= `min_diff`."""
        numerator, denominator = self._ratio
        overlap = np.minimum(
            (sizes_a + sizes_b - min_diff) // 2, np.minimum(sizes_a, sizes_b)
        )
        return overlap * denominator >= numerator * (sizes_a + sizes_b - overlap)

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self._ratio
        return -(-sizes * numerator // denominator)

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted shingle hashes. Longer, usually rarer, shingles sort first."""
        shingles = Words.of(texts).shingles(self.width)
        length_rank = (63 - np.minimum(shingles.lengths, 63)).astype(np.uint64)
        return sort_and_deduplicate_segments(
            length_rank << 58 | shingles.hashes >> 6, shingles.offsets
        )

    def _commonness(self, texts: DataFrame) -> np.ndarray:
        """Estimate the corpus-wide log frequency of repeated shingles for each hash counter.

        Repeats are counted within each slice of a task's texts, so the many shingles that occur
        only once are never shuffled. The estimate does not affect results, but an accurate one
        prevents boilerplate from inflating the tiles.
        """

        def count_repeats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in slice_texts(batch["text"]):
                    hashes = np.sort(self._sets(batch["text"][chunk].unique())[0])
                    repeat_counters = _counter_index(
                        hashes[1:][hashes[1:] == hashes[:-1]]
                    )
                    counters, counts = np.unique(repeat_counters, return_counts=True)
                    yield pa.record_batch(
                        {"counter": counters.astype(np.int32), "count": counts}
                    )

        freq_table = (
            texts.select("text")
            .mapInArrow(count_repeats, "counter int, count long")
            .groupBy("counter")
            .agg((log2(F.sum("count")) + 1).cast("byte").alias("grade"))
            .toArrow()
        )
        log_freqs = np.zeros(_NUM_COUNTERS, np.uint8)
        log_freqs[freq_table["counter"].to_numpy()] = freq_table["grade"].to_numpy()
        # In a large corpus every counter is hit, so only values above the noise floor matter.
        noise_floor = np.searchsorted(
            np.cumsum(np.bincount(log_freqs)), 0.75 * _NUM_COUNTERS
        )
        return np.maximum(log_freqs, int(noise_floor))

    def _sketches(self, texts: DataFrame) -> DataFrame:
        """Materialize a sketch (`_SKETCH_SCHEMA`) and a unique `node` id for each document."""
        log_freqs = texts.sparkSession.sparkContext.broadcast(self._commonness(texts))

        def build_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in slice_texts(batch["text"]):
                    yield self._sketch(batch[chunk], log_freqs.value)

        sketches = texts.mapInArrow(build_sketches, _SKETCH_SCHEMA)
        return materialize(sketches.withColumn("node", monotonically_increasing_id()))

    def _sketch(self, docs: pa.RecordBatch, log_freqs: np.ndarray) -> pa.RecordBatch:
        """Sketch each set for its own size band and any lower bands that could contain a match."""
        hashes, offsets = self._sets(docs["text"])
        sizes = np.diff(offsets)
        max_bands = np.searchsorted(_BAND_LIMITS, sizes)
        min_bands = np.searchsorted(_BAND_LIMITS, self._least_overlap(sizes))
        num_bands = max_bands - min_bands + 1
        doc_idx = np.repeat(np.arange(len(sizes)), num_bands)
        bands = ranges(min_bands, num_bands)
        hashes = hashes[ranges(offsets[doc_idx], sizes[doc_idx])]

        part_counts = np.maximum(_BAND_LIMITS[bands] // _PART_SIZE, 1)
        part_ids = (hashes >> 7).view(np.int64) & np.repeat(
            part_counts - 1, sizes[doc_idx]
        )
        part_ids += np.repeat(lengths_to_offsets(part_counts)[:-1], sizes[doc_idx])
        # Pack the keys into one integer so a single sort orders by part, frequency and hash.
        sort_keys = part_ids << 6 | log_freqs[_counter_index(hashes)]
        hashes = hashes[np.sort(sort_keys << 32 | np.arange(len(hashes))) & 0xFFFFFFFF]

        part_sizes = np.bincount(part_ids)
        nonempty = np.flatnonzero(part_sizes)
        parts = self._describe(
            hashes, part_sizes[nonempty], np.repeat(bands, part_counts)[nonempty]
        )
        part_doc_idx = np.repeat(doc_idx, part_counts)[nonempty]
        columns = {
            "id": docs["doc_id"],
            "fingerprint": docs["fingerprint"],
            "size": sizes,
            "parts": to_list_array(
                np.searchsorted(part_doc_idx, np.arange(len(sizes) + 1)), parts
            ),
        }
        return pa.record_batch(columns)

    def _describe(
        self, hashes: np.ndarray, sizes: np.ndarray, bands: np.ndarray
    ) -> pa.StructArray:
        """Return each part's size, signature and prefix buckets, given its hashes rarest first."""
        starts = lengths_to_offsets(sizes)[:-1]
        bits = np.uint64(1) << (hashes & 63)
        high = np.bitwise_xor.reduceat(bits * (hashes >> 6 & 1), starts)
        low = np.bitwise_xor.reduceat(bits, starts) ^ high
        prefix_lens = sizes - self._least_overlap(sizes) + 1
        buckets = hashes[ranges(starts, prefix_lens)].view(np.int64) ^ np.repeat(
            bands, prefix_lens
        )
        fields = {
            "size": sizes.astype(np.int32),
            "low_bits": low.view(np.int64),
            "high_bits": high.view(np.int64),
            "buckets": to_list_array(lengths_to_offsets(prefix_lens), buckets),
        }
        return pa.record_batch(fields).to_struct_array()

    def _screen(self, sketches: DataFrame) -> DataFrame:
        """Assign the same component `label` to node pairs that pass the signature filter."""
        members = (
            sketches.select("node", inline("parts"))
            .withColumn("bucket", explode("buckets"))
            .drop("buckets")
        )
        block_counts = (
            members.filter(pmod(F.hash("node"), lit(_PLANNING_STRIDE)) == 0)
            .groupBy("bucket")
            .agg(
                ceil(F.count("*") * _PLANNING_STRIDE / self.block_size).alias("blocks")
            )
        )

        def iter_candidate_pairs(batch: pa.RecordBatch) -> Iterator[tiles.Pairs]:
            sizes = batch["size"].to_numpy().astype(np.int64)
            signature_halves = (
                batch["low_bits"].to_numpy(),
                batch["high_bits"].to_numpy(),
            )
            for left, right in tiles.iter_tile_pairs(batch):
                xors = (
                    (half[left] ^ half[right]).view(np.uint64)
                    for half in signature_halves
                )
                mask = self._reaches(
                    sizes[left], sizes[right], sum(map(np.bitwise_count, xors))
                )
                yield left[mask], right[mask]

        def screen_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in tiles.rebatch_by_tile(batches):
                nodes = batch["node"].to_numpy()
                yield tiles.summarise_links(
                    nodes, np.ones_like(nodes), iter_candidate_pairs(batch)
                )

        return tiles.find_components(
            members,
            block_counts,
            lambda df: df.mapInArrow(screen_tiles, tiles.FINDINGS),
        )

    def _verify(
        self, texts: DataFrame, candidates: DataFrame, count_links: bool
    ) -> DataFrame:
        """Return the exact connected components within each candidate component (`label`)."""
        candidates, count = materialize_with_count(
            candidates.withColumnsRenamed({"id": "doc_id", "label": "bucket"})
        )
        weighted_size = F.sum(greatest(col("size") / _SHINGLES_PER_MEMBER, lit(1)))
        num_blocks = least(ceil(weighted_size / self.block_size), F.count("*"))
        block_counts = candidates.groupBy("bucket").agg(num_blocks.alias("blocks"))
        members = (
            join_documents(texts, candidates, count, "inner")
            .dropDuplicates(["node"])
            .select("bucket", "node", "copies", "text")
        )
        if not count_links:
            return tiles.find_components(members, block_counts, self._compare)
        # Jaccard distance obeys the triangle inequality. The epsilon covers threshold rounding.
        strict_join = replace(self, threshold=min((1 + self.threshold) / 2 + 1e-5, 1))
        link_summary = tiles.count_all_links(
            members, block_counts, self._compare, strict_join._compare
        )
        return tiles.components_with_link_counts(link_summary)

    def _compare(self, tiled: DataFrame) -> DataFrame:
        def iter_links(batch: pa.RecordBatch) -> Iterator[tiles.Pairs]:
            for start, tile in tiles.iter_tiles(batch):
                for left, right in self._links(tile):
                    yield start + left, start + right

        def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in tiles.rebatch_by_tile(batches):
                nodes = batch["node"].to_numpy()
                copies = batch["copies"].to_numpy()
                yield tiles.summarise_links(nodes, copies, iter_links(batch))

        return tiled.mapInArrow(verify_tiles, tiles.FINDINGS)

    def _links(self, tile: pa.RecordBatch) -> Iterator[tiles.Pairs]:
        """Yield a tile's linked pairs, pruning by signature before the exact intersection."""
        hashes, offsets = self._sets(tile["text"])
        sizes = np.diff(offsets)
        sets = _DeltaEncodedSets(hashes, offsets)
        for left, right in tiles.iter_tile_pairs(tile):
            may_link = self._reaches(
                sizes[left], sizes[right], sets.least_unshared(left, right)
            )
            left, right = left[may_link], right[may_link]
            is_linked = self._reaches(
                sizes[left], sizes[right], sets.unshared(left, right)
            )
            yield left[is_linked], right[is_linked]


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).view(np.int64) & (_NUM_COUNTERS - 1)


class _DeltaEncodedSets:
    """A tile's sets, each stored as its sorted symmetric difference from the majority shingles.

    Two sets have the same symmetric difference as their deltas, and near-duplicates have small
    deltas.
    """

    _SIGNATURE_WORDS = 8

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray):
        values, counts = np.unique(hashes, return_counts=True)
        sets = np.split(hashes, offsets[1:-1])
        majority_set = values[2 * counts > len(sets)]
        self.sets = [
            np.setxor1d(shingles, majority_set, assume_unique=True) for shingles in sets
        ]
        self.codes = np.concatenate(self.sets)
        self.sizes = np.array([len(delta) for delta in self.sets])
        self.starts = lengths_to_offsets(self.sizes)
        self.signatures = np.zeros((len(sets), self._SIGNATURE_WORDS), np.uint64)
        set_idx = np.repeat(np.arange(len(sets)), self.sizes)
        word_idx = (self.codes >> 6).view(np.int64) % self._SIGNATURE_WORDS
        np.bitwise_xor.at(
            self.signatures, (set_idx, word_idx), np.uint64(1) << (self.codes & 63)
        )

    def least_unshared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a lower bound on the size of each pair's symmetric difference."""
        return np.bitwise_count(self.signatures[left] ^ self.signatures[right]).sum(
            1, np.int64
        )

    def unshared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the size of each pair's symmetric difference. `left` must be sorted ascending."""
        overlap = np.zeros(len(left), np.int64)
        for left_idx, start, count in zip(
            *np.unique(left, return_index=True, return_counts=True)
        ):
            if self.sizes[left_idx]:
                left_delta = self.sets[left_idx]
                right_idx = right[start : start + count]
                probes = self.codes[
                    ranges(self.starts[right_idx], self.sizes[right_idx])
                ]
                hits = (
                    left_delta.take(np.searchsorted(left_delta, probes), mode="clip")
                    == probes
                )
                overlap[start : start + count] = segment_sums(
                    hits, lengths_to_offsets(self.sizes[right_idx])
                )
        return self.sizes[left] + self.sizes[right] - 2 * overlap
