"""Benchmark decontamination using a prefix-filtered set join. Runs entirely in the JVM.

A document can contain a window only if it contains all of the window's shingles. With shingles
ordered by ascending frequency, a window's prefix is therefore its single rarest shingle, which is
used as the join key. The shingle's position determines a candidate span; if the span is within the
document's bounds, its words are verified against the full window.

The corpus is tokenised once; only documents with a candidate span are tokenised again.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from skyledger.llm.bloom import BloomFilter
from skyledger.llm.documents import (
    DOCUMENT_KEY,
    ascii_lower,
    join_documents,
    fingerprint_documents,
    filter_documents_by_key,
)
from skyledger.operators.frames import compute_once
from skyledger.operators.skew import (
    is_broadcastable,
    join_null_safe,
    join_lookup,
    materialise_and_join_lookup,
)
from skyledger.storage import materialize, materialize_with_count

# A word is a run of ASCII letters, digits and non-ASCII characters, matched after lower-casing A-Z.
_WORD_PATTERN = r"[a-z0-9\x80-\x{10FFFF}]+"
# Word length is unbounded, so windows count towards the broadcast limit by their size in bytes.
_BYTES_PER_NARROW_ROW = 128


@dataclass(frozen=True)
class Decontaminator:
    """Measures each document's overlap with a benchmark table of `item_id` and `text`.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. A
    word in a document is a hit if it falls within a matched window. A document is contaminated if
    it has at least one hit and hits make up at least `percent` percent of its words.

    Texts that are null or have no words produce no windows or hits; texts are never truncated. Item
    ids are deduplicated, and items with a null id produce hits but are not listed. Duplicate
    documents each get an output row. An empty benchmark flags no documents, and an empty corpus
    gives an empty result. Extra columns are ignored, regardless of their names.
    `shingle_words` only affects performance.
    """

    window_words: int = 13
    percent: int = 5
    shingle_words: int = 4

    def __post_init__(self) -> None:
        if self.window_words < 1 or self.shingle_words < 1:
            raise ValueError("windows and shingles need at least one word")

    def overlap(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_hit`, `item_ids`, `spans`, `contaminated` per document.

        `item_ids` are sorted. `spans` are the maximal runs of matched words, as zero-based word
        positions with `start` inclusive and `end` exclusive.
        """
        return self._overlap(docs, benchmark).drop("fingerprint")

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop contaminated documents, preserving all columns."""
        return filter_documents_by_key(
            docs, self._overlap(docs, benchmark).filter("contaminated"), "anti"
        )

    def _overlap(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        texts = fingerprint_documents(docs)
        windows = materialize(self._windows(benchmark))
        n_bytes = octet_length(concat_ws("", "item_id", "passage"))
        widths, lookup_size = windows.agg(
            collect_set("width"),
            zeroifnull(F.sum(ceil(n_bytes / _BYTES_PER_NARROW_ROW))),
        ).first()
        widths = sorted(widths) or [1]
        shingles = _window_shingles(windows, widths)
        occurrences = materialize(_find_shingle_occurrences(texts, shingles, widths))
        candidate_spans = _find_candidate_spans(occurrences.filter("known"), shingles)
        passages = _extract_passages(texts, candidate_spans)
        items = windows.select("passage", "item_id")
        if not is_broadcastable(items, lookup_size):
            # The skew join scans the passages several times to isolate the hot keys.
            passages = materialize(passages)
        hits = materialize(
            _summarise_matches(
                join_lookup(passages, items, lookup_size, ["passage"], "inner")
            )
        )

        word_counts = occurrences.filter("opens").select(*DOCUMENT_KEY, "n_words")
        n_hit = zeroifnull("n_hit")
        return join_null_safe(word_counts, hits, DOCUMENT_KEY, "left").select(
            *DOCUMENT_KEY,
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("spans", array()).alias("spans"),
            ((n_hit > 0) & (100 * n_hit >= self.percent * col("n_words"))).alias(
                "contaminated"
            ),
        )

    def _windows(self, benchmark: DataFrame) -> DataFrame:
        """Return each item's distinct windows as `passage`, `length` and shingle `width`."""
        n_words = size("words")
        length = least(n_words, lit(self.window_words))
        return (
            _with_words(benchmark.select("item_id", "text"))
            .filter(n_words > 0)
            .withColumn("first", explode(sequence(lit(1), n_words - length + 1)))
            .select(
                "item_id",
                concat_ws(" ", F.slice("words", "first", length)).alias("passage"),
                length.alias("length"),
                least(length, lit(self.shingle_words)).alias("width"),
            )
            .distinct()
        )


def _with_words(texts: DataFrame) -> DataFrame:
    words = regexp_extract_all(
        ascii_lower(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0
    )
    return compute_once(texts, "words", words).drop("text")


def _hash_shingle(position_col: str, widths: list[int]) -> Column:
    """Hash `width` elements of `words` starting at `position_col`, without copying them."""

    def hash_for_width(width: int) -> Column:
        words = (get("words", col(position_col) + offset) for offset in range(width))
        return when(col("width") == width, xxhash64(*words))

    return coalesce(*map(hash_for_width, widths)).alias("shingle")


def _window_shingles(windows: DataFrame, widths: list[int]) -> DataFrame:
    """Return each window's shingles with their `offset` within the window."""
    return (
        windows.withColumn("words", split("passage", " "))
        .withColumn("offset", explode(sequence(lit(0), col("length") - col("width"))))
        .select("passage", "length", "offset", _hash_shingle("offset", widths))
    )


def _find_shingle_occurrences(
    texts: DataFrame, shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the positions of shingles that may occur in the benchmark, flagged as `known`.

    A Bloom filter selects them during the scan; its size is bounded regardless of the benchmark.
    Each document's first row, flagged as `opens`, is also kept to preserve its word count.
    """
    bloom = BloomFilter(shingles, col("shingle"))
    last_position = greatest(size("words") - col("width"), lit(0))
    return (
        _with_words(texts)
        .withColumn("width", explode(lit(widths)))
        .withColumn("position", explode(sequence(lit(0), last_position)))
        .select(
            *DOCUMENT_KEY,
            size("words").cast("long").alias("n_words"),
            "position",
            _hash_shingle("position", widths),
            ((col("position") == 0) & (col("width") == widths[0])).alias("opens"),
        )
        .join(bloom.cells, bloom.may_hold(col("shingle")), "left")
        .withColumn("known", isnotnull(bloom.cells.columns[0]))
        .filter("known OR opens")
        .drop(*bloom.cells.columns)
    )


def _find_candidate_spans(occurrences: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return the `start` and `length` of each candidate span, located by a window's rarest shingle."""
    frequencies = occurrences.groupBy("shingle").agg(count("*").alias("frequency"))
    sort_key = struct(zeroifnull("frequency").alias("frequency"), "shingle", "offset")
    prefixes = (
        materialise_and_join_lookup(shingles, frequencies, ["shingle"], "left")
        .groupBy("passage", "length")
        .agg(F.min(sort_key).alias("rarest"))
        .filter("rarest.frequency > 0")
        # Deduplicate to one row per shingle, offset and length, however many windows share it.
        .select("rarest.shingle", "rarest.offset", "length")
        .distinct()
    )
    return (
        materialise_and_join_lookup(occurrences, prefixes, ["shingle"], "inner")
        .withColumn("start", col("position") - col("offset"))
        .filter("start >= 0 AND start + length <= n_words")
        .select(*DOCUMENT_KEY, "start", "length")
    )


def _extract_passages(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each span's text as `passage`. Spans are grouped so each document is joined only once."""
    spans, span_count = materialize_with_count(spans)
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "length")).alias("places")
    )
    candidate_docs = join_documents(texts, spans_by_doc, span_count, "inner")
    passage = concat_ws(" ", F.slice("words", col("start") + 1, col("length")))
    return (
        _with_words(candidate_docs)
        .select(*DOCUMENT_KEY, "words", inline("places"))
        .select(*DOCUMENT_KEY, "start", "length", passage.alias("passage"))
    )


def _summarise_matches(matches: DataFrame) -> DataFrame:
    """Return `n_hit`, `item_ids` and `spans` for each document with a match."""
    covered_positions = sequence("start", col("start") + col("length") - 1)
    doc_matches = matches.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        collect_set(covered_positions).alias("covered"),
    )
    doc_matches = compute_once(
        doc_matches, "hit", sort_array(array_distinct(flatten("covered")))
    )
    next_positions = transform("hit", lambda position: position + 1)
    spans = zip_with(
        array_except("hit", next_positions),
        array_except(next_positions, "hit"),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    n_hit = size("hit").cast("long")
    return doc_matches.select(
        *DOCUMENT_KEY, n_hit.alias("n_hit"), "item_ids", spans.alias("spans")
    )
