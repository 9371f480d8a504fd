"""Text column expressions and helpers for joining per-document results back to the source rows."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    sha2,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.bloom import SATURATED, BloomFilter
from skyledger.operators.skew import is_broadcastable
from skyledger.storage import materialize_with_count, unique_name

# Ids may be null or duplicated, so documents use a composite key of id and text fingerprint.
DOCUMENT_KEY = ("doc_id", "fingerprint")


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    # For ASCII-only text, `lower` gives the same result and is several times faster.
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Return 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def fingerprint(text: Column | str = "text") -> Column:
    """Return a 128-bit hash of the text (truncated SHA-256)."""
    return substring(unhex(sha2(coalesce(text, lit("")), 256)), 1, 16)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `text` of each document."""
    return docs.select(
        col("doc_id").cast("long"), fingerprint().alias("fingerprint"), "text"
    )


def filter_documents_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep ('semi') or drop ('anti') the documents whose `DOCUMENT_KEY` is in `keys`."""
    return join_documents(
        docs, *materialize_with_count(keys.select(*DOCUMENT_KEY).distinct()), how
    )


def join_documents(
    docs: DataFrame, lookup: DataFrame, row_count: int, how: str
) -> DataFrame:
    """Join documents ('inner', 'semi' or 'anti') to at most `row_count` rows on `DOCUMENT_KEY`.

    If `lookup` is too large to broadcast, a Bloom filter limits the shuffle to possible matches. If
    it would also saturate the Bloom filter, all documents are shuffled, but scanned only once.
    """
    key_aliases = {name: unique_name(name) for name in DOCUMENT_KEY}
    lookup = lookup.withColumnsRenamed(key_aliases)
    doc_id, (lookup_id, lookup_fingerprint) = col("doc_id").cast("long"), map(
        col, key_aliases.values()
    )
    join_condition = doc_id.eqNullSafe(lookup_id) & (
        fingerprint() == lookup_fingerprint
    )
    if is_broadcastable(lookup, row_count):
        return docs.join(broadcast(lookup), join_condition, how).drop(
            *key_aliases.values()
        )
    if row_count > SATURATED:
        return docs.join(lookup, join_condition, how).drop(*key_aliases.values())

    bloom = BloomFilter(lookup, xxhash64(lookup_id, lookup_fingerprint))
    may_match = bloom.may_hold(xxhash64(doc_id, fingerprint()))
    candidates, unmatched = (
        docs.join(bloom.cells, may_match, join_type) for join_type in ("semi", "anti")
    )
    joined = candidates.join(lookup, join_condition, how).drop(*key_aliases.values())
    return unmatched.union(joined) if how == "anti" else joined
