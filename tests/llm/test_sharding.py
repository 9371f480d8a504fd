"""Tests for sharding against a recursive pure-Python reference implementation."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lpad, xxhash64

from skyledger.llm import sharding
from skyledger.llm.sharding import Sharder, stored_bytes
from tests.llm.support import documents, with_clashing_columns
from tests.support import assert_rows, collect_rows


def split(docs, max_bytes, prefix=""):
    """Recursively split (doc_id, hash bits, size) rows by hash prefix, yielding (doc_id, shard)."""
    if len(docs) == 1 or sum(size for _, _, size in docs) <= max_bytes:
        yield from ((doc_id, f"h{prefix}-0") for doc_id, _, _ in docs)
        return
    for child_prefix in (f"{prefix}0", f"{prefix}1"):
        yield from split(
            [doc for doc in docs if doc[1].startswith(child_prefix)],
            max_bytes,
            child_prefix,
        )


def test_only_oversized_buckets_are_split(spark, monkeypatch, without_broadcasts):
    monkeypatch.setattr(sharding, "_BITS_PER_PASS", 5)
    texts = ["é" * (n % 40) if n % 50 else "long " * 1000 for n in range(2000)]
    docs = documents(spark, [*enumerate(texts), (None, "no id"), (-1, None)])
    hash_bits = lpad(F.bin(xxhash64(lit(0), "doc_id", "text")), 64, "0")
    expected = list(
        split(collect_rows(docs.select("doc_id", hash_bits, stored_bytes())), 2000)
    )
    assert len({len(shard) for _, shard in expected}) > 5
    assert_rows(Sharder(2000).assign(docs).select("doc_id", "shard"), expected)


def test_written_shards_respect_size_limit_with_duplicate_rows(spark, tmp_path):
    rows = (
        [(n, "x" * 92) for n in range(40)]
        + [(None, "x" * 92)] * 45
        + [(7, "y" * 3_000_000)] * 2
    )
    docs = with_clashing_columns(documents(spark, rows))
    written = Sharder(1000).write(
        docs.withColumn("shard", lit(1)), str(tmp_path / "shards")
    )
    assert_rows(written.drop("shard"), docs)

    shard_stats = collect_rows(
        written.groupBy("shard").agg(F.sum(stored_bytes()), F.count("*"))
    )
    assert all(size <= 1000 or count == 1 for _, size, count in shard_stats)
    file_counts = Counter(
        file.parent.name for file in tmp_path.glob("shards/*/*.parquet")
    )
    assert file_counts == {f"shard={shard}": 1 for shard, _, _ in shard_stats}
