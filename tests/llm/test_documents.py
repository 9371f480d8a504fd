"""Tests for filtering documents by a key set that is too large to broadcast."""

import pytest
from pyspark.sql.functions import col, xxhash64

from skyledger.llm.bloom import SATURATED, BloomFilter
from skyledger.llm.documents import fingerprint_documents, filter_documents_by_key
from tests.llm.support import documents, with_clashing_columns
from tests.support import assert_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    id_hash = xxhash64("id")
    bloom = BloomFilter(spark.range(100_000), id_hash)
    candidates_df = spark.range(300_000).join(
        bloom.cells, bloom.may_hold(id_hash), "semi"
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 100000)", "count_if(id >= 100000)"
    ).first()
    assert true_positives == 100_000 and false_positives < 100


@pytest.mark.parametrize("saturated", [SATURATED, 0])
def test_documents_are_matched_by_id_and_text(
    spark, without_broadcasts, monkeypatch, saturated
):
    monkeypatch.setattr("skyledger.llm.documents.SATURATED", saturated)
    matched_rows = [(1, "a"), (1, "a"), (None, "b"), (2, None)]
    unmatched_rows = [(1, "b"), (None, "a"), (3, "a"), (3, "a"), (None, None)]
    docs_df = with_clashing_columns(documents(spark, matched_rows + unmatched_rows))
    docs_df = docs_df.withColumn("doc_id", col("doc_id").cast("int"))
    for join_type, expected in (("semi", matched_rows), ("anti", unmatched_rows)):
        result_df = filter_documents_by_key(
            docs_df, fingerprint_documents(documents(spark, matched_rows)), join_type
        )
        assert_rows(result_df, with_clashing_columns(documents(spark, expected)))
