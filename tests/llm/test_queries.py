"""Tests for the built-in corpus queries and the pipeline, on sample data and edge cases."""

import html
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm import duckdb_sql, queries
from skyledger.llm.tables import read_corpus_table
from skyledger.llm.tokenizing import tokenizer_file
from skyledger.sources.tables import table_path
from skyledger.storage import materialize
from tests.llm.support import assert_matches_sql, with_clashing_columns
from tests.support import assert_rows, collect_rows, sample_dir

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
QUERIES = [
    queries.ngram_jaccard_join,
    queries.token_id_output,
    queries.quality_classifier,
    queries.benchmark_decontamination,
    queries.hash_sharding,
    queries.url_filter,
    queries.license_scan,
    queries.source_mixing,
    queries.html_extraction,
    queries.embedding_near_dedup,
    corpus_pipeline.run,
]


def sample_table(name, scale_factor="sf0.01"):
    return pq.read_table(table_path(sample_dir(scale_factor), name))


def compute_digests(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    offset = 0
    for doc in sorted(
        docs, key=lambda doc: (doc["doc_id"] is None, doc["doc_id"] or 0)
    ):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0]
        yield doc["doc_id"], offset, len(ids), zlib.crc32(
            np.array(ids, "<u4").tobytes()
        )
        offset += len(ids)


@pytest.mark.parametrize(
    "name", ["ngram_jaccard_join", "benchmark_decontamination", "embedding_near_dedup"]
)
def test_results_match_reference_sql(spark, name):
    data_dir = sample_dir("sf0.01")
    sql = getattr(duckdb_sql, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(queries, name)(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_produce_empty_results(spark, tmp_path, query):
    for name in TABLES:
        pq.write_table(sample_table(name).slice(0, 0), table_path(str(tmp_path), name))
    assert query(spark, str(tmp_path)).collect() == []


def test_quality_classifier_is_accurate_without_label_leakage(spark, tmp_path):
    labels = sample_table("labels").to_pylist()
    held_out_ids = {
        row["doc_id"] for row in labels if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out_ids)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(sample_table("documents"), tmp_path / "documents.parquet")

    scored = collect_rows(queries.quality_classifier(spark, sample_dir("sf0.01")))
    assert_rows(
        queries.quality_classifier(spark, str(tmp_path)), scored, tolerance=1e-6
    )
    predictions = {
        doc_id: prediction
        for doc_id, is_held_out, _, prediction in scored
        if is_held_out
    }
    ground_truth = {row["doc_id"]: row["quality"] for row in labels}
    assert (
        np.mean(
            [predictions[doc_id] == ground_truth[doc_id] for doc_id in held_out_ids]
        )
        >= 0.97
    )


def test_extracted_text_matches_article_element(spark):
    expected = []
    for page in sample_table("pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:h1|p|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.html_extraction(spark, sample_dir("sf0.01")), expected)


def test_license_counts_match_regex_search(spark):
    notice_pattern = re.compile("(?i)(licensed|released) under|all rights reserved")
    docs = sample_table("documents").to_pylist()
    expected = [
        (doc["doc_id"], len(notice_pattern.findall(doc["text"]))) for doc in docs
    ]
    result = queries.license_scan(spark, sample_dir("sf0.01"))
    assert_rows(result.select("doc_id", "n_matches"), expected)


def run_pipeline_stages(spark, data_dir):
    """Run the pipeline and return the output rows of each stage."""
    docs = with_clashing_columns(read_corpus_table(spark, data_dir, "documents"))
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.toArrow().to_pylist())
    return results


def test_every_pipeline_stage_takes_effect(spark):
    data_dir = sample_dir("sf0.01")
    filtered, deduplicated, decontaminated, mixed, tokens = run_pipeline_stages(
        spark, data_dir
    )
    ids = [
        {doc["doc_id"] for doc in docs}
        for docs in (filtered, deduplicated, decontaminated, mixed)
    ]
    assert (
        set(sample_table("documents")["doc_id"].to_pylist())
        > ids[0]
        > ids[1]
        > ids[2]
        > ids[3]
    )
    assert len({doc["text"] for doc in deduplicated}) == len(deduplicated)
    contaminated = queries.benchmark_decontamination(spark, data_dir).filter(
        "contaminated"
    )
    assert ids[2] == ids[1] - {row.doc_id for row in contaminated.collect()}
    words_before, words_after = (
        sum(len(doc["text"].split()) for doc in docs)
        for docs in (decontaminated, mixed)
    )
    assert len(mixed) > len(ids[3]) and words_after == pytest.approx(
        words_before, rel=0.03
    )
    assert_rows([tuple(row.values()) for row in tokens], compute_digests(mixed))


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    long_text = " ".join(f"w{n % 977}" for n in range(100_000))
    retained_rows = [
        (1, None),
        (2, ""),
        (3, "said twice"),
        (4, long_text),
        (None, "without an id"),
    ]
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*retained_rows, (3, "said twice")]
    ]
    schema = sample_table("documents").schema
    pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / "documents.parquet")
    pq.write_table(sample_table("labels").slice(0, 0), tmp_path / "labels.parquet")
    pq.write_table(sample_table("benchmark"), tmp_path / "benchmark.parquet")
    tokens = run_pipeline_stages(spark, str(tmp_path))[-1]
    assert_rows([tuple(row.values()) for row in tokens], compute_digests(rows[:-1]))
