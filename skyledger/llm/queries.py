"""Predefined corpus queries. Each applies one operator to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    count,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from skyledger.llm.decontamination import Decontaminator
from skyledger.llm.embeddings import EmbeddingDeduplicator
from skyledger.llm.extraction import extract_main_text
from skyledger.llm.jaccard import JaccardJoin
from skyledger.llm.licenses import LicenseScanner
from skyledger.llm.mixing import Mixer
from skyledger.llm.quality import QualityModel, fit_quality_model
from skyledger.llm.sharding import Sharder, stored_bytes
from skyledger.llm.tables import read_corpus_table
from skyledger.llm.token_files import read_tokens, write_tokens
from skyledger.llm.tokenizing import tokenizer_file
from skyledger.llm.urls import UrlRule, UrlFilter
from skyledger.operators.skew import materialise_lookup
from skyledger.storage import materialize, new_folder_path

QUALITY_THRESHOLD = 0.7
SOURCE_MIXER = Mixer(weights=(5, 2, 1), share=1.0, max_epochs=3)
TOKENIZER = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the classifier on the labels in `data_dir`, excluding the holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def token_digests(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files, by default to the shared directory, and summarise their contents."""
    output_dir = output_dir or new_folder_path(docs.sparkSession, "tokens")
    write_tokens(docs, output_dir, tokenizer_file(TOKENIZER), end_id=0)
    return read_tokens(docs.sparkSession, output_dir, packed=True).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 4-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(width=4, threshold=0.85).groups(docs)


def token_id_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and return each document's offset, token count and checksum."""
    return token_digests(read_corpus_table(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the holdout labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = train_quality_model(docs, data_dir).score()
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 13-grams that also occur in benchmark items."""
    overlap = Decontaminator().overlap(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def hash_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards of at most 64 MiB and read back their shard assignments."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded_docs = Sharder(max_bytes=64 << 20).write(
        docs, new_folder_path(spark, "shards")
    )
    assignments = materialize(
        sharded_docs.select("doc_id", "shard", stored_bytes().alias("n_bytes"))
    )
    shard_stats = assignments.groupBy("shard").agg(
        count("*").alias("shard_documents"), F.sum("n_bytes").alias("shard_bytes")
    )
    return assignments.join(materialise_lookup(shard_stats), "shard").select(
        "doc_id", "n_bytes", "shard", "shard_documents", "shard_bytes"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to term matching."""
    decisions = UrlFilter(URL_RULES).judge(read_corpus_table(spark, data_dir, "pages"))
    return decisions.withColumn("terms", array_join("terms", ","))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's matched licences, maximum coverage and character spans."""
    scanned = LicenseScanner().scan(read_corpus_table(spark, data_dir, "documents"))
    spans = transform(
        "matches",
        lambda m: format_string("%s:%d-%d", m["license"], m["start"], m["end"]),
    )
    return scanned.select(
        "doc_id",
        size("matches").cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
        array_join(spans, ",").alias("spans"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with round-robin source weights of 5, 2, 1."""
    allocations = SOURCE_MIXER.allot(read_corpus_table(spark, data_dir, "documents"))
    sampled_size = (col("copies") * col("size")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors with cosine similarity >= 0.93 and flag the first of each group."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    groups = EmbeddingDeduplicator(threshold=0.93).groups(embeddings)
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
