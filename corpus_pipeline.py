"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mix, encode.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the input table directory and
`docs` is the previous stage's output. All stages but the last return the columns of `documents`.

Every stage processes texts of any length without truncation, treats rows with a null id like any
other, returns an empty result for empty input, and is unaffected by extra columns of any name.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.decontamination import Decontaminator
from skyledger.llm.jaccard import JaccardJoin
from skyledger.llm.queries import (
    QUALITY_THRESHOLD,
    SOURCE_MIXER,
    token_digests,
    train_quality_model,
)
from skyledger.llm.tables import read_corpus_table
from skyledger.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, keep all rows.

    Null text is scored as empty text. Duplicate rows are either all kept or all dropped.
    """
    return train_quality_model(docs, sf_dir).keep(docs, QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping each group's smallest id.

    Duplicate rows are reduced to one. Texts with no words are never grouped, so all are kept.
    """
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Texts with no words are kept. Duplicate rows are either all kept or all dropped.
    """
    return Decontaminator().clean(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, returning each zero to three times.

    A null source is treated as a separate source. Upsampled copies keep the original document id.
    """
    return SOURCE_MIXER.mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids to a new `tokens_*` directory under the shared directory.

    Return each row's location, length and checksum in the files. Null text is encoded as only the
    end token id.
    """
    return token_digests(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_id_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
