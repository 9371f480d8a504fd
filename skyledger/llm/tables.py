"""Read the input tables for the corpus queries."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.tables import table_path
from skyledger.storage import file_size

# Files in this size range may have a single row group but are too large to process on one core.
_REPARTITION_BYTE_RANGE = range(2 << 20, 256 << 20)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages` or `embeddings`, with all its columns.

    A table stored as a single small file is repartitioned to the default parallelism.
    """
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    if (file_size(spark, path) or 0) in _REPARTITION_BYTE_RANGE:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
