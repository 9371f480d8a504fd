"""Small DataFrame helpers that steer Catalyst towards the intended query plan."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, explode, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.session import override_conf

T = TypeVar("T")

_RESIZE_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def compute_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    Catalyst inlines a regular column's expression into the filters and lambdas that reference it.
    Wrapping the expression in a generator prevents that.
    """
    return rows.withColumn(name, explode(array(value)))


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism only if the input has fewer partitions than that.

    The shuffle only pays off when rows are expensive to process, such as whole documents.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `position`.

    Spark applies the limit in each task before the shuffle, so groups can be of any size.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).where(col("position") <= n)


def sort_summary(summary_df: DataFrame, *order_by: str) -> DataFrame:
    """Sort the small result of an expensive stage without recomputing it.

    A global sort reads its input twice, once to sample range boundaries. Repartitioning first lets
    both reads use shuffle files, so the expensive stage runs only once.
    """
    return summary_df.repartition(*order_by).orderBy(*order_by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a `with` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    # By default cached plans keep every shuffle partition, so small data produces many tiny files.
    with override_conf(rows.sparkSession, {_RESIZE_CACHED_PARTITIONS: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small stages don't leave executors idle.

    Actions inherit the caller's job group and tags. If one fails, its error is raised after all
    have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
