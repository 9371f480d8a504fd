"""Partitioning schemes and partitioned Parquet tables, including an append-only table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegerType, StructField, StructType

from skyledger import storage
from skyledger.functions.calendar import SECONDS_PER_DAY
from skyledger.operators.frames import cached


@dataclass(frozen=True)
class Partitioning:
    """A partition column name and the SQL expression that derives its value."""

    name: str
    expression: str

    def column(self) -> Column:
        """Return the partition value as an integer column."""
        return expr(self.expression).cast("int").alias(self.name)


def by_month_of(date_expr: str) -> Partitioning:
    """Partition by month as yyyyMM (e.g. 202401), with null dates in partition 0."""
    return Partitioning(
        "year_month", f"coalesce(year({date_expr}) * 100 + month({date_expr}), 0)"
    )


def by_year_of(date_expr: str) -> Partitioning:
    """Partition by the year of a date expression, for tables with few rows per month."""
    return Partitioning("calendar_year", f"coalesce(year({date_expr}), 0)")


# For summary tables, which have a `year` column but no date column.
BY_YEAR = Partitioning("calendar_year", "year")


def by_week_of(timestamp_expr: str) -> Partitioning:
    """Partition a timestamp into seven-day intervals, independent of the session time zone."""
    return Partitioning(
        "week", f"floor(unix_seconds({timestamp_expr}) / {7 * SECONDS_PER_DAY})"
    )


def by_station(num_buckets: int) -> Partitioning:
    """Hash-partition by `station_id` into a fixed number of buckets."""
    return Partitioning("station_bucket", f"pmod(xxhash64(station_id), {num_buckets})")


@dataclass(frozen=True)
class PartitionedTable:
    """A table stored in `folder`, empty until the first write. Supports one writer at a time."""

    spark: SparkSession
    folder: str
    schema: StructType
    partitioning: Partitioning

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in `df`, such as months, years or buckets."""
        partitions_df = df.select(self.partitioning.column()).distinct()
        return [partition for (partition,) in partitions_df.collect()]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        return (
            df.select(*self.schema.names, self.partitioning.column())
            .hint("rebalance", self.partitioning.name)
            .write.partitionBy(self.partitioning.name)
        )


class AppendOnlyTable(PartitionedTable):
    """An append-only table with idempotent inserts: retrying a partial append completes it."""

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table, or prune the scan to the given partitions."""
        storage.make_folder(self.spark, self.folder)
        partition_col = self.partitioning.name
        stored_schema = StructType(
            [*self.schema, StructField(partition_col, IntegerType())]
        )
        df = self.spark.read.schema(stored_schema).parquet(self.folder)
        if partitions is not None:
            df = df.filter(col(partition_col).isin(*partitions))
        return df.drop(partition_col)

    def insert_new(self, df: DataFrame, keys: Sequence[str]) -> list[int]:
        """Append rows whose keys are not in the table, and return all partition values in `df`.

        Rows with the same key must belong to the same partition.
        """
        with cached(df):
            batch_partitions = self.partitions_of(df)
            # Semi-join against the small incoming batch first to avoid shuffling all stored keys.
            existing_df = self.read(batch_partitions).join(df, list(keys), "left_semi")
            new_df = df.join(existing_df, list(keys), "left_anti")
            self._writer(new_df).parquet(self.folder, mode="append")
        return batch_partitions
