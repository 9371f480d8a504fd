"""Warehouse tables and views in the Spark catalog, with atomic full refreshes."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import basename
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import storage
from skyledger.functions.numeric import quote_identifier
from skyledger.sinks.files import write_and_count

log = logging.getLogger(__name__)


class LoadError(Exception):
    """Raised when the target table is missing or incompatible with the load."""


class LoadTarget(Protocol):
    """A sink that supports full refreshes of existing tables."""

    def load(self, table: str, df: DataFrame) -> int:
        """Overwrite a table and return the number of rows written."""


def match_columns(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Reorder and rename columns to match the target table, comparing names case-insensitively."""
    actual, expected = (
        [name.upper() for name in names] for names in (df.columns, columns)
    )
    if sorted(actual) != sorted(expected):
        raise LoadError(
            f"table {table} has the columns {expected}, but the rows have {actual}"
        )
    return df.toDF(*actual).select(*map(quote_identifier, expected)).toDF(*columns)


@dataclass(frozen=True)
class Warehouse:
    """Manages tables such as `raw.daily_weather`, with data files stored under `folder`.

    Spark's built-in overwrite truncates a table before computing the new rows, so a failure loses
    data. Instead, each load writes a new version folder and then updates the table location in a
    single catalog operation. Previous versions are retained for in-flight queries.

    `prefix` is prepended to every database name so that several warehouses can share one catalog.
    """

    spark: SparkSession
    folder: str
    prefix: str = ""

    def full_name(self, table: str) -> str:
        """Return the prefixed catalog name of a table or view."""
        return self.prefix + table

    def has(self, table: str) -> bool:
        """Return whether a table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.full_name(table))

    def read(self, table: str) -> DataFrame:
        """Read a table or view, lowercasing its column names."""
        df = self.spark.table(self.full_name(table))
        return df.toDF(*(name.lower() for name in df.columns))

    def create_table(
        self, table: str, schema: StructType, location: str | None = None
    ) -> None:
        """Create a Parquet table if it does not exist.

        If `location` is given, register the existing files there. Otherwise use the table's latest
        successful load, if any, so that a lost catalog can be rebuilt.
        """
        if self.has(table):
            return
        self._create_database(table)
        self.spark.sql(
            f"CREATE TABLE {self.full_name(table)} ({schema.toNullable().toDDL()}) "
            f"USING parquet LOCATION {_sql_string_literal(location or self._last_load(table))}"
        )

    def load(self, table: str, df: DataFrame) -> int:
        """Overwrite an existing table, preserving its definition, and return the row count.

        Columns are matched by name, ignoring case. On failure, the existing data is left intact.
        """
        if not self.has(table):
            raise LoadError(f"table {table} does not exist")
        return self._replace_rows(
            table, match_columns(df, self.read(table).columns, table)
        )

    def publish_table(self, table: str, df: DataFrame) -> int:
        """Like `load`, but first create the table from the schema of `df` if it does not exist."""
        self.create_table(table, df.schema)
        return self.load(table, df)

    def publish_view(self, view: str, query: str) -> None:
        """Create or replace a permanent view."""
        self._create_database(view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(view)} AS {query}")

    def superseded_loads(self) -> list[str]:
        """List the folders of superseded and failed loads, for a retention job to delete.

        Excludes each table's latest successful load, any later loads (which may still be running)
        and its current location in the catalog.
        """
        return [
            folder
            for database in storage.list_names(self.spark, self.folder)
            for name in storage.list_names(self.spark, f"{self.folder}/{database}")
            for folder in self._superseded(f"{database}.{name}")
        ]

    def _superseded(self, table: str) -> list[str]:
        latest = self._last_complete(table)
        old_folders = [
            self._load_folder(table, v) for v in self._load_numbers(table) if v < latest
        ]
        if not self.has(table):
            return old_folders
        description = self.spark.sql(
            f"DESCRIBE EXTENDED {self.full_name(table)}"
        ).collect()
        location = {row.col_name: row.data_type for row in description}["Location"]
        return [
            folder for folder in old_folders if basename(folder) != basename(location)
        ]

    def _replace_rows(self, table: str, df: DataFrame) -> int:
        target = self.full_name(table)
        if self._is_partitioned(target):
            raise LoadError(
                f"table {table} is partitioned, so it cannot be switched in one step"
            )
        version = max(self._load_numbers(table), default=0) + 1
        location = _sql_string_literal(
            storage.make_folder(self.spark, self._load_folder(table, version))
        )

        # Write through a staging table so the files inherit the target's format, types and bucketing.
        staging_table = storage.unique_name(target)
        self.spark.sql(
            f"CREATE TABLE {staging_table} LIKE {target} LOCATION {location}"
        )
        try:
            row_count = write_and_count(
                df, lambda writer: writer.insertInto(staging_table)
            )
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")
        self.spark.sql(f"ALTER TABLE {target} SET LOCATION {location}")
        log.info("loaded %d rows into %s", row_count, target)
        return row_count

    def _is_partitioned(self, full_name: str) -> bool:
        description = self.spark.sql(f"DESCRIBE TABLE {full_name}").collect()
        return any(row.col_name.startswith("# Partition") for row in description)

    def _create_database(self, table: str) -> None:
        database, _ = table.split(".")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.full_name(database)} "
            f"LOCATION {_sql_string_literal(f'{self.folder}/{database}')}"
        )

    def _table_folder(self, table: str) -> str:
        return f"{self.folder}/{table.replace('.', '/')}"

    def _load_folder(self, table: str, version: int) -> str:
        return f"{self._table_folder(table)}/{version:06d}"

    def _load_numbers(self, table: str) -> list[int]:
        names = storage.list_names(self.spark, self._table_folder(table))
        return sorted(int(name) for name in names if name.isdigit())

    def _last_load(self, table: str) -> str:
        """Return the folder of the latest successful load, or an empty folder if there is none."""
        return storage.make_folder(
            self.spark, self._load_folder(table, self._last_complete(table))
        )

    def _last_complete(self, table: str) -> int:
        for version in reversed(self._load_numbers(table)):
            if storage.exists(
                self.spark, f"{self._load_folder(table, version)}/_SUCCESS"
            ):
                return version
        return 0


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
