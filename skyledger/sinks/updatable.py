"""Merge-on-read Parquet tables whose update cost scales with batch size, not table size.

Each batch is written as pending changes, which are merged with the base partitions at read time.
Periodic compaction rewrites partitions with enough pending changes. Files are immutable: each write
goes to a new folder and is committed by publishing a small version file (manifest) that lists it.
Updates are therefore atomic: an interruption leaves the table in either its old or its new state.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import LongType, StructField, StructType

from skyledger import storage
from skyledger.operators.frames import top_n_per_group, literal_table
from skyledger.operators.skew import join_lookup
from skyledger.sinks.partitioned import PartitionedTable

# Merges base rows with pending changes, which have an extra `version` column, into current rows.
Merge = Callable[[DataFrame, DataFrame], DataFrame]

# Minimum ratio of pending rows to base rows at which compaction rewrites a partition.
_COMPACTION_THRESHOLD = 0.1


def upsert_by_key(keys: Sequence[str]) -> Merge:
    """Build a merge function for tables with one row per key, keeping the latest batch's row."""

    def merge(base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_df = top_n_per_group(changes_df, keys, [desc("version")], 1).select(
            base_df.columns
        )
        return base_df.join(changes_df, list(keys), "anti").unionByName(latest_df)

    return merge


def replace_groups_by_key(keys: Sequence[str]) -> Merge:
    """Build a merge function that replaces all of a key's rows with those from its latest batch."""

    def merge(base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        max_versions_df = changes_df.groupBy(*keys).agg(
            F.max("version").alias("newest")
        )
        lookup_df, key_count = storage.materialize_with_count(max_versions_df)
        unchanged_df = join_lookup(base_df, lookup_df, key_count, keys, "anti")
        latest_df = join_lookup(changes_df, lookup_df, key_count, keys, "inner").filter(
            "version = newest"
        )
        return unchanged_df.unionByName(latest_df.select(base_df.columns))

    return merge


class _Version(NamedTuple):
    """Manifest of the folders in one table version, with paths relative to the table root."""

    number: int
    partitions: dict[int, str]
    changes: list[str]


@dataclass(frozen=True)
class UpdatableTable(PartitionedTable):
    """A merge-on-read table that applies pending changes to each partition using `merge`."""

    merge: Merge
    batches_per_compaction: int = 20

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, with all pending changes applied."""
        return self._rows(self._version(), partitions)

    def read_compacted(self) -> DataFrame:
        """Read the base partitions without applying pending changes."""
        return self._stored(self._version(), None)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self._publish(
            _Version(self._version().number + 1, self._write_partitions(df), [])
        )

    def update(self, df: DataFrame) -> None:
        """Commit a batch of changes, compacting once `batches_per_compaction` are pending."""
        version_number, partition_paths, change_paths = self._version()
        batch_df = df.withColumn("version", lit(version_number + 1).cast("long"))
        change_paths = [*change_paths, self._write_changes(batch_df)]
        self._publish(_Version(version_number + 1, partition_paths, change_paths))
        if len(change_paths) >= self.batches_per_compaction:
            self.compact(_COMPACTION_THRESHOLD)

    def compact(self, min_share: float = 0.0) -> None:
        """Compact partitions whose ratio of pending rows to base rows is at least `min_share`.

        The remaining changes stay pending and are consolidated into one folder.
        """
        version = self._version()
        if not version.changes:
            return
        changes_df = self._changes(version)
        pending_counts = self._sizes(changes_df)
        base_counts = self._sizes(self._stored(version, pending_counts))
        to_compact = [
            p
            for p, count in pending_counts.items()
            if count >= min_share * base_counts.get(p, 0)
        ]

        partition_paths = {
            p: path for p, path in version.partitions.items() if p not in to_compact
        }
        if to_compact:
            partition_paths |= self._write_partitions(self._rows(version, to_compact))
        remaining_df = changes_df.filter(
            ~self.partitioning.column().isin(to_compact)
        ).hint("rebalance")
        change_paths = (
            [self._write_changes(remaining_df)]
            if len(to_compact) < len(pending_counts)
            else []
        )
        self._publish(_Version(version.number + 1, partition_paths, change_paths))

    def superseded(self) -> list[str]:
        """List the folders and version files that the current version does not reference.

        A retention job may delete them when there are no active writers or readers of old versions.
        """

        def list_children(path: str) -> list[str]:
            entries = storage.list_names(self.spark, f"{self.folder}/{path}")
            return [f"{path}/{entry}" for entry in entries if entry[0] not in "._"]

        version_number, partition_paths, change_paths = self._version()
        active_paths = {
            _version_file(version_number),
            *partition_paths.values(),
            *change_paths,
        }
        base_paths = [
            path
            for parent in list_children("partitions")
            for path in list_children(parent)
        ]
        all_paths = [*base_paths, *list_children("changes"), *list_children("versions")]
        return [
            f"{self.folder}/{path}" for path in all_paths if path not in active_paths
        ]

    def _rows(self, version: _Version, partitions: Sequence[int] | None) -> DataFrame:
        base_df = self._stored(version, partitions)
        if not version.changes:
            return base_df
        changes_df = self._changes(version)
        if partitions is not None:
            changes_df = changes_df.filter(self.partitioning.column().isin(*partitions))
        return self.merge(base_df, changes_df).select(*self.schema.names)

    def _stored(self, version: _Version, partitions: Iterable[int] | None) -> DataFrame:
        to_read = version.partitions if partitions is None else partitions
        return self._scan(
            filter(None, map(version.partitions.get, to_read)), self.schema
        )

    def _changes(self, version: _Version) -> DataFrame:
        schema = StructType([*self.schema, StructField("version", LongType())])
        return self._scan(version.changes, schema)

    def _scan(self, relative_paths: Iterable[str], schema: StructType) -> DataFrame:
        if folders := [f"{self.folder}/{path}" for path in relative_paths]:
            return self.spark.read.schema(schema).parquet(*folders)
        return literal_table(self.spark, [], schema)

    def _sizes(self, df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(self.partitioning.column()).count().collect())

    def _write_changes(self, changes_df: DataFrame) -> str:
        path = f"changes/{storage.unique_name('batch')}"
        changes_df.select(*self.schema.names, "version").write.parquet(
            f"{self.folder}/{path}"
        )
        return path

    def _write_partitions(self, df: DataFrame) -> dict[int, str]:
        path = f"partitions/{storage.unique_name('write')}"
        self._writer(df).parquet(f"{self.folder}/{path}")
        entries = storage.list_names(self.spark, f"{self.folder}/{path}")
        return {
            int(entry.split("=")[1]): f"{path}/{entry}"
            for entry in entries
            if "=" in entry
        }

    def _version(self) -> _Version:
        names = storage.list_names(self.spark, f"{self.folder}/versions")
        if not (
            version_number := max(
                (int(name) for name in names if name.isdigit()), default=0
            )
        ):
            return _Version(0, {}, [])
        manifest = json.loads(
            storage.read_text_file(
                self.spark, f"{self.folder}/{_version_file(version_number)}"
            )
        )
        partition_paths = {int(p): path for p, path in manifest["partitions"].items()}
        return _Version(version_number, partition_paths, manifest["changes"])

    def _publish(self, version: _Version) -> None:
        manifest_path = f"{self.folder}/{_version_file(version.number)}"
        storage.publish_note(self.spark, manifest_path, json.dumps(version._asdict()))


def _version_file(version_number: int) -> str:
    return f"versions/{version_number:010d}"
