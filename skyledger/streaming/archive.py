"""Streaming ingestion of archive API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from skyledger import storage
from skyledger.operators.frames import cached, ensure_min_parallelism
from skyledger.schemas import RAW_DAYS, RESPONSES
from skyledger.sources.documents import unpack_days, validate_responses
from skyledger.streaming.feed import FeedJob

_SCHEMAS = {
    "days": StructType(
        [RESPONSES["response_id"], StructField("position", IntegerType()), *RAW_DAYS]
    ),
    "quarantine": StructType([*RESPONSES, StructField("reason", StringType())]),
}


class ArchiveIngest(FeedJob):
    """Appends daily records from valid responses to `days`, and invalid responses to `quarantine`.

    Both tables are partitioned by batch ID, so a reprocessed batch overwrites its own partition.
    """

    schema = RESPONSES
    arrival_column = "fetched_at"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Validate a micro-batch once and write to both output tables."""
        with cached(validate_responses(ensure_min_parallelism(batch))) as validated:
            invalid = validated.filter(col("verdict") != "ok")
            outputs = {
                "days": unpack_days(validated),
                "quarantine": invalid.withColumnsRenamed(
                    {"verdict": "reason", "rejected": "body"}
                ),
            }
            for table, df in outputs.items():
                folder = f"{self.folder}/{table}/batch={batch_id}"
                df.select(*_SCHEMAS[table].names).write.parquet(
                    folder, mode="overwrite"
                )

    def read(self) -> DataFrame:
        """Read the ingested daily records."""
        return self._read("days")

    def read_quarantine(self) -> DataFrame:
        """Read the invalid responses, each with its `reason`."""
        return self._read("quarantine")

    def _read(self, table: str) -> DataFrame:
        folder = storage.make_folder(self.spark, f"{self.folder}/{table}")
        return self.spark.read.schema(_SCHEMAS[table]).parquet(folder).drop("batch")
