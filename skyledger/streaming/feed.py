"""Shared streaming utilities: a file source reader and a base class to start and replay jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.operators.revisions import split_by_arrival_time


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in a folder as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class FeedJob(ABC):
    """Base class for jobs that update tables in `folder` from a stream with the declared `schema`."""

    schema: StructType
    arrival_column: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the output tables. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the latest micro-batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint.

        With a trigger `interval` such as '5 minutes', the query runs until stopped. Otherwise it
        processes all available data and terminates.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def replay(self, events: DataFrame, deliveries: int = 3) -> DataFrame:
        """Replay recorded events in arrival order, in `deliveries` batches, and return the output.

        The query stops after each batch in its input folder and resumes from its checkpoint for the next.
        """
        input_folder = f"{self.folder}/inbox"
        for batch in split_by_arrival_time(events, self.arrival_column, deliveries):
            batch.write.parquet(input_folder, mode="append")
            self.start(
                read_parquet_stream(self.spark, input_folder, self.schema)
            ).awaitTermination()
        return self.read()
