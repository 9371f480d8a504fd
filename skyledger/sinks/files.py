"""File writers that overwrite a folder and count the rows in the same pass."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import count


def write_and_count(
    rows: DataFrame, write_fn: Callable[[DataFrameWriter], None]
) -> int:
    """Call `write_fn` with the DataFrameWriter for `rows` and return the number of rows written."""
    observation = Observation()
    write_fn(rows.observe(observation, count("*").alias("rows")).write)
    return observation.get["rows"]


def write_csv(rows: DataFrame, folder: str) -> int:
    """Write `rows` as CSV with headers, overwriting `folder`, and return the row count."""
    return write_and_count(
        rows, lambda writer: writer.csv(folder, mode="overwrite", header=True)
    )


def write_parquet(rows: DataFrame, folder: str) -> int:
    """Write `rows` as Parquet, overwriting `folder`, and return the row count."""
    return write_and_count(
        rows, lambda writer: writer.parquet(folder, mode="overwrite")
    )
