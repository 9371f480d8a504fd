"""Shared test helpers for building small DataFrames and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, spark_partition_id, when
from pyspark.sql.types import StructType

from skyledger.operators.frames import literal_table
from skyledger.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from skyledger.schemas import RAW_DAYS, STATIONS
from skyledger.sources.tables import TABLE_SCHEMAS, table_path

NAN = math.nan
INF = math.inf

# Force hot-key query plans with many partitions, even for small test tables.
HOT_KEY_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NO_BROADCAST_SETTINGS = {
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as 'sf0.01'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def day(number: int) -> date:
    """Return the date `number` days after 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=int(number))


def instant(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 2026-01-01 00:00 UTC."""
    return datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples."""
    return literal_table(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def reading(
    station_id, obs_date, high=None, low=None, mean=None, rain=None, wind=None, sun=None
) -> tuple:
    """Build a raw daily row. Omitted measures default to null."""
    return station_id, obs_date, high, low, mean, rain, wind, sun


def raw_table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of raw daily readings."""
    return table(spark, RAW_DAYS, rows)


def station_row(
    station_id, latitude, longitude, district=None, zone=None, start=None
) -> tuple:
    """Build a row of the stations table."""
    return (
        station_id,
        f"Station {station_id}",
        district,
        latitude,
        longitude,
        None,
        zone,
        start,
    )


def stations_table(spark: SparkSession, station_args: Iterable[Sequence]) -> DataFrame:
    """Build a stations DataFrame from tuples of `station_row` arguments."""
    return table(spark, STATIONS, [station_row(*args) for args in station_args])


def inject_task_failure(df: DataFrame, column: str) -> DataFrame:
    """Return a DataFrame that raises an error inside a task when `column` is evaluated."""
    error = raise_error("failed on purpose")
    return df.repartition(2).withColumn(
        column, when(spark_partition_id() < 0, col(column)).otherwise(error)
    )


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples, in order, converting timezone-aware timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result))
    return [tuple(map(_normalise_value, row)) for row in result]


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple, float_columns: set[int]) -> list:
    """Sort by non-float columns first so that rounding errors cannot reorder keyed rows."""
    column_order = sorted(range(len(row)), key=float_columns.__contains__)
    return [(row[i] is None, row[i] is not None and row[i]) for i in column_order]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results contain the same rows, including duplicates, ignoring order."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    float_columns = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }
    for rows in (actual, expected):
        rows.sort(key=lambda row: _sort_key(row, float_columns))
    for actual_row, expected_row in zip(actual, expected):
        matches = actual_row == expected_row or all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        )
        assert matches and len(actual_row) == len(
            expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a result has the columns and rows that DuckDB gives for a statement."""
    expected = run_duckdb(sql, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, expected)
