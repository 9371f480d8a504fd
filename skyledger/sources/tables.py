"""Readers for input tables and CSV folders, always with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.operators.frames import ensure_min_parallelism

TABLE_SCHEMAS = {
    "stations": schemas.STATIONS,
    "daily_weather": schemas.RAW_DAYS,
    "daily_revisions": schemas.REVISIONS,
    "archive_responses": schemas.RESPONSES,
    "raw_csv_files": schemas.CSV_FILES,
    "check_rules": schemas.CHECK_RULES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of input table `name`, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables named in `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_payloads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw payloads, partitioned so that even a small one is parsed on all cores."""
    return ensure_min_parallelism(read_table(spark, data_dir, name))


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files whose header matches the column names and order of `schema`.

    Fails fast on a header mismatch or malformed value. By default Spark would read such a value as
    null, and median imputation during cleaning would then mask the corruption.
    """
    return spark.read.csv(
        folder, schema=schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
