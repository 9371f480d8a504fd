"""Parse and validate landed CSV files, each of which has its own header.

Spark's CSV reader assumes the same column order in all files. Here the order varies, so each line
is split into cells, which are mapped to columns by the file's header and cast to the declared schema.
Each file is accepted or rejected as a whole, based on the most severe error in any of its lines.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_remove,
    array_size,
    col,
    concat,
    count,
    get,
    isnull,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)
from pyspark.sql.types import DateType, DoubleType, StructType

from skyledger.functions.numeric import finite_or_null
from skyledger.functions.text import parse_decimal, parse_iso_date
from skyledger.functions.weather import finite_measures
from skyledger.operators.frames import compute_once
from skyledger.schemas import MEASURES, RAW_DAYS, SUNSHINE, SUNSHINE_SECONDS

# Expected schema of each file. The station ID is derived from the file path.
FILE_SCHEMA = StructType([field for field in RAW_DAYS if field.name != "station_id"])
# Ordered from most to least severe.
VALIDATION_STATUSES = (
    "empty",
    "missing_column",
    "ragged_line",
    "bad_date",
    "bad_number",
    "ok",
)

_PARSERS = {DateType(): parse_iso_date, DoubleType(): parse_decimal}
_NULL_MARKERS = ("", "NaN")

# A cell may start with a quoted section, in which commas, newlines and doubled quotes are literal.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_LINE_PATTERN = f"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files named `<station id>.csv` in a folder as rows of `schemas.CSV_FILES`."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    )
    return files.select(
        regexp_extract("path", r"([^/]*)\.csv$", 1).cast("long").alias("station_id"),
        col("modificationTime").alias("written_at"),
        col("content").cast("string"),
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each file's lines against `FILE_SCHEMA`, for `validate_files` and `extract_valid_days`.

    The header is line 0. An empty file produces a single row with a null `line_number`.
    """
    header_names = col("names")
    in_seconds = array_contains(header_names, SUNSHINE_SECONDS)
    source_names = {name: lit(name) for name in FILE_SCHEMA.names}
    source_names[SUNSHINE] = when(in_seconds, SUNSHINE_SECONDS).otherwise(SUNSHINE)
    column_indices = (
        array_position(header_names, name).cast("int") - 1
        for name in source_names.values()
    )

    lines = (
        compute_once(files, "lines", _split_lines(col("content")))
        .withColumn("names", transform(_split_cells(get("lines", 0)), _normalise_name))
        .select(
            "station_id",
            "lines",
            array_join(header_names, ",").alias("header"),
            array_size(header_names).alias("width"),
            array(*column_indices).alias("places"),
            in_seconds.alias("in_seconds"),
        )
        .select("*", posexplode_outer("lines").alias("line_number", "line"))
        .withColumn("cells", _split_cells(col("line")))
    )
    raw_columns = {
        f"{name}_text": _unquote(get("cells", col("places")[index]))
        for index, name in enumerate(FILE_SCHEMA.names)
    }
    typed_columns = {
        f.name: _PARSERS[f.dataType](col(f"{f.name}_text")) for f in FILE_SCHEMA
    }
    return (
        lines.withColumns(raw_columns)
        .withColumns(typed_columns)
        .select(
            *RAW_DAYS.names,
            "in_seconds",
            "line_number",
            when(col("line_number") == 0, col("header")).alias("header"),
            _line_status_index().alias("grade"),
        )
    )


def _split_lines(content: Column) -> Column:
    text = replace(regexp_replace(content, r"\A\x{FEFF}", ""), lit("\r\n"), lit("\n"))
    quote_aware_split = regexp_extract_all(text, lit(_LINE_PATTERN), 0)
    lines = when(content.contains('"'), quote_aware_split).otherwise(split(text, "\n"))
    return array_remove(lines, "")


def _split_cells(line: Column) -> Column:
    quote_aware_split = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CELL_PATTERN}),")
    )
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    return when(is_quoted, unquoted).otherwise(cell)


def _normalise_name(cell: Column) -> Column:
    return translate(lower(_unquote(cell)), " ", "_")


def _line_status_index() -> Column:
    """Return the index in `VALIDATION_STATUSES` of a line's most severe status."""

    def is_malformed(name: str) -> Column:
        return isnull(name) & ~col(f"{name}_text").isin(*_NULL_MARKERS)

    status_index = VALIDATION_STATUSES.index
    return (
        when(isnull("line_number"), status_index("empty"))
        .when(array_contains("places", -1), status_index("missing_column"))
        .when(col("line_number") == 0, status_index("ok"))
        .when(array_size("cells") != col("width"), status_index("ragged_line"))
        .when(is_malformed("date"), status_index("bad_date"))
        .when(reduce(or_, map(is_malformed, MEASURES)), status_index("bad_number"))
        .otherwise(status_index("ok"))
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's `verdict`, normalised `header` and, for valid files, `row_count`."""
    status = get(lit(list(VALIDATION_STATUSES)), F.min("grade"))
    return lines.groupBy("station_id").agg(
        status.alias("verdict"),
        F.max("header").alias("header"),
        when(status == "ok", count("*") - 1).alias("row_count"),
    )


def extract_valid_days(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the raw daily records from all files, excluding the `rejected` stations.

    Sunshine keeps its source unit, in either `sunshine_hours` or `sunshine_duration`, so that
    cleaning runs on the original values. `convert_sunshine` and `enrich` merge the two columns.
    """
    in_seconds = col("in_seconds")
    sunshine = finite_or_null(SUNSHINE)
    sunshine_columns = {
        SUNSHINE: when(~in_seconds, sunshine),
        SUNSHINE_SECONDS: when(in_seconds, sunshine),
    }
    return (
        lines.filter(col("line_number") > 0)
        .join(rejected.select("station_id"), "station_id", "left_anti")
        .withColumns(finite_measures() | sunshine_columns)
        .select(*RAW_DAYS.names, SUNSHINE_SECONDS)
    )
