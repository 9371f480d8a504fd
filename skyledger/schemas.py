"""Column names and schemas for the tables and files shared between jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STATION_KEY = ("station_id",)
STATION_DAY_KEY = ("station_id", "date")
STATION_MONTH_KEY = ("station_id", "year", "month")

TEMP_MAX = "temperature_2m_max"
TEMP_MIN = "temperature_2m_min"
TEMP_MEAN = "temperature_2m_mean"
RAIN = "precipitation_sum"
WIND = "wind_speed_10m_max"
SUNSHINE = "sunshine_hours"
SUNSHINE_SECONDS = "sunshine_duration"

TEMPERATURES = (TEMP_MAX, TEMP_MIN, TEMP_MEAN)
MEASURES = (*TEMPERATURES, RAIN, WIND, SUNSHINE)
# The archive API returns the same measures, but reports sunshine in seconds.
ARCHIVE_VARIABLES = (*TEMPERATURES, RAIN, WIND, SUNSHINE_SECONDS)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_STATION_ID = _fields(LongType(), "station_id")

STATIONS = StructType(
    _STATION_ID
    + _fields(StringType(), "station_name", "district")
    + _fields(DoubleType(), "latitude", "longitude", "elevation")
    + _fields(StringType(), "timezone")
    + _fields(DateType(), "start_date")
)

RAW_DAYS = StructType(
    _STATION_ID + _fields(DateType(), "date") + _fields(DoubleType(), *MEASURES)
)

REVISIONS = StructType(
    _fields(LongType(), "revision_id")
    + RAW_DAYS.fields
    + _fields(TimestampType(), "issued_at", "received_at")
)

RESPONSES = StructType(
    _fields(LongType(), "response_id", "station_id")
    + _fields(TimestampType(), "fetched_at")
    + _fields(IntegerType(), "elapsed_ms", "http_status")
    + _fields(StringType(), "body")
)

CSV_FILES = StructType(
    _STATION_ID
    + _fields(TimestampType(), "written_at")
    + _fields(StringType(), "content")
)

CHECK_RULES = StructType(
    _fields(LongType(), "rule_id")
    + _fields(StringType(), "table_name", "column_name", "check_kind")
    + _fields(BooleanType(), "per_station")
    + _fields(ArrayType(StringType()), "accepted")
)

ENRICHED_DAYS = StructType(
    RAW_DAYS.fields
    + _fields(IntegerType(), "year", "month", "day")
    + _fields(StringType(), "month_name")
    + _fields(IntegerType(), "weekday")
    + _fields(StringType(), "season")
    + _fields(DoubleType(), "temp_range")
    + _fields(StringType(), "rain_category")
)

# The published summaries use Spanish names for their metric columns.
_SUMMARY_METRIC_FIELDS = [
    *_fields(DoubleType(), "temp_media", "temp_max", "temp_min", "precipitacion_total"),
    *_fields(LongType(), "dias_con_lluvia"),
]

MONTHLY_SUMMARY = StructType(
    _STATION_ID
    + _fields(IntegerType(), "year", "month")
    + _fields(StringType(), "month_name")
    + _SUMMARY_METRIC_FIELDS
    + _fields(DoubleType(), "horas_sol_media")
)

SEASONAL_SUMMARY = StructType(
    _STATION_ID + _fields(StringType(), "season") + _SUMMARY_METRIC_FIELDS
)
