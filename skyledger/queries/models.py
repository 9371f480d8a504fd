"""Warehouse models and their data quality checks, built directly on the raw daily table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import storage
from skyledger.plans import models
from skyledger.plans.transform import DAILY_TABLE
from skyledger.plans.workspace import Workspace
from skyledger.queries import duckdb_sql as sql
from skyledger.sinks.warehouse import Warehouse
from skyledger.sources.tables import table_path


def _create_source_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a fresh warehouse with the input registered as its external raw daily table."""
    warehouse = Workspace.fresh(spark, "models").warehouse
    source_path = storage.qualify_path(spark, table_path(data_dir, "daily_weather"))
    warehouse.create_table(
        DAILY_TABLE, spark.read.parquet(source_path).schema, source_path
    )
    return warehouse


def staging_daily_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view: non-null dates, short names, zero-filled copies of two measures."""
    warehouse = _create_source_warehouse(spark, data_dir)
    models.publish_views(warehouse)
    return warehouse.read(models.STAGING_VIEW)


_SHORT_TEMPERATURES = sql.format_each(
    "temperature_2m_{0} AS temp_{0}", ("max", "min", "mean")
)

STAGING_DAILY_MODEL_SQL = f"""
    SELECT station_id, date, {_SHORT_TEMPERATURES}, precipitation_sum,
           wind_speed_10m_max AS wind_speed_max, sunshine_hours,
           ifnull(temp_mean, 0) AS temp_mean_clean,
           ifnull(precipitation_sum, 0) AS precipitation_clean
    FROM {sql.DATED_DAYS}
"""


def intermediate_daily_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the intermediate view: staging rows with date parts, season and rain category."""
    warehouse = _create_source_warehouse(spark, data_dir)
    models.publish_views(warehouse)
    return warehouse.read(models.INTERMEDIATE_VIEW)


INTERMEDIATE_DAILY_MODEL_SQL = f"""
    SELECT station_id, date, {_SHORT_TEMPERATURES}, precipitation_sum,
           ifnull(precipitation_sum, 0) AS precipitation_clean,
           wind_speed_10m_max AS wind_speed_max, sunshine_hours, year, month, day,
           dayofweek(date)::INT AS weekday, month_name[:3] AS month_name, season,
           {sql.temp_range(sql.HALF_AWAY)} AS temp_range,
           {sql.rain_category("precipitation_clean")} AS rain_category
    FROM {sql.enrich_days_sql(sql.DATED_DAYS)}
"""


def build_layered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both views and both marts, and return the monthly mart."""
    warehouse = _create_source_warehouse(spark, data_dir)
    models.build_models(warehouse)
    return warehouse.read(models.MONTHLY_MART)


BUILD_LAYERED_MODELS_SQL = f"SELECT * FROM {sql.monthly(sql.RAW_DAYS, sql.HALF_AWAY)}"


def seasonal_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish seasonal metrics per station from raw rows, without deduplication or imputation."""
    warehouse = _create_source_warehouse(spark, data_dir)
    models.publish_views(warehouse)
    models.rebuild_mart(warehouse, models.SEASONAL_MART)
    return warehouse.read(models.SEASONAL_MART)


SEASONAL_MART_SQL = f"SELECT * FROM {sql.seasonal(sql.DATED_DAYS, sql.HALF_AWAY)}"


def run_model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four models, run their 19 data quality checks and return the results."""
    warehouse = _create_source_warehouse(spark, data_dir)
    models.build_models(warehouse)
    models.check_models(warehouse)
    return warehouse.read(models.CHECK_RESULTS)


# Failure-count SQL template per check type, where {0} is the model and {1} is the column.
_FAILURES = {
    "not_null": "SELECT count(*) - count({1}) FROM {0}",
    "unique": """SELECT count(*) FROM (
        SELECT 1 FROM {0} GROUP BY station_id, {1} HAVING count({1}) > 1)""",
    "accepted_values": """SELECT count(DISTINCT {1}) FROM {0} WHERE {1} NOT IN (
        'Invierno', 'Primavera', 'Verano', 'Otoño',
        'Sin lluvia', 'Inapreciable', 'Lluvia débil', 'Lluvia moderada', 'Lluvia intensa')""",
}
_CHECKED_COLUMNS = {
    ("not_null", "staging"): "date temp_max temp_min precipitation_sum",
    ("not_null", "intermediate"): "date season rain_category temp_range",
    ("not_null", "monthly_mart"): "year month temp_media precipitacion_total",
    ("not_null", "seasonal_mart"): "season",
    ("unique", "staging"): "date",
    ("unique", "intermediate"): "date",
    ("unique", "seasonal_mart"): "season",
    ("accepted_values", "intermediate"): "season rain_category",
    ("accepted_values", "seasonal_mart"): "season",
}
_CHECK_ROWS = " UNION ALL ".join(
    f"SELECT '{model}', '{column}', '{kind}', ({_FAILURES[kind]})".format(model, column)
    for (kind, model), columns in _CHECKED_COLUMNS.items()
    for column in columns.split()
)

RUN_MODEL_CHECKS_SQL = f"""
    WITH staging AS ({STAGING_DAILY_MODEL_SQL}), intermediate AS ({INTERMEDIATE_DAILY_MODEL_SQL}),
         monthly_mart AS ({BUILD_LAYERED_MODELS_SQL}), seasonal_mart AS ({SEASONAL_MART_SQL})
    SELECT *, failures = 0 AS passed
    FROM ({_CHECK_ROWS}) checks (model, column_name, check_kind, failures)
"""
