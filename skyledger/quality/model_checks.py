"""The 19 data quality checks on the four warehouse models, and reports of failing station-days."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnull, lit, when

from skyledger.functions.calendar import SEASONS
from skyledger.functions.weather import RAIN_CATEGORIES
from skyledger.operators.frames import literal_table, union_all
from skyledger.operators.models import INTERMEDIATE, SHORT_NAMES, STAGING
from skyledger.operators.skew import HotKeys
from skyledger.quality.rules import ACCEPTED_VALUES, NOT_NULL, UNIQUE, run_rules
from skyledger.schemas import CHECK_RULES, STATION_DAY_KEY

_NOT_NULL_COLUMNS = {
    "staging": ("date", "temp_max", "temp_min", "precipitation_sum"),
    "intermediate": ("date", "season", "rain_category", "temp_range"),
    "monthly_mart": ("year", "month", "temp_media", "precipitacion_total"),
    "seasonal_mart": ("season",),
}
_UNIQUE_PER_STATION = {
    "staging": "date",
    "intermediate": "date",
    "seasonal_mart": "season",
}
_ACCEPTED_VALUES_BY_COLUMN = {
    ("intermediate", "season"): SEASONS,
    ("intermediate", "rain_category"): RAIN_CATEGORIES,
    ("seasonal_mart", "season"): SEASONS,
}


def model_rules(spark: SparkSession) -> DataFrame:
    """Return the model checks as a DataFrame of rules."""
    rules = [
        (model, column, NOT_NULL, False, None)
        for model, columns in _NOT_NULL_COLUMNS.items()
        for column in columns
    ]
    rules += [
        (*model_column, UNIQUE, True, None)
        for model_column in _UNIQUE_PER_STATION.items()
    ]
    rules += [
        (*model_column, ACCEPTED_VALUES, False, values)
        for model_column, values in _ACCEPTED_VALUES_BY_COLUMN.items()
    ]
    rule_rows = ((rule_id, *rule) for rule_id, rule in enumerate(rules, start=1))
    return literal_table(spark, rule_rows, CHECK_RULES)


def build_check_report(
    spark: SparkSession, models: Mapping[str, DataFrame]
) -> DataFrame:
    """Run all model checks. A check on a missing model or column is reported as not passed."""
    return run_rules(model_rules(spark), models).select(
        col("table_name").alias("model"),
        "column_name",
        "check_kind",
        "failures",
        (col("status") == "pass").alias("passed"),
    )


def count_nulls_per_day(raw: DataFrame) -> DataFrame:
    """Count null values per daily model, checked column and station-day."""

    def find_null_violations(model: str, df: DataFrame) -> DataFrame:
        null_column_names = (
            when(isnull(column), column) for column in _NOT_NULL_COLUMNS[model]
        )
        failed_column = explode(array(*null_column_names)).alias("column_name")
        return df.select(
            lit(model).alias("model"), failed_column, *STATION_DAY_KEY
        ).dropna()

    staging_df = STAGING.apply(raw)
    models = {"staging": staging_df, "intermediate": INTERMEDIATE.apply(staging_df)}
    return (
        union_all(find_null_violations(model, df) for model, df in models.items())
        .groupBy("model", "column_name", *STATION_DAY_KEY)
        .agg(count("*").alias("null_rows"))
    )


def find_duplicate_days(raw: DataFrame) -> DataFrame:
    """Return the station-days with more than one row.

    `conflicting` flags those whose rows differ, which dropping exact duplicates would not resolve.
    """

    def count_versions(df: DataFrame) -> DataFrame:
        versions = df.groupBy(*STATION_DAY_KEY, *SHORT_NAMES.values()).count()
        return versions.groupBy(*STATION_DAY_KEY).agg(
            F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
        )

    staging_df = STAGING.apply(raw)
    daily_counts = HotKeys.find(staging_df, STATION_DAY_KEY).in_one_shuffle(
        staging_df, count_versions
    )
    duplicates = daily_counts.filter(col("row_count") > 1)
    return duplicates.withColumn("conflicting", col("distinct_rows") > 1)
