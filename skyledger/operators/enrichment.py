"""Derived columns added to each daily record in the processed files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from skyledger.functions.conventions import FILE_CONVENTIONS
from skyledger.functions.weather import finite_measures, sunshine_in_hours
from skyledger.schemas import RAIN, SUNSHINE, SUNSHINE_SECONDS, TEMP_MAX, TEMP_MIN


def convert_sunshine(daily_df: DataFrame) -> DataFrame:
    """Replace `sunshine_duration` (seconds), if present, with `sunshine_hours`.

    If both columns exist, such as after reading files with mixed schemas, rows with null seconds
    keep their existing hours.
    """
    if SUNSHINE_SECONDS not in daily_df.columns:
        return daily_df
    hours = sunshine_in_hours(col(SUNSHINE_SECONDS))
    if SUNSHINE in daily_df.columns:
        hours = coalesce(hours, SUNSHINE)
    return daily_df.withColumn(SUNSHINE, hours).drop(SUNSHINE_SECONDS)


def enrich(daily_df: DataFrame) -> DataFrame:
    """Add date parts, season, temperature range and rain category to every row.

    Nothing is dropped or imputed. A null date falls through to autumn and a null rain value to the
    heaviest category, so `clean` should usually run first.
    """
    attributes = FILE_CONVENTIONS.day_attributes_sql("date", TEMP_MAX, TEMP_MIN, RAIN)
    return (
        convert_sunshine(daily_df)
        .withColumns(finite_measures())
        .withColumns(
            {name: expr(expression) for name, expression in attributes.items()}
        )
    )
