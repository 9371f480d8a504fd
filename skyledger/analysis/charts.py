"""Datasets for the exploratory charts, and previews of the daily and monthly data.

Unless stated otherwise, `days` is the cleaned and enriched daily data, and `hot_keys` optionally
provides its precomputed hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
    zeroifnull,
)

from skyledger.functions.calendar import season_order
from skyledger.functions.weather import finite_measures
from skyledger.operators.frames import top_n_per_group
from skyledger.operators.ordering import apply_to_ordered_groups
from skyledger.operators.quantiles import Quantiles
from skyledger.operators.skew import HotKeys
from skyledger.schemas import MEASURES, RAIN, STATION_KEY, TEMP_MEAN

CHARTED_COLUMNS = ("date", "year", "month", "season", "rain_category", TEMP_MEAN, RAIN)

_QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
_WHISKER_IQR_MULTIPLIER = 1.5
_TOLERANCE = 1e-9


def temperature_series(
    days: DataFrame, keys: Sequence[str] = STATION_KEY, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return dated mean temperatures for the line chart, with a 1-based `position` by date."""
    points = days.filter(col("date").isNotNull()).select(*keys, "date", TEMP_MEAN)
    numbered = apply_to_ordered_groups(
        points,
        hot_keys or HotKeys.find(days, keys),
        ["date", TEMP_MEAN],
        lambda df, series: series.running_total(df, "position", lit(1)),
    )
    return numbered.select(*keys, "position", "date", TEMP_MEAN)


def climatology(days: DataFrame, keys: Sequence[str] = STATION_KEY) -> DataFrame:
    """Compute mean temperature by calendar month across all years, weighting rows equally."""
    return (
        days.filter(col("date").isNotNull())
        .groupBy(*keys, "month")
        .agg(count("*").alias("row_count"), avg(TEMP_MEAN).alias("mean_temperature"))
    )


def rainfall_by_year(days: DataFrame, keys: Sequence[str] = STATION_KEY) -> DataFrame:
    """Compute total precipitation by year, including partial years."""
    total = zeroifnull(F.sum(RAIN))
    return (
        days.filter(col("date").isNotNull())
        .groupBy(*keys, "year")
        .agg(count("*").alias("row_count"), total.alias("precipitation_total"))
    )


def rain_class_counts(days: DataFrame, keys: Sequence[str] = STATION_KEY) -> DataFrame:
    """Count days per rain category, with `position` 1 for the most frequent category."""
    frequency_window = Window.partitionBy(*keys).orderBy(
        desc("day_count"), "rain_category"
    )
    return (
        days.groupBy(*keys, "rain_category")
        .agg(count("*").alias("day_count"))
        .withColumn("position", row_number().over(frequency_window))
    )


def with_season_quartiles(
    days: DataFrame, keys: Sequence[str] = STATION_KEY, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add each season's mean temperature quartiles, computed across all years, and flag outliers.

    `side` is 'low' or 'high' for values more than 1.5 interquartile ranges below Q1 or above Q3,
    and null otherwise. Only the input columns needed by the charts are kept.
    """
    quartiles = Quantiles([*keys, "season"], [TEMP_MEAN], list(_QUARTILES.values()))
    hot_keys = hot_keys or HotKeys.find(days, keys)
    with_quartiles = hot_keys.route(
        days.select(*keys, *CHARTED_COLUMNS),
        ordinary=lambda df: quartiles.attach_to_small_groups(hot_keys.shuffle(df)),
        hot=quartiles.attach_to_large_groups,
    )
    value = col(TEMP_MEAN)
    q1 = col("q1")
    q3 = col("q3")
    margin = _WHISKER_IQR_MULTIPLIER * (q3 - q1) + _TOLERANCE
    side = when(value < q1 - margin, "low").when(value > q3 + margin, "high")
    quartile_cols = (
        quartiles.of(TEMP_MEAN, q).alias(name) for name, q in _QUARTILES.items()
    )
    return with_quartiles.select(*keys, *CHARTED_COLUMNS, *quartile_cols).withColumn(
        "side", side
    )


def season_boxes(boxed: DataFrame, keys: Sequence[str] = STATION_KEY) -> DataFrame:
    """Compute box plot statistics per season from the output of `with_season_quartiles`."""
    inlier_value = when(isnull("side"), col(TEMP_MEAN))
    return boxed.groupBy(*keys, "season", season_order().alias("season_order")).agg(
        count(TEMP_MEAN).alias("value_count"),
        *(F.max(name).alias(name) for name in _QUARTILES),
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        count("side").alias("outlier_count"),
    )


def season_outliers(boxed: DataFrame, keys: Sequence[str] = STATION_KEY) -> DataFrame:
    """Return the days flagged as outliers in the output of `with_season_quartiles`."""
    return boxed.filter(isnotnull("side")).select(
        *keys, "date", "season", TEMP_MEAN, "side"
    )


def get_earliest_days(
    raw: DataFrame, limit: int = 10, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Return the earliest raw rows per key. Measures break ties, and null dates sort last."""
    columns = ("date", *MEASURES)
    sort_order = [asc_nulls_last(name) for name in columns]
    earliest = top_n_per_group(
        raw.withColumns(finite_measures()), keys, sort_order, limit
    )
    return earliest.select(*keys, "position", *columns)


def latest_months(
    monthly: DataFrame, limit: int = 6, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Return the latest monthly summary rows per key, with `position` 1 for the oldest of them."""
    latest = top_n_per_group(monthly, keys, [desc("year"), desc("month")], limit)
    month_window = Window.partitionBy(*keys).orderBy("year", "month")
    return latest.withColumn("position", row_number().over(month_window))
