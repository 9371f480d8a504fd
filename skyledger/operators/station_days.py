"""Aggregation to one row per station and day, the input for per-station time series analyses.

The raw table has no unique key. After aggregation, a station has at most one row per calendar
day, so a window partitioned by station is safe however many raw rows the station had.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    row_number,
    unix_date,
    zeroifnull,
)

from skyledger.functions.weather import plausible_or_null
from skyledger.operators.skew import HotKeys
from skyledger.schemas import (
    RAIN,
    STATION_KEY,
    STATION_DAY_KEY,
    TEMP_MAX,
    TEMP_MEAN,
    TEMP_MIN,
)

# Maps each reading column to its aggregate function.
_Aggregators = dict[str, Callable[[str], Column]]


class DailyAggregation(NamedTuple):
    """A per-row expression (`reading`) and the function that aggregates it per day (`settles`).

    Aggregating a single value must return that value, because hot stations are aggregated twice.
    """

    reading: Column
    settles: Callable[[str], Column]


def _mean_of_distinct(name: str) -> Column:
    return expr(f"avg(DISTINCT {name})")


# How conflicting readings for one day are resolved. Exact duplicates never change the result.
_MEASURE_AGGREGATIONS = {
    "temperature": (TEMP_MEAN, _mean_of_distinct),
    "high": (TEMP_MAX, F.max),
    "low": (TEMP_MIN, F.min),
    "rain": (RAIN, F.max),
}


def aggregate_station_days(raw_df: DataFrame, *names: str) -> DataFrame:
    """Aggregate the named measures (`temperature`, `high`, `low`, `rain`) per dated station-day.

    Physically impossible readings are ignored; a measure is null if the day has no valid reading.
    """
    aggregations = {}
    for name in names:
        measure, agg_func = _MEASURE_AGGREGATIONS[name]
        aggregations[name] = DailyAggregation(plausible_or_null(measure), agg_func)
    return aggregate_daily_values(raw_df, aggregations)


def get_non_null_days(raw_df: DataFrame, name: str) -> DataFrame:
    """Apply `aggregate_station_days` to a single measure and drop the days where it is null."""
    measure, _ = _MEASURE_AGGREGATIONS[name]
    return aggregate_station_days(raw_df.filter(isnotnull(measure)), name).filter(
        isnotnull(name)
    )


def get_rainy_days(raw_df: DataFrame, at_least: float = 0) -> DataFrame:
    """Return the station-days whose `rain` is positive and no less than `at_least` millimetres.

    Daily rain is the maximum reading, so smaller readings can be filtered out during the scan.
    """
    return get_non_null_days(
        raw_df.filter((col(RAIN) > 0) & (col(RAIN) >= at_least)), "rain"
    )


def aggregate_daily_values(
    raw_df: DataFrame, aggregations: Mapping[str, DailyAggregation]
) -> DataFrame:
    """Aggregate raw rows with a non-null date to one per station-day, partitioned by station.

    Only hot stations are pre-aggregated by station and day. Everything else is shuffled once, and
    downstream windows and aggregations by station need no further shuffle. The partition count
    scales with the table, which keeps partition sizes bounded.
    """
    aggregators = {name: spec.settles for name, spec in aggregations.items()}
    readings_df = raw_df.filter(col("date").isNotNull()).select(
        *STATION_DAY_KEY,
        *(spec.reading.alias(name) for name, spec in aggregations.items()),
    )
    hot_keys = HotKeys.find(raw_df, STATION_KEY)
    pre_aggregated_df = hot_keys.route(
        readings_df,
        ordinary=lambda df: df,
        hot=lambda df: _aggregate_hot_stations(df, aggregators),
    )
    return _aggregate_by_keys(
        hot_keys.shuffle(pre_aggregated_df), STATION_DAY_KEY, aggregators
    )


def _aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], aggregators: _Aggregators
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregators.items())
    )


def _aggregate_hot_stations(df: DataFrame, aggregators: _Aggregators) -> DataFrame:
    """Aggregate stations that are too large for one task to one row per day.

    Min and max keep one value per day, but the mean needs every distinct reading, and those grow
    with the table. Readings are therefore deduplicated first, with a partition count to match.
    """
    mean_col = next(
        (
            name
            for name, agg_func in aggregators.items()
            if agg_func is _mean_of_distinct
        ),
        None,
    )
    if mean_col is None:
        return _aggregate_by_keys(df, STATION_DAY_KEY, aggregators)
    keys = [*STATION_DAY_KEY, "_reading"]
    keyed_df = df.withColumn("_reading", col(mean_col))
    distinct_df = HotKeys.find(keyed_df, keys).in_one_shuffle(
        keyed_df,
        lambda subset_df: _aggregate_by_keys(
            subset_df, keys, aggregators | {mean_col: F.max}
        ),
    )
    return _aggregate_by_keys(
        distinct_df, STATION_DAY_KEY, aggregators | {mean_col: avg}
    )


def station_date_window() -> WindowSpec:
    """Return a per-station window ordered by date, with range frames measured in calendar days."""
    return Window.partitionBy(*STATION_KEY).orderBy(unix_date("date"))


def rolling_total(agg_expr: Column, start_offset: int, end_offset: int) -> Column:
    """Compute a rolling sum or count between two inclusive calendar-day offsets from each day.

    Uses the difference of two running totals, because Spark would recompute a sliding window for
    every row, at a cost that grows with the window's length.
    """

    def running_total(offset: int) -> Column:
        return zeroifnull(
            agg_expr.over(
                station_date_window().rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    return running_total(end_offset) - running_total(start_offset - 1)


def aggregate_consecutive_runs(
    days_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate runs of consecutive dates into `first_day`, `last_day`, `day_count` and `agg_exprs`.

    `days_df` must have at most one row per `keys` and date.
    """
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    run_id = unix_date("date") - row_number().over(
        Window.partitionBy(*keys).orderBy("date")
    )
    return (
        days_df.withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            *agg_exprs,
        )
        .drop("run")
    )
