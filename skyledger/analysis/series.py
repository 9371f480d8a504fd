"""Per-station time series calculations. `days` is the output of `aggregate_station_days`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from skyledger.operators.station_days import station_date_window, rolling_total
from skyledger.schemas import STATION_KEY, STATION_DAY_KEY


def fill_short_gaps(days: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Fill in missing dates between each station's first and last `temperature`.

    Gaps of up to `max_gap_days` days are linearly interpolated; longer gaps stay null. `origin` is
    'observed', 'interpolated' or 'missing'. `days` must not contain null temperatures.
    """
    value = col("temperature")
    offset = col("step")
    span = col("span")
    is_observed = offset == 0
    is_short_gap = span - 1 <= max_gap_days
    interpolated = value + (col("next_value") - value) * offset / span
    return (
        days.withColumns(
            {
                "span": coalesce(
                    datediff(lead("date").over(station_date_window()), "date"), lit(1)
                ),
                "next_value": lead(value).over(station_date_window()),
            }
        )
        .withColumn("step", explode(sequence(lit(0), span - 1)))
        .select(
            *STATION_KEY,
            date_add("date", offset).alias("date"),
            when(is_observed, value)
            .when(is_short_gap, interpolated)
            .alias("temperature"),
            when(is_observed, "observed")
            .when(is_short_gap, "interpolated")
            .otherwise("missing")
            .alias("origin"),
        )
    )


def rolling_weather(days: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute mean `temperature` and total `rain` over the trailing `window_days` calendar days."""
    totals = {
        f"{name}_{suffix}": rolling_total(agg_func(name), 1 - window_days, 0)
        for name in ("temperature", "rain")
        for suffix, agg_func in (("days", count), ("total", F.sum))
    }
    return days.withColumns(totals).select(
        *STATION_DAY_KEY,
        col("temperature_days").cast("int"),
        try_divide("temperature_total", "temperature_days").alias("mean_temperature"),
        col("rain_days").cast("int"),
        when(col("rain_days") > 0, col("rain_total")).alias("rain_total"),
    )
