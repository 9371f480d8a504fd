"""Climate statistics per station: anomalies, yearly indices and correlations between measures."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    isnotnull,
    lit,
    stddev_pop,
    try_divide,
    when,
    year,
)

from skyledger.functions.calendar import year_and_month
from skyledger.functions.weather import HEAVY_RAIN_MM, plausible_or_null
from skyledger.operators.skew import HotKeys
from skyledger.schemas import MEASURES, STATION_KEY, STATION_MONTH_KEY

# Thresholds for the yearly indices, in degrees Celsius.
_FROST_BELOW = 0
_SUMMER_DAY_ABOVE = 25
_TROPICAL_NIGHT_ABOVE = 20
_DEGREE_DAY_BASE = 18

_MEASURE_PAIRS = [list(pair) for pair in combinations(MEASURES, 2)]
_MIN_PAIRS = 3


def monthly_temperatures(days: DataFrame) -> DataFrame:
    """Return `day_count` and `mean_temperature` per station and month. Expects non-null input."""
    return (
        days.withColumns(year_and_month())
        .groupBy(*STATION_MONTH_KEY)
        .agg(
            count("*").cast("int").alias("day_count"),
            avg("temperature").alias("mean_temperature"),
        )
    )


def monthly_anomalies(days: DataFrame) -> DataFrame:
    """Compute each station-month's anomaly from its normal, and its year-over-year change.

    The normal is the mean for that calendar month across all years, weighting days equally.
    """
    mean = col("mean_temperature")
    day_count = col("day_count")
    month_window = Window.partitionBy(*STATION_KEY, "month")
    previous_year_window = month_window.orderBy("year").rangeBetween(-1, -1)
    normal = F.sum(mean * day_count).over(month_window) / F.sum(day_count).over(
        month_window
    )
    return monthly_temperatures(days).withColumns(
        {
            "normal": normal,
            "anomaly": mean - normal,
            "change_from_last_year": mean - F.max(mean).over(previous_year_window),
        }
    )


def yearly_indices(days: DataFrame) -> DataFrame:
    """Compute threshold-based day counts and degree-day totals per station and year.

    `days` contains station-days with `high`, `low`, `temperature` and `rain` columns.
    """

    def count_days(condition: Column) -> Column:
        return count_if(condition).cast("int")

    def sum_degree_days(excess: Column) -> Column:
        return F.sum(greatest(excess, lit(0.0)))

    return days.groupBy(*STATION_KEY, year("date").alias("year")).agg(
        count("*").cast("int").alias("day_count"),
        count_days(col("low") < _FROST_BELOW).alias("frost_days"),
        count_days(col("high") > _SUMMER_DAY_ABOVE).alias("summer_days"),
        count_days(col("low") > _TROPICAL_NIGHT_ABOVE).alias("tropical_nights"),
        count_days(col("rain") >= HEAVY_RAIN_MM).alias("heavy_rain_days"),
        sum_degree_days(_DEGREE_DAY_BASE - col("temperature")).alias(
            "heating_degree_days"
        ),
        sum_degree_days(col("temperature") - _DEGREE_DAY_BASE).alias(
            "cooling_degree_days"
        ),
    )


def correlations(raw: DataFrame) -> DataFrame:
    """Return the Pearson correlation for every pair of measures at each station.

    Implausible readings are ignored and exact duplicates are dropped. The correlation is null if
    fewer than three rows have both values, or if either measure is constant across those rows.
    """
    readings = raw.withColumns(
        {measure: plausible_or_null(measure) for measure in MEASURES}
    )
    moments = HotKeys.find(raw, STATION_KEY).in_one_shuffle(readings, _pair_moments)
    measure_names = lit(_MEASURE_PAIRS)[col("pair")]
    is_defined = (col("pair_count") >= _MIN_PAIRS) & col("both_vary")
    return moments.select(
        *STATION_KEY,
        measure_names[0].alias("measure_a"),
        measure_names[1].alias("measure_b"),
        "pair_count",
        when(is_defined, try_divide("covariance", "spreads")).alias("correlation"),
    )


def _pair_moments(readings: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"{index}, {a}, {b}" for index, (a, b) in enumerate(_MEASURE_PAIRS)
    )
    a = when(isnotnull("b"), col("a"))
    b = when(isnotnull("a"), col("b"))
    return (
        readings.distinct()
        .selectExpr(
            *STATION_KEY, f"stack({len(_MEASURE_PAIRS)}, {stack_args}) AS (pair, a, b)"
        )
        .groupBy(*STATION_KEY, "pair")
        .agg(
            count(a).alias("pair_count"),
            covar_pop(a, b).alias("covariance"),
            (stddev_pop(a) * stddev_pop(b)).alias("spreads"),
            # Compare min and max: merging partial aggregates can give a constant column a standard
            # deviation slightly above zero.
            ((F.min(a) < F.max(a)) & (F.min(b) < F.max(b))).alias("both_vary"),
        )
    )
