"""Small per-station models, fitted using only aggregations and column expressions."""

import math
from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    col,
    collect_list,
    cos,
    count,
    covar_pop,
    datediff,
    exp,
    greatest,
    hypot,
    lit,
    log,
    sequence,
    sin,
    sqrt,
    try_divide,
    when,
    year,
)

from skyledger.functions.calendar import DAYS_PER_YEAR
from skyledger.schemas import STATION_KEY

_EPOCH = date(2020, 1, 1)
_BITS_OF_PRECISION = 52


def temperature_trends(daily_df: DataFrame, min_days: int = 730) -> DataFrame:
    """Fit a linear trend and an annual harmonic to each station's non-null `temperature`.

    Uses least squares. Returns the intercept at 2020-01-01 (`level`), `trend_per_decade`, the
    seasonal `amplitude` and `rmse`.
    """
    years = datediff("date", lit(_EPOCH)) / DAYS_PER_YEAR
    terms = {"t": years, "cos": cos(math.tau * years), "sin": sin(math.tau * years)}
    variables = [*terms, "temperature"]
    moments_df = (
        daily_df.withColumns(terms)
        .groupBy(*STATION_KEY)
        .agg(
            count("*").cast("int").alias("day_count"),
            *(avg(name).alias(name) for name in variables),
            *(
                covar_pop(*pair).alias(_covariance_name(*pair))
                for pair in combinations_with_replacement(variables, 2)
            ),
        )
        .filter(col("day_count") >= min_days)
    )

    # Cramer's rule: each weight is a ratio of two determinants of covariances.
    def cramer_determinant(replaced_term: str | None) -> Column:
        columns = ["temperature" if name == replaced_term else name for name in terms]
        return _determinant(
            [[_covariance(row, column) for column in columns] for row in terms]
        )

    fitted_df = moments_df.withColumns(
        {
            f"{name}_weight": try_divide(
                cramer_determinant(name), cramer_determinant(None)
            )
            for name in terms
        }
    )
    weights = {name: col(f"{name}_weight") for name in terms}
    explained_var = sum(
        weight * _covariance(name, "temperature") for name, weight in weights.items()
    )
    residual_var = greatest(
        _covariance("temperature", "temperature") - explained_var, lit(0.0)
    )
    intercept = col("temperature") - sum(
        weight * col(name) for name, weight in weights.items()
    )
    return fitted_df.select(
        *STATION_KEY,
        "day_count",
        intercept.alias("level"),
        (10 * weights["t"]).alias("trend_per_decade"),
        hypot(weights["cos"], weights["sin"]).alias("amplitude"),
        sqrt(residual_var).alias("rmse"),
    )


def _covariance_name(a: str, b: str) -> str:
    return "_by_".join(sorted((a, b)))


def _covariance(a: str, b: str) -> Column:
    return col(_covariance_name(a, b))


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def rain_return_levels(
    daily_df: DataFrame,
    periods: Sequence[int] = (10, 50),
    min_days: int = 330,
    min_years: int = 5,
) -> DataFrame:
    """Fit a Gumbel distribution to each station's annual `rain` maxima, by maximum likelihood.

    Returns its `location` and `scale`, and the daily rainfall return level for each return period
    in `periods` (in years). Years with fewer than `min_days` non-null rain values are excluded.
    """
    maxima_df = (
        daily_df.groupBy(*STATION_KEY, year("date"))
        .agg(F.max("rain").alias("maximum"), count("rain").alias("day_count"))
        .filter(col("day_count") >= min_days)
        .groupBy(*STATION_KEY)
        .agg(
            count("*").cast("int").alias("year_count"),
            F.min("maximum").alias("least"),
            avg("maximum").alias("mean"),
            collect_list("maximum").alias("maxima"),
        )
        .filter((col("year_count") >= min_years) & (array_max("maxima") > col("least")))
    )
    scale = col("scale")
    location = col("location")
    mean_weight = _weighted_sum(scale, power=0) / col("year_count")
    return_levels = (
        (location - scale * math.log(-math.log(1 - 1 / period))).alias(
            f"level_{period}"
        )
        for period in periods
    )
    return (
        maxima_df.withColumn("scale", _solve_gumbel_scale())
        .withColumn("location", col("least") - scale * log(mean_weight))
        .select(*STATION_KEY, "year_count", location, scale, *return_levels)
    )


def _weighted_sum(scale: Column, power: int) -> Column:
    """Sum x**power * exp(-x / scale), where x is each annual maximum minus the smallest one."""

    def add_term(acc: Column, annual_max: Column) -> Column:
        excess = annual_max - col("least")
        return acc + excess**power * exp(-excess / scale)

    return aggregate("maxima", lit(0.0), add_term)


def _solve_gumbel_scale() -> Column:
    """Solve scale + weighted mean excess = unweighted mean excess by bisection.

    The left-hand side increases with the scale, so there is a unique root between 0 and the
    right-hand side.
    """
    mean_excess = col("mean") - col("least")

    def bisect_step(lower_bound: Column, iteration: Column) -> Column:
        scale = lower_bound + mean_excess / F.pow(2.0, iteration)
        weighted_mean = _weighted_sum(scale, power=1) / _weighted_sum(scale, power=0)
        return when(scale + weighted_mean <= mean_excess, scale).otherwise(lower_bound)

    return aggregate(sequence(lit(1), lit(_BITS_OF_PRECISION)), lit(0.0), bisect_step)
