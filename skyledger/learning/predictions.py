"""Models trained on data before a cutoff date and evaluated on data from that date onwards.

Each model fits the residual of a simple baseline, so it falls back to that baseline when there is
no training data. The `days` DataFrame is the output of `aggregate_station_days`.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    greatest,
    lag,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from skyledger.learning.regression import LinearModel, fit_least_squares
from skyledger.operators.station_days import station_date_window, rolling_total
from skyledger.schemas import STATION_DAY_KEY
from skyledger.storage import materialize

log = logging.getLogger(__name__)

_DECISION_THRESHOLD = 0.5


@dataclass(frozen=True)
class PredictionResult:
    """A model's predictions and test-set error. `error` is None if there are no test rows."""

    predictions: DataFrame
    model: LinearModel
    metric: str
    error: float | None
    test_rows: int


def estimate_mean_temperature(days: DataFrame, cutoff: date) -> PredictionResult:
    """Estimate a day's mean `temperature` from its `high` and `low`.

    Returns predictions for days with a null temperature (role 'fill') and for days with an observed
    temperature on or after the cutoff (role 'test').
    """
    features_df = materialize(days.dropna(subset=["high", "low"]))
    observed = col("temperature")
    midpoint = (col("high") + col("low")) / 2
    is_training = observed.isNotNull() & _is_before_cutoff(cutoff)
    model = fit_least_squares(
        features_df.filter(is_training), observed - midpoint, ["high", "low"]
    )
    predictions_df = features_df.filter(~is_training).select(
        *STATION_DAY_KEY,
        when(observed.isNull(), "fill").otherwise("test").alias("role"),
        observed.alias("observed"),
        (midpoint + model.prediction()).alias("estimate"),
    )
    loss = F.abs(col("estimate") - col("observed"))
    return _evaluate_predictions(
        predictions_df, model, "mean absolute error", loss, avg(loss)
    )


def forecast_temperature(days: DataFrame, cutoff: date) -> PredictionResult:
    """Forecast daily `temperature` from the previous day's value and trailing means."""
    observed = col("temperature")
    previous = col("previous")
    features = {
        "previous": _lag_one_day(observed),
        "last_3_days": _trailing_mean(observed, 3),
        "last_30_days": _trailing_mean(observed, 30),
    }
    features_df = materialize(days.withColumns(features).dropna())
    model = fit_least_squares(
        features_df.filter(_is_before_cutoff(cutoff)),
        observed - previous,
        list(features),
    )
    predictions_df = features_df.filter(~_is_before_cutoff(cutoff)).select(
        *STATION_DAY_KEY,
        observed.alias("observed"),
        previous,
        (previous + model.prediction()).alias("forecast"),
    )
    loss = (col("forecast") - col("observed")) ** 2
    return _evaluate_predictions(
        predictions_df, model, "root mean squared error", loss, sqrt(avg(loss))
    )


def forecast_rain(days: DataFrame, cutoff: date) -> PredictionResult:
    """Forecast the probability of `rain` from the previous day and the station's rain frequency.

    Uses a linear probability model, which minimises the Brier score directly.
    """
    rained = col("rain") > 0
    label = rained.cast("double")
    features = {
        "previous": _lag_one_day(label),
        "last_30_days": _trailing_mean(label, 30),
        "all_days": avg(label).over(
            station_date_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    features_df = materialize(days.withColumns(features).dropna())
    model = fit_least_squares(
        features_df.filter(_is_before_cutoff(cutoff)),
        label - _DECISION_THRESHOLD,
        list(features),
    )
    probability = least(
        greatest(_DECISION_THRESHOLD + model.prediction(), lit(0.0)), lit(1.0)
    )
    predictions_df = features_df.filter(~_is_before_cutoff(cutoff)).select(
        *STATION_DAY_KEY, rained.alias("rained"), probability.alias("probability")
    )
    loss = (col("probability") - col("rained").cast("double")) ** 2
    return _evaluate_predictions(predictions_df, model, "Brier score", loss, avg(loss))


def _is_before_cutoff(cutoff: date) -> Column:
    return col("date") < lit(cutoff)


def _lag_one_day(value: Column) -> Column:
    is_consecutive_day = datediff("date", lag("date").over(station_date_window())) == 1
    return when(is_consecutive_day, lag(value).over(station_date_window()))


def _trailing_mean(value: Column, days: int) -> Column:
    """Return the mean over the preceding `days` calendar days, excluding the current day."""
    total, count = (
        rolling_total(agg_func(value), -days, -1) for agg_func in (F.sum, F.count)
    )
    return try_divide(total, count)


def _evaluate_predictions(
    predictions_df: DataFrame,
    model: LinearModel,
    metric: str,
    loss: Column,
    metric_expr: Column,
) -> PredictionResult:
    error, test_rows = predictions_df.agg(metric_expr, F.count(loss)).first()
    log.info(
        "trained on %d days; %s on %d later days: %s",
        model.training_rows,
        metric,
        test_rows,
        error,
    )
    return PredictionResult(predictions_df, model, metric, error, test_rows)
