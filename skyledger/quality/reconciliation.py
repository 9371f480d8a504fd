"""Reconcile the monthly summary and mart, which differ on duplicates, nulls and rounding ties."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.operators.cleaning import clean
from skyledger.operators.enrichment import enrich
from skyledger.operators.models import apply_daily_models
from skyledger.operators.summaries import MART_SUMMARISER, FILE_SUMMARISER
from skyledger.schemas import STATION_MONTH_KEY

_COMPARED_COLUMNS = {
    "temp": "temp_media",
    "rain": "precipitacion_total",
    "rainy_days": "dias_con_lluvia",
}


def reconcile_months(raw: DataFrame) -> DataFrame:
    """Join the monthly summary (cleaned data) to the monthly mart (raw data) by station-month.

    `agrees` is true when temperature, precipitation and rainy-day count all match.
    """
    summary = FILE_SUMMARISER.by_month(enrich(clean(raw)), with_row_count=True).alias(
        "summary"
    )
    mart = MART_SUMMARISER.by_month(apply_daily_models(raw), with_row_count=True).alias(
        "mart"
    )
    metric_cols = (
        col(f"{side}.{column}").alias(f"{side}_{metric}")
        for metric, column in {"rows": "row_count", **_COMPARED_COLUMNS}.items()
        for side in ("summary", "mart")
    )
    match_conditions = (
        col(f"summary.{c}").eqNullSafe(col(f"mart.{c}"))
        for c in _COMPARED_COLUMNS.values()
    )
    return summary.join(mart, list(STATION_MONTH_KEY)).select(
        *STATION_MONTH_KEY, *metric_cols, reduce(and_, match_conditions).alias("agrees")
    )
