"""Principal components of the stations' monthly temperature anomalies.

The station-by-month matrix is tall and skinny. Its rows stay on the executors; only the components,
each with one value per month, are collected to the driver.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from skyledger.analysis.climate import monthly_temperatures
from skyledger.functions.numeric import array_sum
from skyledger.schemas import STATION_KEY
from skyledger.storage import materialize

_MIN_SINGULAR_VALUE = 0.001
_TIE_TOLERANCE = 1e-9


def anomaly_patterns(
    daily_df: DataFrame, count: int = 3, one_pass_months: int = 1800
) -> DataFrame:
    """Return each station's `loading` on the leading components, and their `explained_share`.

    Components are the right singular vectors of the anomaly matrix, numbered from 1 in `component`
    and signed so that their largest-magnitude entry is positive. For up to `one_pass_months` months
    they are computed in one pass from the month-by-month Gram matrix; otherwise an iterative solver
    is used.
    """
    series_df = materialize(_anomaly_series(daily_df))
    monthly_df = (
        series_df.select(explode("anomalies").alias("month", "anomaly"))
        .groupBy("month")
        .agg(F.sum(col("anomaly") ** 2))
    )
    sum_sq_by_month = dict(sorted(monthly_df.collect()))
    total_sum_sq = sum(sum_sq_by_month.values())
    months = lit(list(sum_sq_by_month)).cast("array<int>")
    dense_row = transform(months, lambda month: zeroifnull(col("anomalies")[month]))
    matrix_df = series_df.select(*STATION_KEY, dense_row.alias("row"))

    loadings = []
    if total_sum_sq >= _MIN_SINGULAR_VALUE**2:
        top_components = _truncated_svd(
            matrix_df, len(sum_sq_by_month), count, one_pass_months
        )
        loadings = [
            struct(
                lit(rank),
                _dot(col("row"), _normalise_sign(vector)),
                lit(sigma**2 / total_sum_sq),
            )
            for rank, (sigma, vector) in enumerate(top_components, start=1)
            if sigma >= _MIN_SINGULAR_VALUE
        ]
    loadings_type = (
        "array<struct<component: int, loading: double, explained_share: double>>"
    )
    return matrix_df.select(*STATION_KEY, inline(array(*loadings).cast(loadings_type)))


def _anomaly_series(daily_df: DataFrame) -> DataFrame:
    """Build a map per station from month index to the anomaly against that calendar month's mean."""
    monthly_mean = col("mean_temperature")
    anomaly = monthly_mean - avg(monthly_mean).over(
        Window.partitionBy(*STATION_KEY, "month")
    )
    entry = struct(col("year") * 12 + col("month"), "anomaly")
    return (
        monthly_temperatures(daily_df)
        .withColumn("anomaly", anomaly)
        .groupBy(*STATION_KEY)
        .agg(map_from_entries(collect_list(entry)).alias("anomalies"))
    )


def _truncated_svd(
    matrix_df: DataFrame, num_months: int, count: int, one_pass_months: int
) -> list[tuple[float, np.ndarray]]:
    """Return the largest singular values with their right singular vectors."""
    vectors_df = MLUtils.convertVectorColumnsFromML(
        matrix_df.select(array_to_vector("row").alias("row"))
    )
    matrix = RowMatrix(vectors_df, numCols=num_months)
    if num_months > one_pass_months:
        svd = matrix.computeSVD(count)
        return list(zip(svd.s.toArray().tolist(), svd.V.toArray().T))
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.computeGramianMatrix().toArray())
    singular_values = np.sqrt(eigenvalues.clip(min=0)).tolist()
    return list(zip(singular_values, eigenvectors.T))[::-1][:count]


def _normalise_sign(vector: np.ndarray) -> np.ndarray:
    magnitudes = np.abs(vector)
    first_max_index = np.argmax(magnitudes >= magnitudes.max() - _TIE_TOLERANCE)
    return vector * np.sign(vector[first_max_index])


def _dot(row: Column, vector: np.ndarray) -> Column:
    return array_sum(zip_with(row, lit(vector.tolist()), lambda a, b: a * b))
