"""Least-squares regression in one aggregation; only means and covariances are collected."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit

# Eigenvectors with variance below this threshold are treated as rounding noise and get no weight.
_MIN_VARIANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column, fitted on `training_rows` rows."""

    intercept: float
    weights: Mapping[str, float]
    training_rows: int

    def prediction(self) -> Column:
        """Return an expression that computes the prediction from the feature columns."""
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def fit_least_squares(
    train_df: DataFrame, target: Column, features: Sequence[str]
) -> LinearModel:
    """Regress `target` on the non-null `features`, with an intercept.

    Constant and collinear features are handled by choosing the minimum-norm solution. With no
    training rows, the model predicts 0.
    """
    variables = [*map(col, features), target]
    pairs = combinations_with_replacement(variables, 2)
    row_count, means, upper_triangle = train_df.agg(
        count("*"),
        array(*map(avg, variables)),
        array(*(covar_pop(a, b) for a, b in pairs)),
    ).first()
    if row_count == 0:
        return LinearModel(0.0, {}, 0)

    covariances = np.zeros((len(variables), len(variables)))
    covariances[np.triu_indices(len(variables))] = upper_triangle
    eigenvalues, eigenvectors = np.linalg.eigh(covariances[:-1, :-1], UPLO="U")
    has_variance = eigenvalues > _MIN_VARIANCE
    eigenvectors = eigenvectors[:, has_variance]
    weights = eigenvectors @ (
        eigenvectors.T @ covariances[:-1, -1] / eigenvalues[has_variance]
    )
    intercept = means[-1] - weights @ means[:-1]
    return LinearModel(
        float(intercept), dict(zip(features, weights.tolist())), row_count
    )
