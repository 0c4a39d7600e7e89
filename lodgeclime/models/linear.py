"""Ridge regression in one pass over the training rows."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def fit_ridge(
    training: DataFrame, features: Sequence[str], label: Column, penalty: float
) -> Column:
    """Fit weights without an intercept, and return the prediction as a column expression.

    Spark aggregates the normal equations, so only a small matrix is collected to the driver. With
    little or no training data, the penalty shrinks the prediction towards zero.
    """
    factors = [*map(col, features), label]
    products = [
        F.sum(col(feature) * factor) for feature in features for factor in factors
    ]
    sums = np.array([total or 0.0 for total in training.agg(*products).first()])
    sums = sums.reshape(len(features), len(factors))
    weights = np.linalg.solve(
        sums[:, :-1] + penalty * np.eye(len(features)), sums[:, -1]
    )
    return weighted_sum(features, weights)


def weighted_sum(features: Sequence[str], weights: Sequence[float]) -> Column:
    return sum(
        col(feature) * float(weight) for feature, weight in zip(features, weights)
    )
