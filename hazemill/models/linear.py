"""Fit linear models with Spark ML and return them as column expressions.

Scoring with an expression stays within Spark's generated code and needs no feature vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit

# Just enough L2 regularization to keep the fit stable when features are nearly collinear.
_RIDGE = 1e-3


def fit_least_squares(
    training: DataFrame, features: Sequence[Column], label: Column, untrained: Column
) -> Column:
    """Return the least-squares prediction of ``label``, or ``untrained`` if ``training`` is empty."""
    if training.isEmpty():
        return untrained
    return _fit_predict(LinearRegression(regParam=_RIDGE), training, features, label)


def fit_logistic(
    training: DataFrame, features: Sequence[Column], label: Column, untrained: Column
) -> Column:
    """Return the probability that the boolean ``label`` is true, or ``untrained`` if ``training`` is empty."""
    if training.isEmpty():
        return untrained
    log_odds = _fit_predict(
        LogisticRegression(family="binomial", regParam=_RIDGE, tol=1e-3),
        training,
        features,
        label,
    )
    return 1 / (1 + exp(-log_odds))


def _fit_predict(
    estimator: LinearRegression | LogisticRegression,
    training: DataFrame,
    features: Sequence[Column],
    label: Column,
) -> Column:
    vectors = array_to_vector(array(*features))
    model = estimator.fit(
        training.select(vectors.alias("features"), label.cast("double").alias("label"))
    )
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))
