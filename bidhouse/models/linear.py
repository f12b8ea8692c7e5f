"""Apply a fitted linear model as a native column expression."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features_col: str
) -> Column:
    """Return the intercept plus the dot product of the model's coefficients and an array column.

    `model.transform` would ship the model with its training summary, which Spark 4.1 cannot
    serialize in a session that has used an `Observation`.
    """
    terms = (
        float(weight) * F.col(features_col)[i]
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, start=F.lit(model.intercept))
