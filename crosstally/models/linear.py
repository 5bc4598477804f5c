"""Linear models, fitted with Spark ML and applied as plain column expressions.

Coefficients are rounded so that predictions do not depend on task completion order.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit

_COEFFICIENT_DECIMALS = 5
_L2_PENALTY = 1e-3


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Fit ``target`` by least squares (normal equations) and return the prediction, or 0 without training data."""
    return _fit_linear_predictor(
        LinearRegression(solver="normal", regParam=_L2_PENALTY),
        train_df,
        features,
        target,
    )


def fit_logistic(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    non_negative: bool = False,
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true, or 0.5 without training data.

    With ``non_negative``, coefficients are constrained to be at least 0.
    """
    estimator = LogisticRegression(regParam=_L2_PENALTY, maxIter=25, tol=1e-4)
    # Spark's bounded solver needs both classes. With only one, the unconstrained solver sets every coefficient to 0.
    if non_negative and train_df.select(label).distinct().count() > 1:
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(features), [0.0] * len(features))
        )
    log_odds = _fit_linear_predictor(estimator, train_df, features, label)
    return 1 / (1 + exp(-log_odds))


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
) -> Column:
    if train_df.isEmpty():
        return lit(0.0)
    features = [feature.cast("double") for feature in features]
    vector = array_to_vector(array(*features))
    model = estimator.fit(
        train_df.select(vector.alias("features"), label.cast("double").alias("label"))
    )
    weights = (
        round(float(weight), _COEFFICIENT_DECIMALS)
        for weight in model.coefficients.toArray()
    )
    terms = (weight * feature for weight, feature in zip(weights, features))
    return sum(terms, lit(round(model.intercept, _COEFFICIENT_DECIMALS)))
