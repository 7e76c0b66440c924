"""Linear models fitted with MLlib and returned as column expressions."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, exp, lit

# Light regularization keeps the fit well defined when features are collinear or classes are separable.
REG_PARAM = 1e-3
# The solver combines partial sums in nondeterministic order. Rounding the coefficients removes that noise.
COEFFICIENT_DIGITS = 6


def fit_linear(
    train_df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    otherwise: Column,
) -> Column:
    """Return the least-squares prediction of ``label``, or ``otherwise`` if there are too few training rows."""
    if train_df.count() <= len(features):
        return otherwise
    estimator = LinearRegression(regParam=REG_PARAM, solver="normal")
    model = estimator.fit(_build_training_data(train_df, features, label))
    return _linear_predictor(features, model)


def fit_logistic(
    train_df: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Return the predicted probability of ``label``, or a Laplace-smoothed base rate if a class is absent."""
    num_rows, num_positives = train_df.agg(count("*"), count_if(label)).first()
    if num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))
    estimator = LogisticRegression(regParam=REG_PARAM, family="binomial", tol=1e-5)
    model = estimator.fit(_build_training_data(train_df, features, label))
    return 1 / (1 + exp(-_linear_predictor(features, model)))


def _build_training_data(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> DataFrame:
    feature_vector = array_to_vector(array(*features.values()).cast("array<double>"))
    return df.select(
        feature_vector.alias("features"), label.cast("double").alias("label")
    )


def _linear_predictor(features: Mapping[str, Column], model) -> Column:
    terms = [
        feature.cast("double") * round(float(weight), COEFFICIENT_DIGITS)
        for feature, weight in zip(features.values(), model.coefficients.toArray())
    ]
    return sum(terms, lit(round(model.intercept, COEFFICIENT_DIGITS)))
