"""Imputation of missing or invalid credit scores."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, least, lit, log, when

from tillscope import defaults
from tillscope.functions.numbers import finite
from tillscope.operators.quantiles import quantile_cuts
from tillscope.workspace import materialize

_FEATURE_COLUMNS = ("age", "log_income", "reg_days")


def impute_credit_scores(
    users: DataFrame, cutoff: date, tail_fraction: float = 0.01
) -> DataFrame:
    """Predict each current user's credit score by linear regression on age, income and account age.

    Returns ``id, role, known_score, predicted_score``. The role is ``fill`` for users without a valid score,
    ``train`` for other users recorded before ``cutoff``, and ``test`` for the rest. Predictions are null if there
    are no training rows. Features are winsorised at the lowest and highest ``tail_fraction`` of the training
    rows, so that an outlier such as a mistyped income cannot distort the fit.
    """
    known_score = when(
        col("credit_score") >= defaults.MIN_CREDIT_SCORE, col("credit_score")
    )
    role = (
        when(known_score.isNull(), "fill")
        .when(col("record_date") < cutoff, "train")
        .otherwise("test")
    )
    enriched = users.withColumn("log_income", log(finite(col("income"))))
    df = materialize(
        enriched.select(
            "id",
            role.alias("role"),
            known_score.alias("known_score"),
            *_FEATURE_COLUMNS
        )
    )
    train_df = df.where(col("role") == "train")
    if train_df.isEmpty():
        predictions = df.withColumn("predicted_score", lit(None).cast("double"))
    else:
        features = _build_features(train_df, tail_fraction)
        estimator = LinearRegression(
            labelCol="known_score", predictionCol="predicted_score", regParam=0.01
        )
        model = estimator.fit(train_df.withColumn("features", features))
        predictions = model.transform(df.withColumn("features", features))
    return predictions.select("id", "role", "known_score", "predicted_score")


def _build_features(train_df: DataFrame, tail_fraction: float) -> Column:
    """Build a vector with each feature's winsorised value (0 if null) and a missing-value indicator."""
    quantiles = [tail_fraction, 1 - tail_fraction]
    bounds = quantile_cuts(train_df, _FEATURE_COLUMNS, quantiles, exact=False)
    features = []
    for name in _FEATURE_COLUMNS:
        low, high = (lit(bounds.get((name, quantile), 0.0)) for quantile in quantiles)
        is_null = col(name).isNull()
        features += [
            when(is_null, 0.0).otherwise(least(greatest(name, low), high)),
            is_null.cast("double"),
        ]
    return array_to_vector(array(*features))
