"""Customer value prediction: each buyer's future spend."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    struct,
    when,
)

from tillscope.functions.numbers import finite, sum_or_zero
from tillscope.workspace import materialize


def predict_customer_value(
    lines: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Return ``id, past_spend, actual_spend, predicted_spend`` for each buyer with a purchase before ``cutoff``.

    Spend in the ``horizon_months`` starting at the cutoff is predicted by Poisson regression on log purchase
    count and log spend. Training uses a cutoff one horizon earlier, which prevents leakage of data from the
    cutoff onwards; if no buyer returned in that period, all predictions are 0. The model fits typical buyers
    and underestimates unusually active accounts, such as shared ones.
    """
    end = lit(cutoff)
    buyers = materialize(
        lines.where(col("id").isNotNull())
        .groupBy("id")
        .agg(
            _aggregate_buyer_features(add_months(end, -horizon_months), end).alias(
                "rehearsal"
            ),
            _aggregate_buyer_features(end, add_months(end, horizon_months)).alias(
                "present"
            ),
        )
    )
    features = array_to_vector(
        array(log("purchases"), log1p(_clean_spend("past_spend")))
    )
    train_df, test_df = (
        buyers.select("id", f"{split}.*")
        .where("purchases > 0")
        .withColumn("features", features)
        for split in ("rehearsal", "present")
    )
    # Weight by inverse purchase count so that very active buyers cannot dominate the fit.
    label = _clean_spend("actual_spend")
    weight = 1 / col("purchases")
    # Rescale the labels: MLlib initialises zero labels at 0.1 and diverges unless the mean label is of similar size.
    label_scale = train_df.select(10 * F.sum(label * weight) / F.sum(weight)).first()[0]
    if label_scale:
        estimator = GeneralizedLinearRegression(
            family="poisson", weightCol="weight", regParam=1e-3, tol=1e-3
        )
        model = estimator.fit(
            train_df.withColumns({"label": label / label_scale, "weight": weight})
        )
        predictions = model.transform(test_df).withColumn(
            "prediction", col("prediction") * label_scale
        )
    else:
        predictions = test_df.withColumn("prediction", lit(0.0))
    return predictions.select(
        "id",
        "past_spend",
        "actual_spend",
        _clean_spend("prediction").alias("predicted_spend"),
    )


def _aggregate_buyer_features(cutoff: Column, horizon_end: Column) -> Column:
    """Aggregate a buyer's line items into a struct of features before ``cutoff`` and spend over the horizon."""
    purchase_date = col("purchase_date")
    price = col("price")
    return struct(
        count_if((purchase_date < cutoff) & (col("item_pos") == 0)).alias("purchases"),
        sum_or_zero(when(purchase_date < cutoff, price)).alias("past_spend"),
        sum_or_zero(
            when((purchase_date >= cutoff) & (purchase_date < horizon_end), price)
        ).alias("actual_spend"),
    )


def _clean_spend(spend_column: str) -> Column:
    """Replace null, negative and non-finite values of ``spend_column`` with 0."""
    return greatest(finite(col(spend_column)), lit(0.0))
