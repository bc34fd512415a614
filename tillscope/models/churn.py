"""Buyer churn prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    log,
    struct,
    when,
)

from tillscope.models.classifier import with_probability
from tillscope.workspace import materialize


def predict_churn_risk(
    purchases: DataFrame, cutoff: date, horizon_months: int = 6, max_weeks: int = 52
) -> DataFrame:
    """Return ``id, purchases, churned, probability`` for each buyer with a purchase before ``cutoff``.

    A buyer has churned if they make no purchase in the ``horizon_months`` starting at the cutoff. The features
    are frequency, recency and tenure. Training uses a cutoff one horizon earlier, which prevents leakage of data
    from the cutoff onwards. Durations are capped at ``max_weeks`` so that the longer histories at scoring time
    stay within the range seen in training.
    """
    end = lit(cutoff)
    deduplicated = (
        purchases.select("purchase_id", "id", "purchase_date")
        .distinct()
        .where(col("id").isNotNull())
    )
    buyers = materialize(
        deduplicated.groupBy("id").agg(
            _aggregate_buyer_features(
                add_months(end, -horizon_months), horizon_months, max_weeks
            ).alias("rehearsal"),
            _aggregate_buyer_features(end, horizon_months, max_weeks).alias("present"),
        )
    )
    train_df, test_df = (
        buyers.select("id", f"{split}.*").where("purchases > 0")
        for split in ("rehearsal", "present")
    )
    return with_probability(train_df, test_df, "churned").select(
        "id", "purchases", "churned", "probability"
    )


def _aggregate_buyer_features(
    cutoff: Column, horizon_months: int, max_weeks: int
) -> Column:
    """Aggregate a buyer's purchases into a struct of features before ``cutoff`` and the churn label."""
    purchase_date = col("purchase_date")
    past_date = when(purchase_date < cutoff, purchase_date)

    def weeks_since(event_date: Column) -> Column:
        return least(ceil(datediff(cutoff, event_date) / 7), lit(max_weeks))

    numeric_features = [
        count(past_date),
        weeks_since(F.max(past_date)),
        weeks_since(F.min(past_date)),
    ]
    n_future_purchases = count_if(
        (purchase_date >= cutoff) & (purchase_date < add_months(cutoff, horizon_months))
    )
    return struct(
        count(past_date).alias("purchases"),
        array(*(log(feature) for feature in numeric_features)).alias("amounts"),
        array().cast("array<string>").alias("traits"),
        (n_future_purchases == 0).alias("churned"),
    )
