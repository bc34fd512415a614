"""Refund risk prediction for purchases."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    concat_ws,
    floor,
    lit,
    log1p,
    log2,
    sort_array,
)

from tillscope import defaults
from tillscope.functions.labels import is_refund
from tillscope.models.classifier import with_probability
from tillscope.workspace import materialize


def predict_refund_risk(lines: DataFrame, cutoff: date) -> DataFrame:
    """Return ``purchase_id, refunded, probability`` for purchases on or after ``cutoff``, training on earlier ones.

    The features are the main categories, payment method, maximum item price and item count.
    Purchases with a null date or an unsettled status are excluded.
    """
    status = col("purchase_status")
    settled = lines.where(is_refund(status) | (status == defaults.NOT_REFUNDED))
    # Refund risk is non-linear in price, so use log2 price buckets as a categorical feature.
    price_bucket = concat_ws("=", lit("price"), floor(log2(F.max("price"))))
    payment = concat_ws("=", lit("pay"), "payment_method")
    purchases = materialize(
        settled.groupBy(
            "purchase_id",
            "purchase_date",
            "payment_method",
            is_refund(status).alias("refunded"),
        ).agg(
            array(F.round(log1p(F.max("item_pos")), 1)).alias("amounts"),
            concat(
                sort_array(collect_set("main_category")), array(price_bucket, payment)
            ).alias("traits"),
        )
    )
    is_before_cutoff = col("purchase_date") < cutoff
    scored = with_probability(
        purchases.where(is_before_cutoff),
        purchases.where(~is_before_cutoff),
        "refunded",
    )
    return scored.select("purchase_id", "refunded", "probability")
