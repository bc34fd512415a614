"""Prediction of the main category of the first item in a buyer's next purchase."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    create_map,
    map_from_entries,
    map_values,
    map_zip_with,
    struct,
    when,
    zeroifnull,
)

from tillscope.operators.joins import prepare_lookup_table
from tillscope.operators.ordered import with_previous
from tillscope.operators.ranking import share_of_group
from tillscope.workspace import materialize

_ORDER_COLUMNS = ("purchase_date", "purchase_id")


def predict_next_category(lines: DataFrame, prior_weight: float = 4.0) -> DataFrame:
    """Return ``id, actual, predicted`` for the held-out last purchase of each buyer with at least two purchases.

    A category's score is the number of the buyer's earlier purchases that started with it, plus ``prior_weight``
    times the global transition probability from the buyer's previous category. The global prior therefore
    dominates for new buyers, and their own history for frequent buyers.
    """
    transitions = materialize(_count_transitions(lines))
    priors = prepare_lookup_table(
        transitions.where(col("previous").isNotNull() & (col("seen") > 0))
        .groupBy("previous", "opening")
        .agg(F.sum("seen").alias("seen"))
        .withColumn("share", share_of_group("seen", ["previous"]))
        .groupBy("previous")
        .agg(_collect_map("opening", "share").alias("crowd"))
    )
    buyers = (
        transitions.groupBy("id", "opening")
        .agg(F.sum("seen").alias("seen"), F.max("held_out").alias("held_out"))
        .groupBy("id")
        .agg(
            _collect_map("opening", "seen").alias("habit"),
            F.max("held_out").alias("held_out"),
        )
        .select("id", "habit", "held_out.*")
        .where(col("previous").isNotNull())
    )
    scores = map_zip_with(
        "habit",
        coalesce("crowd", create_map()),
        lambda key, count, prior: struct(
            zeroifnull(count) + prior_weight * zeroifnull(prior), key.alias("name")
        ),
    )
    return buyers.join(priors, "previous", "left").select(
        "id",
        col("opening").alias("actual"),
        array_max(map_values(scores))["name"].alias("predicted"),
    )


def _count_transitions(lines: DataFrame) -> DataFrame:
    """Count each buyer's transitions between first-item categories, from ``previous`` to ``opening``, as ``seen``.

    The buyer's last purchase is excluded from ``seen`` and stored in ``held_out`` on its row instead.
    """
    first_lines = lines.where(
        (col("item_pos") == 0)
        & col("id").isNotNull()
        & col("purchase_date").isNotNull()
    )
    purchases = first_lines.groupBy("id", *_ORDER_COLUMNS).agg(
        F.min("main_category").alias("opening")
    )
    transitions = (
        with_previous(purchases, ["id"], _ORDER_COLUMNS, "opening", "previous")
        .groupBy("id", "previous", "opening")
        .agg(F.count("*").alias("n"), F.max(struct(*_ORDER_COLUMNS)).alias("latest"))
    )
    is_last = col("latest") == F.max("latest").over(Window.partitionBy("id"))
    return transitions.select(
        "id",
        "previous",
        "opening",
        (col("n") - is_last.cast("int")).alias("seen"),
        when(is_last, struct("previous", "opening")).alias("held_out"),
    )


def _collect_map(key: str, value: str) -> Column:
    """Aggregate a group's rows into a map from ``key`` to ``value``, keeping only positive values."""
    return map_from_entries(collect_list(when(col(value) > 0, struct(key, value))))
