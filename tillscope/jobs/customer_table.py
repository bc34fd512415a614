"""Customer table job: join the user and purchase analyses into one row per customer."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillscope.analyses import associations, buyers, segments, users
from tillscope.analyses.purchases import (
    drop_empty_purchases,
    build_purchase_lines_outer,
)
from tillscope.jobs.inputs import PurchaseFiles
from tillscope.operators.joins import repartition_by_row_count
from tillscope.sources.tables import scan_parquet, write_parquet
from tillscope.workspace import materialize_columns, staged

_ATTRIBUTE_COLUMNS = ("age", "income", "credit_score", "province", "reg_days")
_TOTAL_COLUMNS = ("purchases", "spend", "refunded_lines")
_BEHAVIOUR_COLUMNS = ("last_date", "top_category", "top_payment")
_RFM_COLUMNS = ("r_score", "f_score", "m_score")


def run_customer_table(
    spark: SparkSession,
    users_path: str,
    files: PurchaseFiles,
    output_dir: str,
    as_of: date,
) -> DataFrame:
    """Overwrite the ``customers`` Parquet table and return a DataFrame that reads from it.

    Each id with a user record or a purchase gets its current attributes, a flag for whether any of its records is
    high-value, purchase totals, behaviour features, RFM scores and the highest-confidence recommended category.
    Totals default to 0 for customers without purchases; other unknown values are null. Each source is aggregated
    to one row per id before the join, so high-volume accounts do not cause join skew.
    """
    records = scan_parquet(spark, users_path)
    attributes = users.current_users(records, as_of).select(
        "id", lit(True).alias("has_record"), *_ATTRIBUTE_COLUMNS
    )
    cleaned_users = users.clean_users(records, as_of)
    high_value_ids = (
        segments.high_value_users(
            cleaned_users, segments.compute_thresholds(cleaned_users)
        )
        .select("id")
        .distinct()
    )
    user_features = attributes.join(
        high_value_ids.withColumn("high_value", lit(True)), "id", "left"
    )
    with staged(
        build_purchase_lines_outer(
            files.purchases(spark), files.products(spark), files.draw_labels
        )
    ) as outer_lines:
        customers = (
            user_features.join(
                _build_purchase_features(outer_lines, as_of), "id", "full"
            )
            .fillna(False)
            .fillna(0, list(_TOTAL_COLUMNS))
        )
        return write_parquet(customers, posixpath.join(output_dir, "customers"))


def _build_purchase_features(outer_lines: DataFrame, as_of: date) -> DataFrame:
    """Build one feature row per buyer, including buyers whose purchases have no items."""
    lines = drop_empty_purchases(outer_lines)
    category_counts = buyers.count_lines_by_buyer_category(lines)
    # Materialize so that join tasks hold one row per buyer rather than the intermediate aggregates.
    profiles = materialize_columns(
        buyers.build_purchase_profiles(lines, category_counts).select(
            "id", *_TOTAL_COLUMNS, *_BEHAVIOUR_COLUMNS
        )
    )
    # Building baskets requires a sort, and one row per category gives the same basket as all of a buyer's lines.
    recommendations = associations.recommend_categories(
        repartition_by_row_count(category_counts, ["id"], category_counts.count())
    )
    top_recommendation = F.min(struct(-col("confidence"), "suggested"))[
        "suggested"
    ].alias("suggested")
    return (
        outer_lines.select("id")
        .dropna()
        .distinct()
        .join(profiles, "id", "left")
        .join(
            buyers.compute_rfm_scores(lines, as_of).select("id", *_RFM_COLUMNS),
            "id",
            "left",
        )
        .join(recommendations.groupBy("id").agg(top_recommendation), "id", "left")
    )
