"""Named queries for model training and inference."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillscope.defaults import TRAINING_CUTOFF
from tillscope.models import (
    attributes,
    churn,
    clusters,
    credit,
    demand,
    next_category,
    recommendations,
    refunds,
)
from tillscope.models.lookalikes import find_lookalikes
from tillscope.models.value import predict_customer_value
from tillscope.plans.inputs import ShopTables

# The demand forecast is trained on data from January 2023 through September 2024.
DEMAND_FIRST_MONTH = date(2023, 1, 1)
DEMAND_HISTORY_MONTHS = 21


def user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to six clusters by age, income, credit score and account age."""
    return clusters.cluster_users(ShopTables(spark, data_dir).current_users())


def buyer_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign buyers to six clusters by main category preference."""
    return clusters.cluster_buyers_by_category(ShopTables(spark, data_dir).lines())


def unusual_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate outlier score from each user's attributes."""
    return attributes.score_user_outliers(ShopTables(spark, data_dir).current_users())


def credit_score_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a credit score for every user to impute missing or invalid values."""
    return credit.impute_credit_scores(
        ShopTables(spark, data_dir).current_users(), TRAINING_CUTOFF
    )


def refund_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the refund probability of each purchase from July 2024 onward, training on earlier purchases."""
    return refunds.predict_refund_risk(
        ShopTables(spark, data_dir).lines(), TRAINING_CUTOFF
    )


def churn_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each existing buyer's probability of churn (no purchases in the second half of 2024)."""
    return churn.predict_churn_risk(
        ShopTables(spark, data_dir).purchases(), TRAINING_CUTOFF
    )


def customer_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's spend in the second half of 2024, training on earlier purchases."""
    return predict_customer_value(
        ShopTables(spark, data_dir).catalog_lines(), TRAINING_CUTOFF
    )


def segment_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each high-value buyer, find the ten buyers outside the segment with the most similar purchase behaviour."""
    tables = ShopTables(spark, data_dir)
    return find_lookalikes(tables.catalog_lines(), tables.high_value_users())


def next_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual first category of each buyer's latest purchase."""
    return next_category.predict_next_category(ShopTables(spark, data_dir).lines())


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten previously unpurchased products per buyer, training on purchases before July 2024."""
    return recommendations.recommend_products(
        ShopTables(spark, data_dir).purchases(), TRAINING_CUTOFF
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual demand per main category for the last three months of 2024."""
    return demand.forecast_category_demand(
        ShopTables(spark, data_dir).lines(), DEMAND_FIRST_MONTH, DEMAND_HISTORY_MONTHS
    )
