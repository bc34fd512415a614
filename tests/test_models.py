"""Model tests covering holdout accuracy, data leakage and degenerate input."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansSummary
from pyspark.sql.functions import array, col, explode, expr, lit, sequence, when

from tests.support import assert_same_rows, get_data_dir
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
from tillscope.models.classifier import with_probability
from tillscope.models.value import predict_customer_value
from tillscope.plans import predictions
from tillscope.plans.inputs import ShopTables
from tillscope.workspace import materialize_and_count


def compute_roc_auc(scored_pdf, label_col):
    ranks = scored_pdf.probability.rank()
    is_positive = scored_pdf[label_col]
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assert_good_clustering(points, labels):
    """Assert that six clusters explain >= 40% of the variance and >= 90% of points are nearest their own centroid."""
    assert sorted(labels.index) == sorted(points.index)
    labels = labels[points.index].to_numpy()
    assert set(labels) == set(range(6))
    centroids = points.groupby(labels).mean().to_numpy()
    sq_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.9
    assert (
        assigned_sq_distances.sum()
        <= 0.6 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.fixture(scope="module")
def shop(spark, sample_shop):
    return ShopTables(spark, sample_shop)


@pytest.fixture(scope="module")
def lines(shop):
    return shop.lines().toPandas()


@pytest.fixture(scope="module")
def user_points(shop):
    users_pdf = (
        shop.current_users()
        .toPandas()
        .set_index("id")[["age", "income", "credit_score", "reg_days"]]
        .dropna()
    )
    valid_pdf = users_pdf[
        np.isfinite(users_pdf.income)
        & (users_pdf.income > 0)
        & (users_pdf.credit_score >= 300)
    ]
    features_pdf = valid_pdf.assign(income=np.log(valid_pdf.income))
    return (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)


def test_cluster_users(shop, user_points):
    result_df = clusters.cluster_users(shop.current_users())
    assert_good_clustering(user_points, result_df.toPandas().set_index("id").cluster)


def test_cluster_buyers_by_category(shop, lines):
    result_pdf = (
        clusters.cluster_buyers_by_category(shop.lines()).toPandas().set_index("id")
    )
    assert_good_clustering(
        pd.crosstab(lines.id, lines.main_category, normalize="index"),
        result_pdf.cluster,
    )
    assert result_pdf.n_lines.to_dict() == lines.groupby("id").size().to_dict()


def test_clusters_do_not_depend_on_partitioning(shop):
    users_df = shop.current_users()
    assert_same_rows(
        clusters.cluster_users(users_df),
        clusters.cluster_users(users_df.repartition(7)),
    )


@pytest.mark.parametrize(
    "values", [[0.0], [0.0, 1.0], [0.0, 0.001, 0.002, 1.0, 1.001, 500.0]]
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, values):
    points_df = spark.createDataFrame(
        [([value],) for value in values + [0.0] * 200], "point ARRAY<DOUBLE>"
    )
    assignments = clusters.with_cluster(points_df, 6, seed=1).distinct().collect()
    assert sorted(row.cluster for row in assignments) == list(range(len(values)))


def test_outlier_scores_equal_squared_mahalanobis_distance(shop, user_points):
    points = user_points.to_numpy()
    scores = (points @ np.linalg.inv(np.cov(points.T, ddof=0)) * points).sum(axis=1)
    expected = zip(user_points.index, scores.tolist(), strict=True)
    assert_same_rows(attributes.score_user_outliers(shop.current_users()), expected)


@pytest.mark.parametrize("credit_score", ["700", "400 + 3 * age"])
def test_outlier_scores_are_null_for_singular_covariance(shop, credit_score):
    scores_df = attributes.score_user_outliers(
        shop.current_users().withColumn("credit_score", expr(credit_score))
    )
    assert [row.score for row in scores_df.select("score").distinct().collect()] == [
        None
    ]


def test_credit_imputation_outperforms_mean_baseline(shop):
    result_pdf = credit.impute_credit_scores(
        shop.current_users(), TRAINING_CUTOFF
    ).toPandas()
    train_pdf = result_pdf[result_pdf.role == "train"]
    test_pdf = result_pdf[result_pdf.role == "test"]
    assert (result_pdf.known_score.isna() == (result_pdf.role == "fill")).all()
    assert np.isfinite(result_pdf.predicted_score).all()
    estimates = test_pdf.predicted_score, train_pdf.known_score.mean()
    rmses = [
        np.sqrt(((test_pdf.known_score - estimate) ** 2).mean())
        for estimate in estimates
    ]
    assert rmses[0] <= 0.9 * rmses[1]


def test_credit_imputation_handles_single_training_row_with_null_features(spark):
    schema = "id BIGINT, record_date DATE, credit_score INT, age INT, income DOUBLE, reg_days INT"
    users_df = spark.createDataFrame(
        [
            (1, date(2024, 1, 1), 700, None, None, None),
            (2, None, 500, 30, float("nan"), 5),
            (3, None, 10, 40, 9.0, 5),
        ],
        schema,
    )
    expected = [
        (1, "train", 700, 700.0),
        (2, "test", 500, 700.0),
        (3, "fill", None, 700.0),
    ]
    assert_same_rows(credit.impute_credit_scores(users_df, TRAINING_CUTOFF), expected)
    untrained_df = credit.impute_credit_scores(
        users_df.where("id > 1"), TRAINING_CUTOFF
    )
    assert_same_rows(untrained_df, [(2, "test", 500, None), (3, "fill", None, None)])


def test_classifier_recovers_positive_rates_from_heavily_duplicated_examples(spark):
    category = col("id") % 3
    train_df = spark.range(3_000_000).select(
        array(lit(1.0)).alias("amounts"),
        array(category.cast("string")).alias("traits"),
        (col("id") % 100 < 1 + 30 * category).alias("outcome"),
    )
    scored_df = with_probability(
        train_df, train_df.drop("outcome").distinct(), "outcome"
    )
    rates = {row.traits[0]: row.probability for row in scored_df.collect()}
    assert rates == pytest.approx({"0": 0.01, "1": 0.31, "2": 0.61}, abs=0.005)


def test_refund_risk_meets_holdout_auc_without_label_leakage(shop):
    result_df = refunds.predict_refund_risk(shop.lines(), TRAINING_CUTOFF)
    assert compute_roc_auc(result_df.toPandas(), "refunded") >= 0.7
    status = col("purchase_status")
    relabeled_status = when(
        (col("purchase_date") >= TRAINING_CUTOFF) & (status == "未退款"), "已退款"
    ).otherwise(status)
    relabeled_result_df = refunds.predict_refund_risk(
        shop.lines().withColumn("purchase_status", relabeled_status), TRAINING_CUTOFF
    )
    assert_same_rows(relabeled_result_df.drop("refunded"), result_df.drop("refunded"))


def test_refund_risk_scoring_works_after_session_uses_observation(spark):
    materialize_and_count(spark.range(1))
    method_status_pairs = [("cash", "已退款"), ("other", "未退款")]
    rows = [
        (
            n,
            date(2024, 1, 1) if n > 1 else TRAINING_CUTOFF,
            0,
            5.0,
            "a",
            *method_status_pairs[n % 2],
        )
        for n in range(40)
    ]
    columns = [
        "purchase_id",
        "purchase_date",
        "item_pos",
        "price",
        "main_category",
        "payment_method",
    ]
    lines_df = spark.createDataFrame(rows, [*columns, "purchase_status"])
    refunded, not_refunded = sorted(
        refunds.predict_refund_risk(lines_df, TRAINING_CUTOFF).collect()
    )
    assert refunded.probability > 0.5 > not_refunded.probability


def test_churn_risk_meets_holdout_auc_without_temporal_leakage(shop):
    result_df = churn.predict_churn_risk(shop.purchases(), TRAINING_CUTOFF)
    assert compute_roc_auc(result_df.toPandas(), "churned") >= 0.54
    purchases_pdf = (
        shop.purchases()
        .select("purchase_id", "id", "purchase_date")
        .dropna()
        .distinct()
        .toPandas()
    )
    retained_ids = set(
        purchases_pdf[
            purchases_pdf.purchase_date.between(TRAINING_CUTOFF, date(2024, 12, 31))
        ].id
    )
    purchase_counts = (
        purchases_pdf[purchases_pdf.purchase_date < TRAINING_CUTOFF]
        .groupby("id")
        .size()
    )
    assert_same_rows(
        result_df.drop("probability"),
        [
            (buyer_id, n, buyer_id not in retained_ids)
            for buyer_id, n in purchase_counts.items()
        ],
    )
    pre_cutoff_result_df = churn.predict_churn_risk(
        shop.purchases().where(col("purchase_date") < TRAINING_CUTOFF), TRAINING_CUTOFF
    )
    assert_same_rows(pre_cutoff_result_df.drop("churned"), result_df.drop("churned"))


def test_churn_risk_scoring_works_after_session_uses_observation(spark):
    materialize_and_count(spark.range(1))
    days = [date(2023, 3, 1), date(2023, 12, 1), date(2024, 6, 1)]
    rows = [
        (10 * buyer_id + n, buyer_id, day)
        for buyer_id in range(40)
        for n, day in enumerate(days[: 1 + buyer_id % 2 * 2])
    ]
    purchases_df = spark.createDataFrame(rows, ["purchase_id", "id", "purchase_date"])
    scored_rows = churn.predict_churn_risk(purchases_df, TRAINING_CUTOFF).collect()
    assert {row.id: row.probability > 0.5 for row in scored_rows} == {
        buyer_id: buyer_id % 2 == 0 for buyer_id in range(40)
    }


def test_next_category_outperforms_majority_class_baseline(shop, lines):
    dated_pdf = lines.dropna(subset=["id", "purchase_date"])
    sorted_pdf = dated_pdf.sort_values(
        ["purchase_date", "purchase_id", "item_pos", "main_category"]
    )
    by_buyer = sorted_pdf.groupby("id").purchase_id
    is_holdout = (sorted_pdf.purchase_id == by_buyer.transform("last")) & (
        by_buyer.transform("nunique") > 1
    )
    result_pdf = (
        next_category.predict_next_category(shop.lines()).toPandas().set_index("id")
    )
    assert (
        result_pdf.actual.to_dict()
        == sorted_pdf[is_holdout].groupby("id").main_category.first().to_dict()
    )
    majority_class = sorted_pdf[~is_holdout].main_category.mode()[0]
    assert (result_pdf.predicted == result_pdf.actual).sum() >= 1.2 * (
        result_pdf.actual == majority_class
    ).sum()


def test_holdout_only_category_is_never_predicted(spark):
    rows = [
        (buyer_id, 10 * buyer_id + n, date(2024, 1, 1 + n), 0, category)
        for buyer_id in range(9)
        for n, category in enumerate("ab")
    ]
    lines_df = spark.createDataFrame(
        rows, ["id", "purchase_id", "purchase_date", "item_pos", "main_category"]
    )
    assert_same_rows(
        next_category.predict_next_category(lines_df),
        [(buyer_id, "b", "a") for buyer_id in range(9)],
    )


def test_recommendations_are_unseen_personalized_and_competitive_with_popularity_baseline(
    shop, lines
):
    interactions_pdf = lines.dropna(subset=["id", "purchase_date", "item_id"]).astype(
        {"id": "int64", "item_id": "int64"}
    )
    train_pdf = interactions_pdf[
        interactions_pdf.purchase_date < TRAINING_CUTOFF
    ].drop_duplicates(["id", "item_id"])
    holdout_pairs = set(
        interactions_pdf[interactions_pdf.purchase_date >= TRAINING_CUTOFF][
            ["id", "item_id"]
        ].itertuples(index=False)
    )
    purchased_by_buyer = train_pdf.groupby("id").item_id.agg(set)
    result_pdf = recommendations.recommend_products(
        shop.purchases(), TRAINING_CUTOFF
    ).toPandas()
    rankings_pdf = result_pdf.sort_values("place").groupby("id").agg(list)
    assert list(rankings_pdf.index) == list(purchased_by_buyer.index)
    assert rankings_pdf.product_id.map(tuple).nunique() > len(rankings_pdf) / 10
    for buyer_id, ranks, product_ids, scores in rankings_pdf.itertuples():
        assert ranks == list(range(1, 11)) and scores == sorted(scores, reverse=True)
        assert len(set(product_ids) - purchased_by_buyer[buyer_id]) == 10
    by_popularity = (
        train_pdf.groupby("item_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index.tolist()
    )
    baseline = [
        (buyer_id, product_id)
        for buyer_id, purchased in purchased_by_buyer.items()
        for product_id in [
            candidate
            for candidate in by_popularity[: len(purchased) + 10]
            if candidate not in purchased
        ][:10]
    ]
    assert len(
        holdout_pairs & set(zip(result_pdf.id, result_pdf.product_id, strict=True))
    ) >= 0.8 * len(holdout_pairs & set(baseline))


def test_recommendation_scores_count_all_pairs_for_buyers_with_over_1000_products(
    spark,
):
    rng = np.random.default_rng(0)
    interactions = np.vstack(
        [np.arange(1300) < 1200, np.arange(1300) >= 150, rng.random((30, 1300)) < 0.01]
    )
    rows = [
        (buyer_id, date(2024, 1, 1), np.flatnonzero(item_mask).tolist())
        for buyer_id, item_mask in enumerate(interactions)
    ]
    cooccurrences = interactions.T.astype(float) @ interactions * (1 - np.eye(1300))
    np.put_along_axis(
        cooccurrences,
        np.argsort(-cooccurrences, axis=1, kind="stable")[:, 5:],
        0,
        axis=1,
    )
    scores = interactions.mean(axis=0) + interactions @ (
        cooccurrences / (interactions.sum(axis=0)[:, None] + recommendations.SHRINKAGE)
    )
    ranked_scores = -np.sort(-scores * ~interactions, axis=1)
    purchases_df = spark.createDataFrame(
        rows, "id BIGINT, purchase_date DATE, item_ids ARRAY<BIGINT>"
    )
    result_rows = recommendations.recommend_products(
        purchases_df, TRAINING_CUTOFF
    ).collect()
    assert len(result_rows) == 10 * len(rows)
    for buyer_id, rank, product_id, score in result_rows:
        assert score == pytest.approx(
            scores[buyer_id, product_id]
        ) and score == pytest.approx(ranked_scores[buyer_id, rank - 1])


def test_classifier_learns_all_equally_frequent_categorical_features(spark):
    distinct_df = spark.range(300).selectExpr(
        "array(1D) AS amounts", "array('t' || id) AS traits", "id % 2 = 0 AS outcome"
    )
    train_df = distinct_df.withColumn("copy", explode(sequence(lit(1), lit(1000))))
    scored_rows = with_probability(train_df, distinct_df, "outcome").collect()
    assert len(scored_rows) == 300 and all(
        abs(row.probability - row.outcome) < 0.1 for row in scored_rows
    )


def test_clustering_raises_if_cluster_is_empty_after_retries(spark, monkeypatch):
    monkeypatch.setattr(KMeansSummary, "clusterSizes", [3, 0])
    monkeypatch.setattr(clusters, "ATTEMPTS", 2)
    with pytest.raises(RuntimeError, match="empty"):
        clusters.with_cluster(
            spark.range(3).selectExpr("array(double(id)) AS point"), 2, seed=1
        )


def test_recommends_remaining_products_when_fewer_than_k_are_unpurchased(
    spark, as_if_huge
):
    rows = [
        (1, date(2024, 1, 1), list(range(30))),
        (2, date(2024, 1, 1), list(range(28))),
        (2, TRAINING_CUTOFF, [99]),
    ]
    purchases_df = spark.createDataFrame(
        rows, "id BIGINT, purchase_date DATE, item_ids ARRAY<BIGINT>"
    )
    result_df = recommendations.recommend_products(purchases_df, TRAINING_CUTOFF)
    assert_same_rows(result_df.select("id", "product_id"), [(2, 28), (2, 29)])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predicted_spend_approximates_total_and_identifies_top_spenders(spark, scale):
    result_pdf = (
        predictions.customer_value_model(spark, get_data_dir(scale))
        .toPandas()
        .sort_values("id")
    )
    result_pdf = result_pdf.drop(result_pdf.past_spend.idxmax())
    quintile_size = len(result_pdf) // 5
    model_top_spend, baseline_top_spend = (
        result_pdf.nlargest(quintile_size, rank_col).actual_spend.sum()
        for rank_col in ("predicted_spend", "past_spend")
    )
    assert result_pdf.predicted_spend.min() >= 0
    assert 0.5 < result_pdf.predicted_spend.sum() / result_pdf.actual_spend.sum() < 1.5
    assert model_top_spend >= max(
        0.3 * result_pdf.actual_spend.sum(), 0.95 * baseline_top_spend
    )


def test_predicted_spend_ignores_post_cutoff_purchases(shop):
    lines_df = shop.catalog_lines()
    pre_cutoff_df = lines_df.where(col("purchase_date") < TRAINING_CUTOFF)
    assert_same_rows(
        *(
            predict_customer_value(df, TRAINING_CUTOFF).drop("actual_spend")
            for df in (lines_df, pre_cutoff_df)
        )
    )


@pytest.mark.parametrize("day", [date(2023, 3, 1), date(2024, 6, 30)])
def test_predicts_spend_for_single_buyer(spark, day):
    rows = [
        (1, day, 0, 5.0),
        (1, day, 1, None),
        (1, date(2024, 12, 31), 0, 2.0),
        (1, date(2025, 1, 1), 0, 9.0),
    ]
    lines_df = spark.createDataFrame(
        rows, "id BIGINT, purchase_date DATE, item_pos INT, price DOUBLE"
    )
    (row,) = predict_customer_value(lines_df, TRAINING_CUTOFF).collect()
    assert row[:3] == (1, 5.0, 2.0) and 0 <= row.predicted_spend <= 10


def test_demand_forecast_outperforms_monthly_mean_baseline(spark, sample_shop, lines):
    result_pdf = predictions.category_demand_forecast(spark, sample_shop).toPandas()
    dated_pdf = lines.dropna(subset=["purchase_date"])
    monthly_mean = (
        dated_pdf[dated_pdf.purchase_date.between(date(2023, 1, 1), date(2024, 9, 30))]
        .groupby("main_category")
        .size()
        / 21
    )
    assert len(result_pdf) == 3 * len(monthly_mean)
    assert (
        result_pdf.actual.sum()
        == dated_pdf.purchase_date.between(date(2024, 10, 1), date(2024, 12, 31)).sum()
    )
    assert (result_pdf.forecast - result_pdf.actual).abs().sum() < (
        result_pdf.main_category.map(monthly_mean) - result_pdf.actual
    ).abs().sum()


def test_demand_forecast_extrapolates_trend_and_seasonality_and_clips_at_zero(spark):
    series = {
        "rising": [10 + t for t in range(24)],
        "seasonal": [9 if t % 12 == 10 else 3 for t in range(24)],
        "gone": [40] * 3 + [0] * 21,
        "new": [0] * 22 + [5, 5],
    }
    months = [date(2023 + t // 12, t % 12 + 1, 1) for t in range(24)]
    rows = [
        (category, months[t])
        for category, counts in series.items()
        for t, n in enumerate(counts)
        for _ in range(n)
    ]
    lines_df = spark.createDataFrame(rows, "main_category STRING, purchase_date DATE")
    expected = [
        (category, months[t], series[category][t], float(series[category][t]))
        for category in ("rising", "seasonal", "gone")
        for t in (21, 22, 23)
    ]
    assert_same_rows(demand.forecast_category_demand(lines_df, months[0], 21), expected)


@pytest.mark.parametrize(
    "query",
    [
        predictions.user_clusters,
        predictions.buyer_taste_clusters,
        predictions.unusual_users,
        predictions.credit_score_imputation,
        predictions.refund_risk_model,
        predictions.churn_risk_model,
        predictions.next_category_prediction,
        predictions.product_recommendations,
        predictions.category_demand_forecast,
    ],
)
def test_predictions_are_non_null_and_finite_for_edge_case_data(
    spark, awkward_shop, query
):
    prediction = query(spark, awkward_shop).toPandas().iloc[:, -1]
    assert (
        len(prediction) > 0
        and prediction.notna().all()
        and not prediction.isin([np.inf, -np.inf]).any()
    )
