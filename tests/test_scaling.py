"""Properties of the plans and of working storage that matter only on a cluster."""

from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_catalog_document,
    get_executed_plan,
    make_purchase,
    make_user,
    write_raw_tables,
)
from tillscope.analyses import associations, purchases, sales
from tillscope.defaults import TRAINING_CUTOFF
from tillscope.jobs import customer_table
from tillscope.models.recommendations import recommend_products
from tillscope.operators import joins
from tillscope.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    skew_join,
    prepare_lookup_table,
    choose_task_count,
)
from tillscope.plans import patterns, users
from tillscope.plans.index import load_expected_sql
from tillscope.plans.inputs import ShopTables
from tillscope.plans.sales import customer_table_job
from tillscope.sources.filesystem import is_file
from tillscope.sources.tables import PURCHASE_RECORDS
from tillscope.workspace import get_shared_folder, staged


@pytest.fixture
def many_splits(settings):
    """Split the sample files as finely as a large table would be."""
    settings({"spark.sql.files.maxPartitionBytes": "16k"})


def test_an_input_of_few_splits_is_spread_over_the_cores(spark, sample_shop):
    assert (
        ShopTables(spark, sample_shop).purchases().rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_seasonality_reads_two_columns_and_shuffles_only_counts(
    spark, sample_shop, many_splits
):
    plan = get_executed_plan(sales.seasonality(ShopTables(spark, sample_shop).lines()))
    assert "ReadSchema: struct<event_time:string,purchase_history:string>" in plan
    assert plan.count("- Exchange") == 1 and "partial_count" in plan
    assert plan.count("regexp_extract_all") == 1 and "Python" not in plan


def test_the_quality_report_scans_once(spark, sample_shop):
    assert (
        get_executed_plan(users.quality_report(spark, sample_shop)).count("FileScan")
        == 1
    )


def test_the_segment_needs_no_join_and_its_credit_cut_reaches_the_scan(
    spark, sample_shop, settings, many_splits
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(users.high_value_users_approx(spark, sample_shop))
    assert "GreaterThanOrEqual(credit_score," in plan
    assert "Exchange" not in plan and "from_json" not in plan


def test_top_products_are_limited_before_the_shuffle(spark, sample_shop):
    shop = ShopTables(spark, sample_shop)
    assert ", 10, Partial" in get_executed_plan(
        sales.top_products_per_category(shop.purchases(), shop.products())
    )


@pytest.mark.parametrize(
    "ranking", [sales.top_products_per_category, sales.product_abc_classes]
)
def test_product_rankings_count_before_a_shuffled_catalog_join(
    spark, sample_shop, as_if_huge, settings, ranking
):
    settings({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    shop = ShopTables(spark, sample_shop)
    unranked = mock.Mock(
        side_effect=lambda rows, *_: rows.withColumns(
            {"running": lit(1), "total": lit(1)}
        )
    )
    with mock.patch.object(sales, "with_running_total", unranked):
        plan = get_executed_plan(ranking(shop.purchases(), shop.products()))
    between_items_and_join = plan[
        plan.index("SortMergeJoin") : plan.index("Generate posexplode")
    ]
    assert "Broadcast" not in plan and "partial_count(1)" in between_items_and_join


def test_the_rollup_expands_only_aggregated_rows(spark, sample_shop):
    plan = get_executed_plan(
        sales.rollup_category_sales(ShopTables(spark, sample_shop).lines())
    )
    assert (
        plan.count("Expand") == 1 and "partial_count(1)" in plan.partition("Expand")[2]
    )


def test_the_rollup_counts_buyers_in_as_many_tasks_as_its_lines_need(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    rows = [
        ("a", "x", 1, 7, 1.0),
        ("a", "y", 1, 7, 2.0),
        ("b", None, 1, None, None),
        ("b", "z", None, 8, 4.0),
    ]
    schema = (
        "main_category STRING, category STRING, id BIGINT, item_id BIGINT, price DOUBLE"
    )
    result = sales.rollup_category_sales(
        spark.createDataFrame([*30 * rows, ("b", "z", 2, 7, 0.5)], schema)
    )
    expected = [
        ("leaf", "a", "x", 30, 1, 1, 30.0),
        ("leaf", "a", "y", 30, 1, 1, 60.0),
        ("leaf", "b", None, 30, 1, 0, 0.0),
        ("leaf", "b", "z", 31, 1, 2, 120.5),
        ("main", "a", None, 60, 1, 1, 90.0),
        ("main", "b", None, 61, 2, 2, 120.5),
        ("total", None, None, 121, 2, 2, 210.5),
    ]
    assert_same_rows(result, expected)
    assert get_executed_plan(result).count(", 13), REPARTITION_BY_NUM") == 2


def test_the_customer_job_sorts_tallies_in_bounded_tasks_and_joins_finished_profiles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "TASK_ROWS", 4)
    bought = [
        make_purchase(number, number % 10, "2024-01-05", [1, 1, 2])
        for number in range(30)
    ]
    catalog = make_catalog_document((1, "耳机", 10.0), (2, "零食", 1.0))
    data_dir = write_raw_tables(tmp_path / "shop", [make_user()], bought, [catalog])
    plans = {}

    def note_the_first_plan(module, name):
        function = getattr(module, name)

        def noting(rows, *arguments):
            plans.setdefault(name, get_executed_plan(rows))
            return function(rows, *arguments)

        monkeypatch.setattr(module, name, noting)

    note_the_first_plan(associations, "materialize")
    note_the_first_plan(customer_table, "materialize_columns")
    note_the_first_plan(customer_table, "write_parquet")
    assert_matches_sql(
        customer_table_job(spark, data_dir),
        load_expected_sql("customer_table_job"),
        data_dir,
    )
    baskets = plans["materialize"]
    profiles = plans["materialize_columns"]
    table = plans["write_parquet"]
    assert baskets.count("- Exchange") == 1 and ", 5), REPARTITION_BY_NUM" in baskets
    assert (
        "Filter isnull(category" in profiles and ", 10), REPARTITION_BY_NUM" in profiles
    )
    assert "count(distinct" not in table


def test_the_number_of_tasks_follows_sparks_default_and_the_input(
    spark, sample_shop, settings
):
    records = PURCHASE_RECORDS.read(spark, sample_shop)
    assert choose_task_count(records) == 4
    settings(
        {"spark.sql.files.maxPartitionBytes": "1k", "spark.sql.shuffle.partitions": "4"}
    )
    assert choose_task_count(records) > 500
    spark.conf.unset("spark.sql.shuffle.partitions")
    assert choose_task_count(spark.range(1)) == 200


def test_a_lookup_table_of_few_but_wide_rows_is_not_broadcast(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    for width in (10, 1000):
        table = prepare_lookup_table(
            spark.range(5).withColumn("name", lit("x" * width))
        )
        assert ("Broadcast" in get_executed_plan(spark.range(9).join(table, "id"))) == (
            width == 10
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_counted_join_keeps_its_hot_key_out_of_the_shuffle(spark, as_if_huge, how):
    rows = spark.range(300).selectExpr("id", "if(id < 100, 0, nullif(id, 299)) AS key")
    table = (
        rows.groupBy("key").count().where("key < 200").withColumn("value", -col("key"))
    )
    joined = skew_join(rows, table, ["key"], "count", how)
    assert_same_rows(joined, rows.join(table.drop("count"), "key", how))
    assert "LeftAnti" in get_executed_plan(joined).partition("SortMergeJoin")[2]


def test_the_candidates_for_ordinary_buyers_are_never_shuffled(spark):
    bought = spark.range(50).selectExpr(
        "id", "DATE '2024-01-01' AS purchase_date", "sequence(id, id + 3) AS item_ids"
    )
    result = recommend_products(bought, TRAINING_CUTOFF)
    assert len(result.collect()) == 500
    after_listing, listing, _ = get_executed_plan(result).partition("Generate")
    assert listing and "Exchange" not in after_listing


def test_a_staged_table_is_removed_even_after_an_error(spark):
    with pytest.raises(OSError, match="power cut"), staged(spark.range(5)) as rows:
        file = rows.inputFiles()[0]
        assert rows.count() == 5 and is_file(spark, file)
        raise OSError("power cut")
    assert not is_file(spark, file)


def test_a_best_seller_is_split_when_the_catalog_is_too_large_to_broadcast(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    bought = spark.range(50_000).select(
        "id", array(lit(7), "id", -col("id")).alias("item_ids")
    )
    lines = purchases.catalog_lines(
        bought, spark.range(50_000).selectExpr("id AS product_id", "1.0 AS price")
    )
    totals = lines.select(count("*"), F.sum("id"), F.sum("price"))
    assert totals.collect()[0][0] == 150_000
    assert "skew=true" in get_executed_plan(totals)


def test_only_a_counted_small_side_is_broadcast(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for n_rows in (BROADCAST_ROWS, BROADCAST_ROWS + 1):
        plan = get_executed_plan(
            spark.range(5).join(broadcast_if_small(spark.range(n_rows), n_rows), "id")
        )
        assert ("Broadcast" in plan) == (n_rows == BROADCAST_ROWS)


@pytest.mark.parametrize(
    "query", [patterns.category_transitions, patterns.product_centrality]
)
def test_results_survive_losing_all_that_executors_hold(
    spark, awkward_shop, as_if_huge, monkeypatch, query
):
    environment = spark._jvm.org.apache.spark.SparkEnv.get()
    frame_type = type(spark.range(0))
    checkpoint = frame_type.checkpoint

    def checkpoint_then_lose_everything(rows):
        stored = checkpoint(rows)
        environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
        for cached in list(spark.sparkContext._jsc.getPersistentRDDs()):
            environment.blockManager().master().removeRdd(cached, True)
        return stored

    monkeypatch.setattr(frame_type, "checkpoint", checkpoint_then_lose_everything)
    assert_matches_sql(
        query(spark, awkward_shop), load_expected_sql(query.__name__), awkward_shop
    )


def make_stub_session(master, conf):
    """A stand-in for a session without a checkpoint folder yet."""
    chosen = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=chosen.append,
        getCheckpointDir=lambda: next(iter(chosen), None),
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_working_storage_is_the_folder_that_the_session_names():
    assert (
        get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_a_cluster_never_falls_back_to_a_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(master, {}))
