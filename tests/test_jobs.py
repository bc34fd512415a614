"""Tests for the end-to-end jobs and the CLI."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.awkward_shop import CATALOG, EDGE_CASE_CATALOG, make_edge_case_purchases
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    make_catalog_document,
    make_purchase,
    make_user,
    write_raw_tables,
)
from tillscope.analyses.purchases import parse_items
from tillscope.cli import main
from tillscope.jobs import purchase_analysis
from tillscope.jobs.incremental_load import PurchaseLineStore
from tillscope.jobs.inputs import PurchaseFiles
from tillscope.jobs.purchase_analysis import run_purchase_analysis
from tillscope.jobs.user_analysis import run_user_analysis
from tillscope.jobs.user_validation import run_user_validation
from tillscope.plans.index import load_expected_sql, named_queries
from tillscope.plans.inputs import ShopTables
from tillscope.plans.purchases import incremental_lines_load
from tillscope.sources.batches import BatchTable
from tillscope.sources.tables import PURCHASE_RECORDS, USER_RECORDS

RESULTS = [
    "payment_basket_rules",
    "high_value_payments",
    "seasonality",
    "purchase_sequences",
    "refund_rules",
]


def read_json_records(directory):
    files = sorted(directory.glob("part-*"))
    return [
        json.loads(line)
        for file in files
        for line in file.read_text(encoding="utf-8").splitlines()
    ]


def write_catalog(directory, documents):
    directory.mkdir()
    for index, document in enumerate(documents):
        (directory / f"{index}.json").write_text(document or "", encoding="utf-8")
    return str(directory)


def test_user_analysis_summary_matches_expected_values(spark, tmp_path):
    records = [
        make_user(income=1000.0, credit_score=300, registration_date="2023-01-31"),
        make_user(income=-5.0, credit_score=299, age=17, is_active="maybe"),
        make_user(income=2000.0, credit_score=500, registration_date=None),
        make_user(income=3000.0, credit_score=600, registration_date="2023-12-01"),
        make_user(income=4000.0, credit_score=700, registration_date="2024-01-30"),
        make_user(
            income=5000.0,
            credit_score=800,
            registration_date="2024-01-30",
            chinese_address="丙市",
        ),
    ]
    input_path = USER_RECORDS.path(write_raw_tables(tmp_path / "shop", records))
    output_dir = str(tmp_path / "out")
    run_user_analysis(spark, input_path, output_dir, date(2030, 1, 1))
    summary_df = run_user_analysis(
        spark, input_path, output_dir, date(2024, 1, 31)
    ).summary()
    assert summary_df.count() == 2 + 14 + 3 + 45 + 2 + 2
    assert {
        (section, item): amount
        for section, item, amount in summary_df.where("amount > 0").collect()
    } == {
        ("input", "rows"): 6,
        ("segment", "rows"): 2,
        ("missing", "registration_date"): 1,
        **{
            ("outlier", metric): 1
            for metric in ("age_outliers", "low_credit", "negative_income")
        },
        **{("type", metric): 1 for metric in ("invalid_boolean", "invalid_date")},
        ("cut", "income"): 4000,
        ("cut", "credit_score"): 700,
        ("cut", "reg_days"): 1,
        **{
            ("histogram", item): 1
            for item in ("income:1", "income:15", "credit_score:1", "credit_score:15")
        },
        ("histogram", "reg_days:8"): 2,
        **{("scatter", item): 1 for item in ("1:1", "15:15")},
        **{("province", item): 1 for item in ("", "甲省")},
    }


def test_user_analysis_accepts_typed_and_extra_columns(spark, tmp_path):
    schema = USER_RECORDS.schema.replace(
        "is_active STRING", "is_active BOOLEAN"
    ).replace("date STRING", "date DATE")
    record = make_user(is_active=True, registration_date=date(2024, 1, 1))
    spark.createDataFrame(
        [(*record.values(), "")], f"{schema}, `e.mail` STRING"
    ).write.parquet(str(tmp_path / "in"))
    input_glob = str(tmp_path / "in" / "*.parquet")
    result = run_user_analysis(
        spark, input_glob, str(tmp_path / "out"), date(2024, 1, 3), exact=True
    )
    assert_same_rows(result.quality_report.where("n > 0"), [("missing", "e.mail", 1)])
    assert_same_rows(result.segment.select("id", "reg_days"), [(1, 2)])


def test_validation_casts_valid_records_and_quarantines_invalid_records_unchanged(
    spark, tmp_path
):
    invalid_user = make_user(
        id=2, age=101, is_active="on", registration_date="2024-02-31"
    )
    raw_df = USER_RECORDS.read(
        spark,
        write_raw_tables(tmp_path / "shop", [make_user(is_active=" Y"), invalid_user]),
    )
    result = run_user_validation(raw_df, str(tmp_path / "out"))
    assert_same_rows(
        result.accepted.select("id", "active", "registered"),
        [(1, True, date(2023, 1, 31))],
    )
    assert_same_rows(
        result.quarantine,
        [(*invalid_user.values(), "age_outliers,invalid_boolean,invalid_date")],
    )


def test_purchase_analysis_reads_input_once_and_matches_named_queries(
    spark, tmp_path, monkeypatch
):
    purchases = [
        make_purchase(n, n % 2, f"2024-0{n}-01", [n, 3], purchase_status="已退款")
        for n in range(1, 6)
    ]
    data_dir = write_raw_tables(tmp_path / "shop", [], purchases, EDGE_CASE_CATALOG)
    expected = {
        name: named_queries()[name](spark, data_dir).collect() for name in RESULTS
    }
    original_materialize = purchase_analysis.materialize_columns

    def materialize_then_corrupt_input(df):
        materialized = original_materialize(df)
        for file in Path(PURCHASE_RECORDS.path(data_dir)).iterdir():
            file.write_bytes(b"deliberately corrupted for the test")
        return materialized

    monkeypatch.setattr(
        purchase_analysis, "materialize_columns", materialize_then_corrupt_input
    )
    files = PurchaseFiles(
        PURCHASE_RECORDS.path(data_dir),
        write_catalog(tmp_path / "catalog", EDGE_CASE_CATALOG),
    )
    result = run_purchase_analysis(spark, files, str(tmp_path / "out"))
    assert expected["high_value_payments"] == [("cash", 6)]
    for name, rows in expected.items():
        assert_same_rows(getattr(result, name), rows)


def test_cli_accepts_province_pattern(spark, tmp_path):
    input_path = USER_RECORDS.path(
        write_raw_tables(tmp_path / "shop", [make_user(chinese_address="丙市丁区")])
    )
    main(
        [
            "users",
            "--input",
            input_path,
            "--output",
            str(tmp_path / "out"),
            "--province-pattern",
            "^(.*?[省市])",
        ]
    )
    assert read_json_records(tmp_path / "out" / "top_provinces") == [
        {"place": 1, "province": "丙市", "n": 1}
    ]


def test_unlabeled_export_requires_draw_labels_flag(spark, tmp_path):
    rows = [(buyer_id, "2024-01-07", '{"items":[{"id":1}]}') for buyer_id in range(200)]
    export_df = spark.createDataFrame(
        rows, "id BIGINT, timestamp STRING, purchase_history STRING"
    )
    export_df.write.parquet(str(tmp_path / "in"))
    catalog_dir = write_catalog(
        tmp_path / "catalog", [make_catalog_document((1, "耳机", 6000.0))]
    )
    command = [
        "purchases",
        "--input",
        str(tmp_path / "in"),
        "--catalog",
        catalog_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    with pytest.raises(ValueError, match="no column payment_method or purchase_status"):
        main(command)
    main([*command, "--draw-labels"])
    assert read_json_records(tmp_path / "out" / "seasonality") == [
        {"quarter": 1, "main_category": "电子产品", "n": 200}
    ]
    payments = read_json_records(tmp_path / "out" / "high_value_payments")
    assert len(payments) == 5 and sum(record["n"] for record in payments) == 200


def test_cli_lists_and_runs_named_queries(spark, tmp_path, awkward_shop, capsys):
    main(["list"])
    assert "quality_report" in capsys.readouterr().out
    main(
        [
            "query",
            "quality_report",
            "--data",
            awkward_shop,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "age_outliers" in capsys.readouterr().out
    assert len(read_json_records(tmp_path / "out")) == 14


def test_net_sales_deduplicates_items_and_reconciles_totals(spark, tmp_path):
    products = [
        (1, "耳机", 10.0),
        (2, "外套", 7.0),
        (2, "零食", 5.0),
        (2, None, 5.0),
        (2, "玩具", None),
    ]
    duplicate = make_purchase(1, 1, "2024-01-05", [1, 2, 9], purchase_status=None)
    refunds = [
        make_purchase(n, 1, "2024-01-31", [1], purchase_status=status)
        for n, status in ((2, "已退款"), (3, "部分退款"))
    ]
    input_path = PURCHASE_RECORDS.path(
        write_raw_tables(tmp_path / "shop", [], [duplicate, duplicate, *refunds])
    )
    catalog_dir = write_catalog(
        tmp_path / "catalog", [make_catalog_document(*products)]
    )
    for _ in range(2):
        main(
            [
                "net-sales",
                "--input",
                input_path,
                "--catalog",
                catalog_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
    (monthly_totals,) = read_json_records(tmp_path / "out" / "reconciliation")
    assert list(monthly_totals.values()) == [
        "2024-01-01",
        14,
        74.0,
        47.0,
        5,
        1,
        35.0,
        10.0,
        25.0,
        10.0,
    ]
    ledger_df = spark.read.parquet(str(tmp_path / "out" / "ledger")).where(
        "item_id = 2"
    )
    assert_same_rows(
        ledger_df.select("category", "price", "main_category"), [("零食", 5.0, "食品")]
    )


def test_segment_history_tracks_entries_and_exits(spark, tmp_path):
    changes = [
        (1, "2020", 9),
        (2, "2024-02-29", 10),
        (2, "2024-04-01", 0),
        (3, "2024-05-01", 99),
        (4, "junk", 99),
    ]
    records = [
        make_user(id=user_id, event_time=event_time, income=float(income))
        for user_id, event_time, income in changes
    ]
    input_path = USER_RECORDS.path(write_raw_tables(tmp_path / "shop", records))
    main(
        [
            "segment-history",
            "--input",
            input_path,
            "--output",
            str(tmp_path / "out"),
            "--months",
            "2024-01",
            "2024-04",
        ]
    )
    members_df = spark.read.parquet(str(tmp_path / "out" / "members")).selectExpr(
        "month(as_of)", "id", "reg_days"
    )
    assert_same_rows(members_df, [(1, 1, 365), (2, 2, 394), (3, 2, 425), (4, 1, 455)])
    report = [
        (row["candidates"], row["entered"], row["exited"])
        for row in read_json_records(tmp_path / "out" / "report")
    ]
    assert report == [(1, 1, 0), (2, 1, 1), (2, 0, 0), (1, 1, 1)]


def test_customer_table_includes_unmatched_users_and_buyers(spark, tmp_path):
    purchases = [make_purchase(1, 2, "2024-01-05", [1]), make_purchase(2, 3, None, [])]
    data_dir = write_raw_tables(tmp_path / "shop", [make_user(id=1)], purchases)
    catalog_dir = write_catalog(
        tmp_path / "catalog", [make_catalog_document((1, "耳机", 10.0))]
    )
    input_args = [
        "--users",
        USER_RECORDS.path(data_dir),
        "--input",
        PURCHASE_RECORDS.path(data_dir),
        "--catalog",
        catalog_dir,
    ]
    main(
        [
            "customers",
            *input_args,
            "--output",
            str(tmp_path / "out"),
            "--as-of",
            "2025-01-01",
        ]
    )
    customers_df = spark.read.parquet(str(tmp_path / "out" / "customers"))
    expected = [
        (1, True, True, 0.0, None),
        (2, False, False, 10.0, 1),
        (3, False, False, 0.0, None),
    ]
    assert_same_rows(
        customers_df.select("id", "has_record", "high_value", "spend", "r_score"),
        expected,
    )


def test_line_store_deduplicates_and_assigns_late_arrivals_to_purchase_month(
    spark, tmp_path, awkward_shop
):
    shop = ShopTables(spark, awkward_shop)
    store = PurchaseLineStore(str(tmp_path / "lines"), shop.catalog(), shop.taxonomy())
    first = make_purchase(1, 1, "2024-01-05", [1, 1])
    late = make_purchase(2, None, "2024-01-31", [1])
    for batch, records in [
        ("a", [first, first]),
        ("b", [first, late]),
        ("b", [late]),
        ("c", [late]),
        ("d", []),
    ]:
        store.load(
            batch, parse_items(spark.createDataFrame(records, PURCHASE_RECORDS.schema))
        )
    assert_same_rows(
        store.monthly_summary(), [(date(2024, 1, 1), "电子产品", 3, 2, 15000.0)]
    )


def test_incremental_load_resumes_after_failure_and_ingests_records_appended_to_a_quarter(
    spark, tmp_path, monkeypatch
):
    data_dir = write_raw_tables(
        tmp_path / "shop", [], make_edge_case_purchases(), CATALOG
    )
    output_dir = str(tmp_path / "lines")
    original_write = BatchTable.write

    def write_and_fail_on_q2(table, batch, rows):
        original_write(table, batch, rows)
        if "Q2" in batch:
            (tmp_path / table.folder(batch) / "_SUCCESS").unlink()
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(BatchTable, "write", write_and_fail_on_q2)
        incremental_lines_load(spark, data_dir, output_dir)
    append_parquet_file(
        tmp_path / "shop",
        PURCHASE_RECORDS,
        [make_purchase(5, 1, "2023-10-01", [1], received_at=datetime(2024, 1, 1))],
    )
    summary_df = incremental_lines_load(spark, data_dir, output_dir)
    assert_matches_sql(
        summary_df, load_expected_sql("incremental_lines_load"), data_dir
    )
