"""Tests for readers, writers and persisted tables. The malformed catalog files are synthetic."""

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from tests.awkward_shop import CATALOG, EDGE_CASE_CATALOG
from tests.support import assert_same_rows, make_catalog_document
from tillscope.sources.batches import BatchTable, KeyedTable
from tillscope.sources.catalog import load_catalog, parse_catalog
from tillscope.sources.json_files import write_json_lines
from tillscope.sources.tables import (
    CATEGORY_TAXONOMY,
    scan_purchases,
    build_taxonomy_table,
)


def read_output_lines(folder):
    return [
        line
        for file in sorted(folder.glob("part-*"))
        for line in file.read_text(encoding="utf-8").splitlines()
    ]


def test_load_catalog_matches_parse_catalog(spark, tmp_path):
    bodies = [*CATALOG, "", '{"products":[{"id":1},{"id":}],"next":1}']
    for i, body in enumerate(bodies):
        (tmp_path / f"{i}.json").write_text(body or "", encoding="utf-8")
    products = parse_catalog(
        spark.createDataFrame([(body,) for body in bodies], "body STRING")
    )
    assert_same_rows(load_catalog(spark, str(tmp_path)), products)
    assert load_catalog(spark, str(tmp_path)).count() == 17
    assert_same_rows(
        products.where("product_id IS NULL"),
        [(None, "相机", 80.0), (None, None, None), (None, "", 3.0)],
    )


def test_catalog_requires_single_complete_object_and_tolerates_duplicate_keys(
    spark, tmp_path
):
    for i, body in enumerate(EDGE_CASE_CATALOG):
        (tmp_path / f"{i}.json").write_text(body, encoding="utf-8")
    df = spark.createDataFrame([(body,) for body in EDGE_CASE_CATALOG], "body STRING")
    expected = [
        (2, "外套", None),
        (3, "7", 7000.0),
        (4, '["a"]', None),
        *[(None, None, None)] * 3,
    ]
    assert_same_rows(load_catalog(spark, str(tmp_path)), expected)
    assert_same_rows(parse_catalog(df), expected)


def test_large_catalog_file_with_malformed_entries_loads_all_products(spark, tmp_path):
    padding = "x" * 1020
    products = "".join(
        f'{{"id":{i},"price":2.5,"note":"{padding}"}},' for i in range(140_000)
    )
    file = tmp_path / "catalog.json"
    file.write_text(
        f'{{"products":[{products}"stray",{{"id":-1,"price":"free"}}]}}',
        encoding="utf-8-sig",
    )
    assert file.stat().st_size > 140 * 2**20
    totals = load_catalog(spark, str(file)).select(
        count("*"), count("product_id"), F.sum("price")
    )
    assert totals.collect() == [(140_002, 140_001, 350_000.0)]


def test_load_catalog_supports_json_lines(spark, tmp_path):
    lines = [
        make_catalog_document((1, "耳机", 2.0)),
        "{broken",
        make_catalog_document((2, "外套", 3.0)),
    ]
    (tmp_path / "catalog.json").write_text("\n".join(lines), encoding="utf-8")
    assert_same_rows(
        load_catalog(spark, str(tmp_path), multiline=False),
        [(1, "耳机", 2.0), (2, "外套", 3.0)],
    )


def test_builtin_taxonomy_matches_sample_table(spark, sample_shop):
    assert_same_rows(
        build_taxonomy_table(spark), CATEGORY_TAXONOMY.read(spark, sample_shop)
    )


def test_write_json_lines_preserves_nulls_precision_and_chinese_text(spark, tmp_path):
    df = spark.createDataFrame(
        [
            (
                " 食品\n",
                0.1 + 0.2,
                date(2024, 3, 9),
                [1, None, 2],
                [["a", "b"], None, ["c"]],
            ),
            ("", None, None, None, []),
        ],
        "`the.name` STRING, amount DOUBLE, day DATE, ids ARRAY<BIGINT>, steps ARRAY<ARRAY<STRING>>",
    )
    folder = tmp_path / "new" / "export"
    write_json_lines(df, str(folder))
    read_back = write_json_lines(df, str(folder))
    assert sorted(map(tuple, read_back.collect())) == [
        ("", None, None, "", ""),
        (" 食品\n", 0.1 + 0.2, date(2024, 3, 9), "1,2", "a,b,c"),
    ]
    assert "食品" in "".join(read_output_lines(folder))
    assert all(
        list(json.loads(line)) == df.columns for line in read_output_lines(folder)
    )


def test_empty_result_overwrites_existing_output(spark, tmp_path):
    write_json_lines(spark.range(3), str(tmp_path / "out"))
    assert write_json_lines(spark.range(0), str(tmp_path / "out")).count() == 0
    assert read_output_lines(tmp_path / "out") == []


def test_scan_purchases_adds_event_time_and_deterministic_ids(spark, tmp_path):
    rows = [(1, "2024-01-01", "{}"), (1, "2024-01-02", "{}")]
    raw_export = spark.createDataFrame(rows, ["id", "timestamp", "purchase_history"])
    raw_export.write.parquet(str(tmp_path / "a"))
    raw_export.coalesce(1).write.parquet(str(tmp_path / "b"))
    records = scan_purchases(spark, str(tmp_path / "a" / "*.parquet"))
    assert records.select("purchase_id", "event_time").distinct().count() == 2
    assert_same_rows(records, scan_purchases(spark, str(tmp_path / "b")))


def test_failed_batch_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), StructType.fromDDL("id BIGINT"))
    assert table.read().count() == 0
    table.write("01", spark.range(2))
    with pytest.raises(PySparkException, match="lost"):
        table.write(
            "02",
            spark.range(9).select(expr("if(id < 8, id, raise_error('lost')) AS id")),
        )
    assert table.batches() == ["01"]
    table.write("02", spark.range(5, 6))
    assert_same_rows(table.read(), [(0, "01"), (1, "01"), (5, "02")])


def test_keyed_table_upsert_keeps_latest_row_per_key(spark, tmp_path):
    schema = StructType.fromDDL("key INT, value STRING")
    table = KeyedTable(
        BatchTable(spark, str(tmp_path / "table"), schema), ["key"], snapshot_every=3
    )
    batches = [
        {1: "a", None: "b"},
        {1: None, 2: "c"},
        {},
        {None: "d"},
        {2: "e", 3: "f"},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        table.upsert(spark.createDataFrame(list(changes.items()), schema), batch_id)
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    table.upsert(spark.createDataFrame([(1, "replayed")], schema), len(batches) - 1)
    assert_same_rows(table.read(), expected.items())
    assert len(table.superseded_folders()) == 3
    with pytest.raises(RuntimeError, match="progress"):
        table.upsert(
            spark.createDataFrame([(1, "from a stream that started again")], schema), 0
        )
