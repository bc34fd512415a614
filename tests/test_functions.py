"""Tests for column expressions with ANSI mode on and off. All malformed inputs are synthetic."""

import json
import math
import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from tests.support import assert_same_rows
from tillscope.functions import documents
from tillscope.functions.dates import (
    calendar_period,
    days_since,
    calendar_months_between,
    parse_date,
)
from tillscope.functions.labels import sample_weighted_label
from tillscope.functions.numbers import finite, clip_lower, null_outside
from tillscope.functions.text import (
    extract_number,
    extract_province,
    parse_flag,
    split_address,
)

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, settings):
    """Return a helper that checks a single-column expression against ``(input, expected)`` pairs."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_expression(expression, input_type, cases):
        df = spark.createDataFrame(
            [(i, value) for i, (value, _) in enumerate(cases)],
            f"i INT, value {input_type}",
        )
        expected = [(i, output) for i, (_, output) in enumerate(cases)]
        assert_same_rows(df.select("i", expression(col("value"))), expected)

    return assert_expression


def test_parse_date_reads_date_prefix(check):
    full_dates = [
        "2024-03-09",
        "2024-3-9",
        " 2024-03-09\t\n",
        "2024-03-09T23:59:00-07:00",
        "2024-03-09 any\nthing",
    ]
    partial_date_cases = [("2024", date(2024, 1, 1)), ("2024-3 ", date(2024, 3, 1))]
    check(
        parse_date,
        "STRING",
        [(text, date(2024, 3, 9)) for text in full_dates] + partial_date_cases,
    )


def test_parse_date_returns_null_for_invalid_input(check):
    out_of_range = ["2023-02-29", "2024-13", "0000-01-01", "2024-00-10"]
    malformed = [
        None,
        "",
        "09/03/2024",
        "20240",
        "+2024",
        "2024-",
        "2024-03T10",
        "2024-03-09x",
        "2024-003-09",
        "\x012024",
    ]
    check(parse_date, "STRING", [(text, None) for text in out_of_range + malformed])


def test_parse_date_accepts_timestamps(check):
    check(
        parse_date,
        "TIMESTAMP_NTZ",
        [(datetime(2024, 3, 9, 23, 59), date(2024, 3, 9)), (None, None)],
    )


def test_calendar_arithmetic(check):
    sunday = date(2024, 1, 7)
    check(
        lambda day: days_since(day, sunday),
        "DATE",
        [(date(2024, 1, 1), 6), (date(2024, 1, 8), -1), (None, None)],
    )
    check(
        lambda day: calendar_months_between(day, lit(sunday)),
        "DATE",
        [(date(2023, 12, 31), 1), (date(2024, 1, 31), 0)],
    )
    check(
        lambda day: calendar_period(day, "weekday"),
        "DATE",
        [(sunday, 1), (date(2024, 1, 6), 7)],
    )
    with pytest.raises(ValueError, match="grain"):
        calendar_period(lit(sunday), "decade")


def test_parse_flag(check):
    valid_cases = [
        ("true", True),
        (" Y\t", True),
        ("1", True),
        ("FALSE", False),
        ("n", False),
    ]
    check(
        parse_flag,
        "STRING",
        valid_cases
        + [(text, None) for text in (None, "", "on", "2", "是", "tr ue", "\x00t")],
    )
    check(parse_flag, "BOOLEAN", [(True, True), (False, False), (None, None)])


def test_extract_province_matches_shortest_prefix_of_first_line(check):
    cases = [
        ("甲省乙市省府路", "甲省"),
        (" 甲省", " 甲省"),
        ("乙市", ""),
        ("乙市\n甲省", ""),
        ("", ""),
        (None, None),
    ]
    check(
        extract_province,
        "STRING",
        [*cases, ("路" * 50_000 + "省", "路" * 50_000 + "省")],
    )


def test_addresses_are_split_into_region_city_and_district(spark):
    cases = {
        "甲省 乙市　丙区丁省路1号": ("甲省", "乙市", "丙区"),
        "收件人\n甲自治区乙市\n丙区": ("甲自治区", "乙市", None),
        "甲市乙区丙小区": ("甲市", "甲市", "乙区"),
        "甲省乙区丙区": ("甲省", None, None),
        "甲特别行政区乙市": (None, None, None),
        "": (None, None, None),
        None: (None, None, None),
    }
    df = spark.createDataFrame([(address,) for address in cases], "address STRING")
    assert dict(df.select("address", split_address(df.address)).collect()) == cases
    custom_suffix_df = df.select(
        split_address(df.address, ["特别行政区"]).alias("place")
    ).select("place.*")
    assert custom_suffix_df.dropna(how="all").collect() == [
        ("甲特别行政区", "乙市", None)
    ]


def test_extracts_number_from_malformed_json(check):
    cases = [
        ('{"p":12.75', 12.0),
        ('"p": 1, "p":-2, "p":007', 7.0),
        ('"P":1', None),
        ('"p":"1"', None),
        (None, None),
    ]
    check(lambda text: extract_number(text, '"p":'), "STRING", cases)


def test_numeric_cleaning_handles_null_and_nan(check):
    check(
        lambda age: null_outside(age, 18, 100),
        "INT",
        [(17, None), (18, 18), (100, 100), (101, None), (None, None)],
    )
    check(
        lambda income: clip_lower(income, 0),
        "DOUBLE",
        [(-5.0, 0.0), (3.0, 3.0), (None, None), (NAN, NAN)],
    )
    check(
        finite,
        "DOUBLE",
        [(1.5, 1.5), (NAN, None), (INFINITY, None), (-INFINITY, None), (None, None)],
    )


def test_type_mismatch_nulls_only_affected_field(check):
    def parse_summary(text):
        document = documents.parse_json_document(text, documents.SUMMARY_SCHEMA)
        return struct(document["average_price"], document["purchase_frequency"])

    cases = [
        ('{"purchase_frequency":3,"extra":[{}],"average_price":7}', (7.0, 3)),
        ('{"average_price":"NaN","purchase_frequency":3}', (None, 3)),
        ('{"average_price":1.5,"purchase_frequency":3.5} \n', (1.5, None)),
        ('{"average_price":1.5} trailing', (None, None)),
    ]
    check(parse_summary, "STRING", cases)


def test_tolerates_duplicate_keys_and_keeps_non_string_category_as_json(spark):
    cases = {
        '{"n":1,"n":2,"average_price":"x","category":"a","items":[{"id":3}]}': (
            None,
            "a",
            [3],
        ),
        '{"average_price":1,"average_price":2,"category":7,"items":[4,{"n":1,"n":2,"id":3}]}': (
            2.0,
            "7",
            [None, 3],
        ),
        '{"category":["a"],"items":["{\\u0022id\\u0022:3}"]}': (None, '["a"]', [None]),
    }
    parsed = documents.parse_json_document(col("text"), documents.PURCHASE_SCHEMA)
    df = spark.createDataFrame([(text,) for text in cases], "text STRING")
    assert_same_rows(
        df.select(
            parsed["average_price"], parsed["category"], documents.item_ids(parsed)
        ),
        cases.values(),
    )


def expected_purchase(text):
    """Return the expected price and item IDs, using Python's JSON parser as the reference."""
    try:
        document = json.loads(text)
    except ValueError:
        document = None
    fields = document if isinstance(document, dict) else {}
    price = fields.get("average_price")
    items = fields.get("items")
    ids = (
        [item.get("id") if isinstance(item, dict) else None for item in items]
        if isinstance(items, list)
        else None
    )
    return (
        float(price) if type(price) in (int, float) else None,
        ids
        and [
            value if type(value) is int and abs(value) < 2**63 else None
            for value in ids
        ],
    )


def test_malformed_purchase_parsing_matches_strict_parser(spark):
    valid_texts = [
        '{"average_price":22.5,"category":"食品","items":[{"id":12},{"id":922337203685477580}]}',
        '{"average_price": 7, "category": "\\u98df", "items": [{"id": 1}, {"id": 20}]}',
        '{"average_price": 1099.10, "category": "", "items": [{"id": 3}]}',
        '{"items":[{"id":1},{"id":"x"},5,{}],"note":"a [1] b","average_price":3}',
    ]
    rng = random.Random(3)
    texts = {text[:end] for text in valid_texts for end in range(len(text) + 1)}
    texts |= {
        text[:pos] + text[pos + 1 :] for text in valid_texts for pos in range(len(text))
    }
    for text in valid_texts * 8:
        texts |= {
            text[:pos] + rng.choice('09{}[]",:. x\\\n') + text[pos:]
            for pos in range(len(text) + 1)
        }
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    purchase = documents.parse_json_document(df.text, documents.PURCHASE_SCHEMA)
    fields = struct(purchase["average_price"], documents.item_ids(purchase))
    result = df.select("text", fields, documents.parse_item_ids(df.text)).collect()
    mismatches = [
        text
        for text, parsed, ids in result
        if parsed != expected_purchase(text) or ids != parsed[1]
    ]
    assert not mismatches
    reference_fields = struct(
        purchase["average_price"], purchase["category"], documents.item_ids(purchase)
    )
    comparison_rows = df.select(
        "text", reference_fields, documents.parse_purchase_json(df.text)
    ).collect()
    assert not [
        text for text, expected, actual in comparison_rows if actual != expected
    ]


def test_large_purchase_is_parsed_without_truncation(spark):
    ids = list(range(1, 50_001))
    text = json.dumps(
        {
            "average_price": 1.5,
            "category": "食品",
            "items": [{"id": item} for item in ids],
        }
    )
    df = spark.createDataFrame([(text,)], "text STRING")
    assert df.select(documents.parse_item_ids(df.text)).first()[0] == ids


def test_sampled_labels_follow_weights_and_ignore_partitioning(spark):
    weights = {"rare": 1, "never": 0, "common": 3}
    n = 20_000

    def sample_labels(n_partitions):
        keys = spark.range(n, numPartitions=n_partitions)
        return keys.select(
            "id",
            sample_weighted_label(["id"], weights, "first"),
            sample_weighted_label(["id"], weights, "second"),
        ).collect()

    assert sample_labels(1) == sample_labels(5)
    counts = Counter(row[1:] for row in sample_labels(1))
    assert len(counts) == 4
    for (first, second), count in counts.items():
        probability = weights[first] * weights[second] / 16
        assert abs(count - n * probability) < 5 * math.sqrt(
            n * probability * (1 - probability)
        )
