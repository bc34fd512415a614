"""A small shop dataset of edge cases. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import (
    make_catalog_document,
    make_purchase,
    make_user,
    write_raw_tables,
)

NAN, INFINITY = float("nan"), float("inf")
LEAST_ID, GREATEST_ID = -(2**63), 2**63 - 1

INVALID_DATES = [
    None,
    "",
    " ",
    "unknown",
    "2024-02-31",
    "09/03/2024",
    "0000-01-01",
    "20240",
    "2024-03T10",
    "+2024-01-01",
]
EDGE_CASE_DATES = [
    "2024",
    "2024-3",
    "\t2024-3-9 ",
    "2023-12-31T23:30:00-08:00",
    "1970-01-01",
    "2031-05-17 00:00:00",
]
BAD_JSON = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "export failed",
    '{"average_price":5,"items":[{"id"',
    "{'average_price':5}",
]
EDGE_CASE_SUMMARIES = [
    '{"average_price":"NaN","purchase_frequency":2}',
    '{"purchase_frequency":2.5, "average_price": -3}',
    '{"average_price":7,"purchase_frequency":3000000000}',
    '{"average_price":8} and more',
]
EDGE_CASE_PURCHASES = [
    '{"items":[],"category":"食品"}',
    '{"items":"none","average_price":5,"category":""}',
    '{"items":[{"id":"gift"},{},7,null,{"id":1.5},{"id":2}],"category":"\\u670d\\u88c5"}',
    '{ "items" : [ { "qty" : 2, "id" : 9000000000 } ] }\n',
]
CATALOG = [
    make_catalog_document(
        (1, "耳机", 5000.0),
        (2, "外套", 5000.01),
        (3, "零食", 9.5),
        (4, "图书", 6000),
        (5, "玩具", 0),
    ),
    make_catalog_document(
        (6, "文具", 10.0),
        (6, "家具", 10.05),
        (7, None, 1000),
        (8, "耳机 ", None),
        indent=2,
    ),
    make_catalog_document(
        (3, "零食", 9.5), (None, "相机", 80.0), (9000000000, "相机", -4.0)
    ),
    make_catalog_document(
        (LEAST_ID, "\U0001f600", 1e9), (GREATEST_ID, "\uffff", 0.005)
    ),
    '{"products":[{"id":9,"category":"水果","price":"待定"},"stray",{"id":"ten","category":"","price":3}]}',
    '{"products":[{"id":11,"category":"水果","price":2},{"id"',
    '{"status":"pending"}',
    None,
]

_VALID_CATALOG_JSON = '{"products":[{"id":1,"category":"耳机","price":6000}]}'
# Five invalid catalog documents with a valid JSON prefix, and two valid ones with duplicate keys and wrong field types.
EDGE_CASE_CATALOG = [
    _VALID_CATALOG_JSON + " junk",
    _VALID_CATALOG_JSON + "}",
    _VALID_CATALOG_JSON + _VALID_CATALOG_JSON,
    f"[{_VALID_CATALOG_JSON}]",
    '{"products":[{"id":1,"price":6000},{"id":}],"next":1}',
    '{"n":1,"n":2,"products":[{"id":2,"category":"外套","price":"x"}]}',
    r"""{"products":[5,"{\"id\":1}",[{"id":1}],{"n":"\\","n":2,"id":3,"category":7,"price":7000},
        {"id":4,"category":["a"]}]}""",
]


def make_edge_case_users() -> list[dict]:
    """Generate user records with duplicate ids, ties, duplicate rows and every kind of invalid value."""
    rng = random.Random(1)

    def sample_value(typical: object, edge_cases: list) -> object:
        return typical if rng.random() < 0.7 else rng.choice(edge_cases)

    records = []
    for _ in range(400):
        wealth = rng.random()
        registration_date = date(2020, 1, 1) + timedelta(
            days=int(1500 * wealth) + rng.randrange(200)
        )
        summary = json.dumps(
            {
                "average_price": rng.randrange(9000) / 4,
                "purchase_frequency": rng.randrange(9),
            }
        )
        records.append(
            make_user(
                id=sample_value(rng.randrange(120), [None, 1, 1, -1]),
                event_time=sample_value(
                    f"2024-0{rng.randint(5, 8)}-01", INVALID_DATES + EDGE_CASE_DATES
                ),
                age=sample_value(rng.randint(18, 100), [None, 17, 18, 100, 101, -1]),
                income=sample_value(
                    1000.0 * int(40 * wealth),
                    [None, NAN, INFINITY, -INFINITY, 0.0, -5.0],
                ),
                credit_score=sample_value(
                    300 + int(500 * wealth) + rng.randrange(50), [None, 299, 300]
                ),
                is_active=sample_value(
                    "true", [None, "", " Y\t", "FALSE", "0", "on", "是", "\x01t"]
                ),
                registration_date=sample_value(
                    registration_date.isoformat(), INVALID_DATES + EDGE_CASE_DATES
                ),
                chinese_address=sample_value(
                    f"{rng.choice('甲乙丙')}省丁市",
                    [None, "", "戊市", " 甲省", "戊市\n甲省", "𠀀省省"],
                ),
                purchase_history=sample_value(summary, BAD_JSON + EDGE_CASE_SUMMARIES),
            )
        )
    boundary_records = [
        make_user(
            id=LEAST_ID,
            age=-(2**31),
            credit_score=-(2**31),
            event_time="0001",
            registration_date="9999-12-31",
        ),
        make_user(
            id=GREATEST_ID,
            income=5e-324,
            event_time="9999-12-31",
            registration_date="1582-10-10",
        ),
        make_user(id=2, income=-0.0, purchase_history='{"average_price":1e999}'),
        dict.fromkeys(make_user()),
    ]
    return records + boundary_records + records[:25]


def make_edge_case_purchases() -> list[dict]:
    """Generate skewed purchase records: one buyer has a third of them, and one purchase is duplicated 40 times."""
    rng = random.Random(2)
    records = []
    for i in range(300):
        purchase_date = date(2023, 9, 1) + timedelta(days=rng.randrange(450))
        payload = {
            "average_price": rng.choice([9.5, 10.0, 5000.0]),
            "category": rng.choice(["电子产品", "电子产品", "食品", "服装", "", None]),
            "items": [
                {"id": rng.choice([1, 1, 2, 2, 3, 4, 6, 7, 8, 9, 99])}
                for _ in range(rng.randint(1, 3))
            ],
        }
        payload_json = json.dumps(
            payload,
            separators=rng.choice([(",", ":"), (", ", ": ")]),
            ensure_ascii=i % 2 == 0,
        )
        records.append(
            make_purchase(
                2**40 - i,
                rng.choice([1, 1, 1, None, *(rng.randrange(130) for _ in range(5))]),
                (
                    purchase_date.isoformat()
                    if rng.random() < 0.85
                    else rng.choice(INVALID_DATES + EDGE_CASE_DATES)
                ),
                [],
                purchase_history=(
                    payload_json
                    if rng.random() < 0.85
                    else rng.choice(BAD_JSON + EDGE_CASE_PURCHASES)
                ),
                payment_method=rng.choice(
                    ["cash", "cash", "cash", "WeChat", "CASH", "", None]
                ),
                purchase_status=rng.choice(
                    ["未退款", "未退款", "已退款", "部分退款", "审核中", None]
                ),
                received_at=rng.choice(
                    [datetime(2024, 3, 31, 23, 59, 59), datetime(2024, 4, 1)]
                ),
            )
        )
    boundary_records = [
        make_purchase(LEAST_ID, LEAST_ID, "0001-01-01", [LEAST_ID, GREATEST_ID]),
        make_purchase(GREATEST_ID, LEAST_ID, "9999-12-31", [GREATEST_ID, LEAST_ID, 1]),
    ]
    return records + boundary_records + records[:10] + [records[11]] * 40


def write_edge_case_tables(output_dir: Path) -> str:
    """Write the four edge-case shop tables and return their directory."""
    return write_raw_tables(
        output_dir, make_edge_case_users(), make_edge_case_purchases(), CATALOG
    )
