"""Helpers shared by the tests."""

import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.defaults import NOT_REFUNDED, TAXONOMY
from tillscope.sources.tables import (
    CATALOG_DOCUMENTS,
    CATEGORY_TAXONOMY,
    PURCHASE_RECORDS,
    USER_RECORDS,
    RawTable,
)

RAW_TABLES = (USER_RECORDS, PURCHASE_RECORDS, CATALOG_DOCUMENTS, CATEGORY_TAXONOMY)


def get_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale}/"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_user(**overrides: object) -> dict:
    """Build a valid synthetic user record and apply ``overrides``."""
    return {
        "id": 1,
        "event_time": "2024-01-01T09:00:00+08:00",
        "age": 30,
        "income": 1000.0,
        "credit_score": 600,
        "is_active": "true",
        "registration_date": "2023-01-31",
        "chinese_address": "甲省乙市",
        "purchase_history": '{"average_price":12.5,"purchase_frequency":3}',
    } | overrides


def make_purchase(
    purchase_id: int,
    user_id: int | None,
    event_time: str | None,
    item_ids: Sequence[int],
    **overrides: object,
) -> dict:
    """Build a synthetic purchase record and apply ``overrides``."""
    document = {
        "average_price": 10.0,
        "category": "食品",
        "items": [{"id": item_id} for item_id in item_ids],
    }
    return {
        "purchase_id": purchase_id,
        "id": user_id,
        "event_time": event_time,
        "purchase_history": json.dumps(document, ensure_ascii=False),
        "payment_method": "cash",
        "purchase_status": NOT_REFUNDED,
        "received_at": datetime(2024, 1, 1),
    } | overrides


def make_catalog_document(
    *products: tuple[int | None, str | None, float | None], indent: int | None = None
) -> str:
    """Build a catalog JSON string from ``(id, category, price)`` tuples."""
    records = [
        dict(zip(("id", "category", "price"), product, strict=True))
        for product in products
    ]
    return json.dumps({"products": records}, ensure_ascii=False, indent=indent)


def append_parquet_file(
    data_dir: Path, table: RawTable, rows: Iterable[Mapping]
) -> None:
    """Append ``rows`` to a raw table in ``data_dir`` as a single Parquet file."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_raw_tables(
    data_dir: Path,
    users: Iterable[Mapping] = (),
    purchases: Iterable[Mapping] = (),
    documents: Iterable[str | None] = (),
) -> str:
    """Write all four raw tables, using the built-in taxonomy, and return their directory."""
    append_parquet_file(data_dir, USER_RECORDS, users)
    append_parquet_file(data_dir, PURCHASE_RECORDS, purchases)
    append_parquet_file(
        data_dir,
        CATALOG_DOCUMENTS,
        ({"doc_id": i, "body": body} for i, body in enumerate(documents)),
    )
    taxonomy_rows = (
        {"leaf": leaf, "main_category": main_category}
        for main_category, leaves in TAXONOMY.items()
        for leaf in leaves
    )
    append_parquet_file(data_dir, CATEGORY_TAXONOMY, taxonomy_rows)
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run ``query`` in an in-process DuckDB against views of the raw tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in RAW_TABLES:
        path = table.path(data_dir)
        file_glob = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        connection.read_parquet(file_glob).create_view(table.name)
    return connection.sql(query)


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns and rows as the DuckDB result of ``query``."""
    expected = run_sql(query, data_dir)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = _collect_sorted_rows(actual)
    expected_rows = _collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_within_rank_error(
    estimate: float, values: Sequence[float], quantile: float, error: float = 0.01
) -> None:
    """Assert that ``estimate`` is in ``values`` and ranks within ``error`` of ``quantile``, plus or minus one row."""
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - error) * len(values) - 1
    )


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _collect_sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, str]:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), " ".join(
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        )

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
