"""Column expressions shared by the corpus operators."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, from_json, lit
from pyspark.sql.types import ArrayType, DataType

from tillscope.functions.columns import named

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(column: str) -> Column:
    """Cast ``column`` to string, replacing null with an empty string."""
    return coalesce(named(column).cast("string"), lit(""))


def id_sort_key(document_id: Column) -> list[Column]:
    """Return the struct fields ``no_id, id``, which sort ids in ascending order with nulls last."""
    return [document_id.isNull().alias("no_id"), document_id.alias("id")]


def array_literal(values: list, element_type: DataType) -> Column:
    """Build a single array literal from ``values``. ``F.lit`` would create one expression per element."""
    return from_json(lit(json.dumps(values)), ArrayType(element_type))
