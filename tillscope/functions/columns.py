"""General helpers for building expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    flatten,
    transform,
)
from pyspark.sql.types import ArrayType


def named(name: str) -> Column:
    """Reference a column by its literal ``name``, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row instead of in every branch or lambda."""
    return transform(array(value), func)[0]


def list_as_text(values: Column, array_type: ArrayType, separator: str = ",") -> Column:
    """Flatten an array of any depth into a delimited string, skipping nulls. A null array gives an empty string."""
    while isinstance(array_type.elementType, ArrayType):
        values = flatten(array_compact(values))
        array_type = array_type.elementType
    return concat_ws(separator, values.cast("array<string>"))
