"""Clean and aggregate numeric values that may be null, NaN or out of range."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

_INFINITY = float("inf")


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite; null for null input. Spark orders NaN above infinity."""
    return (value > -_INFINITY) & (value < _INFINITY)


def finite(value: Column) -> Column:
    """Cast ``value`` to double, replacing NaN and infinite values with null."""
    return when(is_finite(value), value.cast("double"))


def null_outside(value: Column, low: float, high: float) -> Column:
    """Return ``value`` if it is between ``low`` and ``high`` inclusive, otherwise null."""
    return when(value.between(low, high), value)


def clip_lower(value: Column, low: float) -> Column:
    """Clip ``value`` to a minimum of ``low``. Unlike ``greatest``, this preserves nulls."""
    return when(value < low, low).otherwise(value)


def to_cents(price: Column) -> Column:
    """Convert a price to integer cents, rounding half up, so that sums are independent of row order."""
    return F.round(price * 100).try_cast("bigint")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))
