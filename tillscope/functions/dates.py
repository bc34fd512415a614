"""Lenient date parsing and calendar arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofweek,
    lit,
    month,
    quarter,
    trunc,
    when,
    year,
)

# Spark's cast alone would also accept signed years, years of up to seven digits and year zero.
_DATE_PATTERN = r"^\s*(?!0000)\d{4}(?:-\d\d?-\d\d?[ T]|(?:-\d\d?){0,2}\s*\z)"

# Weekdays run from 1 for Sunday to 7 for Saturday.
_PERIODS = {"quarter": quarter, "month": month, "weekday": dayofweek}


def parse_date(value: Column) -> Column:
    """Parse ``value`` as a date, returning null if it is invalid.

    Accepts ``yyyy``, ``yyyy-m`` and ``yyyy-m-d`` with optional surrounding whitespace. Anything after a space
    or ``T`` following the day is ignored, including the time zone, so purchases keep their local date.
    Date and timestamp columns are also accepted.
    """
    text = value.cast("string")
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def days_since(date_col: Column, as_of: date) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``; negative for dates after ``as_of``."""
    return datediff(lit(as_of), date_col)


def month_start(date_col: Column | str) -> Column:
    """Truncate ``date_col`` to the first day of its month."""
    return trunc(date_col, "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def calendar_period(date_col: Column, grain: str) -> Column:
    """Extract the ``quarter``, ``month`` or ``weekday`` from ``date_col``, ignoring the year."""
    if grain not in _PERIODS:
        raise ValueError(f"grain must be one of {', '.join(_PERIODS)}, not {grain!r}")
    return _PERIODS[grain](date_col)
