"""Data quality checks for raw user records.

The checks are declared once, as row-level predicates. Reports count all failures in a single pass, and
validation applies the same predicates to each row, so the two always agree.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from tillscope import defaults
from tillscope.functions.columns import named
from tillscope.functions.dates import month_start, parse_date
from tillscope.functions.text import parse_flag


@dataclass(frozen=True)
class QualityCheck:
    """A ``metric`` that counts the rows where ``failed`` is true, listed under ``kind`` in reports."""

    kind: str
    metric: str
    failed: Column


def build_missing_value_checks(schema: StructType) -> list[QualityCheck]:
    """Build one check per column for nulls and empty strings. Whitespace and NaN do not count as missing."""
    checks = []
    for field in schema:
        value = named(field.name)
        is_string = isinstance(field.dataType, StringType)
        checks.append(
            QualityCheck(
                "missing",
                field.name,
                value.isNull() | (value == "") if is_string else value.isNull(),
            )
        )
    return checks


def build_outlier_checks(
    min_age: int = defaults.MIN_AGE,
    max_age: int = defaults.MAX_AGE,
    min_credit: int = defaults.MIN_CREDIT_SCORE,
) -> list[QualityCheck]:
    """Build range checks for age, credit score and income. Null and NaN are never outliers."""
    return [
        QualityCheck("outlier", "age_outliers", ~col("age").between(min_age, max_age)),
        QualityCheck("outlier", "low_credit", col("credit_score") < min_credit),
        QualityCheck("outlier", "negative_income", col("income") < 0),
    ]


def build_type_checks(null_flag_is_invalid: bool = False) -> list[QualityCheck]:
    """Build checks for a non-boolean activity flag and an invalid or missing registration date."""
    flag = col("is_active")
    is_unparseable = parse_flag(flag).isNull()
    return [
        QualityCheck(
            "type",
            "invalid_boolean",
            (
                is_unparseable
                if null_flag_is_invalid
                else flag.isNotNull() & is_unparseable
            ),
        ),
        QualityCheck(
            "type", "invalid_date", parse_date(col("registration_date")).isNull()
        ),
    ]


def build_standard_checks(
    schema: StructType, null_flag_is_invalid: bool = False
) -> list[QualityCheck]:
    """Build the missing-value checks for every column in ``schema``, followed by the outlier and type checks."""
    return [
        *build_missing_value_checks(schema),
        *build_outlier_checks(),
        *build_type_checks(null_flag_is_invalid),
    ]


def quality_report(
    records: DataFrame, checks: Sequence[QualityCheck] | None = None
) -> DataFrame:
    """Count failures per check as ``check_name, metric, n``, including zero counts. Supports streaming input."""
    checks = build_standard_checks(records.schema) if checks is None else checks
    return records.agg(_count_failures(checks).alias("counts")).select(inline("counts"))


def build_quality_summary(records: DataFrame) -> DataFrame:
    """Return the standard checks' failure counts as one wide row, treating a null activity flag as invalid."""
    checks = build_standard_checks(records.schema, null_flag_is_invalid=True)
    return records.agg(
        *(
            count_if(check.failed).alias(
                f"missing_{check.metric}" if check.kind == "missing" else check.metric
            )
            for check in checks
        )
    )


def build_monthly_quality_report(records: DataFrame) -> DataFrame:
    """Report failure counts and rates per ``record_month``, to show when a source's quality degraded."""
    monthly_groups = records.groupBy(
        month_start(parse_date(col("event_time"))).alias("record_month")
    )
    counts = monthly_groups.agg(
        _count_failures(build_standard_checks(records.schema)).alias("counts"),
        count("*").alias("n_rows"),
    )
    return counts.select("record_month", inline("counts"), "n_rows").withColumn(
        "rate", col("n") / col("n_rows")
    )


def validate_users(records: DataFrame) -> DataFrame:
    """Add typed ``active`` and ``registered`` columns, the failed checks as ``problems``, and an ``accepted`` flag."""
    failures = [
        when(check.failed, check.metric)
        for check in (*build_outlier_checks(), *build_type_checks())
    ]
    return records.withColumns(
        {
            "active": parse_flag(col("is_active")),
            "registered": parse_date(col("registration_date")),
            "problems": concat_ws(",", *failures),
        }
    ).withColumn("accepted", col("problems") == "")


def _count_failures(checks: Sequence[QualityCheck]) -> Column:
    counts = array(
        *(
            struct(lit(check.kind), lit(check.metric), count_if(check.failed))
            for check in checks
        )
    )
    return counts.cast("ARRAY<STRUCT<check_name: STRING, metric: STRING, n: BIGINT>>")
