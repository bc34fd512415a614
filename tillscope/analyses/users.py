"""Clean user records and deduplicate them to the latest row per user."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from tillscope import defaults
from tillscope.functions.columns import named
from tillscope.functions.dates import days_since, parse_date
from tillscope.functions.documents import SUMMARY_SCHEMA, parse_json_document
from tillscope.functions.numbers import finite, clip_lower, null_outside
from tillscope.functions.text import PROVINCE_PATTERN, extract_number, extract_province
from tillscope.operators.joins import null_safe_join
from tillscope.operators.quantiles import exact_quantiles
from tillscope.workspace import materialize

NUMERIC_ATTRIBUTES = (
    "age",
    "avg_purchase",
    "credit_score",
    "income",
    "purchase_freq",
    "reg_days",
)
CURRENT_COLUMNS = (
    "id",
    "record_date",
    "registered",
    "age",
    "income",
    "credit_score",
    "province",
    "reg_days",
    "avg_purchase",
    "purchase_freq",
)


def clean_users(
    records: DataFrame, as_of: date, province_pattern: str = PROVINCE_PATTERN
) -> DataFrame:
    """Clean user records and add derived columns without dropping any rows.

    Out-of-range ages become null and negative incomes become 0. Adds ``avg_purchase`` and ``purchase_freq``
    from the JSON summary, ``province`` from the address, and ``reg_days``, the account age on ``as_of``.
    The province is the first capture group of ``province_pattern``.
    """
    summary = col("_summary")
    column_exprs = {
        "age": null_outside(col("age"), defaults.MIN_AGE, defaults.MAX_AGE),
        "income": clip_lower(col("income"), 0),
        "avg_purchase": summary["average_price"],
        "purchase_freq": summary["purchase_frequency"],
        "province": extract_province(col("chinese_address"), province_pattern),
        "reg_days": days_since(parse_date(col("registration_date")), as_of),
    }
    parsed = records.withColumn(
        "_summary", parse_json_document(col("purchase_history"), SUMMARY_SCHEMA)
    )
    return parsed.withColumns(column_exprs).drop("_summary")


def extract_average_price(records: DataFrame) -> DataFrame:
    """Extract each record's average price by JSON parsing and by regex.

    The regex captures only the integer part, but also works on malformed JSON.
    """
    json_text = col("purchase_history")
    return records.select(
        "id",
        extract_number(json_text, '"average_price":').alias("text_price"),
        parse_json_document(json_text, SUMMARY_SCHEMA)["average_price"].alias(
            "parsed_price"
        ),
    )


def get_latest_records(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest raw record by ``record_date`` for each non-null id and ``per`` group.

    Null dates sort earliest. Ties go to the greatest record, compared column by column, so the result is
    independent of input order. Using an aggregate allows partial aggregation of hot keys before the shuffle
    and supports streaming DataFrames.
    """
    key_cols = ["id", *per]
    value_cols = [named(column) for column in records.columns if column not in key_cols]
    record = struct(parse_date(col("event_time")).alias("record_date"), *value_cols)
    records_with_id = records.where(col("id").isNotNull())
    return (
        records_with_id.groupBy(*key_cols)
        .agg(F.max(record).alias("record"))
        .select(*key_cols, "record.*")
    )


def current_users(
    records: DataFrame, as_of: date, province_pattern: str = PROVINCE_PATTERN
) -> DataFrame:
    """Return one cleaned row per user, based only on their latest record."""
    users = clean_users(get_latest_records(records), as_of, province_pattern)
    return users.withColumn("registered", parse_date(col("registration_date"))).select(
        *CURRENT_COLUMNS
    )


def aggregate_user_demographics(users: DataFrame, band_years: int = 10) -> DataFrame:
    """Compute the user count, median income and mean credit score per province and age band."""
    group_cols = ["province", "age_band"]
    age_band = col("age") - col("age") % band_years
    banded_users = materialize(
        users.select(
            "province",
            age_band.alias("age_band"),
            finite(col("income")).alias("income"),
            "credit_score",
        )
    )
    group_stats = banded_users.groupBy(*group_cols).agg(
        count("*").alias("n_users"), avg("credit_score").alias("mean_credit")
    )
    medians = exact_quantiles(banded_users, ["income"], [0.5], group_cols)
    return null_safe_join(group_stats, medians, group_cols, "left").select(
        *group_cols, "n_users", col("cuts")[0].alias("median_income"), "mean_credit"
    )
