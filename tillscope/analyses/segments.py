"""High-value segmentation: users with a high income, a high credit score and a recently registered account.

Inputs are cleaned user records. They are not deduplicated, so a user may be counted more than once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    get,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from tillscope import defaults
from tillscope.analyses.users import NUMERIC_ATTRIBUTES
from tillscope.functions.numbers import is_finite
from tillscope.functions.text import REGION_SUFFIXES, split_address
from tillscope.operators.histograms import BinEdges, scatter_density
from tillscope.operators.joins import null_safe_join, prepare_lookup_table
from tillscope.operators.quantiles import exact_quantiles, quantile_cuts
from tillscope.operators.ranking import top_k_groups
from tillscope.operators.statistics import correlations

ATTRIBUTES = ("income", "credit_score", "reg_days")
THRESHOLDS_TYPE = "STRUCT<income_cut: DOUBLE, credit_cut: INT, reg_days_cut: INT>"


@dataclass(frozen=True)
class SegmentThresholds:
    """Minimum income, minimum credit score and maximum account age for membership; None if there is no data."""

    income: float | None
    credit_score: float | None
    reg_days: float | None

    def column(self) -> Column:
        """Return the thresholds as a struct column of type ``THRESHOLDS_TYPE``."""
        return struct(
            lit(self.income), lit(self.credit_score), lit(self.reg_days)
        ).cast(THRESHOLDS_TYPE)


def filter_candidates(users: DataFrame) -> DataFrame:
    """Filter to users eligible for ranking: those with a finite, positive income."""
    return users.where(_is_candidate())


def compute_thresholds(
    users: DataFrame, top_percent: int = defaults.TOP_PERCENT, exact: bool = True
) -> SegmentThresholds:
    """Compute the thresholds that select the best ``top_percent`` of candidates on each attribute."""
    return _thresholds_from_quantiles(
        quantile_cuts(
            filter_candidates(users),
            ATTRIBUTES,
            _quantile_probabilities(top_percent),
            exact,
        ),
        top_percent,
    )


def high_value_users(users: DataFrame, thresholds: SegmentThresholds) -> DataFrame:
    """Return the candidates that meet all three ``thresholds`` (inclusive). Supports streaming DataFrames."""
    members = (
        filter_candidates(users)
        .withColumn("cuts", thresholds.column())
        .where(_meets_thresholds(col("cuts")))
    )
    return members.select("id", *ATTRIBUTES, "province", "cuts.*")


def top_provinces(segment: DataFrame, k: int = defaults.TOP_PROVINCES) -> DataFrame:
    """Return the top ``k`` provinces by member count. Empty and null provinces are included in the ranking."""
    return top_k_groups(segment, "province", k)


def compute_income_credit_density(segment: DataFrame, edges: BinEdges) -> DataFrame:
    """Count members per bin of a 2D histogram of income and credit score."""
    return scatter_density(segment, "income", "credit_score", edges).toDF(
        "income_bin", "credit_bin", "n"
    )


def rollup_by_address(
    users: DataFrame,
    thresholds: SegmentThresholds,
    region_suffixes: Sequence[str] = REGION_SUFFIXES,
) -> DataFrame:
    """Roll up record and member counts by ``region``, ``city`` and ``district``, including null groups."""
    address_cols = ["region", "city", "district"]
    is_member = (_is_candidate() & _meets_thresholds(thresholds.column())).alias(
        "member"
    )
    addresses = users.select(
        split_address(col("chinese_address"), region_suffixes).alias("place"), is_member
    )
    address_counts = addresses.groupBy("place").agg(
        count("*").alias("n"), count_if("member").alias("members")
    )
    grouped = address_counts.select("place.*", "n", "members").groupingSets(
        [address_cols[:1], address_cols[:2], address_cols], *address_cols
    )
    level = get(lit(address_cols[::-1]), bit_count(grouping_id())).alias("level")
    totals = grouped.agg(
        level, F.sum("n").alias("n_records"), F.sum("members").alias("members")
    )
    return totals.select("level", *address_cols, "n_records", "members")


def segment_within_groups(
    users: DataFrame, group_col: str, top_percent: int = defaults.TOP_PERCENT
) -> DataFrame:
    """Return the candidates with their group's exact thresholds (``cuts``) and the resulting ``member`` flag."""
    candidates = filter_candidates(users)
    quantiles = exact_quantiles(
        candidates, ATTRIBUTES, _quantile_probabilities(top_percent), [group_col]
    )
    threshold = when(col("column_name") == "reg_days", col("cuts")[0]).otherwise(
        col("cuts")[1]
    )
    thresholds_struct = struct(
        *(F.max(when(col("column_name") == name, threshold)) for name in ATTRIBUTES)
    )
    group_thresholds = prepare_lookup_table(
        quantiles.groupBy(group_col).agg(
            thresholds_struct.cast(THRESHOLDS_TYPE).alias("cuts")
        )
    )
    return null_safe_join(candidates, group_thresholds, [group_col]).withColumn(
        "member", _meets_thresholds(col("cuts"))
    )


def summarise_group_segments(segmented_users: DataFrame, group_col: str) -> DataFrame:
    """Summarise the output of :func:`segment_within_groups` into counts and thresholds per group."""
    counts = segmented_users.groupBy(group_col, "cuts").agg(
        count("*").alias("candidates"), count_if("member").alias("members")
    )
    return counts.select(group_col, "candidates", "cuts.*", "members")


def segment_by_province(
    users: DataFrame, top_percent: int = defaults.TOP_PERCENT
) -> DataFrame:
    """Compute thresholds and member counts per province, ranking users within their own province."""
    return summarise_group_segments(
        segment_within_groups(
            users.select("province", *ATTRIBUTES), "province", top_percent
        ),
        "province",
    )


def sweep_thresholds(
    users: DataFrame, top_percents: Sequence[int] = (5, 10, 20, 30, 40, 50)
) -> DataFrame:
    """Compute exact thresholds and member counts for each of ``top_percents``, using two scans in total."""
    candidates = filter_candidates(users)
    probabilities = sorted(
        {
            probability
            for percent in top_percents
            for probability in _quantile_probabilities(percent)
        }
    )
    quantiles = quantile_cuts(candidates, ATTRIBUTES, probabilities)
    row_structs = []
    for percent in top_percents:
        thresholds = _thresholds_from_quantiles(quantiles, percent).column()
        member_count = count_if(_meets_thresholds(thresholds))
        row_structs.append(
            struct(
                lit(percent).alias("top_percent"),
                thresholds.alias("cuts"),
                member_count.alias("members"),
            )
        )
    return (
        candidates.agg(array(*row_structs).alias("rows"))
        .select(inline("rows"))
        .select("top_percent", "cuts.*", "members")
    )


def compute_attribute_correlations(
    users: DataFrame, thresholds: SegmentThresholds
) -> DataFrame:
    """Compute correlations between numeric attributes for the ``all`` and ``high_value`` populations."""
    populations = {
        "all": lit(True),
        "high_value": _is_candidate() & _meets_thresholds(thresholds.column()),
    }
    return correlations(users, NUMERIC_ATTRIBUTES, populations)


def _is_candidate() -> Column:
    return (col("income") > 0) & is_finite(col("income"))


def _meets_thresholds(thresholds: Column) -> Column:
    return (
        (col("income") >= thresholds["income_cut"])
        & (col("credit_score") >= thresholds["credit_cut"])
        & (col("reg_days") <= thresholds["reg_days_cut"])
    )


def _quantile_probabilities(top_percent: int) -> tuple[float, float]:
    """Return the (lower-is-better, higher-is-better) quantile probabilities for the best ``top_percent``."""
    if not 0 < top_percent <= 100:
        raise ValueError("top_percent must be above 0 and at most 100")
    return top_percent / 100, (100 - top_percent) / 100


def _thresholds_from_quantiles(
    quantiles: Mapping[tuple[str, float], float], top_percent: int
) -> SegmentThresholds:
    low, high = _quantile_probabilities(top_percent)
    return SegmentThresholds(
        quantiles.get(("income", high)),
        quantiles.get(("credit_score", high)),
        quantiles.get(("reg_days", low)),
    )
