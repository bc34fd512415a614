"""Sequence analyses of the main categories that users buy. All lines with a null id are treated as one user."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, flatten, size, transform

from tillscope import defaults
from tillscope.operators import sequences
from tillscope.operators.ordered import with_previous, with_row_number
from tillscope.operators.ranking import count_rows, share_of_group

# Null dates sort first. The remaining columns are tie-breakers that make the order within a day deterministic.
STEP_ORDER = ("purchase_date", "purchase_id", "item_pos", "main_category")


def build_user_sequences(lines: DataFrame) -> DataFrame:
    """Number each user's lines in purchase order, with ``step_no`` starting at 1."""
    steps = with_row_number(
        lines.select("id", *STEP_ORDER), ["id"], STEP_ORDER, "step_no"
    )
    return steps.select(
        "id", "step_no", "purchase_id", "purchase_date", "main_category"
    )


def compute_category_transitions(lines: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities between consecutive main categories."""
    steps = with_previous(
        lines.select("id", *STEP_ORDER),
        ["id"],
        STEP_ORDER,
        "main_category",
        "from_category",
    )
    transitions = steps.where(col("from_category").isNotNull())
    counts = count_rows(
        transitions, ["from_category", col("main_category").alias("to_category")]
    )
    return counts.withColumn("probability", share_of_group("n", ["from_category"]))


def purchase_sequences(
    lines: DataFrame,
    min_support: float = defaults.SEQUENCE_SUPPORT,
    max_items: int = defaults.SEQUENCE_MAX_ITEMS,
) -> DataFrame:
    """Mine frequent main category sequences as ``pattern, n_steps, freq``, with one line per step and gaps allowed.

    This function and :func:`mine_sequential_rules` scan ``lines`` more than once, so materialize it first.
    """
    return _format_patterns(_mine_line_patterns(lines, min_support, max_items))


def mine_sequential_rules(
    lines: DataFrame,
    min_confidence: float = 0.5,
    min_support: float = defaults.SEQUENCE_SUPPORT,
    max_items: int = defaults.SEQUENCE_MAX_ITEMS,
) -> DataFrame:
    """Mine rules that predict a later main category from an ordered sequence of earlier ones."""
    return sequences.sequential_rules(
        _mine_line_patterns(lines, min_support, max_items), min_confidence
    )


def mine_daily_basket_sequences(
    lines: DataFrame,
    min_support: float = defaults.SEQUENCE_SUPPORT,
    max_items: int = defaults.SEQUENCE_MAX_ITEMS,
) -> DataFrame:
    """Mine frequent sequences in which each step is a user's daily basket, formatted like ``a+b``."""
    patterns = sequences.basket_patterns(
        lines, "id", "purchase_date", "main_category", min_support, max_items
    )
    return patterns.select(
        transform("steps", lambda step: array_join(step, "+")).alias("pattern"),
        size("steps").alias("n_steps"),
        size(flatten("steps")).alias("n_items"),
        "freq",
    )


def mine_gap_constrained_sequences(
    lines: DataFrame,
    max_gap_days: int = 30,
    min_support: float = defaults.SEQUENCE_SUPPORT,
    max_items: int = defaults.SEQUENCE_MAX_ITEMS,
) -> DataFrame:
    """Mine frequent sequences of two or more steps, with 1 to ``max_gap_days`` days between consecutive steps."""
    patterns = sequences.gap_limited_patterns(
        lines,
        "id",
        "purchase_date",
        "main_category",
        max_gap_days,
        min_support,
        max_items,
    )
    return _format_patterns(patterns).where(col("n_steps") > 1)


def _mine_line_patterns(
    lines: DataFrame, min_support: float, max_items: int
) -> DataFrame:
    user_sequences = sequences.build_sequences(
        lines, "id", STEP_ORDER, "main_category", max_items
    )
    return sequences.sequential_patterns(user_sequences, min_support, max_items)


def _format_patterns(patterns: DataFrame) -> DataFrame:
    return patterns.select(
        col("items").alias("pattern"), size("items").alias("n_steps"), "freq"
    )
