"""Sort-based exact deduplication using only built-in Spark functions.

Normalised texts are range-partitioned on sampled boundaries. Each partition is sorted, spilling if needed, and
each text is compared in full with the previous one, so equality never relies on a hash. Texts are shuffled once.

The range key consists of a text prefix, a digest that distributes texts sharing that prefix, and a salt that
reduces skew from heavily duplicated texts. Duplicates can therefore span partitions, but only at a boundary.
One representative text from each boundary run is compared again to merge those runs.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    get,
    inline,
    lag,
    length,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    struct,
    substring,
    when,
)

from tillscope.functions.columns import named
from tillscope.llm.columns import ASCII_WHITE_SPACE, id_sort_key, text_or_empty
from tillscope.llm.ranges import KeyRanges, sample_ranges
from tillscope.operators.joins import prepare_lookup_table, choose_task_count
from tillscope.workspace import materialize_columns

_KEY_BYTES = 12


def find_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's id, ``keep_id, group_size, kept`` and the ``text_sha256`` of its normalised text.

    Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. Each
    group keeps the row whose original text has the most code points, breaking ties by lowest id, nulls last.
    Identical rows are counted separately, and exactly one row per group is ``kept``. Other columns are not
    read, and empty input returns no rows.
    """
    add_range_key = partial(
        _normalise_documents, id_column=id_column, text_column=text_column
    )
    runs_df = materialize_columns(
        _assign_duplicate_runs(
            add_range_key(docs),
            sample_ranges(docs, add_range_key, choose_task_count(docs)),
        )
    )
    return runs_df.join(
        prepare_lookup_table(_merge_boundary_runs(runs_df)), ["range", "run"], "left"
    ).select(
        col("id").alias(id_column),
        coalesce("best.id", "run_leader").alias("keep_id"),
        coalesce("joined_size", "run_size").alias("group_size"),
        (col("leads") & (coalesce("best.range", "range") == col("range"))).alias(
            "kept"
        ),
        "text_sha256",
    )


def _normalise_documents(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Compute each row's normalised ``content`` and range ``key`` (a prefix shared by duplicates, plus a salt)."""
    text = text_or_empty(text_column)
    content = regexp_replace(text, f"[{ASCII_WHITE_SPACE}]+", "").cast("binary")
    content_prefix = rpad(
        F.hex(substring("content", 1, _KEY_BYTES)), 2 * _KEY_BYTES, "0"
    )
    unsalted_key = concat(content_prefix, substring("text_sha256", 1, 2 * _KEY_BYTES))
    return (
        docs.select(
            named(id_column).alias("id"),
            length(text).alias("n_chars"),
            content.alias("content"),
        )
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("key", array(unsalted_key, F.hex(F.hash("id", "n_chars"))))
    )


def _assign_duplicate_runs(keyed_df: DataFrame, ranges: KeyRanges) -> DataFrame:
    """Sort each range and number its runs of equal texts. ``leads`` flags the preferred row of each run.

    Text is retained, as ``border_content``, only for the first row of a run that may continue in another range.
    """
    content_window = Window.partitionBy("range").orderBy(
        "content", desc("n_chars"), asc_nulls_last("id")
    )
    cumulative_window = Window.partitionBy("range").orderBy("position")
    run_window = Window.partitionBy("range", "run")
    boundary_keys = [
        get(ranges.splitters, col("range") + offset)[0] for offset in (-1, 0)
    ]
    assigned_df = keyed_df.withColumn("range", ranges.number(col("key"))).withColumn(
        "on_border", keyed_df.key[0].isin(boundary_keys)
    )
    return (
        assigned_df.repartitionById(ranges.count, "range")
        .withColumns(
            {
                "position": row_number().over(content_window),
                "leads": ~lag("content")
                .over(content_window)
                .eqNullSafe(col("content")),
            }
        )
        .withColumn(
            "border_content", when(col("leads") & col("on_border"), col("content"))
        )
        .drop("content", "key", "on_border")
        .withColumn("run", count_if("leads").over(cumulative_window))
        .withColumns(
            {
                "run_leader": F.max(when(col("leads"), col("id"))).over(run_window),
                "run_size": count("*").over(run_window),
            }
        )
        .drop("position")
    )


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """For each boundary run, return the ``best`` row and total ``joined_size`` across runs with the same text."""
    boundary_groups = runs_df.where(col("border_content").isNotNull()).groupBy(
        "border_content"
    )
    return boundary_groups.agg(
        F.min(struct(-col("n_chars"), *id_sort_key(col("id")), "range")).alias("best"),
        F.sum("run_size").alias("joined_size"),
        collect_list(struct("range", "run")).alias("runs"),
    ).select(inline("runs"), "best", "joined_size")
