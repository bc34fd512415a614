"""Segment backfill job: high-value users at each month end, with monthly entry and exit counts."""

import posixpath
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    last_day,
    lit,
    sequence,
    stack,
    transform,
)

from tillscope import defaults
from tillscope.analyses import segments
from tillscope.analyses.history import build_month_end_snapshots
from tillscope.functions.dates import month_start, calendar_months_between
from tillscope.operators.ranking import count_rows
from tillscope.sources.json_files import write_json_lines
from tillscope.sources.tables import scan_parquet, write_parquet
from tillscope.workspace import staged


@dataclass(frozen=True)
class SegmentHistory:
    """The job's results, each read back from the output directory of the same name."""

    members: DataFrame
    report: DataFrame


def run_segment_history(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    first_month: date,
    last_month: date,
    top_percent: int = defaults.TOP_PERCENT,
) -> SegmentHistory:
    """Write monthly members as Parquet and one report row per month as JSON Lines, overwriting existing output.

    Each month uses a point-in-time snapshot as of its last day, with one row per user and its own exact thresholds.
    The segment is treated as empty before ``first_month``. All months are computed from a single input scan.
    """
    if first_month.replace(day=1) > last_month:
        raise ValueError("first_month must not be after last_month")
    with staged(
        build_month_end_snapshots(
            scan_parquet(spark, input_path), first_month, last_month
        )
    ) as snapshots_df:
        ranked_df = segments.segment_within_groups(snapshots_df, "as_of", top_percent)
        members_df = write_parquet(
            ranked_df.where("member").select(snapshots_df.columns),
            posixpath.join(output_dir, "members"),
        )
        report_df = (
            _generate_month_ends(spark, first_month, last_month)
            .join(
                segments.summarise_group_segments(ranked_df, "as_of"), "as_of", "left"
            )
            .join(_count_membership_changes(members_df), "as_of", "left")
            .fillna(0, ["candidates", "members", "entered", "exited"])
        )
        return SegmentHistory(
            members_df,
            write_json_lines(
                report_df.orderBy("as_of"), posixpath.join(output_dir, "report")
            ),
        )


def _generate_month_ends(
    spark: SparkSession, first_month: date, last_month: date
) -> DataFrame:
    month_starts = sequence(
        month_start(lit(first_month)), lit(last_month), expr("INTERVAL 1 MONTH")
    )
    return spark.tvf.explode(
        transform(month_starts, lambda start: last_day(start))
    ).toDF("as_of")


def _count_membership_changes(members_df: DataFrame) -> DataFrame:
    """Count ``entered`` (current minus retained members) and ``exited`` (previous minus retained) per month."""
    previous_as_of = lag("as_of").over(Window.partitionBy("id").orderBy("as_of"))
    flagged_df = members_df.withColumn(
        "stayed", calendar_months_between(previous_as_of, col("as_of")).eqNullSafe(1)
    )
    n_members = col("n")
    n_retained = col("n") * col("stayed").cast("int")
    deltas = stack(
        lit(2),
        "as_of",
        n_members - n_retained,
        -n_retained,
        last_day(col("as_of") + 1),
        lit(None),
        n_members,
    )
    deltas_df = count_rows(flagged_df, ["as_of", "stayed"]).select(
        deltas.alias("as_of", "entered", "exited")
    )
    return deltas_df.groupBy("as_of").agg(
        F.sum("entered").alias("entered"), F.sum("exited").alias("exited")
    )
