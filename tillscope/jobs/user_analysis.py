"""User analysis job: a data quality report, the high-value segment and the data for its three charts."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, map_from_arrays

from tillscope import defaults
from tillscope.analyses import quality, segments
from tillscope.analyses.users import clean_users
from tillscope.functions.text import PROVINCE_PATTERN
from tillscope.jobs.outputs import write_results
from tillscope.operators.histograms import compute_bin_edges, histogram
from tillscope.sources.json_files import write_json_lines
from tillscope.sources.tables import scan_parquet, write_parquet


@dataclass(frozen=True)
class UserAnalysis:
    """The job's results, each read back from the output directory of the same name."""

    quality_report: DataFrame
    cuts: DataFrame
    segment: DataFrame
    row_counts: DataFrame
    histograms: DataFrame
    scatter_density: DataFrame
    top_provinces: DataFrame

    def summary(self) -> DataFrame:
        """Return all job metrics in one DataFrame with columns ``section, item, amount``."""

        def select_metrics(
            df: DataFrame, section: Column, item: Column, amount_column: str = "n"
        ) -> DataFrame:
            return df.select(section, item, col(amount_column).cast("double")).toDF(
                "section", "item", "amount"
            )

        metric_dfs = [
            select_metrics(self.row_counts, col("table_name"), lit("rows")),
            select_metrics(self.quality_report, col("check_name"), col("metric")),
            select_metrics(self.cuts, lit("cut"), col("column_name"), "cut"),
            select_metrics(
                self.histograms, lit("histogram"), concat_ws(":", "column_name", "bin")
            ),
            select_metrics(
                self.scatter_density,
                lit("scatter"),
                concat_ws(":", "income_bin", "credit_bin"),
            ),
            select_metrics(self.top_provinces, lit("province"), col("province")),
        ]
        return reduce(DataFrame.unionByName, metric_dfs)


def run_user_analysis(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    as_of: date,
    exact: bool = False,
    province_pattern: str = PROVINCE_PATTERN,
) -> UserAnalysis:
    """Analyse the user records at ``input_path`` and write the results, overwriting existing output.

    Quality checks run on the raw records because cleaning would mask their issues. Segment thresholds are
    approximate unless ``exact`` is set. The segment is written once as Parquet, and all chart data is computed
    from that copy. The other results are written as JSON Lines.
    """
    raw_df = scan_parquet(spark, input_path)
    report_df = write_json_lines(
        quality.quality_report(raw_df), posixpath.join(output_dir, "quality_report")
    )

    users_df = clean_users(raw_df, as_of, province_pattern)
    thresholds = segments.compute_thresholds(users_df, exact=exact)
    segment_df = write_parquet(
        segments.high_value_users(users_df, thresholds),
        posixpath.join(output_dir, "segment"),
    )
    bin_edges = compute_bin_edges(
        segment_df, segments.ATTRIBUTES, defaults.HISTOGRAM_BINS
    )

    def compute_row_counts() -> DataFrame:
        return _build_metrics_df(
            spark,
            {"input": raw_df.count(), "segment": segment_df.count()},
            "table_name",
            "n",
            "bigint",
        )

    result_builders = {
        "cuts": lambda: _build_metrics_df(
            spark, vars(thresholds), "column_name", "cut", "double"
        ),
        "row_counts": compute_row_counts,
        "histograms": lambda: histogram(segment_df, bin_edges),
        "scatter_density": lambda: segments.compute_income_credit_density(
            segment_df, bin_edges
        ),
        "top_provinces": lambda: segments.top_provinces(segment_df),
    }
    return UserAnalysis(
        quality_report=report_df,
        segment=segment_df,
        **write_results(spark, output_dir, result_builders),
    )


def _build_metrics_df(
    spark: SparkSession,
    metrics: Mapping[str, float | None],
    name_column: str,
    value_column: str,
    value_type: str,
) -> DataFrame:
    """Convert a small mapping to a DataFrame of ``name_column`` and ``value_column``, cast to ``value_type``."""
    values = lit(list(metrics.values())).cast(f"array<{value_type}>")
    return spark.tvf.explode(map_from_arrays(lit(list(metrics)), values)).toDF(
        name_column, value_column
    )
