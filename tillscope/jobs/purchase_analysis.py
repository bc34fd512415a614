"""Purchase analysis job: five results on payments, seasonality, sequences and refunds, plus two audits."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, desc, lit

from tillscope.analyses import associations, audits, journeys, sales
from tillscope.analyses.purchases import (
    drop_empty_purchases,
    build_purchase_lines_outer,
)
from tillscope.jobs.inputs import PurchaseFiles
from tillscope.jobs.outputs import write_results
from tillscope.workspace import materialize_columns


@dataclass(frozen=True)
class PurchaseAnalysis:
    """The job's audits and results, each read back from the output directory of the same name."""

    incomplete_lines: DataFrame
    empty_baskets: DataFrame
    payment_basket_rules: DataFrame
    high_value_payments: DataFrame
    seasonality: DataFrame
    purchase_sequences: DataFrame
    refund_rules: DataFrame

    def summary(self) -> DataFrame:
        """Return the main metric for every row of the five results as ``result_name, item, amount``."""

        def select_metrics(
            result_name: str, item: Column, amount_column: str
        ) -> DataFrame:
            metrics_df = getattr(self, result_name).select(
                lit(result_name), item, col(amount_column).cast("double")
            )
            return metrics_df.toDF("result_name", "item", "amount")

        rule_label = concat_ws("=>", "antecedent", "consequent")
        season_label = concat_ws(
            ":", coalesce(col("quarter").cast("string"), lit("")), "main_category"
        )
        metric_dfs = [
            select_metrics("payment_basket_rules", rule_label, "confidence"),
            select_metrics("high_value_payments", col("payment_method"), "n"),
            select_metrics("seasonality", season_label, "n"),
            select_metrics("purchase_sequences", col("pattern"), "freq"),
            select_metrics("refund_rules", rule_label, "confidence"),
        ]
        return reduce(DataFrame.unionByName, metric_dfs)


def run_purchase_analysis(
    spark: SparkSession, files: PurchaseFiles, output_dir: str
) -> PurchaseAnalysis:
    """Analyse purchases and write each result as JSON Lines to its own directory, overwriting existing output.

    Raw purchases are read and parsed once. All results and audits share one materialized table of purchase lines.
    """
    products_df = files.products(spark)
    outer_lines_df = materialize_columns(
        build_purchase_lines_outer(
            files.purchases(spark), products_df, files.draw_labels
        )
    )
    lines_df = drop_empty_purchases(outer_lines_df)
    result_builders = {
        # Submit the slowest query first so the others can use the capacity it leaves idle.
        "purchase_sequences": lambda: journeys.purchase_sequences(lines_df),
        "incomplete_lines": lambda: audits.find_null_rows(
            lines_df, ["payment_method", "main_category"]
        ),
        "empty_baskets": lambda: audits.empty_baskets(outer_lines_df, products_df),
        "payment_basket_rules": lambda: associations.payment_basket_rules(lines_df),
        "high_value_payments": lambda: sort_payment_counts(
            sales.high_value_payments(lines_df)
        ),
        "seasonality": lambda: sort_seasonal_counts(sales.seasonality(lines_df)),
        "refund_rules": lambda: associations.refund_rules(lines_df),
    }
    return PurchaseAnalysis(**write_results(spark, output_dir, result_builders))


def sort_payment_counts(counts_df: DataFrame) -> DataFrame:
    """Sort payment counts for output by descending count, then payment method."""
    return counts_df.orderBy(desc("n"), "payment_method")


def sort_seasonal_counts(counts_df: DataFrame) -> DataFrame:
    """Sort seasonal counts for output by quarter, then main category."""
    return counts_df.orderBy("quarter", "main_category")
