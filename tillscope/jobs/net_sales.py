"""Net sales job: build a line-item sales ledger and a monthly reconciliation of raw spend to net sales."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillscope.analyses.ledger import reconcile_monthly_sales, build_sales_ledger
from tillscope.jobs.inputs import PurchaseFiles
from tillscope.sources.json_files import write_json_lines
from tillscope.sources.tables import write_parquet


@dataclass(frozen=True)
class NetSales:
    """The job's results, each read back from the output directory of the same name."""

    ledger: DataFrame
    reconciliation: DataFrame


def run_net_sales(
    spark: SparkSession, files: PurchaseFiles, output_dir: str
) -> NetSales:
    """Write the ledger as Parquet and its reconciliation as JSON Lines, overwriting any previous output."""
    entries = build_sales_ledger(
        files.purchases(spark), files.products(spark), files.draw_labels
    )
    ledger = write_parquet(entries, posixpath.join(output_dir, "ledger"))
    reconciliation = reconcile_monthly_sales(ledger).orderBy("purchase_month")
    return NetSales(
        ledger,
        write_json_lines(reconciliation, posixpath.join(output_dir, "reconciliation")),
    )
