"""Input readers shared by multiple jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillscope.analyses.purchases import parse_items, build_product_lookup
from tillscope.sources.catalog import load_catalog, parse_catalog
from tillscope.sources.tables import (
    scan_parquet,
    scan_purchases,
    repartition_small_scan,
    build_taxonomy_table,
)


@dataclass(frozen=True)
class PurchaseFiles:
    """Input paths and read options for purchases, the product catalog and the taxonomy.

    Attributes:
        purchases_path: A Parquet file, directory or glob of purchase records.
        catalog_path: A JSON file, directory or glob of catalog documents; or, if the path ends in ``.parquet``,
            a table with one document per row in its ``body`` column.
        taxonomy_path: A Parquet table of ``leaf, main_category``. Defaults to the built-in taxonomy.
        multiline_catalog: Whether each catalog file is a single document rather than JSON Lines.
        draw_labels: Whether to generate synthetic labels for a missing payment method or status column
            instead of failing.
    """

    purchases_path: str
    catalog_path: str
    taxonomy_path: str | None = None
    multiline_catalog: bool = True
    draw_labels: bool = False

    def products(self, spark: SparkSession) -> DataFrame:
        """Load the catalog as a product lookup table enriched with main categories."""
        taxonomy = (
            scan_parquet(spark, self.taxonomy_path)
            if self.taxonomy_path
            else build_taxonomy_table(spark)
        )
        if self.catalog_path.rstrip("/").endswith(".parquet"):
            return build_product_lookup(
                parse_catalog(scan_parquet(spark, self.catalog_path)), taxonomy
            )
        return build_product_lookup(
            load_catalog(spark, self.catalog_path, self.multiline_catalog), taxonomy
        )

    def purchases(self, spark: SparkSession) -> DataFrame:
        """Read all purchase records and parse their dates and items."""
        return parse_items(
            repartition_small_scan(scan_purchases(spark, self.purchases_path))
        )
