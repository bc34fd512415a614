"""Named queries that build, write and audit the purchase line fact table."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.analyses import audits, purchases
from tillscope.jobs.incremental_load import PurchaseLineStore
from tillscope.operators.statistics import describe_string_columns
from tillscope.plans.inputs import ShopTables, resolve_output_dir, write_and_read_json


def catalog_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product entry in the catalog documents table."""
    return ShopTables(spark, data_dir).catalog()


def parse_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each purchase record's JSON and timestamp strings into typed columns."""
    return (
        ShopTables(spark, data_dir)
        .stated_purchases()
        .select(*purchases.PURCHASE_COLUMNS)
    )


def export_json_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the parsed purchases as JSON Lines and read them back."""
    return write_and_read_json(parse_purchases(spark, data_dir), output_dir)


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per purchased item with its catalog category, price and main category."""
    return ShopTables(spark, data_dir).lines()


def purchase_lines_drawn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with deterministic synthetic payment methods and refund statuses."""
    return purchases.with_synthetic_labels(ShopTables(spark, data_dir).lines())


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary rows of the fact table as a preview."""
    return ShopTables(spark, data_dir).lines().limit(10)


def incremental_lines_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the fact table in quarterly batches and return a monthly summary."""
    tables = ShopTables(spark, data_dir)
    store = PurchaseLineStore(
        resolve_output_dir(spark, output_dir), tables.catalog(), tables.taxonomy()
    )
    store.load_by_quarter(tables.purchases())
    return store.monthly_summary()


def describe_line_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, cardinality and range of the payment and category labels used for rule mining."""
    lines_with_payment = (
        ShopTables(spark, data_dir).lines().dropna(subset=["payment_method"])
    )
    return describe_string_columns(
        lines_with_payment, ["payment_method", "main_category"]
    )


def incomplete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact table rows with a null payment method, category or price."""
    return audits.find_null_rows(
        ShopTables(spark, data_dir).lines(), ["payment_method", "category", "price"]
    )


def empty_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that contribute no categories to rule mining, with the reason for each."""
    tables = ShopTables(spark, data_dir)
    products = tables.products()
    return audits.empty_baskets(
        purchases.build_purchase_lines_outer(tables.purchases(), products), products
    )


def purchase_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, malformed, late-arriving and orphaned purchase records."""
    tables = ShopTables(spark, data_dir)
    return audits.build_purchase_quality_report(
        tables.purchases(), tables.user_records()
    )


def catalog_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with missing, duplicate or invalid catalog entries, along with their purchase counts."""
    tables = ShopTables(spark, data_dir)
    return audits.audit_catalog(tables.purchases(), tables.catalog(), tables.taxonomy())


def stated_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose stated average price differs from the catalog-derived average by more than 1%."""
    tables = ShopTables(spark, data_dir)
    return audits.find_price_mismatches(tables.stated_purchases(), tables.catalog())
