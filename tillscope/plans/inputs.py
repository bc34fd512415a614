"""Input tables and output helpers for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.analyses import purchases, segments, users
from tillscope.defaults import REPORTING_DATE
from tillscope.jobs.inputs import PurchaseFiles
from tillscope.operators.joins import prepare_lookup_table
from tillscope.sources import tables
from tillscope.sources.catalog import parse_catalog
from tillscope.sources.json_files import write_json_lines
from tillscope.streaming.runtime import read_stream
from tillscope.workspace import new_scratch_path


class ShopTables:
    """Access to the raw tables in a data directory and the shared tables derived from them.

    With ``streaming``, user and purchase records are read as streams; the catalog and taxonomy remain static.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, streaming: bool = False
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._streaming = streaming

    def user_records(self) -> DataFrame:
        """Read the raw user records."""
        return self._records(tables.USER_RECORDS)

    def user_records_as_found(self) -> DataFrame:
        """Read the raw user records with all columns in the files, including those outside the declared schema."""
        return tables.scan_parquet(
            self._spark, tables.USER_RECORDS.path(self._data_dir)
        )

    def clean_users(self) -> DataFrame:
        """Return all user records after cleaning."""
        return users.clean_users(self.user_records(), REPORTING_DATE)

    def current_users(self) -> DataFrame:
        """Return one cleaned row per user."""
        return users.current_users(self.user_records(), REPORTING_DATE)

    def high_value_users(self, exact: bool = True) -> DataFrame:
        """Return the user records in the high-value segment."""
        cleaned = self.clean_users()
        return segments.high_value_users(
            cleaned, segments.compute_thresholds(cleaned, exact=exact)
        )

    def catalog(self) -> DataFrame:
        """Return one row per catalog product. When streaming, the catalog is parsed once, not per micro-batch."""
        return (
            prepare_lookup_table(self._catalog())
            if self._streaming
            else self._catalog()
        )

    def taxonomy(self) -> DataFrame:
        """Return one row per leaf category."""
        return tables.CATEGORY_TAXONOMY.read(self._spark, self._data_dir)

    def products(self) -> DataFrame:
        """Return the product lookup table: one row per catalog product with its main category."""
        return purchases.build_product_lookup(
            self._catalog(), self.taxonomy(), reused=self._streaming
        )

    def purchase_records(self) -> DataFrame:
        """Read the raw purchase records."""
        return self._records(tables.PURCHASE_RECORDS)

    def purchases(self) -> DataFrame:
        """Return all purchase records with their parsed date and items."""
        return purchases.parse_items(self.purchase_records())

    def stated_purchases(self) -> DataFrame:
        """Return all purchase records with their parsed date and items, plus the recorded price and category."""
        return purchases.parse_purchases(self.purchase_records())

    def catalog_lines(self) -> DataFrame:
        """Return the fact table without main categories, for queries that do not need the taxonomy."""
        return purchases.catalog_lines(self.purchases(), self.catalog())

    def lines(self) -> DataFrame:
        """Return the fact table: one row per purchased item."""
        return purchases.purchase_lines(self.purchases(), self.products())

    def purchase_files(self) -> PurchaseFiles:
        """Return the job input paths for the purchases, catalog and taxonomy."""
        raw_tables = (
            tables.PURCHASE_RECORDS,
            tables.CATALOG_DOCUMENTS,
            tables.CATEGORY_TAXONOMY,
        )
        return PurchaseFiles(*(table.path(self._data_dir) for table in raw_tables))

    def _catalog(self) -> DataFrame:
        return parse_catalog(tables.CATALOG_DOCUMENTS.read(self._spark, self._data_dir))

    def _records(self, table: tables.RawTable) -> DataFrame:
        if self._streaming:
            return read_stream(self._spark, table, self._data_dir)
        return tables.repartition_small_scan(table.read(self._spark, self._data_dir))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new directory under the shared checkpoint directory."""
    return output_dir or new_scratch_path(spark, "output")


def write_and_read_json(df: DataFrame, output_dir: str | None) -> DataFrame:
    """Write ``df`` as JSON Lines, overwriting existing output, and read it back."""
    return write_json_lines(df, resolve_output_dir(df.sparkSession, output_dir))
