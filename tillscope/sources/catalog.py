"""The product catalog, which arrives as JSON documents of the form ``{"products": [...]}``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, ltrim

from tillscope.functions.documents import (
    CATALOG_SCHEMA,
    PRODUCT_TYPE,
    parse_json_document,
    parse_array_field,
)

BYTE_ORDER_MARK = "\ufeff"


def load_catalog(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read the JSON files at ``path`` into one ``product_id, category, price`` row per product entry.

    Each file is one document, single-line or pretty-printed; pass ``multiline=False`` for JSON Lines.
    Malformed files produce no rows, and duplicate products are preserved. Each document is parsed by
    a single task, so a multi-gigabyte catalog should be split into many documents.
    """
    # Read as text because Spark's JSON source would accept a document with trailing content.
    documents = spark.read.text(path, wholetext=multiline, recursiveFileLookup=True)
    return parse_catalog(
        documents.select(ltrim("value", lit(BYTE_ORDER_MARK)).alias("body"))
    )


def parse_catalog(documents: DataFrame) -> DataFrame:
    """Parse the JSON documents in the string column ``body`` into the same rows as :func:`load_catalog`."""
    parsed = documents.select(
        parse_json_document(col("body"), CATALOG_SCHEMA).alias("catalog")
    )
    products = parse_array_field(col("catalog"), "products", PRODUCT_TYPE)
    return parsed.select(inline(products).alias("product_id", "category", "price"))
