"""Transform raw purchase records into the item-level fact table that the other analyses read.

Building the table takes only projections and lookup joins, so it also supports streaming input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    posexplode_outer,
)

from tillscope import defaults
from tillscope.functions.dates import parse_date
from tillscope.functions.documents import parse_item_ids, parse_purchase_json
from tillscope.functions.labels import sample_weighted_label
from tillscope.operators.joins import fits_broadcast, prepare_lookup_table

PURCHASE_COLUMNS = (
    "purchase_id",
    "id",
    "purchase_date",
    "average_price",
    "stated_category",
    "item_ids",
)
LINE_COLUMNS = (
    "purchase_id",
    "id",
    "item_pos",
    "item_id",
    "category",
    "price",
    "main_category",
    "purchase_date",
    "payment_method",
    "purchase_status",
)
LABEL_WEIGHTS = {
    "payment_method": defaults.PAYMENT_METHOD_WEIGHTS,
    "purchase_status": defaults.PURCHASE_STATUS_WEIGHTS,
}


def parse_purchases(records: DataFrame) -> DataFrame:
    """Replace each record's JSON and timestamp strings with typed columns; other columns pass through.

    Adds ``purchase_date``, ``average_price``, ``stated_category`` and ``item_ids``, each null where it
    cannot be parsed.
    """
    purchase = col("_purchase")
    typed_cols = {
        "purchase_date": parse_date(col("event_time")),
        "average_price": purchase["average_price"],
        "stated_category": purchase["category"],
        "item_ids": purchase["item_ids"],
    }
    parsed = records.withColumn(
        "_purchase", parse_purchase_json(col("purchase_history"))
    )
    return parsed.withColumns(typed_cols).drop(
        "_purchase", "purchase_history", "event_time"
    )


def parse_items(records: DataFrame) -> DataFrame:
    """Parse only ``purchase_date`` and ``item_ids``, as a faster alternative to :func:`parse_purchases`."""
    typed_cols = {
        "purchase_date": parse_date(col("event_time")),
        "item_ids": parse_item_ids(col("purchase_history")),
    }
    return records.withColumns(typed_cols).drop("purchase_history", "event_time")


def explode_items_outer(purchases: DataFrame) -> DataFrame:
    """Explode to one row per item with a zero-based ``item_pos``. Empty purchases get one row with a null position."""
    return purchases.select(
        "*", posexplode_outer("item_ids").alias("item_pos", "item_id")
    ).drop("item_ids")


def explode_items(purchases: DataFrame) -> DataFrame:
    """Explode to one row per item with a zero-based ``item_pos``. Empty purchases are dropped."""
    # For a plain explode Spark infers a filter on the array, and parses the JSON again to evaluate it.
    return explode_items_outer(purchases).where(col("item_pos").isNotNull())


def catalog_lines(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join purchased items to their catalog ``category`` and ``price``, both null for unmatched items.

    A product listed twice doubles its lines. The join has no hint: Spark broadcasts a catalog that is
    under its size threshold, and otherwise shuffles and splits the partitions skewed by best sellers.
    """
    return explode_items(purchases).join(
        catalog.withColumnRenamed("product_id", "item_id"), "item_id", "left"
    )


def build_product_lookup(
    catalog: DataFrame, taxonomy: DataFrame, reused: bool = False
) -> DataFrame:
    """Build a catalog lookup table with the ``main_category`` whose leaf exactly matches ``category``, if any.

    This joins the taxonomy once per product instead of once per line. Spark cannot estimate the size of a join,
    so the table is materialized and measured, unless both inputs can be broadcast and ``reused`` is false.
    """
    products = catalog.join(
        taxonomy.select(col("leaf").alias("category"), "main_category"),
        "category",
        "left",
    )
    if not reused and fits_broadcast(catalog) and fits_broadcast(taxonomy):
        return broadcast(products)
    return prepare_lookup_table(products)


def join_products(
    items: DataFrame, products: DataFrame, fallback: str = defaults.OTHER_CATEGORY
) -> DataFrame:
    """Left join items to a :func:`build_product_lookup` table, filling null main categories with ``fallback``."""
    enriched = items.join(
        products.withColumnRenamed("product_id", "item_id"), "item_id", "left"
    )
    return enriched.withColumn(
        "main_category", coalesce("main_category", lit(fallback))
    )


def purchase_lines(
    purchases: DataFrame, products: DataFrame, draw_labels: bool = False
) -> DataFrame:
    """Build the fact table: one row per item of the parsed ``purchases``, with category, price and main category.

    A missing payment method or status column raises ``ValueError``, unless ``draw_labels`` enables synthetic values.
    """
    return drop_empty_purchases(
        build_purchase_lines_outer(purchases, products, draw_labels)
    )


def build_purchase_lines_outer(
    purchases: DataFrame,
    products: DataFrame,
    draw_labels: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build lines like :func:`purchase_lines`, adding the purchase's ``n_items`` and a row per empty purchase.

    ``keep`` lists additional purchase or product columns to include.
    """
    missing_labels = [
        label for label in LABEL_WEIGHTS if label not in purchases.columns
    ]
    if missing_labels and not draw_labels:
        raise ValueError(
            f"The purchases have no column {' or '.join(missing_labels)}. Rename the column that holds it, "
            "or ask for meaningless stand-ins with draw_labels (--draw-labels)"
        )
    outer_lines = join_products(
        explode_items_outer(purchases.withColumn("n_items", array_size("item_ids"))),
        products,
    )
    return with_synthetic_labels(outer_lines, missing_labels).select(
        *LINE_COLUMNS, "n_items", *keep
    )


def drop_empty_purchases(outer_lines: DataFrame) -> DataFrame:
    """Drop empty purchases from the output of :func:`build_purchase_lines_outer` and select the fact table columns."""
    return outer_lines.where(col("item_pos").isNotNull()).select(*LINE_COLUMNS)


def with_synthetic_labels(
    lines: DataFrame,
    labels: Sequence[str] = tuple(LABEL_WEIGHTS),
    seed: int = defaults.SEED,
) -> DataFrame:
    """Set the ``labels`` columns to synthetic values that depend only on the seed, purchase id and item position."""
    return lines.withColumns(
        {
            label: sample_weighted_label(
                ["purchase_id", "item_pos"], LABEL_WEIGHTS[label], label, seed
            )
            for label in labels
        }
    )
