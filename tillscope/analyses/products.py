"""Analyses of the product co-purchase graph."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    ceil,
    col,
    lit,
    size,
    sort_array,
    when,
)

from tillscope.functions.numbers import sum_or_zero
from tillscope.operators.cooccurrence import (
    build_connectivity_edges,
    count_items,
    count_partners,
    top_partners,
)
from tillscope.operators.graph import basket_pagerank, connected_components
from tillscope.operators.joins import broadcast_if_small
from tillscope.operators.ranking import count_rows
from tillscope.workspace import materialize, materialize_and_count, materialize_measured


def build_product_baskets(purchases: DataFrame) -> DataFrame:
    """Return each distinct basket of products as ``items``, with its purchase count as ``weight``.

    Duplicate rows of a purchase count once. Purchases without a non-null product id have no ``items``.
    """
    items = sort_array(array_distinct(array_compact("item_ids")))
    return count_rows(
        purchases.select("purchase_id", items.alias("items")).distinct(),
        ["items"],
        "weight",
    )


def find_co_purchased_products(purchases: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` products most often purchased with each product, with confidence and lift."""
    non_empty_count = sum_or_zero(when(size("items") > 0, col("weight")))
    baskets, (n_baskets,) = materialize_measured(
        build_product_baskets(purchases), non_empty_count
    )
    product_counts, n_products = materialize_and_count(count_items(baskets))
    pairs = top_partners(baskets, n_products, k)
    for join_key in ("item", "partner"):
        pairs = pairs.join(
            broadcast_if_small(
                product_counts.toDF(join_key, f"n_{join_key}"), n_products
            ),
            join_key,
        )
    confidence = col("together") / col("n_item")
    return pairs.select(
        col("item").alias("product_id"),
        "place",
        col("partner").alias("partner_id"),
        "together",
        confidence.alias("confidence"),
        (confidence * n_baskets / col("n_partner")).alias("lift"),
    )


def find_product_bundles(
    purchases: DataFrame, min_co_purchases: int = 3, min_share: float = 0.05
) -> DataFrame:
    """Find bundles as ``product_id, bundle_id, bundle_size``, each identified by its smallest product id.

    Two products are linked if they share at least ``min_co_purchases`` purchases, which make up at least
    ``min_share`` of each product's purchases. A bundle is a connected component of the resulting graph.
    """
    baskets = materialize(build_product_baskets(purchases))
    product_counts, n_products = materialize_and_count(count_items(baskets))
    # Use decimal arithmetic so that floating-point error cannot round an exact threshold up by one purchase.
    min_count = ceil(col("n") * lit(Decimal(str(min_share)))).cast("bigint")
    edges = build_connectivity_edges(
        baskets,
        n_products,
        min_co_purchases,
        product_counts.select("item", min_count.alias("floor")),
    )
    components = connected_components(edges, "item", "partner").toDF(
        "product_id", "bundle_id"
    )
    bundle_sizes = broadcast_if_small(
        count_rows(components, ["bundle_id"], "bundle_size"), n_products
    )
    return components.join(bundle_sizes, "bundle_id").select(
        "product_id", "bundle_id", "bundle_size"
    )


def compute_product_centrality(
    purchases: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each product's degree (``partners``) and PageRank ``score`` in the co-purchase graph."""
    baskets = materialize(build_product_baskets(purchases))
    scores = basket_pagerank(baskets, iterations, damping)
    degrees = count_partners(baskets, scores.count())
    return degrees.join(scores, "item").withColumnRenamed("item", "product_id")
