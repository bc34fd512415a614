"""Connected components and PageRank."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from tillscope.operators.joins import broadcast_if_small, choose_task_count
from tillscope.workspace import materialize, materialize_and_count, materialize_measured


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one ``node, component`` row per node with an edge, using the minimum node as the component ID.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is a star
    centred on its minimum node. The steps collapse a path of any length in few iterations and never add edges.
    """
    oriented = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(oriented.where("high <> low").distinct())
    while True:
        nodes = _summarise_neighbourhoods(edges)
        nodes, (n_nodes, n_unconverged) = materialize_measured(
            nodes, count("*"), count_if("unsettled")
        )
        if n_unconverged == 0:
            return nodes.select("node", col("least").alias("component"))
        edges = materialize(_small_star(_large_star(edges, nodes, n_nodes), n_nodes))


def basket_pagerank(baskets: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank on the weighted item co-occurrence graph, returning ``item, score``.

    ``baskets`` contains arrays of distinct ``items`` with a ``weight``. The edge list is never built: each item
    receives the sum of a basket's contributions minus its own, so an iteration is linear in the input size.
    """
    multi_item_baskets = baskets.where(size("items") > 1).withColumn(
        "basket", monotonically_increasing_id()
    )
    members = materialize(multi_item_baskets).select(
        "basket",
        "weight",
        (size("items") - 1).alias("others"),
        explode("items").alias("item"),
    )
    weighted_degree = F.sum(col("weight") * col("others")).alias("strength")
    items, n_items = materialize_and_count(members.groupBy("item").agg(weighted_degree))
    n_items = max(n_items, 1)
    scores = items.withColumn("score", lit(1 / n_items))
    # Cache partitioned and sorted by basket so the window needs no shuffle or sort as long as scores are broadcast.
    members = (
        members.repartition(choose_task_count(baskets), "basket")
        .sortWithinPartitions("basket")
        .persist()
    )
    incoming = col("weight") * (
        F.sum("paid").over(Window.partitionBy("basket")) - col("paid")
    )
    score = ((1 - damping) / n_items + damping * F.sum("received")).alias("score")
    try:
        for _ in range(iterations):
            contribs = scores.select(
                "item", (col("score") / col("strength")).alias("paid")
            )
            messages = members.join(
                broadcast_if_small(contribs, n_items), "item"
            ).withColumn("received", incoming)
            scores = materialize(messages.groupBy("item").agg(weighted_degree, score))
    finally:
        members.unpersist()
    return scores.select("item", "score")


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute the minimum of each node and its neighbours, and flag nodes that are not a star centre or leaf."""
    adjacency = edges.select(
        expr("stack(2, high, low, low, high) AS (node, neighbour)")
    )
    return adjacency.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("least"),
        ((F.min("neighbour") < col("node")) & (count("*") > 1)).alias("unsettled"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, itself included."""
    min_nodes = broadcast_if_small(
        nodes.select(col("node").alias("low"), "least"), n_nodes
    )
    return edges.join(min_nodes, "low").select("high", col("least").alias("low"))


def _small_star(edges: DataFrame, n_nodes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_nodes = broadcast_if_small(
        edges.groupBy("high").agg(F.min("low").alias("least")), n_nodes
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_nodes, "high")
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )
