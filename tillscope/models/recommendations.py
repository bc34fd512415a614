"""Product recommendations for each buyer, based on purchase history."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    desc,
    inline_outer,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from tillscope.analyses.purchases import explode_items
from tillscope.operators.cooccurrence import collect_baskets, top_partners
from tillscope.operators.joins import broadcast_if_small, repartition_by_row_count
from tillscope.operators.ordered import with_row_number
from tillscope.operators.ranking import count_rows, top_per_group
from tillscope.workspace import materialize, materialize_columns

# Added to a product's buyer count in the similarity denominator to discount chance co-occurrences.
SHRINKAGE = 200


def recommend_products(
    purchases: DataFrame, cutoff: date, k: int = 10, n_neighbours: int = 5
) -> DataFrame:
    """Recommend ``k`` products per buyer, excluding those they bought before ``cutoff``.

    Returns ``id, place, product_id, score``. Uses item-to-item collaborative filtering with a popularity prior.
    A product's base score is the fraction of all buyers who bought it. Each product the buyer purchased then
    adds a similarity score to its ``n_neighbours`` nearest neighbours: the fraction of its own buyers who also
    bought that neighbour.
    """
    items = explode_items(purchases.where(col("purchase_date") < cutoff))
    interactions = materialize_columns(
        items.select("id", col("item_id").alias("item")).dropna().distinct()
    )
    buyers = materialize(count_rows(interactions, ["id"], "n_owned"))
    products = count_rows(interactions, ["item"], "n_buyers").withColumn(
        "rarity", -col("n_buyers")
    )
    products = materialize(with_row_number(products, [], ["rarity", "item"], "rank"))
    n_interactions = interactions.count()
    n_buyers = buyers.count()
    n_products = products.count()
    prior = (col("n_buyers") / max(n_buyers, 1)).alias("prior")
    priors = broadcast_if_small(
        products.select("rank", col("item").alias("product_id"), prior), n_products
    )

    baskets, long_baskets = collect_baskets(
        interactions.toDF("basket", "item"), buyers.toDF("basket", "n")
    )
    neighbours = top_partners(baskets, n_products, n_neighbours, long_baskets)
    scores = broadcast_if_small(
        materialize(_build_neighbour_scores(products, n_products, neighbours)),
        n_products * n_neighbours,
    )

    # Candidates far outnumber purchased products, so shuffle baskets before exploding them. Candidates are then
    # generated, scored and filtered within one task. Only very long baskets are spread across partitions.
    partitioned = repartition_by_row_count(
        baskets, ["basket"], n_interactions * (n_neighbours + 2) + n_buyers * k
    )
    short_df = partitioned.select(
        "basket", posexplode("items").alias("position", "item")
    )
    long_df = with_row_number(long_baskets, ["basket"], ["item"], "nth").withColumn(
        "position", col("nth") - 1
    )
    return _top_unpurchased_products(short_df, scores, priors, k).unionByName(
        _top_unpurchased_products(long_df, scores, priors, k)
    )


def _build_neighbour_scores(
    products: DataFrame, n_products: int, neighbours: DataFrame
) -> DataFrame:
    """Return ``item, votes``, listing a similarity ``bonus`` for each neighbour and a null for the item itself."""
    ranks = products.select(col("item").alias("partner"), "rank")
    similarities = (
        neighbours.join(broadcast_if_small(products.drop("rank"), n_products), "item")
        .join(broadcast_if_small(ranks, n_products), "partner")
        .select(
            "item",
            "rank",
            (col("together") / (col("n_buyers") + SHRINKAGE)).alias("bonus"),
        )
    )
    scores = similarities.unionByName(
        products.select("item", "rank"), allowMissingColumns=True
    )
    return scores.groupBy("item").agg(
        collect_list(struct("rank", "bonus")).alias("votes")
    )


def _top_unpurchased_products(
    purchased: DataFrame, scores: DataFrame, priors: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` products not in each basket, given ``basket, position, item`` with 0-based positions."""

    def make_fallback(rank: Column) -> Column:
        return struct(rank.alias("rank"), lit(0.0).alias("bonus"))

    # For a buyer with n products, the k + n most popular products include at least k unpurchased candidates.
    max_rank = col("position").cast("bigint") + k + 1
    popular = transform(
        sequence(when(col("position") == 0, 1).otherwise(max_rank), max_rank),
        make_fallback,
    )
    scored = (
        purchased.join(scores, "item")
        .select("basket", inline_outer(concat("votes", popular)))
        .groupBy("basket", "rank")
        .agg(
            F.sum("bonus").alias("bonus"), bool_or(col("bonus").isNull()).alias("owned")
        )
        .where(~col("owned"))
        .join(priors, "rank")
        .withColumn("score", F.round(col("prior") + col("bonus"), 12))
    )
    top_products = top_per_group(scored, ["basket"], [desc("score"), "product_id"], k)
    return top_products.select(
        col("basket").alias("id"), "place", "product_id", "score"
    )
