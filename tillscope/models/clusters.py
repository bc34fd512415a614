"""Groups of similar users, learned with k-means."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    map_keys,
    struct,
    zeroifnull,
)

from tillscope import defaults
from tillscope.models.attributes import scale_users
from tillscope.operators.ranking import count_rows
from tillscope.workspace import materialize

# Centres that move less than this are settled; points here have a spread of about 1.
TOLERANCE = 0.02
ATTEMPTS = 5


def cluster_users(users: DataFrame, k: int = 6, seed: int = defaults.SEED) -> DataFrame:
    """``id, cluster`` for current users with usable attributes, by age, income, credit score and account age."""
    return with_cluster(scale_users(users).points, k, seed).select("id", "cluster")


def cluster_buyers_by_category(
    lines: DataFrame, k: int = 6, seed: int = defaults.SEED
) -> DataFrame:
    """``id, n_lines, cluster`` for every buyer, by the share of their lines in each main category."""
    counts = count_rows(lines.where(col("id").isNotNull()), ["id", "main_category"])
    mix = map_from_entries(collect_list(struct("main_category", "n")))
    buyers = materialize(
        counts.groupBy("id").agg(F.sum("n").alias("n_lines"), mix.alias("mix"))
    )
    shares = [
        zeroifnull(col("mix")[category]) / col("n_lines")
        for category in _collect_categories(buyers)
    ]
    points = buyers.select(
        "id", "n_lines", array(*shares).cast("array<double>").alias("point")
    )
    return with_cluster(points, k, seed).select("id", "n_lines", "cluster")


def with_cluster(rows: DataFrame, k: int, seed: int) -> DataFrame:
    """Add the ``cluster``, from 0 to ``k - 1``, of each row's ``point``, which is a list of doubles.

    MLlib draws its starting centres task by task, so a seed alone does not make it repeatable. The distinct
    points are therefore laid out in a way that depends only on their values, not on files or cluster size.
    """
    distinct = materialize(count_rows(rows, ["point"], "weight"))
    n_points = distinct.count()
    if n_points < 2:
        return rows.withColumn("cluster", lit(0))
    features = array_to_vector("point")
    # Both the number of tasks and their size grow with the data: 8 for 60,000 points, 1,000 for a billion.
    laid_out = distinct.repartition(
        math.ceil(math.sqrt(n_points / 1000)), "point"
    ).sortWithinPartitions("point")
    training = materialize(laid_out).withColumn("features", features)
    # Each step of the k-means|| start finds at least one new centre, even where there are only k points.
    learner = KMeans(
        k=k,
        weightCol="weight",
        predictionCol="cluster",
        initSteps=k,
        tol=TOLERANCE,
        maxIter=50,
    )
    for attempt in range(ATTEMPTS):
        model = learner.setSeed(seed + attempt).fit(training)
        if sum(size > 0 for size in model.summary.clusterSizes) == min(k, n_points):
            return model.transform(rows.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(
        f"k-means left one of {k} clusters empty in each of {ATTEMPTS} attempts"
    )


def _collect_categories(buyers: DataFrame) -> Sequence[str]:
    """The main categories that anyone bought; the taxonomy bounds their number."""
    names = buyers.select(explode(map_keys("mix")).alias("name")).distinct()
    return sorted(row.name for row in names.collect())
