"""Tests for materializing a DataFrame and collecting its metrics in a single pass."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillscope.workspace import materialize_and_count, materialize_measured


def test_materializes_and_collects_metrics_in_single_job(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "measuring")
    try:
        materialized, metrics = materialize_measured(
            spark.range(10), F.sum("id"), count_if(col("id") > 6)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert metrics == [45, 3]
    assert materialized.collect() == spark.range(10).collect()
    assert len(sc.statusTracker().getJobIdsForGroup("measuring")) == 1


@pytest.mark.parametrize(
    "emptied",
    [
        lambda df: df.limit(0),
        lambda df: df.where("id < 0").distinct(),
        lambda df: df.join(df.where("id < 0").distinct(), "id"),
    ],
    ids=["known beforehand", "found in a shuffle", "found in a join"],
)
def test_collects_metrics_when_spark_prunes_empty_plan(spark, emptied):
    assert materialize_measured(emptied(spark.range(10)), count("*"), F.max("id"))[
        1
    ] == [0, None]


def test_sort_sampling_does_not_inflate_row_count(spark):
    assert materialize_and_count(spark.range(1000).orderBy(F.hash("id")))[1] == 1000
