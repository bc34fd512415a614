"""Recovery tests for operators that shuffle, simulating executor loss after each checkpoint or Parquet write."""

import pytest
from pyspark.sql import DataFrameWriter

from tillscope.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.deduplicated_lines,
        queries.token_file_contents,
    ],
)
def test_results_are_unchanged_after_executor_loss(
    spark, sample_corpus, monkeypatch, query
):
    expected = sorted(query(spark, sample_corpus).collect())
    injected_failures = []
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def with_executor_loss(write_fn):
        def wrapper(*args, **kwargs):
            result = write_fn(*args, **kwargs)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            injected_failures.append(write_fn)
            return result

        return wrapper

    for cls, method_name in (
        (type(spark.range(0)), "checkpoint"),
        (DataFrameWriter, "parquet"),
    ):
        monkeypatch.setattr(
            cls, method_name, with_executor_loss(getattr(cls, method_name))
        )
    assert sorted(query(spark, sample_corpus).collect()) == expected
    assert injected_failures
