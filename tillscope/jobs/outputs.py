"""Write a job's results concurrently."""

import posixpath
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.json_files import write_json_lines


def write_results(
    spark: SparkSession,
    output_dir: str,
    result_builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Compute each result, write it as JSON Lines to its own directory and return DataFrames over the output.

    Results are computed concurrently so that small stages do not leave executor cores idle.
    """

    def write_result(name: str) -> DataFrame:
        return write_json_lines(
            result_builders[name](), posixpath.join(output_dir, name)
        )

    with ThreadPoolExecutor(len(result_builders)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write_result), name)
            for name in result_builders
        }
        return {name: future.result() for name, future in futures.items()}
