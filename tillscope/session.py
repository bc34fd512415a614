"""SparkSession setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

APPLICATION_SETTINGS = {
    "spark.app.name": "tillscope",
    # Let Spark clean up checkpoints from completed iterations.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Analyses share most of their generated code; the small default codegen cache would force repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site of every expression roughly doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only to keys that the deployment has not already set.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override all the defaults above."""
    spark = SparkSession.builder.config(
        map={**APPLICATION_SETTINGS, **(settings or {})}
    ).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
