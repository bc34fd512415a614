"""Read JSON files and write JSON Lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from tillscope.functions.columns import list_as_text, named
from tillscope.sources.filesystem import check_replaceable, replacing

logger = logging.getLogger(__name__)


def scan_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    multiline: bool = False,
    **options: str
) -> DataFrame:
    """Read JSON files with an explicit schema: one document per line, or per file if ``multiline``."""
    return spark.read.schema(schema).options(multiLine=multiline, **options).json(path)


def stringify_arrays(rows: DataFrame) -> DataFrame:
    """Convert every array column to a comma-separated string, flattening nested arrays first."""
    return rows.select(
        *(
            (
                list_as_text(named(field.name), field.dataType).alias(field.name)
                if isinstance(field.dataType, ArrayType)
                else named(field.name)
            )
            for field in rows.schema
        )
    )


def write_json_lines(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as UTF-8 JSON Lines to the directory ``path``, replacing only previous Spark output.

    Arrays become strings, null fields are preserved and numbers keep full precision. Each task writes its own
    file; sort order is preserved when files are read in filename order. Returns the rows read back from ``path``.
    """
    check_replaceable(rows.sparkSession, path, "json")
    output_df = stringify_arrays(rows)
    with replacing(rows.sparkSession, path) as write_path:
        output_df.write.json(write_path, encoding="UTF-8", ignoreNullFields=False)
    logger.info("Wrote %s", path)
    return scan_json(rows.sparkSession, path, output_df.schema)
