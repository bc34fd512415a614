"""Incrementally load the purchase fact table, handling late-arriving and duplicate batches."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    crc32,
    format_string,
    struct,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from tillscope.analyses.purchases import build_product_lookup, purchase_lines
from tillscope.functions.dates import month_start
from tillscope.functions.numbers import sum_or_zero
from tillscope.sources.batches import BATCH, BatchTable
from tillscope.workspace import materialize_columns

logger = logging.getLogger(__name__)

STORED_SCHEMA = (
    "purchase_id BIGINT, id BIGINT, item_pos INT, item_id BIGINT, category STRING, price DOUBLE, "
    "main_category STRING, purchase_date DATE, payment_method STRING, purchase_status STRING, purchase_month DATE"
)


class PurchaseLineStore:
    """Purchase line fact table stored at ``path``, deduplicated by purchase. Assumes a single writer.

    Lines are partitioned by ``purchase_month``. Late-arriving purchases append a file to their partition,
    so existing lines are never rewritten, and single-month reads benefit from partition pruning.
    """

    def __init__(self, path: str, catalog: DataFrame, taxonomy: DataFrame) -> None:
        self._products = build_product_lookup(catalog, taxonomy, reused=True)
        self._table = BatchTable(
            catalog.sparkSession,
            path,
            StructType.fromDDL(STORED_SCHEMA),
            ["purchase_month"],
        )

    def load(
        self,
        batch_name: str,
        purchases: DataFrame,
        id_range: tuple[int, int] | None = None,
    ) -> None:
        """Append the parsed ``purchases`` that are not already stored. Reloading a batch is a no-op.

        ``id_range`` is the batch's (min, max) purchase id and is computed if omitted. It lets the lookup of
        existing purchases skip files using their min/max statistics.
        """
        loaded_batches = self._table.batches()
        if batch_name in loaded_batches:
            return
        min_id, max_id = (
            id_range
            or purchases.select(F.min("purchase_id"), F.max("purchase_id")).first()
        )
        in_range = col("purchase_id").between(min_id, max_id) & (col("item_pos") == 0)
        existing_ids = (
            self._table.read(loaded_batches).where(in_range).select("purchase_id")
        )
        new_purchases = purchases.distinct().join(
            existing_ids, "purchase_id", "left_anti"
        )
        lines = purchase_lines(new_purchases, self._products)
        lines_with_month = lines.withColumn(
            "purchase_month", month_start("purchase_date")
        )
        # Rebalance so that a month with a few late purchases gets one file and large months are split as needed.
        self._table.write(
            batch_name, lines_with_month.hint("rebalance", "purchase_month")
        )
        logger.info("Loaded batch %s into %s", batch_name, self._table.path)

    def load_by_quarter(self, purchases: DataFrame) -> None:
        """Load parsed ``purchases`` in one batch per calendar quarter of ``received_at``, oldest first.

        Batch names combine the quarter with a checksum of its purchase ids, so a rerun skips loaded
        quarters unless they have since received more purchases.
        """
        quarter = concat_ws("Q", year("received_at"), F.quarter("received_at"))
        purchases_with_quarter = purchases.withColumn("quarter", quarter).drop(
            "received_at"
        )
        checksum = crc32(
            F.sum(xxhash64("purchase_id").cast("decimal(20, 0)")).cast("string")
        )
        batches = purchases_with_quarter.groupBy("quarter").agg(
            format_string("%s-%08x", "quarter", checksum).alias("name"),
            struct(F.min("purchase_id"), F.max("purchase_id")).alias("id_range"),
        )
        pending_batches = sorted(
            batches.where(~col("name").isin(self._table.batches())).collect()
        )
        if not pending_batches:
            return
        # Spark cannot push TIMESTAMP_NTZ filters down to Parquet, so partition the input by quarter in one pass.
        is_pending = col("quarter").isin([batch.quarter for batch in pending_batches])
        staged = materialize_columns(
            purchases_with_quarter.where(is_pending), partition_by=["quarter"]
        )
        for batch in pending_batches:
            self.load(
                batch.name,
                staged.where(col("quarter") == batch.quarter),
                batch.id_range,
            )

    def read(self) -> DataFrame:
        """Read all stored purchase lines, including ``purchase_month``."""
        return self._table.read().drop(BATCH)

    def monthly_summary(self) -> DataFrame:
        """Aggregate line count, purchase count and spend by month and main category."""
        return (
            self.read()
            .groupBy("purchase_month", "main_category")
            .agg(
                count("*").alias("n_lines"),
                count_distinct("purchase_id").alias("purchases"),
                sum_or_zero("price").alias("spend"),
            )
        )
