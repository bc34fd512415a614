"""Streaming queries over purchase records, or over purchase lines built by joining them to a static catalog."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillscope import defaults
from tillscope.analyses import associations, sales
from tillscope.streaming.runtime import StoredStream


def purchase_lines(lines: DataFrame, output_dir: str) -> StoredStream:
    """Append incoming purchase lines to the fact table."""
    return StoredStream(lines, output_dir)


def distinct_purchases(records: DataFrame, output_dir: str) -> StoredStream:
    """Keep the first record per ``purchase_id``. State never expires, so arbitrarily late duplicates are dropped."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["purchase_id"].to_numpy(), return_index=True)[1]
            )

    # Deduplicate map-side to avoid skew: streaming dropDuplicates shuffles first, sending all of a key's rows to one task.
    locally_deduplicated = records.mapInArrow(deduplicate_batches, records.schema)
    return StoredStream(
        locally_deduplicated.dropDuplicates(["purchase_id"]),
        output_dir,
        large_state=True,
    )


def daily_category_sales(lines: DataFrame, output_dir: str) -> StoredStream:
    """Aggregate sales by day and main category. A late-arriving purchase updates the total for its purchase date."""
    return StoredStream(
        sales.aggregate_daily_category_sales(lines),
        output_dir,
        key=["purchase_date", "main_category"],
    )


def high_value_payments(
    lines: DataFrame,
    output_dir: str,
    min_price: float = defaults.HIGH_VALUE_PRICE_THRESHOLD,
) -> StoredStream:
    """Maintain running counts by payment method for items priced above ``min_price``."""
    return StoredStream(
        sales.high_value_payments(lines, min_price), output_dir, key=["payment_method"]
    )


def refund_baskets(lines: DataFrame, output_dir: str) -> StoredStream:
    """Maintain each user's cumulative basket of refunded main categories for on-demand association rule mining."""
    return StoredStream(
        associations.build_refund_baskets(lines),
        output_dir,
        key=["id"],
        large_state=True,
    )
