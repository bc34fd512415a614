"""Exact item co-occurrence counts, computed without exploding baskets into item pairs.

The co-occurrence matrix is the product of the basket-by-item matrix and its transpose, computed in tiles.
Items are hashed into blocks, each basket is split into one part per block, and each tile aggregates the parts
in its two blocks. A basket of ten thousand items therefore produces a few rows per tile instead of a hundred
million pairs. A very frequent item is a single matrix row spread over many tiles, and each task outputs only
a summary of each tile.

The block count is just large enough for each tile to have either few cells or few pairs to aggregate, so the
number of tiles scales with the observed pairs rather than quadratically with the number of items.

Each basket row has an array of distinct 64-bit ``items`` and a ``weight``, the number of baskets it represents.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    first,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tillscope.operators import tiles
from tillscope.operators.joins import skew_join, choose_task_count
from tillscope.operators.ranking import count_rows, top_per_group
from tillscope.workspace import materialize

# A block size that is safe for any input; a dense tile of counts then takes 8 MB.
BLOCK_ITEMS = 1024
# Blocks may exceed BLOCK_ITEMS as long as tiles average at most this many pairs.
TILE_PAIRS = 500_000
# Maximum number of items that :func:`collect_baskets` collects into one row.
ROW_ITEMS = 1000
# Tile IDs are 32-bit. Above about sixty million items, the block size grows instead of the block count.
_MAX_BLOCKS = 65_535


def count_items(baskets: DataFrame) -> DataFrame:
    """Return one ``item, n`` row per item, where ``n`` is the number of baskets that contain it."""
    return (
        baskets.select(explode("items").alias("item"), "weight")
        .groupBy("item")
        .agg(F.sum("weight").alias("n"))
    )


def collect_baskets(
    basket_items: DataFrame, sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Group materialised ``basket, item`` rows into baskets, returning the rows of oversized baskets separately.

    ``sizes`` holds the row count ``n`` of each ``basket``. Both results keep the ``basket`` column.
    """
    oversized = sizes.where(col("n") > ROW_ITEMS).withColumn("long", lit(True))
    flagged = skew_join(basket_items, oversized, ["basket"], "n", "left")
    short_baskets = (
        flagged.where("long IS NULL")
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
    )
    return materialize(short_baskets.withColumn("weight", lit(1))), flagged.where(
        "long"
    ).drop("long")


def top_partners(
    baskets: DataFrame, n_items: int, k: int, long_baskets: DataFrame | None = None
) -> DataFrame:
    """Return each item's top ``k`` co-occurring items as ``item, partner, together, place``.

    Ties are broken by ascending ``partner``. ``n_items`` is the distinct item count, used throughout this module
    to size the blocks; an estimate is sufficient. ``long_baskets`` supplies additional baskets of any length as
    distinct ``basket, item`` rows.
    """
    schema = "item BIGINT, partner BIGINT, together BIGINT"
    candidates = _summarise_tiles(
        baskets, n_items, partial(tiles.strongest, k), schema, long_baskets=long_baskets
    )
    return top_per_group(candidates, ["item"], [desc("together"), "partner"], k)


def build_connectivity_edges(
    baskets: DataFrame, n_items: int, min_count: int, thresholds: DataFrame
) -> DataFrame:
    """Return sparse ``item, partner`` edges that preserve the connected components of the co-occurrence graph.

    Two items are adjacent if their co-occurrence count is at least ``min_count`` and at least each item's
    ``floor`` in the ``item, floor`` rows of ``thresholds``. A clique produces only a few edges per item rather
    than one per pair.
    """
    summary_fn = partial(tiles.connections, max(min_count, 1))
    stricter_thresholds = thresholds.where(col("floor") > min_count)
    return _summarise_tiles(
        baskets, n_items, summary_fn, "item BIGINT, partner BIGINT", stricter_thresholds
    )


def count_partners(baskets: DataFrame, n_items: int) -> DataFrame:
    """Count each item's distinct co-occurring items as ``item, partners``, omitting items that have none."""
    per_tile = _summarise_tiles(
        baskets, n_items, tiles.partner_count, "item BIGINT, partners BIGINT"
    )
    return per_tile.groupBy("item").agg(F.sum("partners").alias("partners"))


def _summarise_tiles(
    baskets: DataFrame,
    n_items: int,
    summary_fn: tiles.SummaryFn,
    schema: str,
    thresholds: DataFrame | None = None,
    long_baskets: DataFrame | None = None,
) -> DataFrame:
    n_tasks = choose_task_count(baskets)
    n_blocks = _choose_block_count(baskets, long_baskets, n_items, n_tasks)

    def summarise(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        _, is_diagonal = key
        yield from tiles.summarise_tile(summary_fn, is_diagonal.as_py(), batches)

    tile_parts = _tile_baskets(baskets.repartition(n_tasks), n_blocks)
    if long_baskets is not None:
        tile_parts = tile_parts.unionByName(_tile_long_baskets(long_baskets, n_blocks))
    # Pre-aggregate duplicate rows so that a very frequent pair does not skew its tile.
    rows = tile_parts.groupBy("tile", "diagonal", "left", "right").agg(
        F.sum("weight").alias("weight")
    )
    if thresholds is None:
        rows = rows.withColumn("floor", lit(None).cast("bigint"))
    else:
        rows = rows.unionByName(
            _thresholds_per_tile(thresholds, n_blocks), allowMissingColumns=True
        )
    # Assign tiles to partitions round-robin. With only a few tiles per task, hash partitioning would be uneven.
    return (
        rows.repartitionById(n_tasks, "tile")
        .groupBy("tile", "diagonal")
        .applyInArrow(summarise, schema)
    )


def _choose_block_count(
    baskets: DataFrame, long_baskets: DataFrame | None, n_items: int, n_tasks: int
) -> int:
    """Return the smallest block count that keeps tiles small and gives each task a few tiles."""
    min_for_tasks = 2 * math.sqrt(n_tasks)
    min_for_memory = n_items / BLOCK_ITEMS
    if min_for_memory > min_for_tasks:
        sizes = baskets.select(size("items").alias("n"))
        if long_baskets is not None:
            sizes = sizes.union(count_rows(long_baskets, ["basket"]).select("n"))
        min_for_memory = min(
            min_for_memory,
            math.sqrt(
                (sizes.select(F.sum(F.pow("n", 2))).first()[0] or 0) / TILE_PAIRS
            ),
        )
    return min(math.ceil(max(min_for_tasks, min_for_memory)), _MAX_BLOCKS)


def _tile_baskets(baskets: DataFrame, n_blocks: int) -> DataFrame:
    """Return one row per basket and upper-triangular tile it contributes to, with its items in both blocks."""

    def build_part(block: Column) -> Column:
        return struct(
            block, F.filter("items", lambda item: _block_id(item, n_blocks) == block)
        )

    parts = transform(
        array_distinct(transform("items", lambda item: _block_id(item, n_blocks))),
        build_part,
    )
    return (
        baskets.where(size("items") > 1)
        .select("weight", parts.alias("parts"))
        .select("weight", "parts", inline_outer("parts").alias("row_block", "left"))
        .select(
            "weight",
            "row_block",
            "left",
            inline_outer("parts").alias("column_block", "right"),
        )
        .where(
            "row_block < column_block OR (row_block = column_block AND size(left) > 1)"
        )
        .select(*_tile_columns("row_block", "column_block"), "left", "right", "weight")
    )


def _tile_long_baskets(basket_items: DataFrame, n_blocks: int) -> DataFrame:
    """Tile ``basket, item`` rows like :func:`_tile_baskets`, holding at most two blocks of a basket in any row."""
    parts = basket_items.groupBy(
        "basket", _block_id(col("item"), n_blocks).alias("block")
    )
    block_pairs = parts.agg(collect_list("item").alias("part")).withColumn(
        "other", _explode_block_ids(n_blocks)
    )
    sides = {
        "left": col("block") <= col("other"),
        "right": col("block") >= col("other"),
    }
    return (
        block_pairs.groupBy("basket", *_tile_columns("block", "other"))
        .agg(
            *(
                first(when(side, col("part")), ignorenulls=True).alias(name)
                for name, side in sides.items()
            )
        )
        .dropna(subset=list(sides))
        .select("tile", "diagonal", "left", "right", lit(1).alias("weight"))
    )


def _thresholds_per_tile(thresholds: DataFrame, n_blocks: int) -> DataFrame:
    """Group items by block and threshold, and replicate each group to every tile that includes its block."""
    groups = thresholds.groupBy(
        _block_id(col("item"), n_blocks).alias("block"), "floor"
    )
    items = groups.agg(collect_list("item").alias("left"))
    block_pairs = items.withColumn("other", _explode_block_ids(n_blocks))
    return block_pairs.select(*_tile_columns("block", "other"), "left", "floor")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _block_id(item: Column, n_blocks: int) -> Column:
    return pmod(F.hash(item), lit(n_blocks))


def _tile_columns(block: str, other: str) -> tuple[Column, Column]:
    """Return the ``tile`` ID and ``diagonal`` flag for a pair of blocks."""
    low = least(block, other)
    high = greatest(block, other).cast("bigint")
    return (high * (high + 1) / 2 + low).cast("int").alias("tile"), (low == high).alias(
        "diagonal"
    )
