"""Executor-side aggregation of one tile of the count matrix for :mod:`tillscope.operators.cooccurrence`.

A tile's input has two row types. A block row adds its ``weight`` to every cell in the cross product of ``left``
and ``right``. A row with a non-null ``floor`` instead sets the minimum count to keep for the items in ``left``.
"""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# A tile is stored as a dense matrix while its items span at most this many cells, and in sparse form beyond that.
DENSE_CELLS = 2**21
# Blocks of up to this many cells are added in one vectorized call; larger ones are faster to add individually.
SMALL_RECTANGLE = 256

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Cells(NamedTuple):
    """A tile's nonzero counts in COO format. ``row`` and ``column`` index the sorted ``items`` and ``partners``."""

    items: np.ndarray
    partners: np.ndarray
    row: np.ndarray
    column: np.ndarray
    count: np.ndarray

    def where(self, selector: np.ndarray) -> "Cells":
        """Select cells by boolean mask or index array."""
        return self._replace(
            row=self.row[selector],
            column=self.column[selector],
            count=self.count[selector],
        )

    def mirrored(self) -> "Cells":
        """Return the transpose, with items and partners swapped."""
        return Cells(self.partners, self.items, self.column, self.row, self.count)


# Reduces a tile to its output rows, returned as one array per column.
SummaryFn = Callable[[Cells], dict[str, np.ndarray]]


def summarise_tile(
    summary_fn: SummaryFn, is_diagonal: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a tile's counts and summarise them. For an off-diagonal tile, also summarise its transpose."""
    accumulator, min_counts = _TileAccumulator(), {}
    for batch in batches:
        accumulator.add(batch.filter(batch["floor"].is_null()))
        for row in batch.filter(batch["floor"].is_valid()).to_pylist():
            min_counts |= dict.fromkeys(row["left"], row["floor"])
    cells = accumulator.cells()
    if min_counts:
        row_minimums, column_minimums = (
            np.array([min_counts.get(item, 0) for item in labels.tolist()])
            for labels in cells[:2]
        )
        cells = cells.where(
            cells.count
            >= np.maximum(row_minimums[cells.row], column_minimums[cells.column])
        )
    for view in (
        [cells.where(cells.row != cells.column)]
        if is_diagonal
        else [cells, cells.mirrored()]
    ):
        if len(view.count):
            yield pa.record_batch(summary_fn(view))


def strongest(k: int, cells: Cells) -> dict[str, np.ndarray]:
    """Return the top ``k`` counts per row, breaking ties by the smallest partner ID."""
    width = len(cells.partners)
    scores = (cells.count + 1) * width - 1 - cells.column
    # Split columns into k buckets. A row's smallest bucket maximum is a lower bound for its top k and prunes most cells.
    bucket_maxima = np.zeros(len(cells.items) * k, np.int64)
    np.maximum.at(
        bucket_maxima, cells.row * k + (np.arange(width) % k)[cells.column], scores
    )
    is_candidate = scores >= bucket_maxima.reshape(-1, k).min(axis=1)[cells.row]
    order = np.flatnonzero(is_candidate)[
        np.lexsort((-scores[is_candidate], cells.row[is_candidate]))
    ]
    top_k = cells.where(
        order[
            np.arange(len(order)) - np.searchsorted(cells.row[order], cells.row[order])
            < k
        ]
    )
    return {
        "item": top_k.items[top_k.row],
        "partner": top_k.partners[top_k.column],
        "together": top_k.count,
    }


def connections(least: int, cells: Cells) -> dict[str, np.ndarray]:
    """Return a sparsified edge list with the same connected components as the cells with ``count >= least``.

    Each column keeps the edge to its first row, and its other rows are linked to that row instead.
    """
    items, partners, row, column, _ = cells.where(cells.count >= least)
    first_row = np.full(len(partners), len(items))
    np.minimum.at(first_row, column, row)
    dst_rows, src_rows = np.divmod(
        pd.unique(row * len(items) + first_row[column]), len(items)
    )
    nonempty_cols = np.flatnonzero(first_row < len(items))
    return {
        "item": items[np.r_[src_rows, first_row[nonempty_cols]]],
        "partner": np.r_[items[dst_rows], partners[nonempty_cols]],
    }


def partner_count(cells: Cells) -> dict[str, np.ndarray]:
    """Count the nonzero cells in each row."""
    return {
        "item": cells.items,
        "partners": np.bincount(cells.row, minlength=len(cells.items)),
    }


class _TileAccumulator:
    """Accumulate counts for the items seen so far, indexed in order of arrival."""

    def __init__(self) -> None:
        self.rows = self.columns = pd.Index([], dtype=np.int64)
        self.matrix: np.ndarray | None = np.zeros((0, 0), np.int64)
        # Sparse storage: batches of cell IDs and their counts. Only the first batch is guaranteed to have no duplicates.
        self.listed: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, blocks: pa.RecordBatch) -> None:
        """Add each block's weight to its cells."""
        self.rows, left, left_offsets = _index_items(self.rows, blocks["left"])
        self.columns, right, right_offsets = _index_items(self.columns, blocks["right"])
        self._make_room()
        weight = blocks["weight"].to_numpy()
        width = np.diff(right_offsets)
        n_cells = np.diff(left_offsets) * width
        if self.matrix is not None:
            for i in np.flatnonzero(n_cells > SMALL_RECTANGLE):
                cells = np.ix_(
                    left[left_offsets[i] : left_offsets[i + 1]],
                    right[right_offsets[i] : right_offsets[i + 1]],
                )
                self.matrix[cells] += weight[i]
                n_cells[i] = 0
        block_ids = np.repeat(np.arange(len(n_cells)), n_cells)
        local_row, local_col = np.divmod(
            np.arange(len(block_ids)) - (np.cumsum(n_cells) - n_cells)[block_ids],
            width[block_ids],
        )
        row = left[left_offsets[block_ids] + local_row]
        column = right[right_offsets[block_ids] + local_col]
        if self.matrix is not None:
            np.add.at(self.matrix, (row, column), weight[block_ids])
        else:
            self.listed.append((row << 32 | column, weight[block_ids]))
            if sum(len(counts) for _, counts in self.listed[1:]) > DENSE_CELLS:
                self.listed = [self._merged()]

    def cells(self) -> Cells:
        """Return the nonzero counts."""
        if self.matrix is not None:
            row, column = np.nonzero(self.matrix)
            count = self.matrix[self.matrix != 0]
        else:
            cell_ids, count = self._merged()
            row, column = np.divmod(cell_ids, 2**32)
        items, row_indices = np.unique(self.rows, return_inverse=True)
        partners, column_indices = np.unique(self.columns, return_inverse=True)
        return Cells(items, partners, row_indices[row], column_indices[column], count)

    def _make_room(self) -> None:
        """Resize the matrix to fit all items seen, or switch to sparse storage if it would be too large."""
        shape = len(self.rows), len(self.columns)
        if self.matrix is None or self.matrix.shape == shape:
            return
        if shape[0] * shape[1] <= DENSE_CELLS:
            self.matrix = np.pad(
                self.matrix,
                [(0, padding) for padding in np.subtract(shape, self.matrix.shape)],
            )
        else:
            row, column = np.nonzero(self.matrix)
            self.listed, self.matrix = [
                (row << 32 | column, self.matrix[row, column])
            ], None

    def _merged(self) -> tuple[np.ndarray, np.ndarray]:
        cell_ids, counts = map(np.concatenate, zip(*self.listed, strict=True))
        codes, unique_ids = pd.factorize(cell_ids)
        totals = np.zeros(len(unique_ids), np.int64)
        np.add.at(totals, codes, counts)
        return unique_ids, totals


def _index_items(
    index: pd.Index, item_lists: pa.ListArray
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return ``index`` with new items appended, each element's position in it, and the list offsets."""
    items = item_lists.flatten().to_numpy()
    index = index.append(pd.Index(items).difference(index))
    offsets = item_lists.offsets.to_numpy().astype(np.int64)
    return index, index.get_indexer(items), offsets - offsets[0]
