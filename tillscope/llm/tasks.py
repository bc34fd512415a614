"""Helpers for Python workers: conversion between Arrow columns and flat NumPy arrays, and per-worker caching."""

import re
from collections.abc import Callable, Iterator
from typing import AnyStr, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

Built = TypeVar("Built")

# Token ids are passed between operators as binary values packed with this dtype.
TOKEN_DTYPE = np.dtype("<u4")
# Longer texts are split into words one passage at a time, since a word list takes ten times the text's memory.
PASSAGE_LENGTH = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flat(
    values: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten string or binary values into one ``dtype`` array and their offsets in it. Values must not be null."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``items`` at ``offsets``. This is the inverse of :func:`flat`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_chunk_bounds(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Yield ``start, stop`` indices into ``offsets`` for chunks of about ``size`` items, never splitting a segment."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + size, "right")) - 1,
        )
        yield start, stop
        start = stop


def split_passages(text: AnyStr) -> Iterator[AnyStr]:
    """Split ``text`` losslessly into passages of about ``PASSAGE_LENGTH``, breaking only before whitespace."""
    if len(text) <= PASSAGE_LENGTH:
        return iter([text])
    pattern = rf"(?s).{{1,{PASSAGE_LENGTH}}}\S*"
    return (
        match[0]
        for match in re.finditer(
            pattern if isinstance(text, str) else pattern.encode(), text
        )
    )


def cache_per_worker(
    spark: SparkSession, build: Callable[[bytes], Built], path: str
) -> Callable[[], Built]:
    """Broadcast a vocabulary file and return a loader that calls ``build`` on it once per Python worker.

    Only the driver needs the file. A worker retains a broadcast value for as long as its tasks use it,
    so the result is cached inside that value and released with it.
    """
    with open(path, "rb") as file:
        broadcast = spark.sparkContext.broadcast({"file": file.read()})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["file"])
        return broadcast.value["built"]

    return get_or_build
