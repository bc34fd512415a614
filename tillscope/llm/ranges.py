"""Range partitioning that exposes each row's partition id as a regular column.

``repartitionByRange`` evaluates its input twice, samples full sort keys and does not expose the ranges, so a
window over them needs a second shuffle. Here the range boundaries are short and fixed before the shuffle,
so a retried task assigns every row to the same range.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    collect_list,
    get,
    lit,
    size,
    sort_array,
    when,
)

from tillscope.llm.columns import array_literal

# With this many sampled keys per range, range sizes vary by about 14%.
SAMPLES_PER_RANGE = 50
# Cap on the total number of sampled keys. The sample affects only partition balance, never results.
MAX_SAMPLES = 1_000_000


@dataclass(frozen=True)
class KeyRanges:
    """A set of ``count`` key ranges whose boundaries are the sorted array ``splitters``."""

    splitters: Column
    count: int

    def number(self, key: Column) -> Column:
        """Return the zero-based range index of ``key``: the number of boundaries <= ``key``, by binary search."""
        strides = lit([2**power for power in reversed(range(self.count.bit_length()))])

        def search_step(index: Column, stride: Column) -> Column:
            return when(
                get(self.splitters, index + stride - 1) <= key, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), search_step)


def sample_ranges(
    df: DataFrame, with_key: Callable[[DataFrame], DataFrame], n_ranges: int
) -> KeyRanges:
    """Sample ``df`` to compute up to ``n_ranges`` key ranges with roughly equal row counts.

    ``with_key`` adds a short ``key`` column of numbers or strings. It is applied only to the sample, whose size
    scales with the number of ranges rather than the number of rows.
    """
    n_samples = min(SAMPLES_PER_RANGE * n_ranges, MAX_SAMPLES)
    sample = df.sample(min(1.0, n_samples / max(df.count(), 1)), seed=0)
    keys = with_key(sample).select("key")
    sorted_keys = keys.select(sort_array(collect_list("key")).alias("keys"))
    stride = ceil(size("keys") / n_ranges)
    boundaries = sorted_keys.select(
        F.filter("keys", lambda _, i: (i > 0) & (i % stride == 0))
    ).first()[0]
    return KeyRanges(
        array_literal(boundaries, keys.schema["key"].dataType), len(boundaries) + 1
    )
