"""Purchase labels: refund detection and synthetic labels for unlabelled sources."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod, when, xxhash64

from tillscope import defaults


def is_refund(status: Column) -> Column:
    """Check whether ``status`` is a full or partial refund; null for a null status."""
    return status.isin(defaults.REFUNDED, defaults.PARTLY_REFUNDED)


def sample_weighted_label(
    key_cols: Sequence[str],
    weights: Mapping[str, int],
    salt: str,
    seed: int = defaults.SEED,
) -> Column:
    """Sample a label from ``weights`` with probability proportional to its integer weight.

    Sampling uses a hash of ``key_cols``, so it is deterministic across retries, reruns and repartitioning.
    Different ``salt`` values give independent samples.
    """
    if sum(weights.values()) <= 0 or min(weights.values()) < 0:
        raise ValueError("odds must not be negative, and at least one must be positive")
    bucket = pmod(xxhash64(lit(seed), lit(salt), *key_cols), lit(sum(weights.values())))
    cumulative_weights = accumulate(weights.values())
    return coalesce(
        *(
            when(bucket < upper_bound, label)
            for label, upper_bound in zip(weights, cumulative_weights, strict=True)
        )
    )
