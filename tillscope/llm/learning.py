"""Shared training utilities for the document classifiers: fold assignment, labelled sampling and an optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, crc32, xxhash64

from tillscope.functions.columns import named
from tillscope.operators.joins import broadcast_if_small


def in_fold(document_id: Column, n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(document_id.cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    content: Column,
    label_column: str,
    id_column: str,
    max_examples: int,
) -> DataFrame:
    """Sample up to ``max_examples`` rows of distinct ``content`` with a binary ``label``.

    Selects the labelled ids with the smallest hashes, so the sample is independent of partitioning. Rows with a
    null id or label are dropped. Conflicting labels for an id or content are resolved by majority vote (1 on ties).
    """
    majority_label = (avg("label") >= 0.5).cast("int").alias("label")
    valid_labels = labels.select(
        named(id_column).alias("id"), named(label_column).cast("int").alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(majority_label)
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    rows = docs.select(named(id_column).alias("id"), content.alias("content"))
    examples = rows.join(broadcast_if_small(sampled_labels, max_examples), "id")
    return (
        examples.groupBy("id", "label")
        .agg(F.min("content").alias("content"))
        .groupBy("content")
        .agg(majority_label)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise_with_adam(
    initial_params: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning ``rate`` decay, clipping parameters below at ``floor``."""
    params = initial_params
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient * gradient - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params = np.maximum(params - rate * (1 - (step - 1) / steps) * direction, floor)
    return params
