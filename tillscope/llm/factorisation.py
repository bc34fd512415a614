"""A factorisation machine (Rendle, 2010) for binary classification of sparse rows.

Each feature has a linear weight and a latent factor vector. Pairwise interactions are dot products of those
vectors. For each factor, the interactions sum to half of (the square of the sum minus the sum of the squares),
so scoring a row takes time linear in its number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillscope.llm.learning import minimise_with_adam, sigmoid
from tillscope.llm.tasks import lengths_to_offsets

# A row's feature indices and values. Each row must have at least one feature.
SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    n_factors: int = 8
    steps: int = 400
    batch_rows: int = 64
    rate: float = 0.03
    seed: int = 0


class _SparseBatch(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row. The last axis holds one term per feature of each row."""
        return np.add.reduceat(terms, self.offsets[:-1], axis=-1)


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with ``weights`` of shape (n_features,) and ``factors`` of shape (n_factors, n_features)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: Sequence[SparseRow]) -> np.ndarray:
        """Return the log odds of class 1 for each row."""
        return _forward(self, _stack_rows(rows))[0]


def fit_factorisation_machine(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    l2_penalties: np.ndarray,
    config: TrainingConfig,
) -> FactorisationMachine:
    """Fit a model by minimising mean log loss with per-feature L2 regularisation given by ``l2_penalties``.

    If ``rows`` is empty, the returned model always predicts a logit of 0.
    """
    n_features = len(l2_penalties)
    rng = np.random.default_rng(config.seed)

    def build_model(parameters: np.ndarray) -> FactorisationMachine:
        coefficients = parameters[1:].reshape(-1, n_features)
        return FactorisationMachine(
            float(parameters[0]), coefficients[0], coefficients[1:]
        )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        batch_indices = rng.integers(len(rows), size=config.batch_rows)
        batch = _stack_rows([rows[i] for i in batch_indices])
        logits, factor_terms, factor_sums = _forward(build_model(parameters), batch)
        errors = (sigmoid(logits) - labels[batch_indices]) / len(batch_indices)
        row_lengths = np.diff(batch.offsets)
        linear_grads = np.repeat(errors, row_lengths) * batch.values
        entry_grads = [
            linear_grads,
            *(
                linear_grads
                * (np.repeat(factor_sums, row_lengths, axis=1) - factor_terms)
            ),
        ]
        feature_grads = [
            np.bincount(batch.features, grad, n_features) for grad in entry_grads
        ]
        return (
            np.concatenate([[errors.sum()], *feature_grads], dtype=np.float32)
            + weight_decay * parameters
        )

    weight_decay = np.concatenate(
        [[0], np.tile(2 * l2_penalties, 1 + config.n_factors)], dtype=np.float32
    )
    initial_parameters = np.zeros_like(weight_decay)
    if not rows:
        return build_model(initial_parameters)
    initial_parameters[1 + n_features :] = rng.normal(
        0, 0.01, config.n_factors * n_features
    )
    return build_model(
        minimise_with_adam(
            initial_parameters, compute_gradient, config.steps, config.rate
        )
    )


def _stack_rows(rows: Sequence[SparseRow]) -> _SparseBatch:
    features, values = zip(*rows, strict=True)
    return _SparseBatch(
        np.concatenate(features, dtype=np.intp),
        np.concatenate(values),
        lengths_to_offsets(list(map(len, values))),
    )


def _forward(
    model: FactorisationMachine, batch: _SparseBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logits, each feature's factors scaled by its value, and the per-row sums of those terms."""
    factor_terms = model.factors.take(batch.features, axis=1) * batch.values
    factor_sums = batch.sums(factor_terms)
    interactions = (np.square(factor_sums) - batch.sums(np.square(factor_terms))).sum(
        axis=0
    ) / 2
    return (
        model.bias
        + batch.sums(model.weights[batch.features] * batch.values)
        + interactions,
        factor_terms,
        factor_sums,
    )
