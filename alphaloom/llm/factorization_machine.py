"""A second-order factorisation machine for sparse rows (Rendle 2010)."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from alphaloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
    segment_sums,
)

_BATCH_ROWS = 64
_MIN_EPOCHS = 5
_MIN_STEPS = 800
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 0.02
_INITIAL_SCALE = 0.02


class SparseRows(NamedTuple):
    """A CSR matrix: row i holds the `features` and `values` in `bounds[i]:bounds[i + 1]`."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = ranges(self.bounds[row_indices], sizes)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            sizes_to_offsets(sizes),
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier that models feature interactions as dot products of latent factors.

    `parameters` has one row per feature: its linear weight, followed by its factors. There is no
    separate bias term, so input rows should include a constant feature of 1.
    """

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        seed: int = 0,
    ) -> "FactorizationMachine":
        """Minimise the logistic loss with AdaGrad. Parameters of unseen features stay at zero."""
        rng = np.random.default_rng(seed)
        model = cls(np.zeros((n_features, 1 + rank), np.float32))
        seen_features = np.flatnonzero(np.bincount(rows.features))
        model.parameters[seen_features, 1:] = rng.normal(
            0, _INITIAL_SCALE, (len(seen_features), rank)
        )
        grad_sq_sums = np.ones_like(model.parameters)
        for batch in _shuffled_batches(len(labels), rng):
            features, gradient = model.gradient(rows.take(batch), labels[batch])
            gradient += _WEIGHT_DECAY * model.parameters[features]
            grad_sq_sums[features] += gradient**2
            model.parameters[features] -= (
                _LEARNING_RATE * gradient / np.sqrt(grad_sq_sums[features])
            )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self._forward(rows)[0])

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features present in `rows` and the summed loss gradient for their parameters."""
        logits, scaled_factors, factor_sums = self._forward(rows)
        row_ids = offsets_to_segment_ids(rows.bounds)
        weighted_errors = (_sigmoid(logits) - labels)[row_ids] * rows.values
        partials = [1.0, *(factor_sums[row_ids] - scaled_factors).T]
        features, inverse = np.unique(rows.features, return_inverse=True)
        return features, np.column_stack(
            [np.bincount(inverse, weighted_errors * partial) for partial in partials]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, the value-scaled factors and their per-row sums.

        Runs in linear time, as the pairwise products add up to (squared sum - sum of squares) / 2.
        """
        terms = self.parameters.take(rows.features, axis=0) * rows.values[:, None]
        linear, scaled_factors = terms[:, 0], terms[:, 1:]
        factor_sums = segment_sums(scaled_factors, rows.bounds)
        unary_terms = linear - np.einsum("ij,ij->i", scaled_factors, scaled_factors) / 2
        logits = (
            segment_sums(unary_terms, rows.bounds, np.float64)
            + (factor_sums**2).sum(axis=1) / 2
        )
        return logits, scaled_factors, factor_sums


def _shuffled_batches(n_rows: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Yield mini-batches covering each row once per epoch, with extra epochs so small inputs converge."""
    n_batches = -(-n_rows // _BATCH_ROWS)
    for _ in range(max(_MIN_EPOCHS, -(-_MIN_STEPS // n_batches)) if n_rows else 0):
        yield from np.array_split(rng.permutation(n_rows), n_batches)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
