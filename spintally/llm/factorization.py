"""Second-order factorization machine for binary labels (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a latent vector. Each pair of co-occurring features adds the
dot product of their vectors to the log-odds. All pairwise interactions take one pass over a row.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spintally.llm import arrays

_BATCH_ROWS = 64
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-4
_FACTOR_DECAY = 1e-3
_INIT_SCALE = 0.05
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999


class Rows(NamedTuple):
    """Binary feature matrix in CSR format; row `i` is `features[offsets[i]:offsets[i + 1]]`."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Rows":
        """Return the rows at the given indices."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        positions = arrays.concat_ranges(self.offsets[indices], sizes)
        return Rows(self.features[positions], arrays.lengths_to_offsets(sizes))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the per-row sums of each vector in `values`, which has one value per feature."""
        row_ids = arrays.lengths_to_segment_ids(np.diff(self.offsets))
        num_rows = len(self.offsets) - 1
        return np.array(
            [np.bincount(row_ids, vector[self.features], num_rows) for vector in values]
        )

    def totals(self, values: np.ndarray, width: int) -> np.ndarray:
        """Return the per-feature sums of each vector in `values`, which has one value per row."""
        sizes = np.diff(self.offsets)
        return np.array(
            [
                np.bincount(self.features, vector.repeat(sizes), width)
                for vector in values
            ]
        )


class FactorizationMachine(NamedTuple):
    """Model parameters: `bias`, per-feature `weights`, and `factors` of shape (rank, features)."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: Rows) -> np.ndarray:
        """Predict the probability of class 1 for each row."""
        adjusted_weights = self.weights - (self.factors**2).sum(axis=0) / 2
        interactions = (rows.sums(self.factors) ** 2).sum(axis=0) / 2
        return (
            1
            + np.tanh(
                (self.bias + rows.sums(adjusted_weights[None])[0] + interactions) / 2
            )
        ) / 2


def fit(
    rows: Rows, labels: np.ndarray, scales: np.ndarray, rank: int, steps: int
) -> FactorizationMachine:
    """Minimize the logistic loss with Adam. Features with smaller scales are regularized more."""
    rng = np.random.default_rng(0)
    prior = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 2)])
    factors = rng.normal(0, _INIT_SCALE, (rank, len(scales)))
    unscaled_params = FactorizationMachine(prior, np.zeros(len(scales)), factors)
    param_scales = (1, scales, scales)
    decays = (0, _WEIGHT_DECAY, _FACTOR_DECAY)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in unscaled_params] for _ in range(2)
    )

    def build_scaled_model() -> FactorizationMachine:
        return FactorizationMachine(
            *(param * scale for param, scale in zip(unscaled_params, param_scales))
        )

    for step, batch_indices in zip(
        range(1, steps + 1), _iter_minibatches(len(labels), rng)
    ):
        gradients = _compute_gradient(
            build_scaled_model(), rows.take(batch_indices), labels[batch_indices]
        )
        step_size = (
            _LEARNING_RATE * (1 - step / steps) * np.sqrt(1 - _SQUARE_MOMENTUM**step)
        )
        for i, param in enumerate(unscaled_params):
            gradient = gradients[i] * param_scales[i] + decays[i] * param
            first_moments[i] += (1 - _MOMENTUM) * (gradient - first_moments[i])
            second_moments[i] += (1 - _SQUARE_MOMENTUM) * (
                gradient**2 - second_moments[i]
            )
            param -= step_size * first_moments[i] / (np.sqrt(second_moments[i]) + 1e-8)
    return build_scaled_model()


def _compute_gradient(
    model: FactorizationMachine, rows: Rows, labels: np.ndarray
) -> FactorizationMachine:
    width = len(model.weights)
    errors = (model.probabilities(rows) - labels) / len(labels)
    totals = rows.totals(np.vstack([errors, rows.sums(model.factors) * errors]), width)
    return FactorizationMachine(
        errors.sum(), totals[0], totals[1:] - model.factors * totals[0]
    )


def _iter_minibatches(num_rows: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    while num_rows:
        yield from np.array_split(
            rng.permutation(num_rows), -(-num_rows // _BATCH_ROWS)
        )
