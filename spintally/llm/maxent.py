"""A hashed maximum-entropy model for next-symbol prediction, with a class-factored softmax.

The model predicts one of `width` classes and then one of the `width` symbols in that class, so each
prediction costs twice the square root of the alphabet size (Goodman, "Classes for fast maximum
entropy training", 2001). Each context feature is hashed, together with the id of the softmax being
evaluated, to a row of weights (Mikolov et al., "Strategies for training large scale neural network
language models", 2011).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spintally.llm import arrays

# Lookback distances of the symbols in each feature: a bigram, a trigram and a 1-skip bigram.
CONTEXT_FEATURES = ((1,), (1, 2), (2,))

_SYMBOLS_PER_STEP = 512
_MAX_LOGIT = 40


class MaxentModel(NamedTuple):
    """Fixed log `priors` over classes and over the symbols in each, plus learned `weights`."""

    priors: np.ndarray
    weights: np.ndarray

    def gains(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return ln(probability in context / prior probability) for each symbol."""
        gains = []
        for rows, softmax_ids, targets in self._steps(symbols, bounds):
            probabilities = self._softmax(rows, softmax_ids)[
                np.arange(len(targets)), targets
            ]
            gains.append(
                np.log(probabilities, dtype=float) - self.priors[softmax_ids, targets]
            )
        return np.concatenate(gains).reshape(-1, 2).sum(axis=1)

    def learn(self, symbols: np.ndarray, bounds: np.ndarray, rate: float) -> None:
        """Update the weights in place with mini-batch gradient descent."""
        width = self.weights.shape[1]
        # Viewing each pair of weights as one complex number halves the number of scatter-adds.
        packed_weights = self.weights.view(np.complex64).ravel()
        pair_offsets = np.arange(width // 2)
        row_counts = np.zeros(len(self.weights), np.int64)
        for rows, softmax_ids, targets in self._steps(symbols, bounds):
            update = -self._softmax(rows, softmax_ids)
            update[np.arange(len(targets)), targets] += 1
            # Reduce the step size for contexts that are frequent in the batch to avoid overshooting.
            np.add.at(row_counts, rows.ravel(), 1)
            update *= np.minimum(rate, 2 / row_counts[rows].sum(axis=0)).astype(
                np.float32
            )[:, None]
            row_counts[rows] = 0
            for feature_rows in rows:
                indices = (feature_rows * len(pair_offsets))[:, None] + pair_offsets
                np.add.at(
                    packed_weights, indices.ravel(), update.view(np.complex64).ravel()
                )

    def _softmax(self, rows: np.ndarray, softmax_ids: np.ndarray) -> np.ndarray:
        logits = self.priors.take(softmax_ids, axis=0)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        probabilities = np.exp(
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
        )
        probabilities /= (probabilities @ np.ones(probabilities.shape[1], np.float32))[
            :, None
        ]
        return probabilities

    def _steps(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (feature rows, softmax ids, targets) batches, with two predictions per symbol."""
        classes, members = np.divmod(symbols, self.weights.shape[1])
        softmax_ids = np.column_stack([np.zeros_like(classes), classes + 1]).ravel()
        targets = np.column_stack([classes, members]).ravel()
        positions = np.arange(len(symbols)) - bounds[:-1].repeat(np.diff(bounds))
        rows_per_feature = len(self.weights) // len(CONTEXT_FEATURES)
        rows = np.empty((len(CONTEXT_FEATURES), len(softmax_ids)), np.int64)
        for feature_index, distances in enumerate(CONTEXT_FEATURES):
            context = np.zeros_like(symbols)
            for distance in distances:
                context = context << 24 | (np.roll(symbols, distance) + 1) * (
                    positions >= distance
                )
            base_rows = (
                (arrays.mix64(context) >> 32) * (rows_per_feature - len(self.priors))
                >> 32
            ).view(np.int64)
            rows[feature_index] = (feature_index * rows_per_feature + base_rows).repeat(
                2
            ) + softmax_ids
        for start in range(0, len(softmax_ids), 2 * _SYMBOLS_PER_STEP):
            chunk = slice(start, start + 2 * _SYMBOLS_PER_STEP)
            yield rows[:, chunk], softmax_ids[chunk], targets[chunk]


def build_unigram_model(masses: np.ndarray, rows_per_feature: int) -> MaxentModel:
    """Build a model with priors proportional to `masses`, a square matrix of one row per class."""
    class_totals = masses.sum(axis=1)
    priors = np.log(
        np.vstack([class_totals / class_totals.sum(), masses / class_totals[:, None]])
    )
    weights = np.zeros(
        (len(CONTEXT_FEATURES) * rows_per_feature, len(masses)), np.float32
    )
    return MaxentModel(priors.astype(np.float32), weights)
