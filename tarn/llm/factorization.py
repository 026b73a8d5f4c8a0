"""A second-order factorization machine for binary classification (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a latent factor vector. Each pair of features contributes the dot product of their
factors, which lets the model capture interactions between terms.
"""

from dataclasses import dataclass

import numpy as np

from tarn.llm.arrays import (
    count_distinct,
    lengths_to_offsets,
    explode_indices,
    segment_sums,
)

_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.1
_INIT_SCALE = 0.05
# Adam's decay rates for the first and second moments of the gradient.
_ADAM_BETAS = 0.9, 0.999
# Gaussian prior precisions. Factors are regularized more strongly so they only fit what the linear weights cannot.
_WEIGHT_PRECISION, _FACTOR_PRECISION = 0.5, 1.0


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: the ``features`` and ``values`` of row ``i`` span ``offsets[i]`` to ``offsets[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def of(self, row: int) -> np.ndarray:
        return self.features[self.offsets[row] : self.offsets[row + 1]]

    def only(self, mask: np.ndarray) -> "SparseRows":
        entries = np.flatnonzero(mask)
        return SparseRows(
            self.features[entries],
            self.values[entries],
            np.searchsorted(entries, self.offsets),
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        row_indices, positions = explode_indices(lengths)
        entries = self.offsets[rows][row_indices] + positions
        return SparseRows(
            self.features[entries], self.values[entries], lengths_to_offsets(lengths)
        )

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return segment_sums(vector[self.features] * self.values, self.offsets)

    def transposed_dot(self, vector: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(
            self.features,
            np.repeat(vector, np.diff(self.offsets)) * self.values,
            num_features,
        )

    def squared(self) -> "SparseRows":
        return SparseRows(self.features, self.values**2, self.offsets)


@dataclass(frozen=True)
class FactorizationMachine:
    """Parameter shapes: ``bias`` is (1,), ``weights`` is (num_features,) and ``factors`` is (rank, num_features)."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the weighted mean logistic loss with respect to the bias, weights and factors."""
        probabilities, projections = self._forward(rows)
        errors = (probabilities - labels) * sample_weights / len(labels)
        num_features = len(self.weights)
        factor_grad = -self.factors * rows.squared().transposed_dot(
            errors, num_features
        )
        for gradient, projection in zip(factor_grad, projections):
            gradient += rows.transposed_dot(errors * projection, num_features)
        return [
            errors.sum(keepdims=True),
            rows.transposed_dot(errors, num_features),
            factor_grad,
        ]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the predicted probabilities and the per-factor projections.

        Pairwise interactions are computed in linear time as (square of the sum - sum of the squares) / 2.
        """
        entries = [
            factor[rows.features].astype(np.float64) * rows.values
            for factor in self.factors
        ]
        projections = [segment_sums(values, rows.offsets) for values in entries]
        pairwise = (
            sum(
                sums**2 - segment_sums(values**2, rows.offsets)
                for sums, values in zip(projections, entries)
            )
            / 2
        )
        return (
            1 + np.tanh((self.bias + rows.dot(self.weights) + pairwise) / 2)
        ) / 2, projections


def fit_machine(
    rows: SparseRows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior_weights: np.ndarray,
    rank: int,
) -> FactorizationMachine:
    """Minimize the logistic loss with Adam. Mini-batches are seeded, so training is deterministic.

    Weights are initialized to ``prior_weights`` and regularized toward them; factors are regularized toward 0. Each
    step updates only the features in its batch, so its cost is independent of the total number of features. Unseen
    features keep their prior weight and get zero factors.
    """
    rng = np.random.default_rng(0)
    feature_counts = np.bincount(rows.features, minlength=len(prior_weights))
    seen = np.flatnonzero(feature_counts)
    feature_to_row = np.cumsum(feature_counts > 0) - 1
    # One row per observed feature: its weight followed by its factors. The last row's weight is the bias.
    params = np.zeros((len(seen) + 1, 1 + rank), np.float32)
    params[:-1, 0], params[:-1, 1:] = prior_weights[seen], rng.normal(
        0, _INIT_SCALE, (len(seen), rank)
    )
    adam_m = np.zeros_like(params)
    adam_v = np.zeros_like(params)
    update_counts = np.zeros(len(params), np.int32)
    steps = np.arange(1, _STEPS + 1)
    bias_correction = (
        np.sqrt(1 - _ADAM_BETAS[1] ** steps) / (1 - _ADAM_BETAS[0] ** steps)
    ).astype(np.float32)
    sample_weights = sample_weights / sample_weights.mean()
    local_index = np.zeros(len(feature_counts), np.int64)

    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = rows.take(batch_indices)
        features, counts = count_distinct(batch.features)
        local_index[features] = np.arange(len(features))
        param_rows = np.append(feature_to_row[features], len(seen))
        values, m, v = (
            array.take(param_rows, axis=0) for array in (params, adam_m, adam_v)
        )
        submodel = FactorizationMachine(
            values[-1, :1], values[:-1, 0], values[:-1, 1:].T.copy()
        )
        batch = SparseRows(local_index[batch.features], batch.values, batch.offsets)
        bias_grad, weight_grad, factor_grad = submodel.gradients(
            batch, labels[batch_indices], sample_weights[batch_indices]
        )

        # Spread each feature's regularization penalty evenly across its occurrences.
        reg_scale = counts / (feature_counts[features] * _BATCH_ROWS)
        gradient = np.zeros_like(values)
        gradient[-1, :1] = bias_grad
        gradient[:-1, 0] = weight_grad + _WEIGHT_PRECISION * reg_scale * (
            submodel.weights - prior_weights[features]
        )
        gradient[:-1, 1:] = (
            factor_grad + _FACTOR_PRECISION * reg_scale * submodel.factors
        ).T

        m += (1 - _ADAM_BETAS[0]) * (gradient - m)
        v += (1 - _ADAM_BETAS[1]) * (gradient**2 - v)
        t = update_counts[param_rows] + 1
        step_size = _LEARNING_RATE * (1 - step / _STEPS) * bias_correction[t - 1]
        values -= step_size[:, None] * m / (np.sqrt(v) + 1e-8)
        (
            params[param_rows],
            adam_m[param_rows],
            adam_v[param_rows],
            update_counts[param_rows],
        ) = (values, m, v, t)

    weights = prior_weights.astype(np.float32)
    factors = np.zeros((rank, len(feature_counts)), np.float32)
    weights[seen], factors[:, seen] = params[:-1, 0], params[:-1, 1:].T
    return FactorizationMachine(params[-1, :1].copy(), weights, factors)
