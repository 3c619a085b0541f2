"""A factorization machine over binary features (Rendle, 2010).

Each feature has a weight and a latent vector. Each pair of co-occurring features adds the dot
product of their vectors, so the model can learn that two words matter only in combination.
The sum over all pairs is computed in linear time as (square of sum - sum of squares) / 2.
"""

from dataclasses import dataclass

import numpy as np

_STEPS = 600
_BATCH_ROWS = 1024
_WEIGHT_LEARNING_RATE = 1.0
_VECTOR_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Return P(label = 1) for ``n_rows`` rows, where ``rows[i]`` has ``features[i]``."""
        return self._forward(rows, features, n_rows)[0]

    def gradients(
        self, rows: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the gradients of the summed log loss for the bias, weights and vectors."""
        probabilities, sums, pair_scale = self._forward(rows, features, len(labels))
        errors = probabilities - labels
        n_features = len(self.weights)
        grad_terms = (errors * pair_scale)[rows] * (
            sums[:, rows] - self.vectors[:, features]
        )
        vector_grad = np.array(
            [np.bincount(features, terms, n_features) for terms in grad_terms]
        )
        weight_grad = np.bincount(features, errors[rows], n_features)
        return errors.sum(), weight_grad, vector_grad.reshape(self.vectors.shape)

    def _forward(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = self.vectors[:, features]
        sums = np.array([np.bincount(rows, factor, n_rows) for factor in vectors])
        sums = sums.reshape(len(vectors), n_rows)
        pairwise = (
            (sums**2).sum(axis=0) - np.bincount(rows, (vectors**2).sum(axis=0), n_rows)
        ) / 2
        # Scale the pairwise term, which grows quadratically and would dominate in long texts.
        pair_scale = 2 / np.maximum(np.bincount(rows, minlength=n_rows), 2)
        logits = (
            self.bias
            + np.bincount(rows, self.weights[features], n_rows)
            + pair_scale * pairwise
        )
        return np.exp(-np.logaddexp(0, -logits)), sums, pair_scale


def fit_factorization_machine(
    offsets: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    rank: int,
    l1_penalty: float = 0.5,
    l2_penalty: float = 2.0,
) -> FactorizationMachine:
    """Fit the model to CSR input, where row i has ``features[offsets[i]:offsets[i + 1]]``.

    Feature indices must be below ``n_features``. The weights are trained with FTRL-Proximal
    (McMahan et al., 2013), where ``l1_penalty`` keeps most of them at zero. The vectors are trained
    with AdaGrad and regularized by ``l2_penalty``.
    """
    rng = np.random.default_rng(0)
    bias = float(np.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 1)))
    weights = np.zeros(n_features)
    vectors = rng.normal(0, 0.05, (rank, n_features))
    if not n_features:
        return FactorizationMachine(bias, weights, vectors)

    batch_size = min(_BATCH_ROWS, len(labels))
    batch_fraction = batch_size / len(labels)
    lengths = np.diff(offsets)
    ftrl_z = np.zeros(n_features)
    bias_scale = 1.0
    weight_scale = np.ones(n_features)
    vector_scale = np.ones((rank, n_features))
    for step in range(1, _STEPS + 1):
        batch = rng.choice(len(labels), batch_size, replace=False)
        rows = np.repeat(np.arange(batch_size), lengths[batch])
        indices = (
            np.arange(len(rows))
            + (offsets[batch + 1] - np.cumsum(lengths[batch]))[rows]
        )
        model = FactorizationMachine(bias, weights, vectors)
        bias_grad, weight_grad, vector_grad = model.gradients(
            rows, features[indices], labels[batch]
        )

        bias_scale = np.hypot(bias_scale, bias_grad)
        bias -= _WEIGHT_LEARNING_RATE * bias_grad / bias_scale

        new_scale = np.hypot(weight_scale, weight_grad)
        ftrl_z += (
            weight_grad - (new_scale - weight_scale) / _WEIGHT_LEARNING_RATE * weights
        )
        excess = np.maximum(np.abs(ftrl_z) - step * batch_fraction * l1_penalty, 0)
        weights = -np.sign(ftrl_z) * excess * _WEIGHT_LEARNING_RATE / new_scale
        weight_scale = new_scale

        vector_grad += batch_fraction * l2_penalty * vectors
        vector_scale = np.hypot(vector_scale, vector_grad)
        vectors = vectors - _VECTOR_LEARNING_RATE * vector_grad / vector_scale
    return FactorizationMachine(float(bias), weights, vectors)
