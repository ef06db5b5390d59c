"""A NumPy linear-chain conditional random field (CRF) with binary tags.

Sequences are concatenated, with a boolean mask marking the start of each. The forward and
backward recursions are products of 2x2 matrices, computed with a parallel prefix scan. This is
exact and needs only a logarithmic number of array operations in the sequence length.
"""

from dataclasses import dataclass

import numpy as np

MAX_LOG_ODDS = 30
PRIOR_LOG_ODDS = -6.0


@dataclass(frozen=True)
class Chain:
    """CRF parameters: emission weights and transition scores.

    ``weights[f]`` is the contribution of feature ``f`` to tag 1, and ``transitions[a, b]`` scores
    tag ``a`` followed by tag ``b``. Every sequence has an implicit start tag of 0. Tokens are
    passed as a ``[slot, token]`` matrix of feature indices; the last index is reserved for
    padding and its weight stays 0.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, n_features: int) -> "Chain":
        return cls(np.zeros(n_features + 1), np.array([[0, PRIOR_LOG_ODDS]] * 2))

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its whole sequence."""
        _, forward, backward = self._forward_backward(features, is_start)
        return _normalise_messages(forward * backward)[1]

    def gradient(
        self, features: np.ndarray, is_start: np.ndarray, tags: np.ndarray
    ) -> "Chain":
        """Return the gradient of the negative log-likelihood: expected minus observed counts."""
        potentials, forward, backward = self._forward_backward(features, is_start)
        prev_forward = np.where(is_start, [[1], [0]], np.roll(forward, 1, axis=1))
        pair_marginals = prev_forward[:, None] * potentials * backward
        pair_marginals /= pair_marginals.sum(axis=(0, 1))
        observed = np.bincount(
            2 * (np.roll(tags, 1) & ~is_start) + tags, minlength=4
        ).reshape(2, 2)
        residuals = pair_marginals[0, 1] + pair_marginals[1, 1] - tags
        weight_grad = sum(
            np.bincount(slot, residuals, len(self.weights)) for slot in features
        )
        weight_grad[-1] = 0
        return Chain(weight_grad, pair_marginals.sum(axis=2) - observed)

    def _forward_backward(
        self, features: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return potentials ``[from, to, token]`` and forward/backward messages ``[tag, token]``.

        The matrix at a sequence start has identical rows, so messages don't cross sequences.
        """
        transition_potentials = np.exp(self.transitions)[:, :, None]
        potentials = np.where(
            is_start, transition_potentials[[0, 0]], transition_potentials
        )
        potentials[:, 1] *= np.exp(
            self.weights[features].sum(axis=0).clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)
        )
        reversed_potentials = np.ones_like(potentials)
        reversed_potentials[:, :, 1:] = potentials.swapaxes(0, 1)[:, :, :0:-1]
        return (
            potentials,
            _prefix_products(potentials),
            _prefix_products(reversed_potentials)[:, ::-1],
        )


def fit_crf(
    features: np.ndarray,
    is_start: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    *,
    n_steps: int = 200,
    batch_tokens: int = 6_000,
    learning_rate: float = 1.0,
) -> Chain:
    """Maximise the conditional likelihood of boolean ``tags`` using mini-batch Adagrad."""
    model = Chain.untrained(n_features)
    grad_sq_sums = np.ones_like(model.weights), np.ones_like(model.transitions)
    n_batches = -(-len(tags) // batch_tokens)
    for step in range(max(n_steps, n_batches) if tags.any() else 0):
        batch = slice(
            step % n_batches * batch_tokens, (step % n_batches + 1) * batch_tokens
        )
        gradient = model.gradient(
            features[:, batch], np.append(True, is_start[batch][1:]), tags[batch]
        )
        params = (model.weights, model.transitions)
        grads = (gradient.weights, gradient.transitions)
        for param, grad, grad_sq_sum in zip(params, grads, grad_sq_sums, strict=True):
            grad_sq_sum += grad**2
            param -= learning_rate * grad / np.sqrt(grad_sq_sum)
    return model


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return the first row of each cumulative matrix product, normalised to sum to 1."""
    if matrices.shape[2] <= 1:
        return _normalise_messages(matrices[0])
    left = matrices[:, :, :-1:2]
    right = matrices[:, :, 1::2]
    pair_products = left[:, :1] * right[0] + left[:, 1:] * right[1]
    pair_products /= pair_products[0, 0] + pair_products[1, 1]
    products = np.empty(matrices.shape[1:])
    products[:, 0] = _normalise_messages(matrices[0, :, 0])
    products[:, 1::2] = _prefix_products(pair_products)
    odd_products = products[:, 1:-1:2]
    even_matrices = matrices[:, :, 2::2]
    products[:, 2::2] = _normalise_messages(
        odd_products[0] * even_matrices[0] + odd_products[1] * even_matrices[1]
    )
    return products


def _normalise_messages(messages: np.ndarray) -> np.ndarray:
    return messages / (messages[0] + messages[1])
