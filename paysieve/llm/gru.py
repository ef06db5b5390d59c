"""A NumPy implementation of a bidirectional GRU for per-byte classification.

Both directions are computed together. With hidden state ``h`` and byte embedding ``x``:

    reset, update = sigmoid(x + h U)
    candidate     = tanh(x + reset * (h U))
    h             = candidate + update * (h - candidate)

Inputs are byte matrices of shape ``[step, window]``. The ``PAD`` embedding is all zeros and leaves
a zero state unchanged, so trailing padding does not affect the backward direction.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256
N_SYMBOLS = 257
N_GATES, N_DIRECTIONS = 3, 2

# Adam hyperparameters: beta1, beta2 and epsilon (avoids division by zero).
_FIRST_DECAY = 0.9
_SECOND_DECAY = 0.99
_EPSILON = 1e-8


class Weights(NamedTuple):
    """Model parameters, or the loss gradients with respect to them."""

    inputs: np.ndarray  # [gate, direction, symbol, hidden]
    recurrent: np.ndarray  # [gate, direction, hidden, hidden]
    outputs: np.ndarray  # [direction, label, hidden]
    bias: np.ndarray  # [label, 1]


class _Step(NamedTuple):
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_weights(n_hidden: int, n_labels: int, rng: np.random.Generator) -> Weights:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    embeddings = sample_normal(0.3, N_GATES, N_DIRECTIONS, N_SYMBOLS, n_hidden)
    embeddings[1] += 1  # Bias the update gates toward retaining the previous state.
    embeddings[
        2
    ] *= 0.1  # Scale down so that bytes unseen in training have little effect.
    embeddings[:, :, PAD] = 0
    return Weights(
        embeddings,
        sample_normal(n_hidden**-0.5, N_GATES, N_DIRECTIONS, n_hidden, n_hidden),
        sample_normal(n_hidden**-0.5, N_DIRECTIONS, n_labels, n_hidden),
        np.zeros((n_labels, 1), np.float32),
    )


def predict_label_probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return per-position label probabilities with shape ``[step, label, window]``."""
    return _output_probabilities(
        weights, (step.state for step in _run(weights, symbols))
    )


def compute_loss_and_gradient(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean per-byte cross-entropy against each window's label, and its gradient.

    The gradient is computed by backpropagation through time over full windows.
    """
    steps = list(_run(weights, symbols))
    states = np.stack([np.zeros_like(steps[0].state), *[step.state for step in steps]])
    errors = _output_probabilities(weights, states[1:])
    window_idx = np.arange(symbols.shape[1])
    valid_mask = symbols != PAD
    loss = -np.log(errors[:, labels, window_idx][valid_mask] + _EPSILON).mean()
    errors[:, labels, window_idx] -= 1
    errors *= valid_mask[:, None] / valid_mask.sum()

    errors_by_direction = np.stack([errors, errors[::-1]], axis=1)
    grad_from_outputs = errors_by_direction.mT @ weights.outputs
    grad_inputs = np.empty((len(steps), N_GATES, *states.shape[1:]), states.dtype)
    grad_recurrent = np.zeros_like(weights.recurrent)
    grad_state = 0
    for t in reversed(range(len(steps))):
        (reset, update), hidden_proj, candidate, _ = steps[t]
        grad_state = grad_state + grad_from_outputs[t]
        grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
        grad_inputs[t, 0] = grad_candidate * hidden_proj * reset * (1 - reset)
        grad_inputs[t, 1] = grad_state * (states[t] - candidate) * update * (1 - update)
        grad_inputs[t, 2] = grad_candidate
        grad_projs = grad_inputs[t].copy()
        grad_projs[2] *= reset
        grad_recurrent += states[t].mT @ grad_projs
        grad_state = grad_state * update + (grad_projs @ weights.recurrent.mT).sum(
            axis=0
        )

    rows = np.ravel(list(_iter_input_indices(symbols)))
    n_rows = N_GATES * N_DIRECTIONS * N_SYMBOLS
    unit_grads = np.ascontiguousarray(grad_inputs.reshape(len(rows), -1).T)
    grad_embeddings = np.stack(
        [np.bincount(rows, grad, n_rows) for grad in unit_grads], axis=-1
    )
    grad_embeddings = grad_embeddings.reshape(weights.inputs.shape)
    grad_embeddings[:, :, PAD] = 0
    grad_outputs = (errors_by_direction @ states[1:]).sum(axis=0)
    return loss, Weights(
        grad_embeddings, grad_recurrent, grad_outputs, errors.sum(axis=(0, 2))[:, None]
    )


def train_weights(
    weights: Weights, batches: list[tuple[np.ndarray, np.ndarray]], learning_rate: float
) -> Weights:
    """Run one Adam step per (symbols, labels) batch, decaying the learning rate toward zero."""
    weights = Weights(*[param.copy() for param in weights])
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step, batch in enumerate(batches, 1):
        step_size = learning_rate * min(1, 2 * (1 - (step - 1) / len(batches)))
        step_size *= np.sqrt(1 - _SECOND_DECAY**step) / (1 - _FIRST_DECAY**step)
        _, grads = compute_loss_and_gradient(weights, *batch)
        for param, grad, (first_moment, second_moment) in zip(
            weights, grads, moments, strict=True
        ):
            first_moment += (1 - _FIRST_DECAY) * (grad - first_moment)
            second_moment += (1 - _SECOND_DECAY) * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
    return weights


def _iter_input_indices(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield per-step indices into the flattened embeddings, as ``[gate, direction, window]``."""
    offsets = N_SYMBOLS * np.arange(N_GATES * N_DIRECTIONS).reshape(
        N_GATES, N_DIRECTIONS, 1
    )
    return (
        offsets + step_symbols
        for step_symbols in np.stack([symbols, symbols[::-1]], axis=1)
    )


def _run(weights: Weights, symbols: np.ndarray) -> Iterator[_Step]:
    """Yield each step of the forward pass. Sigmoids are computed as ``tanh(x / 2) / 2 + 1 / 2``."""
    scales = np.array([0.5, 0.5, 1], weights.inputs.dtype).reshape(N_GATES, 1, 1, 1)
    n_hidden = weights.inputs.shape[-1]
    embeddings = (weights.inputs * scales).reshape(-1, n_hidden)
    recurrent = weights.recurrent * scales
    state = np.zeros((N_DIRECTIONS, symbols.shape[1], n_hidden), embeddings.dtype)
    for rows in _iter_input_indices(symbols):
        activations = embeddings.take(rows, axis=0, mode="clip")
        hidden_projs = state @ recurrent
        gates, candidate = activations[:2], activations[2]
        gates += hidden_projs[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[0] * hidden_projs[2]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= gates[1]
        state += candidate
        yield _Step(gates, hidden_projs[2], candidate, state)


def _output_probabilities(weights: Weights, states: Iterable[np.ndarray]) -> np.ndarray:
    direction_logits = np.stack([weights.outputs @ state.mT for state in states])
    scores = direction_logits[:, 0] + direction_logits[::-1, 1] + weights.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores
