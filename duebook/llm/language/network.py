"""A bidirectional GRU that predicts class probabilities for every byte in a window.

Token arrays are time-major, with one row per position and one column per window, so that each time step is
vectorised over a batch of windows. A token is a byte, or ``PADDING`` after the end of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))
# Saturates the update gate at 0, so that padding leaves the hidden state unchanged and receives no gradient.
_CLOSED_GATE_LOGIT = -100.0
_MOMENTUM, _VARIANCE_MOMENTUM = 0.9, 0.99
_MAX_GRADIENT_NORM = 1.0


class Network(NamedTuple):
    """Network weights or their gradients. Each field's axes are listed beside it."""

    inputs: np.ndarray  # direction, gate, token, unit
    recurrent: np.ndarray  # direction, gate, previous-state unit, unit
    outputs: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class

    @classmethod
    def random(cls, n_units: int, n_classes: int, rng: np.random.Generator) -> Network:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = sample_normal(0.2, 2, 3, PADDING + 1, n_units)
        # Vary the initial update gate bias, so that some units track recent bytes and others long-range context.
        inputs[:, _UPDATE] += np.linspace(-1.5, 0.5, n_units, dtype=np.float32)
        inputs[:, _UPDATE, PADDING] = _CLOSED_GATE_LOGIT
        recurrent = sample_normal(0.5 / n_units**0.5, 2, 3, n_units, n_units)
        return cls(
            inputs,
            recurrent,
            sample_normal(0.3, 2, n_classes, n_units),
            sample_normal(0, n_classes),
        )


class _StepCache(NamedTuple):
    """Activations from one time step, cached for backpropagation."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


def _read(network: Network, direction: int, tokens: np.ndarray) -> Iterator[_StepCache]:
    """Run the forward pass over ``tokens`` in the given direction. Sigmoid gates are computed via tanh for speed."""
    inputs = network.inputs[direction]
    recurrent = network.recurrent[direction]
    state = np.zeros((tokens.shape[1], inputs.shape[-1]), inputs.dtype)
    for step_tokens in tokens[_DIRECTIONS[direction]]:
        gates = inputs.take(step_tokens, axis=1)
        state_proj = state @ recurrent
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        sigmoid_gates += state_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += gates[_RESET] * state_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        next_state = candidate - state
        next_state *= gates[_UPDATE]
        next_state += state
        yield _StepCache(state, gates, state_proj[_CANDIDATE], next_state)
        state = next_state


def _probabilities(network: Network, tokens: np.ndarray, caches: list) -> np.ndarray:
    scores = np.empty(
        (len(tokens), len(network.bias), tokens.shape[1]), network.bias.dtype
    )
    scores[:] = network.bias[:, None]
    for order, outputs, cache in zip(_DIRECTIONS, network.outputs, caches, strict=True):
        for step_scores, step in zip(scores[order], cache, strict=True):
            step_scores += outputs @ step.after.T
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= ((tokens != PADDING) / scores.sum(axis=1))[:, None]
    return scores


def position_probabilities(network: Network, tokens: np.ndarray) -> np.ndarray:
    """Return class probabilities with shape (position, class, window). Padding positions are 0."""
    return _probabilities(
        network, tokens, [_read(network, direction, tokens) for direction in (0, 1)]
    )


def compute_gradients(
    network: Network, tokens: np.ndarray, targets: np.ndarray
) -> Network:
    """Compute the gradients of the mean cross-entropy loss, given one target class per position."""
    caches = [list(_read(network, direction, tokens)) for direction in (0, 1)]
    is_text = tokens != PADDING
    logit_grads = _probabilities(network, tokens, caches)
    logit_grads[
        np.arange(len(tokens))[:, None], targets, np.arange(tokens.shape[1])
    ] -= is_text
    logit_grads /= int(is_text.sum())
    direction_grads = [
        _backprop_through_time(
            network, direction, caches[direction], tokens[order], logit_grads[order]
        )
        for direction, order in enumerate(_DIRECTIONS)
    ]
    return Network(
        *map(np.stack, zip(*direction_grads, strict=True)), logit_grads.sum(axis=(0, 2))
    )


def _backprop_through_time(
    network: Network,
    direction: int,
    cache: list[_StepCache],
    tokens: np.ndarray,
    logit_grads: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Backpropagate ``logit_grads`` through one direction; return its input, recurrent and output weight gradients."""
    prev_states, gates, state_proj, states = map(np.stack, zip(*cache, strict=True))
    update, reset, candidate = gates.swapaxes(0, 1)
    # Derivatives of each hidden state with respect to the input and recurrent terms of the gate pre-activations.
    d_candidate = update * (1 - candidate**2)
    d_gates = [
        2 * update * (1 - update) * (candidate - prev_states),
        2 * reset * (1 - reset) * state_proj * d_candidate,
    ]
    d_input = np.stack([*d_gates, d_candidate])
    d_recurrent = np.stack([*d_gates, d_candidate * reset])

    state_grads = logit_grads.swapaxes(1, 2) @ network.outputs[direction]
    recurrent_t = network.recurrent[direction].swapaxes(1, 2)
    carry = 1 - update
    for t in range(len(cache) - 1, 0, -1):
        state_grads[t - 1] += state_grads[t] * carry[t] + (
            d_recurrent[:, t] * state_grads[t] @ recurrent_t
        ).sum(axis=0)

    n_units = state_grads.shape[-1]
    flat_idx = (
        tokens[..., None].astype(np.int64) * n_units + np.arange(n_units)
    ).ravel()
    input_grads = [
        np.bincount(flat_idx, grad.ravel(), (PADDING + 1) * n_units)
        for grad in d_input * state_grads
    ]
    recurrent_grads = prev_states.reshape(-1, n_units).T @ (
        d_recurrent * state_grads
    ).reshape(3, -1, n_units)
    return (
        np.reshape(input_grads, (3, -1, n_units)).astype(state_grads.dtype),
        recurrent_grads,
        (logit_grads @ states).sum(axis=0),
    )


def train(
    network: Network,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    lr: float,
) -> None:
    """Train ``network`` in place with Adam on (tokens, targets) batches, decaying the learning rate linearly to 0."""
    means, variances = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        grads = compute_gradients(network, *next_batch())
        grad_norm = sum(float((grad**2).sum()) for grad in grads) ** 0.5
        bias_correction = (1 - _VARIANCE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        step_size = lr * bias_correction * (1 - (step - 1) / steps)
        for weights, grad, mean, variance in zip(
            network, grads, means, variances, strict=True
        ):
            grad /= max(grad_norm / _MAX_GRADIENT_NORM, 1)
            mean += (1 - _MOMENTUM) * (grad - mean)
            variance += (1 - _VARIANCE_MOMENTUM) * (grad**2 - variance)
            weights -= step_size * mean / (np.sqrt(variance) + 1e-8)
