"""A bidirectional GRU (Cho et al., 2014) for per-byte classification.

Operates on batches of equal-length windows, with array axes (step, direction, feature, window). The
backward direction runs the same recurrence on reversed input, so one matmul computes both.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

PADDING = ord(" ")

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Network(NamedTuple):
    """GRU weights. `cell` maps (hidden state, byte embedding, 1) to the update gate, the reset
    gate, and the candidate state's recurrent term (scaled by the reset gate) and input term.
    """

    embedding: np.ndarray
    cell: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_classes: int, n_hidden: int, width: int, rng: np.random.Generator
    ) -> "Network":
        """Create a randomly initialized network with byte embeddings of dimension `width`."""
        cell = rng.normal(
            0, (n_hidden + width) ** -0.5, (2, 4 * n_hidden, n_hidden + width + 1)
        )
        readout = rng.normal(0, (2 * n_hidden) ** -0.5, (2, n_classes, n_hidden))
        weights = (
            rng.normal(0, 1, (width, 256)),
            _mask_cell_weights(cell),
            readout,
            np.zeros((n_classes, 1)),
        )
        return cls(*(values.astype(np.float32) for values in weights))


def _mask_cell_weights(cell: np.ndarray) -> np.ndarray:
    """Zero the recurrent term's embedding weights and the input term's state weights in place."""
    n_hidden = cell.shape[1] // 4
    cell[:, 2 * n_hidden : 3 * n_hidden, n_hidden:-1] = 0
    cell[:, 3 * n_hidden :, :n_hidden] = 0
    return cell


def predict_positions(
    network: Network, windows: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return probabilities of shape (step, class, window) for bytes of shape (step, window).

    If `cache` is given, each step's inputs and activations are appended to it for backpropagation.
    """
    steps, batch_size = windows.shape
    n_hidden = network.readout.shape[2]
    byte_ids = _LOWERCASE_TABLE[windows]
    inputs = np.ones((2, network.cell.shape[2], batch_size), network.cell.dtype)
    state = inputs[:, :n_hidden]
    embedded = inputs[:, n_hidden:-1]
    state[:] = 0
    activations = np.empty((2, 4 * n_hidden, batch_size), inputs.dtype)
    gates = activations[:, : 2 * n_hidden]
    update, reset, recurrent, candidate = np.split(activations, 4, axis=1)
    scratch = np.empty_like(state)
    logits = np.empty((steps, 2, len(network.bias), batch_size), inputs.dtype)
    # Compute the sigmoid as (1 + tanh(x / 2)) / 2 to avoid overflow.
    cell = network.cell.copy()
    cell[:, : 2 * n_hidden] /= 2

    for step in range(steps):
        network.embedding.take(byte_ids[step], axis=1, out=embedded[0], mode="wrap")
        network.embedding.take(
            byte_ids[-1 - step], axis=1, out=embedded[1], mode="wrap"
        )
        np.matmul(cell, inputs, out=activations)
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += np.multiply(reset, recurrent, out=scratch)
        np.tanh(candidate, out=candidate)
        if cache is not None:
            cache.append((inputs.copy(), activations.copy()))
        np.subtract(candidate, state, out=scratch)
        scratch *= update
        state += scratch
        np.matmul(network.readout, state, out=logits[step])

    probs = logits[:, 0] + logits[::-1, 1]
    probs += network.bias
    probs -= probs.max(axis=1, keepdims=True)
    np.exp(probs, out=probs)
    probs /= probs.sum(axis=1, keepdims=True)
    return probs


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray, mask: np.ndarray
) -> Network:
    """Backpropagate through time the mean cross-entropy over positions where `mask` is true."""
    cache: list = []
    errors = predict_positions(network, windows, cache)
    errors[:, labels, np.arange(len(labels))] -= 1
    errors *= mask[:, None] / mask.sum()
    d_logits = np.stack([errors, errors[::-1]], axis=1)

    n_hidden = network.readout.shape[2]
    width = len(network.embedding)
    d_cell = np.zeros_like(network.cell)
    d_readout = np.zeros_like(network.readout)
    d_embedded = np.empty((len(windows), 2, width, len(labels)), errors.dtype)
    d_state = 0
    for step in reversed(range(len(windows))):
        inputs, activations = cache[step]
        update, reset, recurrent, candidate = np.split(activations, 4, axis=1)
        delta = candidate - inputs[:, :n_hidden]
        d_readout += d_logits[step] @ (inputs[:, :n_hidden] + update * delta).mT
        d_state = d_state + network.readout.mT @ d_logits[step]

        d_candidate = d_state * update * (1 - candidate * candidate)
        d_recurrent = d_candidate * reset
        d_carry = d_state * (1 - update)
        d_gates = [d_carry * delta * update, d_recurrent * recurrent * (1 - reset)]
        d_preactivations = np.concatenate([*d_gates, d_recurrent, d_candidate], axis=1)
        d_cell += d_preactivations @ inputs.mT
        d_inputs = network.cell.mT @ d_preactivations
        d_state, d_embedded[step] = (
            d_carry + d_inputs[:, :n_hidden],
            d_inputs[:, n_hidden:-1],
        )

    d_positions = d_embedded[:, 0] + d_embedded[::-1, 1]
    byte_ids = _LOWERCASE_TABLE[windows].ravel()
    d_embedding = [
        np.bincount(byte_ids, d_positions[:, i].ravel(), 256) for i in range(width)
    ]
    d_bias = errors.sum(axis=(0, 2))[:, None]
    return Network(
        np.array(d_embedding, errors.dtype),
        _mask_cell_weights(d_cell),
        d_readout,
        d_bias,
    )


def train(
    network: Network, sample_batch: Callable[[], tuple], steps: int, lr: float
) -> None:
    """Train in place with Adam, decaying the learning rate linearly to zero over `steps` batches."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        grads = compute_gradients(network, *sample_batch())
        step_size = (
            lr * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
