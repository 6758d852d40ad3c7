"""Bidirectional gated recurrent unit (GRU) network that classifies each byte in a window.

Arrays use the first axis for time and the last for the batch of windows. The two directions are
stacked on the second axis, so a single NumPy call advances both for the whole batch.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tractwise.llm.learning import (
    Weights,
    random_weights,
    softmax,
    softsign,
    softsign_derivative,
)


@dataclass(frozen=True)
class ByteGru:
    """Byte-level bidirectional GRU.

    The rows of the ``input`` and ``recurrent`` weights are ordered as reset gate, update gate and
    candidate state. The gates have no bias terms because the embedding can learn a constant.
    """

    weights: Weights

    @classmethod
    def untrained(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> Self:
        """Initialise a network with ``hidden_size`` units per byte embedding and per direction."""
        return cls(
            {
                "embedding": random_weights(rng, 256, hidden_size, scale=0.3),
                "input": random_weights(rng, 2, 3 * hidden_size, hidden_size),
                "recurrent": random_weights(rng, 2, 3 * hidden_size, hidden_size) / 2,
                "output": random_weights(rng, 2, num_labels, hidden_size),
                "bias": np.zeros((num_labels, 1), np.float32),
            }
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return (position, label, window) probabilities for a byte matrix with one window per row."""
        return self._label(self._states(self._embed(windows)))

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray, mask: np.ndarray
    ) -> Weights:
        """Compute gradients of the mean cross-entropy over ``mask`` by backpropagation through time."""
        weights = self.weights
        inputs = self._embed(windows)
        cache = []
        states = self._states(inputs, cache)
        hidden_size = states.shape[2]

        d_logits = self._label(states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= mask.T[:, None] / mask.sum()
        d_outputs = _stack_directions(d_logits)
        d_states = weights["output"].mT @ d_outputs

        d_input_proj = np.empty(
            (len(inputs), 2, 3 * hidden_size, len(labels)), states.dtype
        )
        d_hidden_proj = np.empty_like(d_input_proj)
        d_hidden = np.zeros_like(states[0])
        for step in reversed(range(len(inputs))):
            reset, update, recurrent_term, candidate = cache[step]
            d_hidden += d_states[step]
            d_candidate = d_hidden * (1 - update) * softsign_derivative(candidate)
            d_reset = (
                d_candidate * recurrent_term * softsign_derivative(2 * reset - 1) / 2
            )
            d_update = (
                d_hidden
                * (states[step] - candidate)
                * softsign_derivative(2 * update - 1)
                / 2
            )
            np.concatenate([d_reset, d_update, d_candidate], 1, out=d_input_proj[step])
            np.concatenate(
                [d_reset, d_update, d_candidate * reset], 1, out=d_hidden_proj[step]
            )
            d_hidden = d_hidden * update + weights["recurrent"].mT @ d_hidden_proj[step]

        d_inputs = _sum_directions(weights["input"].mT @ d_input_proj)
        byte_values = windows.T.ravel()
        d_embedding = [
            np.bincount(byte_values, d_inputs[:, dim].ravel(), 256)
            for dim in range(hidden_size)
        ]
        return {
            "embedding": np.stack(d_embedding, axis=1).astype(states.dtype),
            "input": (d_input_proj @ inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ states[:-1].mT).sum(axis=0),
            "output": (d_outputs @ states[1:].mT).sum(axis=0),
            "bias": d_logits.sum(axis=(0, 2))[:, None],
        }

    def _embed(self, windows: np.ndarray) -> np.ndarray:
        return self.weights["embedding"].take(_stack_directions(windows.T), axis=0).mT

    def _states(self, inputs: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the initial zero state followed by the hidden state after each step.

        If given, ``cache`` collects the gate activations for backpropagation.
        """
        steps, _, hidden_size, batch_size = inputs.shape
        states = np.zeros((steps + 1, 2, hidden_size, batch_size), inputs.dtype)
        for prev_state, next_state, embedded in zip(states, states[1:], inputs):
            input_proj = self.weights["input"] @ embedded
            hidden_proj = self.weights["recurrent"] @ prev_state
            gates = input_proj[:, : 2 * hidden_size]
            candidate = input_proj[:, 2 * hidden_size :]
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            recurrent_term = hidden_proj[:, 2 * hidden_size :]
            gates += hidden_proj[:, : 2 * hidden_size]
            softsign(gates)
            gates *= 0.5
            gates += 0.5
            candidate += reset * recurrent_term
            softsign(candidate)
            np.subtract(prev_state, candidate, out=next_state)
            next_state *= update
            next_state += candidate
            if cache is not None:
                cache.append((reset, update, recurrent_term, candidate))
        return states

    def _label(self, states: np.ndarray) -> np.ndarray:
        logits = _sum_directions(self.weights["output"] @ states[1:])
        logits += self.weights["bias"]
        return softmax(logits, axis=1)


def _stack_directions(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _sum_directions(stacked: np.ndarray) -> np.ndarray:
    """Sum the forward and backward values at each position."""
    return stacked[:, 0] + stacked[::-1, 1]
