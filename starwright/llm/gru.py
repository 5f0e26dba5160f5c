"""A small bidirectional GRU that classifies every byte in a window of text.

Both directions are computed in the same numpy call. Axes are ordered (time, gate, direction, window, unit), and gates
(reset, update, candidate). All three use the softsign activation ``x / (1 + |x|)``, rescaled to (0, 1) for the reset
and update gates. Unlike ``tanh``, softsign needs only basic arithmetic, so it is fast on every processor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Pads the last window of a text. This byte never occurs in UTF-8 and is masked out of training and pooling.
PADDING = 0xFF


class _StepCache(NamedTuple):
    """Activations from one time step, cached for backpropagation."""

    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class ByteGru(NamedTuple):
    """Network weights, also used to hold their gradients."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, units: int, num_labels: int, rng: np.random.Generator) -> ByteGru:
        """Initialize small random weights. ``inputs`` has 256 forward rows followed by 256 backward rows."""
        shapes = (
            (3, 2 * 256, units),
            (3, 2, units, units),
            (2, num_labels, units),
            (num_labels, 1),
        )
        return cls(
            *(
                rng.normal(0, 0.5 / np.sqrt(units), shape).astype(np.float32)
                for shape in shapes
            )
        )

    def label_positions(self, windows: np.ndarray) -> np.ndarray:
        """Return (label, position, window) probabilities for one byte window per row. Padding positions are zero."""
        return self._probabilities(
            self._states(_input_weight_indices(windows)), windows
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, ByteGru]:
        """Return the mean cross-entropy loss and its gradients, using each window's label for all its positions."""
        input_indices = _input_weight_indices(windows)
        caches = []
        states = self._states(input_indices, caches)
        d_logits = self._probabilities(states, windows)
        position, window = np.nonzero(windows.T != PADDING)
        loss = -np.log(d_logits[labels[window], position, window] + 1e-30).mean()
        d_logits[labels[window], position, window] -= 1
        d_logits = d_logits.reshape(len(self.bias), -1) / len(window)

        d_aligned = (d_logits.T @ self.outputs).reshape(
            2, len(caches), len(windows), -1
        )
        d_hidden = np.stack([d_aligned[0], d_aligned[1, ::-1]], axis=1)
        d_inputs, d_recurrent = self._through_time(
            input_indices, states, caches, d_hidden
        )
        return float(loss), ByteGru(
            d_inputs,
            d_recurrent,
            d_logits @ _align_states_by_position(states),
            d_logits.sum(axis=1, keepdims=True),
        )

    def _states(
        self, input_indices: np.ndarray, caches: list[_StepCache] | None = None
    ) -> np.ndarray:
        """Run the forward pass and return the initial zero state followed by the hidden state after each step."""
        states = np.zeros(
            (len(input_indices) + 1, *input_indices.shape[1:], self.inputs.shape[-1]),
            self.inputs.dtype,
        )
        for t, step_indices in enumerate(input_indices):
            input_proj = self.inputs.take(step_indices, axis=1)
            hidden_proj = states[t] @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            _softsign_inplace(gates)
            gates += 1
            gates *= 0.5
            candidate += gates[0] * hidden_proj[2]
            _softsign_inplace(candidate)
            state = np.subtract(states[t], candidate, out=states[t + 1])
            state *= gates[1]
            state += candidate
            if caches is not None:
                caches.append(_StepCache(gates, hidden_proj[2], candidate))
        return states

    def _probabilities(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        forward, backward = (self.outputs @ states[1:].swapaxes(-1, -2)).transpose(
            1, 2, 0, 3
        )
        scores = np.add(forward, backward[:, ::-1], order="C")
        scores += self.bias[:, None]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= (windows.T != PADDING) / scores.sum(axis=0)
        return scores

    def _through_time(
        self,
        input_indices: np.ndarray,
        states: np.ndarray,
        caches: list[_StepCache],
        d_hidden: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the input and recurrent weight gradients by backpropagation through time."""
        d_input_proj = np.empty((len(caches), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_next = 0
        for t in reversed(range(len(caches))):
            (reset, update), hidden_proj, candidate = caches[t]
            d_state = d_next + d_hidden[t]
            d_candidate = d_state * (1 - update) * _softsign_derivative(candidate)
            d_input_proj[t, 0] = (
                d_candidate * hidden_proj * _softsign_derivative(2 * reset - 1) / 2
            )
            d_input_proj[t, 1] = (
                d_state
                * (states[t] - candidate)
                * _softsign_derivative(2 * update - 1)
                / 2
            )
            d_input_proj[t, 2] = d_candidate
            d_hidden_proj = d_input_proj[t].copy()
            d_hidden_proj[2] *= reset
            d_recurrent += states[t].swapaxes(-1, -2) @ d_hidden_proj
            d_next = d_state * update + (
                d_hidden_proj @ self.recurrent.swapaxes(-1, -2)
            ).sum(axis=0)
        flat_indices = (
            np.arange(self.inputs.size)
            .reshape(self.inputs.shape)
            .take(input_indices, axis=1)
            .swapaxes(0, 1)
        )
        d_inputs = np.bincount(
            flat_indices.ravel(), d_input_proj.ravel(), self.inputs.size
        )
        return d_inputs.reshape(self.inputs.shape).astype(states.dtype), d_recurrent


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    seed: int,
    batch_size: int = 64,
) -> ByteGru:
    """Train a network on windows with zero-based labels, using Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    network = ByteGru.initial(units, labels.max() + 1, rng)
    moments = [np.zeros((2, *weights.shape), np.float32) for weights in network]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=batch_size)
        _, gradients = network.gradients(windows[batch_indices], labels[batch_indices])
        clip_scale = 1 / max(
            1.0, np.sqrt(sum(float((gradient**2).sum()) for gradient in gradients))
        )
        learning_rate = (
            0.03 * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (clip_scale * gradient - first_moment)
            second_moment += 0.01 * ((clip_scale * gradient) ** 2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _softsign_inplace(values: np.ndarray) -> None:
    """Apply the softsign in place."""
    scale = np.abs(values)
    scale += 1
    values /= scale


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of the softsign from its output."""
    return (1 - np.abs(activations)) ** 2


def _input_weight_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (time, direction, window)."""
    forward = windows.T.astype(np.intp)
    return np.stack([forward, forward[::-1] + 256], axis=1)


def _align_states_by_position(states: np.ndarray) -> np.ndarray:
    """Reverse the backward states to align both directions, and reshape to (direction, position * window, unit)."""
    return np.stack([states[1:, 0], states[:0:-1, 1]]).reshape(2, -1, states.shape[-1])
