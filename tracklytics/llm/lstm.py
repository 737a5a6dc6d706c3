"""A NumPy bidirectional LSTM for sequence labeling.

Sequences are concatenated in one matrix and delimited by offsets. Each time step processes one
position of every sequence that is long enough, so no padding or truncation is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tracklytics.llm.learning import sigmoid


@dataclass(frozen=True)
class BiLstm:
    """BiLSTM weights, with direction on axis 0. Gate order: input, forget, output, candidate."""

    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> BiLstm:
        """Create a network with random weights and zero biases."""
        return cls(
            rng.normal(0, 0.05, (2, input_size, 4 * hidden_size)),
            rng.normal(0, 0.05, (2, hidden_size, 4 * hidden_size)),
            np.zeros((2, 1, 4 * hidden_size)),
            rng.normal(0, 0.3, (2, 1, hidden_size)),
            np.zeros(1),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as `gradients`."""
        return list(vars(self).values())

    def logits(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each input row, given its full sequence."""
        return self._forward(inputs, offsets, None)

    def _forward(
        self, inputs: np.ndarray, offsets: np.ndarray, tape: list | None
    ) -> np.ndarray:
        hidden_size = self.state_weights.shape[1]
        hidden = cell = np.zeros((2, len(offsets) - 1, hidden_size))
        logits = np.full(len(inputs), self.output_bias[0])
        for rows in _iter_time_steps(offsets):
            prev_hidden = hidden[:, : rows.shape[1]]
            prev_cell = cell[:, : rows.shape[1]]
            preactivations = (
                inputs[rows] @ self.input_weights + prev_hidden @ self.state_weights
            )
            preactivations += self.gate_biases
            gates = sigmoid(preactivations[..., : 3 * hidden_size])
            candidate = np.tanh(preactivations[..., 3 * hidden_size :])
            cell = (
                gates[..., :hidden_size] * candidate
                + gates[..., hidden_size : 2 * hidden_size] * prev_cell
            )
            tanh_cell = np.tanh(cell)
            hidden = gates[..., 2 * hidden_size :] * tanh_cell
            forward_logits, backward_logits = (hidden * self.output_weights).sum(axis=2)
            logits[rows[0]] += forward_logits
            logits[rows[1]] += backward_logits
            if tape is not None:
                tape.append((rows, prev_hidden, prev_cell, gates, candidate, tanh_cell))
        return logits

    def gradients(
        self,
        inputs: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> list[np.ndarray]:
        """Compute the gradients of the weighted log loss using backpropagation through time."""
        tape: list = []
        d_logits = weights * (sigmoid(self._forward(inputs, offsets, tape)) - labels)
        d_input_weights, d_state_weights, d_gate_biases, d_output_weights, _ = map(
            np.zeros_like, self.parameters
        )
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(offsets) - 1, self.state_weights.shape[1])
        )
        for rows, prev_hidden, prev_cell, gates, candidate, tanh_cell in reversed(tape):
            active = np.s_[:, : rows.shape[1]]
            input_gate, forget_gate, output_gate = np.split(gates, 3, axis=2)
            d_step_logits = d_logits[rows][..., None]
            d_hidden = d_hidden_next[active] + d_step_logits * self.output_weights
            d_cell = d_cell_next[active] + d_hidden * output_gate * (1 - tanh_cell**2)
            d_gates = np.dstack(
                [d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell]
            )
            d_candidate_preactivation = d_cell * input_gate * (1 - candidate**2)
            d_preactivations = np.dstack(
                [d_gates * gates * (1 - gates), d_candidate_preactivation]
            )
            d_output_weights += (d_step_logits * output_gate * tanh_cell).sum(
                axis=1, keepdims=True
            )
            d_input_weights += inputs[rows].transpose(0, 2, 1) @ d_preactivations
            d_state_weights += prev_hidden.transpose(0, 2, 1) @ d_preactivations
            d_gate_biases += d_preactivations.sum(axis=1, keepdims=True)
            d_hidden_next[active] = d_preactivations @ self.state_weights.transpose(
                0, 2, 1
            )
            d_cell_next[active] = d_cell * forget_gate
        return [
            d_input_weights,
            d_state_weights,
            d_gate_biases,
            d_output_weights,
            d_logits.sum(keepdims=True),
        ]


def _iter_time_steps(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices for each time step, longest sequence first."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    start_rows = np.stack([offsets[:-1][order], offsets[1:][order] - 1])
    directions = np.array([[1], [-1]])
    batch_sizes = (-lengths[order]).searchsorted(-np.arange(lengths.max(initial=0)))
    for step, batch_size in enumerate(batch_sizes):
        yield start_rows[:, :batch_size] + step * directions
