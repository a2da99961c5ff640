"""A small bidirectional LSTM that predicts a probability for every element of a sequence."""

from __future__ import annotations

import numpy as np

from coachline.llm.arrays import lengths_to_offsets, get_row_indices, concat_ranges
from coachline.llm.learning import sigmoid


class SequenceLabeller:
    """A ReLU embedding layer, a forward and a backward LSTM, and a logistic output layer over all three.

    Batches are ragged and unpadded: ``features`` has one row per element, and ``lengths`` one entry per sequence.
    Sequences are sorted by descending length, so those still active at each time step form a prefix of the batch.
    """

    def __init__(
        self,
        input_dim: int,
        rng: np.random.Generator,
        embed_dim: int = 48,
        hidden: int = 24,
    ):
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

        self.embed = 2 * init_weights(input_dim, embed_dim)
        self.embed_bias = np.zeros(embed_dim, np.float32)
        # The first axis is the direction. The last holds the input, forget and output gates and the cell candidate.
        self.from_input = init_weights(2, embed_dim, 4 * hidden)
        self.from_state = init_weights(2, hidden, 4 * hidden)
        self.gate_bias = np.tile(np.repeat(np.float32([0, 1, 0, 0]), hidden), (2, 1, 1))
        self.output = init_weights(embed_dim + 2 * hidden, 1)[:, 0]
        self.output_bias = np.zeros(1, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as `gradients`."""
        recurrent = [self.from_input, self.from_state, self.gate_bias]
        return [self.embed, self.embed_bias, *recurrent, self.output, self.output_bias]

    def probabilities(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Predict the probability of each element, given its whole sequence."""
        return sigmoid(
            self._forward(features, *_build_timestep_schedule(lengths))[0] @ self.output
            + self.output_bias
        )

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
        indices, steps = _build_timestep_schedule(lengths)
        encoded, gates, cells, states = self._forward(features, indices, steps)
        embed_dim = len(self.embed_bias)
        hidden = self.from_state.shape[1]
        d_logits = (sigmoid(encoded @ self.output + self.output_bias) - labels) / len(
            labels
        )
        d_embedded, *d_directions = np.split(
            np.outer(d_logits, self.output), [embed_dim, embed_dim + hidden], axis=1
        )
        d_states = np.stack(
            [d_direction[order] for d_direction, order in zip(d_directions, indices)]
        )
        prev_cells = np.zeros_like(cells)
        prev_states = np.zeros_like(states)
        for curr, prev in steps[1:]:
            prev_cells[:, curr], prev_states[:, curr] = cells[:, prev], states[:, prev]
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        tanh_cells = np.tanh(cells)
        d_state_d_cell = out_gate * (1 - tanh_cells**2)
        d_cells = np.zeros_like(cells)
        d_gates = (
            np.concatenate(
                [2 * candidate - 1, prev_cells, tanh_cells, 2 * in_gate], axis=2
            )
            * gates
            * (1 - gates)
        )
        for curr, prev in reversed(steps):
            d_cell = d_cells[:, curr] + d_states[:, curr] * d_state_d_cell[:, curr]
            d_gates[:, curr] *= np.concatenate(
                [d_cell, d_cell, d_states[:, curr], d_cell], axis=2
            )
            if prev:
                d_cells[:, prev] = d_cell * forget_gate[:, curr]
                d_states[:, prev] += d_gates[:, curr] @ self.from_state.mT
        for order, d_inputs in zip(indices, d_gates @ self.from_input.mT):
            d_embedded[order] += d_inputs
        d_embedded *= encoded[:, :embed_dim] > 0
        return [
            features.T @ d_embedded,
            d_embedded.sum(axis=0),
            encoded[:, :embed_dim][indices].mT @ d_gates,
            prev_states.mT @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
            d_logits @ encoded,
            d_logits.sum(keepdims=True),
        ]

    def _forward(
        self, features: np.ndarray, indices: np.ndarray, steps: list
    ) -> tuple[np.ndarray, ...]:
        """Return the output layer's inputs by element, and the gates, cell and hidden states by direction and time."""
        hidden = self.from_state.shape[1]
        embedded = np.maximum(features @ self.embed + self.embed_bias, 0)
        gates = embedded[indices] @ self.from_input + self.gate_bias
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        cells, states = np.empty((2, 2, len(features), hidden), gates.dtype)
        for curr, prev in steps:
            gates[:, curr] = sigmoid(
                gates[:, curr] + (states[:, prev] @ self.from_state if prev else 0)
            )
            # Rescaled to (-1, 1), the sigmoid acts as the candidate's usual tanh activation.
            cells[:, curr] = in_gate[:, curr] * (2 * candidate[:, curr] - 1)
            if prev:
                cells[:, curr] += forget_gate[:, curr] * cells[:, prev]
            states[:, curr] = out_gate[:, curr] * np.tanh(cells[:, curr])
        states_by_element = np.empty_like(states)
        states_by_element[[[0], [1]], indices] = states
        return np.hstack([embedded, *states_by_element]), gates, cells, states


def _build_timestep_schedule(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice | None]]]:
    """Return time-major element indices for both directions, and each step's (current, previous) slices into them."""
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    sequence_ids = longest_first[concat_ranges(0, batch_sizes)]
    timesteps = get_row_indices(batch_sizes)
    offsets = lengths_to_offsets(lengths)
    starts = lengths_to_offsets(batch_sizes).tolist()
    counts = batch_sizes.tolist()
    steps = [
        (
            slice(starts[step], starts[step + 1]),
            slice(starts[step - 1], starts[step - 1] + count) if step else None,
        )
        for step, count in enumerate(counts)
    ]
    return (
        np.stack(
            [
                offsets[sequence_ids] + timesteps,
                offsets[sequence_ids + 1] - 1 - timesteps,
            ]
        ),
        steps,
    )
