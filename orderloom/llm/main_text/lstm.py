"""A NumPy bidirectional LSTM that predicts a logit for each item in a batch of sequences.

Sequences are concatenated, delimited by ``offsets``, and never padded: timestep ``t`` processes only those
longer than ``t``. Both directions are computed together, along a leading axis of size 2.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import compute_offsets

_DIRECTIONS = np.array([[0], [1]])
_REWEIGHT_INTERVAL = 100

# Without clipping, the cell state would grow over a long sequence to values never seen in training.
_CELL_STATE_LIMIT = 2.0


class BiLstm(NamedTuple):
    """A dense embedding layer, a forward and a backward LSTM, and a linear output layer over all three."""

    embedding: np.ndarray
    embedding_bias: np.ndarray
    gates: np.ndarray
    gate_bias: np.ndarray
    readout: np.ndarray
    readout_bias: np.ndarray

    @classmethod
    def random(
        cls,
        n_features: int,
        hidden_size: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> BiLstm:
        """Initialize random weights. Gate order is input, forget, output, candidate; the forget bias starts at 1."""
        weights = (
            rng.normal(0, 0.2, (n_features, hidden_size)),
            np.zeros(hidden_size),
            rng.normal(
                0, (2 * hidden_size) ** -0.5, (2, 2 * hidden_size, 4 * hidden_size)
            ),
            np.tile(np.repeat([0, 1, 0, 0], hidden_size), (2, 1, 1)),
            rng.normal(0, 0.1, (3, hidden_size)),
            np.zeros(1),
        )
        return cls(*(array.astype(dtype) for array in weights))

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Apply the dense layer to each item independently."""
        return np.tanh(features @ self.embedding + self.embedding_bias)

    def logits(self, embedded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the logit of each item, conditioned on its whole sequence."""
        return self._read_out(self._recur(embedded, offsets, None))

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> BiLstm:
        """Compute the gradient of the mean log loss by backpropagation through time."""
        embedded, tape = self.embed(features), []
        states = self._recur(embedded, offsets, tape)
        d_logits = (_sigmoid(self._read_out(states)) - labels) / len(labels)
        d_states = d_logits[:, None] * self.readout[:, None, :]

        hidden_size = embedded.shape[1]
        d_gates = np.zeros_like(self.gates)
        d_gate_bias = np.zeros_like(self.gate_bias)
        d_inputs = np.zeros_like(states[:2])
        d_hidden, d_cell = np.zeros(
            (2, 2, len(offsets) - 1, hidden_size), embedded.dtype
        )
        for indices, inputs, ifo, candidate, prev_cell, cell in reversed(tape):
            active = np.s_[:, : indices.shape[1]]
            i_gate, f_gate, o_gate = _split_gates(ifo)
            d_output = d_hidden[active] + d_states[_DIRECTIONS, indices]
            tanh_cell = np.tanh(cell)
            d_new_cell = (d_cell[active] + d_output * o_gate * (1 - tanh_cell**2)) * (
                np.abs(cell) < _CELL_STATE_LIMIT
            )
            d_ifo = np.concatenate(
                [d_new_cell * candidate, d_new_cell * prev_cell, d_output * tanh_cell],
                axis=2,
            )
            d_preact = np.concatenate(
                [d_ifo * ifo * (1 - ifo), d_new_cell * i_gate * (1 - candidate**2)],
                axis=2,
            )
            d_gates += inputs.mT @ d_preact
            d_gate_bias += d_preact.sum(axis=1, keepdims=True)
            d_step = d_preact @ self.gates.mT
            d_inputs[_DIRECTIONS, indices], d_hidden[active], d_cell[active] = (
                d_step[..., :hidden_size],
                d_step[..., hidden_size:],
                d_new_cell * f_gate,
            )

        d_dense = (d_states[2] + d_inputs.sum(axis=0)) * (1 - embedded**2)
        return BiLstm(
            features.T @ d_dense,
            d_dense.sum(axis=0),
            d_gates,
            d_gate_bias,
            d_logits @ states,
            d_logits.sum(keepdims=True),
        )

    def _recur(
        self, embedded: np.ndarray, offsets: np.ndarray, tape: list | None
    ) -> np.ndarray:
        """Return each item's forward state, backward state and embedding. ``tape`` records activations for backprop."""
        hidden_size = embedded.shape[1]
        states = np.stack([embedded] * 3)
        hidden = cell = np.zeros((2, len(offsets) - 1, hidden_size), embedded.dtype)
        for indices in _iter_timestep_indices(offsets):
            active = np.s_[:, : indices.shape[1]]
            inputs = np.concatenate([embedded[indices], hidden[active]], axis=2)
            prev_cell = cell[active]
            preact = inputs @ self.gates + self.gate_bias
            ifo = _sigmoid(preact[..., :-hidden_size])
            candidate = np.tanh(preact[..., -hidden_size:])
            i_gate, f_gate, o_gate = _split_gates(ifo)
            cell = (f_gate * prev_cell + i_gate * candidate).clip(
                -_CELL_STATE_LIMIT, _CELL_STATE_LIMIT
            )
            states[_DIRECTIONS, indices] = hidden = o_gate * np.tanh(cell)
            if tape is not None:
                tape.append((indices, inputs, ifo, candidate, prev_cell, cell))
        return states

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        return np.einsum("kiw,kw->i", states, self.readout) + self.readout_bias


def fit(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    hidden_size: int = 24,
    steps: int = 700,
    batch_size: int = 16,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> BiLstm:
    """Train on feature sequences and their binary labels, using Adam with a learning rate that decays to zero.

    Most sequences are classified correctly early on, so half of each batch is sampled in proportion to the error.
    """
    rng = np.random.default_rng(seed)
    model = BiLstm.random(examples[0][0].shape[1], hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(array) for array in model] for _ in range(2)
    )
    probs = None
    for step in range(1, steps + 1):
        if step % _REWEIGHT_INTERVAL == 0 and step < steps:
            errors = _max_sequence_errors(model, examples) + 1e-9
            probs = (errors / errors.sum() + 1 / len(examples)) / 2
        features, labels = zip(
            *(examples[i] for i in rng.choice(len(examples), batch_size, p=probs)),
            strict=True,
        )
        gradients = model.gradient(
            np.concatenate(features), compute_offsets(labels), np.concatenate(labels)
        )
        step_size = learning_rate * min(1, 2 - 2 * step / steps)
        for weights, grad, m, v in zip(
            model, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * (
                m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                + 0.05 * weights
            )
    return model


def _max_sequence_errors(
    model: BiLstm, examples: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return each sequence's maximum absolute error between a label and its predicted probability."""
    features, labels = zip(*examples, strict=True)
    offsets = compute_offsets(labels)
    predicted = _sigmoid(
        model.logits(np.concatenate([model.embed(rows) for rows in features]), offsets)
    )
    return np.maximum.reduceat(
        np.abs(predicted - np.concatenate(labels)), offsets[:-1]
    ).astype(np.float64)


def _iter_timestep_indices(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the item indices for both directions at each timestep, longest sequences first."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = np.stack([offsets[:-1], offsets[1:] - 1])[:, longest_first]
    strides = 1 - 2 * _DIRECTIONS
    for step, n_active in enumerate(
        np.searchsorted(-lengths[longest_first], -np.arange(lengths.max(initial=0)))
    ):
        yield starts[:, :n_active] + step * strides


def _split_gates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hidden_size = values.shape[-1] // 3
    return (
        values[..., :hidden_size],
        values[..., hidden_size:-hidden_size],
        values[..., -hidden_size:],
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
