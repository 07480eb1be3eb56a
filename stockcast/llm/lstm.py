"""A small bidirectional LSTM that scores each item in a sequence.

Sequences are concatenated into one matrix without padding. Timestep ``t`` processes all sequences longer than ``t``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from stockcast.llm.texts import lengths_to_offsets

DIRECTIONS = ("forward", "backward")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _iter_timestep_indices(lengths: np.ndarray, direction: str) -> Iterator[np.ndarray]:
    """Yield the row indices for each timestep. Sequences are sorted longest first, so active ones form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    lengths = lengths[order]
    first_rows, stride = (
        (starts, 1) if direction == "forward" else (starts + lengths - 1, -1)
    )
    for step, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        yield first_rows[:n_active] + stride * step


@dataclass(frozen=True)
class BidirectionalLstm:
    """A ReLU input layer, one LSTM per direction, and a linear output layer over all three outputs."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, n_features: int, width: int, rng: np.random.Generator
    ) -> BidirectionalLstm:
        shapes = {"input": (n_features, width), "score": (3 * width, 1)}
        shapes |= dict.fromkeys(DIRECTIONS, (2 * width, 4 * width))
        weights = {}
        for name, shape in shapes.items():
            weights[name] = rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
            weights[f"{name} bias"] = np.zeros(shape[1], np.float32)
        for direction in DIRECTIONS:
            # Initialize the forget gate bias to 1 so the cell state is retained early in training.
            weights[f"{direction} bias"][width : 2 * width] = 1
        return cls(weights)

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Apply the input layer. Rows are independent, so long sequences can be embedded in chunks."""
        return np.maximum(self._layer("input", features), 0)

    def scores(self, embeddings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the logit for each row, conditioned on its full sequence."""
        hidden_states = [
            self._run(direction, embeddings, lengths) for direction in DIRECTIONS
        ]
        return self._layer("score", np.hstack([embeddings, *hidden_states]))[:, 0]

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for every weight using backpropagation through time."""
        embeddings = self.embed(features)
        tapes = {direction: [] for direction in DIRECTIONS}
        score_inputs = np.hstack(
            [
                embeddings,
                *[
                    self._run(name, embeddings, lengths, tape)
                    for name, tape in tapes.items()
                ],
            ]
        )
        grads = {name: np.zeros_like(values) for name, values in self.weights.items()}
        d_logits = (
            _sigmoid(self._layer("score", score_inputs)) - labels[:, None]
        ) / len(labels)
        d_embeddings, *d_hidden_states = np.hsplit(
            self._back("score", score_inputs, d_logits, grads), 3
        )
        width = embeddings.shape[1]
        for (direction, tape), d_outputs in zip(tapes.items(), d_hidden_states):
            d_hidden_next, d_cell_next = np.zeros(
                (2, len(lengths), width), embeddings.dtype
            )
            for rows, inputs, gates, candidate, prev_cell, cell_tanh in reversed(tape):
                active = slice(len(rows))
                input_gate = gates[:, :width]
                forget_gate = gates[:, width : 2 * width]
                output_gate = gates[:, 2 * width :]
                d_hidden = d_outputs[rows] + d_hidden_next[active]
                d_cell = d_cell_next[active] + d_hidden * output_gate * (
                    1 - cell_tanh**2
                )
                d_gates = np.hstack(
                    [d_cell * candidate, d_cell * prev_cell, d_hidden * cell_tanh]
                )
                d_preactivations = np.hstack(
                    [
                        d_gates * gates * (1 - gates),
                        d_cell * input_gate * (1 - candidate**2),
                    ]
                )
                d_inputs = self._back(direction, inputs, d_preactivations, grads)
                d_embeddings[rows] += d_inputs[:, :width]
                d_hidden_next[active], d_cell_next[active] = (
                    d_inputs[:, width:],
                    d_cell * forget_gate,
                )
        self._back("input", features, d_embeddings * (embeddings > 0), grads)
        return grads

    def _layer(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights[name] + self.weights[f"{name} bias"]

    def _back(
        self,
        name: str,
        inputs: np.ndarray,
        d_outputs: np.ndarray,
        grads: dict[str, np.ndarray],
    ) -> np.ndarray:
        """Accumulate a layer's weight and bias gradients into ``grads`` and return its input gradient."""
        grads[name] += inputs.T @ d_outputs
        grads[f"{name} bias"] += d_outputs.sum(axis=0)
        return d_outputs @ self.weights[name].T

    def _run(
        self,
        direction: str,
        embeddings: np.ndarray,
        lengths: np.ndarray,
        tape: list | None = None,
    ) -> np.ndarray:
        outputs = np.empty_like(embeddings)
        width = embeddings.shape[1]
        hidden = cell = np.zeros((len(lengths), width), embeddings.dtype)
        for rows in _iter_timestep_indices(lengths, direction):
            inputs = np.concatenate([embeddings[rows], hidden[: len(rows)]], axis=1)
            prev_cell = cell[: len(rows)]
            preactivations = self._layer(direction, inputs)
            gates = _sigmoid(preactivations[:, : 3 * width])
            candidate = np.tanh(preactivations[:, 3 * width :])
            cell = (
                gates[:, :width] * candidate + gates[:, width : 2 * width] * prev_cell
            )
            cell_tanh = np.tanh(cell)
            outputs[rows] = hidden = gates[:, 2 * width :] * cell_tanh
            if tape is not None:
                tape.append((rows, inputs, gates, candidate, prev_cell, cell_tanh))
        return outputs


def train(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    seed: int,
    width: int = 32,
    epochs: int = 10,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    weight_decay: float = 0.05,
) -> BidirectionalLstm:
    """Train on (feature matrix, binary labels) pairs using AdamW, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    model = BidirectionalLstm.untrained(sequences[0][0].shape[1], width, rng)
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in model.weights.items()}
        for _ in range(2)
    )
    order = np.concatenate([rng.permutation(len(sequences)) for _ in range(epochs)])
    for step, start in enumerate(range(0, len(order), batch_size), 1):
        features, labels = zip(
            *(sequences[index] for index in order[start : start + batch_size])
        )
        grads = model.gradients(
            np.vstack(features),
            np.array([len(y) for y in labels]),
            np.concatenate(labels),
        )
        current_lr = learning_rate * (1 - start / len(order))
        for name, grad in grads.items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad**2 - second_moments[name])
            update = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8)
            )
            model.weights[name] -= current_lr * (
                update + weight_decay * model.weights[name]
            )
    return model
