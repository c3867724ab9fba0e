"""A NumPy bidirectional LSTM for binary sequence labelling."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from trunkline.llm.adam import Adam
from trunkline.llm.buffers import sizes_to_offsets
from trunkline.llm.ngrams import sigmoid

_SEQUENCES_PER_STEP = 24
_DIRECTIONS = np.arange(2)[None, :, None]


@dataclass(frozen=True)
class _ForwardCache:
    """Cached forward pass activations. Recurrent values are indexed by time step, direction and sequence."""

    items: np.ndarray
    embedded: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    summary: np.ndarray


@dataclass(frozen=True)
class BiLstm:
    """A dense embedding layer, a bidirectional LSTM, and a linear output over the embedding and both hidden states.

    Sequences are concatenated along the rows of ``inputs`` and delimited by ``lengths``.
    """

    parameters: dict[str, np.ndarray]

    @classmethod
    def random(cls, input_size: int, hidden_size: int, seed: int) -> "BiLstm":
        """Create a randomly initialised network with ``hidden_size`` units per layer and direction."""
        normal = np.random.default_rng(seed).normal
        unit_forget_bias = np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size)
        parameters = {
            "embed": normal(0, 0.05, (input_size, hidden_size)),
            "input": normal(0, hidden_size**-0.5, (2, hidden_size, 4 * hidden_size)),
            "recurrent": normal(
                0, 0.5 * hidden_size**-0.5, (2, hidden_size, 4 * hidden_size)
            ),
            "bias": np.tile(unit_forget_bias, (2, 1, 1)),
            "output": normal(0, hidden_size**-0.5, 3 * hidden_size),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in parameters.items()}
        )

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for each item, conditioned on its whole sequence."""
        return self._forward(inputs, lengths).summary @ self.parameters["output"]

    def fit(
        self, inputs: Sequence[np.ndarray], labels: Sequence[np.ndarray], epochs: int
    ) -> None:
        """Train on sequences with per-item labels of 1 (positive), 0 (negative) or -1 (unlabelled)."""
        by_length = np.argsort(
            [len(sequence_labels) for sequence_labels in labels], kind="stable"
        )
        batches = np.array_split(
            by_length, max(1, len(by_length) // _SEQUENCES_PER_STEP)
        )
        order = [
            batch
            for epoch in range(epochs)
            for batch in np.random.default_rng(epoch).permutation(len(batches))
        ]
        optimiser = Adam(self.parameters)
        for step, batch in enumerate(batches[index] for index in order):
            gradients = self.gradients(
                np.concatenate([inputs[index] for index in batch], dtype=np.float32),
                np.array([len(labels[index]) for index in batch]),
                np.concatenate([labels[index] for index in batch]),
            )
            optimiser.step(gradients, rate=0.02 * (1 - step / len(order)))

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
        weights = self.parameters
        cache = self._forward(inputs, lengths)
        d_logits = (
            (sigmoid(cache.summary @ weights["output"]) - labels)
            * (labels >= 0)
            / len(labels)
        )
        d_logits = np.append(d_logits, 0).astype(inputs.dtype)
        d_summary = d_logits[:, None] * weights["output"].reshape(3, 1, -1)
        d_states = d_summary[_DIRECTIONS, cache.items]

        d_gates = np.empty_like(cache.gates)
        d_state_next = 0
        d_cell_next = 0
        for step in reversed(range(len(cache.items))):
            input_gate, forget_gate, output_gate, candidate = np.split(
                cache.gates[step], 4, axis=-1
            )
            tanh_cell = np.tanh(cache.cells[step + 1])
            d_state = d_states[step] + d_state_next
            d_cell = d_state * output_gate * (1 - tanh_cell**2) + d_cell_next
            gate_gradients = (
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * cache.cells[step] * forget_gate * (1 - forget_gate),
                d_state * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            )
            np.concatenate(gate_gradients, axis=-1, out=d_gates[step])
            d_state_next = d_gates[step] @ weights["recurrent"].mT
            d_cell_next = d_cell * forget_gate

        d_lstm_inputs = np.zeros_like(d_summary[:2])
        d_lstm_inputs[_DIRECTIONS, cache.items] = d_gates @ weights["input"].mT
        d_embedded = (d_summary[2] + d_lstm_inputs.sum(axis=0)) * (
            1 - cache.embedded**2
        )
        return {
            "embed": inputs.T @ d_embedded[:-1],
            "input": (cache.embedded[cache.items].mT @ d_gates).sum(axis=0),
            "recurrent": (cache.states[:-1].mT @ d_gates).sum(axis=0),
            "bias": d_gates.sum(axis=(0, 2))[:, None],
            "output": d_logits[:-1] @ cache.summary,
        }

    def _forward(self, inputs: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        """Run the forward pass. Both directions start at step 0, so padding (index ``len(inputs)``) comes last."""
        weights = self.parameters
        offsets = sizes_to_offsets(lengths)
        steps = np.arange(lengths.max())[:, None]
        item_indices = np.stack([offsets[:-1] + steps, offsets[1:] - 1 - steps], axis=1)
        item_indices = np.where((steps < lengths)[:, None], item_indices, len(inputs))

        embedded = np.pad(np.tanh(inputs @ weights["embed"]), ((0, 1), (0, 0)))
        hidden_size = embedded.shape[1]
        gates = embedded[item_indices] @ weights["input"] + weights["bias"]
        cells, states = np.zeros(
            (2, len(steps) + 1, 2, len(lengths), hidden_size), embedded.dtype
        )
        for step, gates_t in enumerate(gates):
            gates_t += states[step] @ weights["recurrent"]
            gates_t[..., :-hidden_size], gates_t[..., -hidden_size:] = sigmoid(
                gates_t[..., :-hidden_size]
            ), np.tanh(gates_t[..., -hidden_size:])
            input_gate, forget_gate, output_gate, candidate = np.split(
                gates_t, 4, axis=-1
            )
            cells[step + 1] = forget_gate * cells[step] + input_gate * candidate
            states[step + 1] = output_gate * np.tanh(cells[step + 1])

        item_states = np.zeros((2, *embedded.shape), embedded.dtype)
        item_states[_DIRECTIONS, item_indices] = states[1:]
        return _ForwardCache(
            item_indices,
            embedded,
            gates,
            cells,
            states,
            np.hstack([*item_states, embedded])[:-1],
        )
