"""A bidirectional LSTM for binary sequence labelling, with forward and backward passes."""

from typing import NamedTuple

import numpy as np

from waypost.llm.arrays import run_offsets, run_indices, concat_ranges
from waypost.llm.optimisers import sigmoid


class Schedule(NamedTuple):
    """A packed-sequence layout for batching concatenated sequences without padding.

    Time step ``t`` processes the elements ``order[steps[t]]``. Sequences are sorted by descending length, so the
    active ones are always a prefix of the previous step. ``orders`` holds one permutation per direction.
    """

    steps: list[slice]
    orders: list[np.ndarray]

    @classmethod
    def of(cls, lengths: np.ndarray) -> "Schedule":
        seq_ids = run_indices(lengths)
        positions = concat_ranges(0, lengths)
        offsets = run_offsets(np.bincount(positions)).tolist()
        orders = [
            np.lexsort((-lengths[seq_ids], times))
            for times in (positions, lengths[seq_ids] - 1 - positions)
        ]
        return cls(list(map(slice, offsets, offsets[1:])), orders)


class _ForwardCache(NamedTuple):
    """Forward-pass activations for one direction, with one row per element in schedule order."""

    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray


class BiLSTM(NamedTuple):
    """Model parameters, indexed by direction. Gates are concatenated as input, forget, output, candidate."""

    feeding: np.ndarray
    recurrent: np.ndarray
    biases: np.ndarray
    reading: np.ndarray

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "BiLSTM":
        shapes = [
            (input_size, 4 * hidden_size),
            (hidden_size, 4 * hidden_size),
            (4 * hidden_size,),
            (hidden_size,),
        ]
        return cls(
            *(rng.normal(0, 0.1, (2, *shape)).astype(np.float32) for shape in shapes)
        )

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for each row of ``inputs``, which concatenates sequences of ``lengths``."""
        return self._forward(inputs, Schedule.of(lengths))[0]

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss using backpropagation through time."""
        schedule = Schedule.of(lengths)
        logits, caches = self._forward(inputs, schedule)
        d_logits = (sigmoid(logits) - labels) / len(labels)
        direction_grads = [
            self._backward(
                direction,
                inputs[order],
                d_logits[order],
                schedule.steps,
                caches[direction],
            )
            for direction, order in enumerate(schedule.orders)
        ]
        return [np.stack(param_grads) for param_grads in zip(*direction_grads)]

    def _forward(
        self, inputs: np.ndarray, schedule: Schedule
    ) -> tuple[np.ndarray, list[_ForwardCache]]:
        hidden_size = self.reading.shape[1]
        logits = np.zeros(len(inputs), inputs.dtype)
        caches = []
        for direction, order in enumerate(schedule.orders):
            gates = (inputs @ self.feeding[direction])[order] + self.biases[direction]
            cells, states = np.zeros((2, len(inputs), hidden_size), gates.dtype)
            cell = state = np.zeros_like(cells)
            for step in schedule.steps:
                gates_t = gates[step]
                gates_t += state[: len(gates_t)] @ self.recurrent[direction]
                gates_t[:, :-hidden_size], gates_t[:, -hidden_size:] = sigmoid(
                    gates_t[:, :-hidden_size]
                ), np.tanh(gates_t[:, -hidden_size:])
                input_gate, forget_gate, output_gate, candidate = _split_gates(gates_t)
                cell = cells[step] = (
                    forget_gate * cell[: len(gates_t)] + input_gate * candidate
                )
                state = states[step] = output_gate * np.tanh(cell)
            logits[order] += states @ self.reading[direction]
            caches.append(_ForwardCache(gates, cells, states))
        return logits, caches

    def _backward(
        self,
        direction: int,
        inputs: np.ndarray,
        d_logits: np.ndarray,
        steps: list[slice],
        cache: _ForwardCache,
    ) -> list[np.ndarray]:
        d_states = d_logits[:, None] * self.reading[direction]
        d_gates = np.zeros_like(cache.gates)
        d_cells, prev_states = np.zeros((2, *cache.cells.shape), cache.cells.dtype)
        for t, step in reversed(list(enumerate(steps))):
            prev_step = slice(
                steps[t - 1].start, steps[t - 1].start + step.stop - step.start
            )
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                cache.gates[step]
            )
            tanh_cell = np.tanh(cache.cells[step])
            d_cell = d_cells[step] + d_states[step] * output_gate * (1 - tanh_cell**2)
            d_input_gate, d_forget_gate, d_output_gate, d_candidate = _split_gates(
                d_gates[step]
            )
            d_input_gate += d_cell * candidate * input_gate * (1 - input_gate)
            d_output_gate += (
                d_states[step] * tanh_cell * output_gate * (1 - output_gate)
            )
            d_candidate += d_cell * input_gate * (1 - candidate**2)
            if t:
                d_forget_gate += (
                    d_cell * cache.cells[prev_step] * forget_gate * (1 - forget_gate)
                )
                prev_states[step] = cache.states[prev_step]
                d_cells[prev_step] = d_cell * forget_gate
                d_states[prev_step] += d_gates[step] @ self.recurrent[direction].T
        return [
            inputs.T @ d_gates,
            prev_states.T @ d_gates,
            d_gates.sum(axis=0),
            d_logits @ cache.states,
        ]


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(len(gates), 4, -1).swapaxes(0, 1)
