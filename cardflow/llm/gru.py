"""A gated recurrent unit (Cho et al., 2014) that predicts the next symbol with a class-factored softmax.

Factoring the probability as P(class) * P(symbol | class) makes each step much cheaper than a full softmax
over the vocabulary. The gates use a hard sigmoid to avoid computing exponentials.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cardflow.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    run_sums,
    slice_by_size,
)

# End-of-document symbol. As an input, it also resets the hidden state for the next document.
END_SYMBOL = 0

_GATE_SLOPES = np.array([0.25, 0.25, 1], np.float32)[:, None, None]
_GATE_CENTERS = np.array([0.5, 0.5, 0], np.float32)[:, None, None]
_BATCH_SEQUENCES = 512
_BPTT_STEPS = 16
_MIN_UPDATES = 32


class Layers(NamedTuple):
    """Per-layer views into a flat parameter vector. Gates are ordered as update, reset, candidate."""

    embedding: np.ndarray
    gate_input: np.ndarray
    gate_state: np.ndarray
    gate_bias: np.ndarray
    class_weight: np.ndarray
    class_bias: np.ndarray
    symbol_weight: np.ndarray
    symbol_bias: np.ndarray


@dataclass(frozen=True)
class Network:
    """GRU language model. Class ``k`` contains the symbols in ``range(classes[k], classes[k + 1])``."""

    classes: np.ndarray
    hidden: int
    weights: np.ndarray

    @staticmethod
    def untrained(
        class_offsets: np.ndarray, counts: np.ndarray, hidden: int, seed: int = 0
    ) -> Network:
        """Initialize a network that predicts the unigram distribution given by ``counts``."""
        n_parameters = sum(map(math.prod, _parameter_shapes(class_offsets, hidden)))
        network = Network(class_offsets, hidden, np.zeros(n_parameters, np.float32))
        layers = network.layers(network.weights)
        rng = np.random.default_rng(seed)
        for layer in (layers.embedding, layers.gate_input, layers.gate_state):
            layer[:] = rng.normal(0, hidden**-0.5, layer.shape)
        class_counts = run_sums(counts, class_offsets)
        layers.class_bias[:, 0] = np.log(class_counts / class_counts.sum())
        layers.symbol_bias[:, 0] = np.log(
            counts / class_counts[offsets_to_run_ids(class_offsets)]
        )
        return network

    def layers(self, flat: np.ndarray) -> Layers:
        shapes = _parameter_shapes(self.classes, self.hidden)
        bounds = pairwise(lengths_to_offsets(list(map(math.prod, shapes))))
        return Layers(
            *(
                flat[start:stop].reshape(shape)
                for (start, stop), shape in zip(bounds, shapes)
            )
        )

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log-probability, conditioned on the preceding symbols in its document.

        Whole documents are packed into sequences that are processed as one batch. The hidden state carries over
        between windows, and finished sequences are dropped from the batch.
        """
        bounds = [
            offsets[[rows.start, rows.stop]]
            for rows in slice_by_size(offsets, len(symbols) // _BATCH_SEQUENCES)
        ]
        starts, ends = np.array(bounds).T
        state = np.zeros((len(starts), self.hidden), self.weights.dtype)
        log_probs = np.empty(len(symbols), self.weights.dtype)
        while len(starts):
            steps = int(
                np.clip(
                    (ends - starts).min(),
                    _BPTT_STEPS,
                    _BPTT_STEPS * max(_BATCH_SEQUENCES // len(starts), 1),
                )
            )
            positions = starts + np.arange(steps)[:, None]
            in_bounds = positions < ends
            states = self._advance(symbols[np.minimum(positions, ends) - 1], state)
            log_probs[positions[in_bounds]] = self._predict(
                states[in_bounds], symbols[positions[in_bounds]]
            )[0]
            is_active = starts + steps < ends
            starts = starts[is_active] + steps
            ends = ends[is_active]
            state = states[-1, is_active]
        return log_probs

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradient, truncated at the window start, and the final hidden state."""
        flat_grad, tape = np.zeros_like(self.weights), []
        layers = self.layers(self.weights)
        grads = self.layers(flat_grad)
        states = self._advance(inputs, state, tape)
        step_grads = self._predict(
            states.reshape(-1, self.hidden), targets.ravel(), grads
        )[1].reshape(states.shape)

        state_weights_t = np.ascontiguousarray(
            (layers.gate_state * _GATE_SLOPES).swapaxes(1, 2)
        )
        input_weights_t = np.ascontiguousarray(
            (layers.gate_input * _GATE_SLOPES).swapaxes(1, 2)
        )
        d_recurrent = 0
        d_gates = np.empty((3, *state.shape), flat_grad.dtype)
        ones = np.ones((1, len(state)), flat_grad.dtype)
        for step in reversed(range(len(inputs))):
            prev_state, gates, state_proj = tape[step]
            (update, reset, candidate), d_state = gates, step_grads[step] + d_recurrent
            d_candidate = d_state * update
            np.multiply(d_state, candidate - prev_state, out=d_gates[0])
            np.multiply(d_candidate, 1 - candidate * candidate, out=d_gates[2])
            np.multiply(d_gates[2], state_proj, out=d_gates[1])
            d_gates[:2] *= (gates[:2] > 0) & (gates[:2] < 1)
            grads.gate_bias[:] += ones @ d_gates
            grads.gate_input[:] += (
                layers.embedding.take(inputs[step], axis=0).T @ d_gates
            )
            step_grads[step] = sum(d_gates @ input_weights_t)

            d_gates[2] *= reset
            grads.gate_state[:] += prev_state.T @ d_gates
            d_recurrent = sum(d_gates @ state_weights_t, d_state - d_candidate)
            d_recurrent[inputs[step] == END_SYMBOL] = 0

        for layer_grad in (grads.gate_bias, grads.gate_input, grads.gate_state):
            layer_grad *= _GATE_SLOPES
        input_ids = inputs.ravel().astype(np.intp)
        for dim, d_input in enumerate(step_grads.reshape(-1, self.hidden).T):
            grads.embedding[:, dim] = np.bincount(
                input_ids, d_input, len(layers.embedding)
            )
        return flat_grad, states[-1]

    def _advance(
        self, inputs: np.ndarray, state: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return the hidden states for (step, sequence) inputs, saving activations to ``tape`` if given."""
        layers = self.layers(self.weights)
        input_proj = (
            layers.embedding @ layers.gate_input + layers.gate_bias
        ) * _GATE_SLOPES + _GATE_CENTERS
        state_weights = layers.gate_state * _GATE_SLOPES
        states = np.empty((len(inputs), *state.shape), state.dtype)
        for step, symbols in enumerate(inputs):
            prev_state = state.copy()
            prev_state[symbols == END_SYMBOL] = 0
            gates = input_proj.take(symbols, axis=1)
            state_proj = prev_state @ state_weights
            sigmoid_gates, candidate = gates[:2], gates[2]
            sigmoid_gates += state_proj[:2]
            sigmoid_gates.clip(0, 1, out=sigmoid_gates)
            candidate += gates[1] * state_proj[2]
            np.tanh(candidate, out=candidate)
            state = np.add(
                prev_state, gates[0] * (candidate - prev_state), out=states[step]
            )
            if tape is not None:
                tape.append((prev_state, gates, state_proj[2]))
        return states

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: Layers | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log-probabilities. Given ``grads``, also fill its output layers and return state gradients."""
        layers = self.layers(self.weights)
        target_classes = offsets_to_run_ids(self.classes).astype(np.int16)[targets]
        layer_grads = grads and (grads.class_weight, grads.class_bias)
        log_probs, d_states = _softmax(
            states, target_classes, layers.class_weight, layers.class_bias, layer_grads
        )
        for class_id, (start, stop) in enumerate(pairwise(self.classes.tolist())):
            if stop - start > 1:
                rows = np.flatnonzero(target_classes == class_id)
                class_slice = slice(start, stop)
                layer_grads = grads and (
                    grads.symbol_weight[class_slice],
                    grads.symbol_bias[class_slice],
                )
                weight = layers.symbol_weight[class_slice]
                bias = layers.symbol_bias[class_slice]
                symbol_log_probs, d_row_states = _softmax(
                    states.take(rows, axis=0),
                    targets[rows] - start,
                    weight,
                    bias,
                    layer_grads,
                )
                log_probs[rows] += symbol_log_probs
                if grads:
                    d_states[rows] += d_row_states
        return log_probs, d_states


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam."""

    def __init__(self, network: Network, rate: float):
        self.network = Network(network.classes, network.hidden, network.weights.copy())
        self.rate = rate
        self._mean = np.zeros_like(network.weights)
        self._square = np.zeros_like(network.weights)
        self._updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one epoch on concatenated documents. The last sequence wraps around to fill its final window."""
        batch_size = int(
            np.clip(len(symbols) // (_BPTT_STEPS * _MIN_UPDATES), 1, _BATCH_SEQUENCES)
        )
        seq_len = -(-len(symbols) // batch_size)
        state = np.zeros((batch_size, self.network.hidden), np.float32)
        for start in range(0, seq_len, _BPTT_STEPS):
            positions = np.arange(start, min(start + _BPTT_STEPS, seq_len))[
                :, None
            ] + seq_len * np.arange(batch_size)
            inputs = symbols.take(positions - 1, mode="wrap")
            targets = symbols.take(positions, mode="wrap")
            grad, state = self.network.gradient(inputs, targets, state)
            self._step(grad / positions.size)

    def _step(self, grad: np.ndarray) -> None:
        self._updates += 1
        self._mean += 0.1 * (grad - self._mean)
        self._square += 0.01 * (grad * grad - self._square)
        m_hat = self._mean / (1 - 0.9**self._updates)
        v_hat = self._square / (1 - 0.99**self._updates)
        self.network.weights[:] -= self.rate * m_hat / (np.sqrt(v_hat) + 1e-5)


def _parameter_shapes(class_offsets: np.ndarray, hidden: int) -> list[tuple[int, ...]]:
    n_symbols = int(class_offsets[-1])
    n_classes = len(class_offsets) - 1
    gate_shape = (3, hidden, hidden)
    output_shapes = [
        (n_classes, hidden),
        (n_classes, 1),
        (n_symbols, hidden),
        (n_symbols, 1),
    ]
    return [(n_symbols, hidden), gate_shape, gate_shape, (3, 1, hidden), *output_shapes]


def _softmax(
    states: np.ndarray,
    targets: np.ndarray,
    weight: np.ndarray,
    bias: np.ndarray,
    grads: tuple | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    logits = weight @ states.T
    logits += bias
    logits -= logits.max(axis=0)
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    target_logits = logits.take(target_indices)
    probs = np.exp(logits, out=logits)
    sum_exp = probs.sum(axis=0)
    log_probs = target_logits - np.log(sum_exp)
    if not grads:
        return log_probs, None
    probs *= 1 / sum_exp
    probs.ravel()[target_indices] -= 1
    grads[0][:], grads[1][:, 0] = probs @ states, probs.sum(axis=1)
    return log_probs, probs.T @ weight
