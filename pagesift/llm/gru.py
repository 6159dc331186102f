"""A GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

The input is a stream of symbols in which 0 marks the end of a text. That symbol is also the next text's first input
and resets the hidden state. Activations are laid out as ``[step, unit, batch]``, so each gate is contiguous in memory.
"""

import math
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from pagesift.llm.batches import sizes_to_offsets, iter_lockstep_windows

END = 0
WINDOW_STEPS = 32
_MOST_LANES, _LEAST_UPDATES = 256, 48
_LEARNING_RATE = 0.01
_MOMENTUM = 0.9
_SQUARE_MOMENTUM = 0.99


class RecurrentModel:
    """The GRU architecture. Weights are passed in as one flat vector, which makes them easy to update and average.

    Class ``c`` contains the symbols in ``[class_bounds[c], class_bounds[c + 1])``.
    """

    def __init__(self, class_bounds: np.ndarray, units: int):
        self._class_bounds = class_bounds
        self._units = units
        n_symbols = class_bounds[-1]
        n_classes = len(class_bounds) - 1
        self._class_of = np.repeat(
            np.arange(n_classes, dtype=np.int16), np.diff(class_bounds)
        )
        # The last column of the input and output projections is the bias, multiplied by a constant input of 1.
        self._shapes = {
            "embedding": (n_symbols, units),
            "from_input": (3 * units, units + 1),
            "from_state": (3 * units, units),
            "to_class": (n_classes, units + 1),
            "to_symbol": (n_symbols, units + 1),
        }

    def initial_weights(self, frequencies: np.ndarray, seed: int = 0) -> np.ndarray:
        """Initialize weights to predict the unigram ``frequencies``, so training only has to learn context."""
        weights = np.zeros(sum(map(math.prod, self._shapes.values())), np.float32)
        layers = self._layers(weights)
        rng = np.random.default_rng(seed)
        for layer in (layers.embedding, layers.from_input[:, :-1], layers.from_state):
            layer[:] = rng.normal(0, self._units**-0.5, layer.shape)
        class_freqs = np.add.reduceat(frequencies, self._class_bounds[:-1])
        layers.to_class[:, -1] = np.log(class_freqs / class_freqs.sum())
        layers.to_symbol[:, -1] = np.log(frequencies / class_freqs[self._class_of])
        return weights

    def log_likelihoods(
        self, weights: np.ndarray, symbols: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return each text's log-likelihood (natural log), carrying the hidden state across all of its windows."""
        layers = self._layers(weights)
        totals = np.zeros(len(bounds) - 1)
        longest_first = np.argsort(-np.diff(bounds), kind="stable")
        for batch in np.split(
            longest_first, range(2 * _MOST_LANES, len(totals), 2 * _MOST_LANES)
        ):
            state = self.zero_state(len(batch))
            for active, positions, mask in iter_lockstep_windows(
                bounds[batch], bounds[batch + 1], _MOST_LANES * WINDOW_STEPS
            ):
                states, _ = self._unroll(
                    layers, symbols[positions - 1], state[:, : len(active)]
                )
                state = states[-1]
                log_probs = self._predict(
                    layers, _flatten_with_bias(states), symbols[positions].ravel()
                )[0]
                totals[batch[active]] += log_probs.reshape(mask.shape).sum(
                    axis=0, dtype=np.float64, where=mask
                )
        return totals

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return one window's log-likelihood, gradient and final state. Backpropagation is truncated at ``state``."""
        gradient = np.zeros_like(weights)
        units = self._units
        layers = self._layers(weights)
        grads = self._layers(gradient)
        states, (embedded, cache) = self._unroll(layers, inputs, state)
        log_probs, d_output = self._predict(
            layers, _flatten_with_bias(states), targets.ravel(), grads
        )
        d_output = d_output.reshape(*inputs.shape, -1)[..., :units].transpose(0, 2, 1)

        d_next = 0
        d_gates = np.empty((len(inputs), 3 * units, inputs.shape[1]), weights.dtype)
        for step in reversed(range(len(inputs))):
            prev_state, update_gate, reset_gate, state_proj, candidate = cache[step]
            d_state = d_output[step] + d_next
            d_step_gates = d_gates[step]
            d_candidate = d_state * (1 - update_gate)
            d_step_gates[:units] = d_candidate * update_gate * (prev_state - candidate)
            d_step_gates[2 * units :] = d_candidate * (1 - candidate * candidate)
            d_candidate_proj = d_step_gates[2 * units :] * reset_gate
            d_step_gates[units : 2 * units] = (
                d_candidate_proj * state_proj * (1 - reset_gate)
            )
            d_step_gates[: 2 * units] *= 2
            d_state_proj = np.concatenate([d_step_gates[: 2 * units], d_candidate_proj])
            grads.from_state += d_state_proj @ prev_state.T
            d_next = (d_state * update_gate + layers.from_state.T @ d_state_proj) * (
                inputs[step] != END
            )

        grads.from_input += (d_gates @ embedded).sum(axis=0)
        d_embedded = (d_gates.transpose(0, 2, 1) @ layers.from_input[:, :units]).ravel()
        np.add.at(
            grads.embedding.ravel(),
            (inputs.reshape(-1, 1) * units + np.arange(units)).ravel(),
            d_embedded,
        )
        return log_probs.sum(), gradient, states[-1]

    def zero_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self._units, batch_size), np.float32)

    def _layers(self, weights: np.ndarray) -> SimpleNamespace:
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in self._shapes.values()])
        )
        return SimpleNamespace(
            **dict(zip(self._shapes, map(np.reshape, parts, self._shapes.values())))
        )

    def _unroll(
        self, layers: SimpleNamespace, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Run the forward pass, returning each step's hidden state and the activations cached for backpropagation."""
        units, cache = self._units, []
        embedded = np.ones((*inputs.shape, units + 1), layers.embedding.dtype)
        embedded[..., :units] = layers.embedding.take(inputs, axis=0)
        states = np.empty((len(inputs), *state.shape), embedded.dtype)
        state_mask = inputs != END
        for step, no_resets in enumerate(state_mask.all(axis=1)):
            prev_state = state if no_resets else state * state_mask[step]
            input_proj = layers.from_input @ embedded[step].T
            state_proj = layers.from_state @ prev_state
            gates = input_proj[: 2 * units]
            candidate = input_proj[2 * units :]
            gates += state_proj[: 2 * units]
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is much faster to compute.
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update_gate = gates[:units]
            reset_gate = gates[units:]
            candidate += reset_gate * state_proj[2 * units :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, update_gate * (prev_state - candidate), out=states[step]
            )
            cache.append(
                (
                    prev_state,
                    update_gate,
                    reset_gate,
                    state_proj[2 * units :],
                    candidate,
                )
            )
        return states, (embedded, cache)

    def _predict(
        self,
        layers: SimpleNamespace,
        states: np.ndarray,
        targets: np.ndarray,
        grads: SimpleNamespace | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return ``log P(class) + log P(symbol | class)`` for each target.

        If ``grads`` is given, write the output layers' gradients to it and also return the gradient of ``states``.
        """
        order = np.argsort(self._class_of[targets], kind="stable")
        states = states.take(order, axis=0)
        targets = targets[order]
        classes = self._class_of[targets]
        log_probs, d_states = _softmax(
            layers.to_class, states, classes, grads and grads.to_class
        )
        token_ranges = pairwise(sizes_to_offsets(np.bincount(classes)).tolist())
        for (class_start, class_stop), (start, stop) in zip(
            pairwise(self._class_bounds.tolist()), token_ranges
        ):
            if class_stop - class_start > 1 and stop > start:
                layer = layers.to_symbol[class_start:class_stop]
                grad = grads and grads.to_symbol[class_start:class_stop]
                symbol_log_probs, d_symbol_states = _softmax(
                    layer, states[start:stop], targets[start:stop] - class_start, grad
                )
                log_probs[start:stop] += symbol_log_probs
                if grads:
                    d_states[start:stop] += d_symbol_states
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], grads and d_states.take(inverse_order, axis=0)


class Trainer:
    """Trains a private copy of the weights using truncated backpropagation through time and Adam."""

    def __init__(self, model: RecurrentModel, weights: np.ndarray):
        self.weights, self.n_tokens = weights.copy(), 0
        self._model = model
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Batch the stream into equal-length sequences (the last wraps around) and update weights after each window."""
        batch_size = np.clip(
            len(symbols) // (WINDOW_STEPS * _LEAST_UPDATES), 1, _MOST_LANES
        )
        seq_len = math.ceil(len(symbols) / batch_size)
        state = self._model.zero_state(batch_size)
        for start in range(0, seq_len, WINDOW_STEPS):
            positions = (
                np.arange(batch_size) * seq_len
                + np.arange(start, min(start + WINDOW_STEPS, seq_len))[:, None]
            )
            inputs, targets = symbols.take([positions - 1, positions], mode="wrap")
            _, gradient, state = self._model.gradient(
                self.weights, inputs, targets, state
            )
            self._ascend(
                gradient / np.float32(batch_size * WINDOW_STEPS),
                _LEARNING_RATE * (batch_size / _MOST_LANES) ** 0.25,
            )
        self.n_tokens += len(symbols)

    def _ascend(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._updates += 1
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._square += (1 - _SQUARE_MOMENTUM) * (gradient * gradient - self._square)
        step_size = (
            learning_rate
            * math.sqrt(1 - _SQUARE_MOMENTUM**self._updates)
            / (1 - _MOMENTUM**self._updates)
        )
        self.weights += (
            np.float32(step_size) * self._mean / (np.sqrt(self._square) + 1e-4)
        )


def _flatten_with_bias(states: np.ndarray) -> np.ndarray:
    """Flatten the states to ``[token, unit]`` and append a column of ones for the bias."""
    steps, units, batch_size = states.shape
    rows = np.ones((steps, batch_size, units + 1), states.dtype)
    rows[..., :units] = states.transpose(0, 2, 1)
    return rows.reshape(-1, units + 1)


def _softmax(
    layer: np.ndarray, states: np.ndarray, targets: np.ndarray, grad: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the log-probability of each target.

    If ``grad`` is given, write the layer's gradient to it and also return the gradient of ``states``.
    """
    logits = layer @ states.T
    target_indices = targets.astype(np.intp) * len(states) + np.arange(len(states))
    logits -= logits.max(axis=0)
    target_logits = logits.take(target_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if grad is None:
        return target_logits - np.log(sum_exp), None
    logits *= -1 / sum_exp
    logits.ravel()[target_indices] += 1
    np.matmul(logits, states, out=grad)
    return target_logits - np.log(sum_exp), logits.T @ layer
