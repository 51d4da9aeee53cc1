"""A small gated recurrent network with a class-factored softmax, run within a single task.

Token ``t`` is word ``t % class_size`` of class ``t // class_size``, and its probability is
P(class) * P(word | class). A step therefore costs two small softmaxes instead of one over the whole
vocabulary. Sequences are batched, one per lane; a window is a range of time steps across all lanes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# End-of-document token. As an input it starts the next document and resets the hidden state.
END = 0
_PADDING = -1

# Logits are clipped to this bound, so that their exponentials neither overflow nor underflow.
_MAX_LOGIT = 30.0

# Sized so that a batch's logits stay in CPU cache between the forward and backward passes.
_TARGET_BATCH_SIZE = 1024


@dataclass(frozen=True)
class GruSettings:
    """Network dimensions and training hyperparameters."""

    hidden: int = 16
    n_classes: int = 64
    class_size: int = 64
    lanes: int = 512
    window: int = 16
    learning_rate: float = 0.01
    seed: int = 42

    @property
    def n_tokens(self) -> int:
        return self.n_classes * self.class_size

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """Shapes of the embedding, input and state weights, then both output layers with biases."""
        gate_shape = (3 * self.hidden, self.hidden)
        class_shape = (self.hidden + 1, self.n_classes)
        word_shape = (self.n_classes, self.hidden + 1, self.class_size)
        return [
            (self.n_tokens, self.hidden),
            gate_shape,
            gate_shape,
            class_shape,
            word_shape,
        ]


class _ForwardCache(NamedTuple):
    """Forward activations of one window. All but ``embedded`` are indexed by (step, unit, lane)."""

    embedded: np.ndarray
    before: np.ndarray
    recurrent: np.ndarray
    gates: np.ndarray
    states: np.ndarray


def _log_softmax_at(
    logits: np.ndarray, targets: np.ndarray, compute_grad: bool
) -> np.ndarray:
    """Return the log probability of each row's target.

    ``logits`` is always overwritten, and holds the loss gradient if ``compute_grad`` is set.
    """
    flat_logits = logits.reshape(-1)
    target_idx = np.arange(0, len(flat_logits), logits.shape[1]) + targets
    target_logits = flat_logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=flat_logits).take(
        target_idx
    )
    sum_exp = np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype)
    if compute_grad:
        logits *= (1 / sum_exp)[:, None]
        flat_logits[target_idx] -= 1
    return target_logits - np.log(sum_exp)


class _Adam:
    """Adam optimizer that updates a weight vector in place. Moments are stored as decayed sums."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights = weights
        self.rate = learning_rate
        self.n_steps = 0
        self.sums, self.squares = np.zeros((2, len(weights)), weights.dtype)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one weight update. ``gradient`` is overwritten."""
        self.n_steps += 1
        self.sums *= 0.9
        self.sums += gradient
        self.squares *= 0.99
        self.squares += np.square(gradient, out=gradient)
        update = np.sqrt(self.squares, out=gradient)
        update += 0.01
        np.divide(self.sums, update, out=update)
        update *= (
            self.rate * math.sqrt(1 - 0.99**self.n_steps) / (1 - 0.9**self.n_steps)
        )
        self.weights -= update


class Gru:
    """A GRU language model whose layers are views of one flat ``weights`` vector."""

    def __init__(self, settings: GruSettings, weights: np.ndarray):
        self.settings, self.weights = settings, weights
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in settings.shapes])[:-1]
        )
        layers = map(np.reshape, parts, settings.shapes)
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.to_class,
            self.to_word,
        ) = layers

    @classmethod
    def from_counts(cls, settings: GruSettings, counts: np.ndarray) -> Gru:
        """Create an untrained network that predicts the smoothed unigram distribution."""
        model = cls(
            settings, np.zeros(sum(map(math.prod, settings.shapes)), np.float32)
        )
        rng = np.random.default_rng(settings.seed)
        for layer in (model.embedding, model.from_input, model.from_state):
            layer[:] = rng.normal(0, settings.hidden**-0.5, layer.shape)
        by_class = counts.reshape(settings.n_classes, settings.class_size) + 1e-6
        model.to_class[-1] = np.log(by_class.sum(axis=1) / by_class.sum())
        model.to_word[:, -1] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        return model

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        n_hidden = self.settings.hidden
        embedded = self.embedding.take(inputs, axis=0)
        gates = self.from_input @ embedded.transpose(0, 2, 1)
        recurrent = np.empty_like(gates)
        prev_states, states = np.empty((2, len(inputs), *state.shape), gates.dtype)
        for step, state_mask in enumerate((inputs != END).astype(gates.dtype)):
            state = np.multiply(state, state_mask, out=prev_states[step])
            state_proj = np.matmul(self.from_state, state, out=recurrent[step])
            sigmoids = gates[step, : 2 * n_hidden]
            candidate = gates[step, 2 * n_hidden :]
            sigmoids += state_proj[: 2 * n_hidden]
            np.tanh(sigmoids, out=sigmoids)
            sigmoids += 1
            sigmoids *= 0.5
            candidate += sigmoids[n_hidden:] * state_proj[2 * n_hidden :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, sigmoids[:n_hidden] * (state - candidate), out=states[step]
            )
        return _ForwardCache(embedded, prev_states, recurrent, gates, states)

    def _backward(
        self, inputs: np.ndarray, cache: _ForwardCache, d_states: np.ndarray, grads: Gru
    ) -> None:
        """Accumulate gradients in ``grads``, truncating backpropagation at the window start."""
        n_hidden = self.settings.hidden
        d_embedded = np.empty_like(cache.states)
        d_state = 0
        d_gates = np.empty_like(cache.gates[0])
        d_update, d_reset, d_candidate = d_gates.reshape(3, n_hidden, -1)
        state_mask = (inputs != END).astype(d_gates.dtype)
        for step in reversed(range(len(inputs))):
            update, reset, candidate = cache.gates[step].reshape(3, n_hidden, -1)
            d_state = d_state + d_states[step]
            d_new = d_state * (1 - update)
            np.multiply(d_new, 1 - candidate * candidate, out=d_candidate)
            np.multiply(
                d_new * update, 2 * (cache.before[step] - candidate), out=d_update
            )
            d_state_proj = d_candidate * reset
            np.multiply(
                d_state_proj * cache.recurrent[step, 2 * n_hidden :],
                2 - 2 * reset,
                out=d_reset,
            )
            grads.from_input += d_gates @ cache.embedded[step]
            np.matmul(self.from_input.T, d_gates, out=d_embedded[step])
            d_candidate[:] = d_state_proj
            grads.from_state += d_gates @ cache.before[step].T
            d_state = (d_state * update + self.from_state.T @ d_gates) * state_mask[
                step
            ]
        flat_idx = inputs[:, None, :] * n_hidden + np.arange(n_hidden)[:, None]
        np.add.at(
            grads.embedding.reshape(-1), flat_idx.reshape(-1), d_embedded.reshape(-1)
        )

    def _predict(
        self, features: np.ndarray, targets: np.ndarray, grads: Gru | None
    ) -> np.ndarray:
        """Return the log probabilities of ``targets``, which are sorted by class.

        Each row of ``features`` is a hidden state followed by a 1 for the bias. If ``grads`` is
        given, the output layers' gradients are added to it and ``features`` is overwritten with
        the hidden states' gradients.
        """
        classes, words = np.divmod(targets, self.settings.class_size)
        bounds = [
            0,
            *(np.flatnonzero(classes[1:] != classes[:-1]) + 1).tolist(),
            len(targets),
        ]
        groups = [
            (int(classes[start]), slice(start, end)) for start, end in pairwise(bounds)
        ]
        class_logits = features @ self.to_class
        log_p = _log_softmax_at(class_logits, classes, grads is not None)
        word_logits = np.empty((len(targets), self.settings.class_size), features.dtype)
        for class_id, rows in groups:
            np.dot(features[rows], self.to_word[class_id], out=word_logits[rows])
        log_p += _log_softmax_at(word_logits, words, grads is not None)
        if grads is not None:
            grads.to_class += features.T @ class_logits
            for class_id, rows in groups:
                grads.to_word[class_id] += np.dot(features[rows].T, word_logits[rows])
                np.dot(word_logits[rows], self.to_word[class_id].T, out=features[rows])
            features += class_logits @ self.to_class.T
        return log_p

    def run_window(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        grads: Gru | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each target's natural log probability (0 for padding) and the final hidden state.

        The gradient of the total negative log-likelihood is added to ``grads``, if given.
        """
        n_hidden = self.settings.hidden
        cache = self._forward(inputs, state)
        # Padding maps to class -1, so it sorts first.
        classes = (targets.reshape(-1) // self.settings.class_size).astype(np.int16)
        order = np.argsort(classes, kind="stable")
        n_padding = np.count_nonzero(classes < 0)
        features = np.ones((*targets.shape, n_hidden + 1), self.weights.dtype)
        features[:, :, :n_hidden] = cache.states.transpose(0, 2, 1)
        features = features.reshape(-1, n_hidden + 1).take(order, axis=0)

        log_p = np.zeros(targets.size)
        for start in range(n_padding, targets.size, _TARGET_BATCH_SIZE):
            rows = slice(start, start + _TARGET_BATCH_SIZE)
            log_p[order[rows]] = self._predict(
                features[rows], targets.take(order[rows]), grads
            )

        if grads is not None:
            features[:n_padding] = 0
            inverse_order = np.empty_like(order)
            inverse_order[order] = np.arange(len(order))
            d_states = features.take(inverse_order.reshape(targets.shape), axis=0)[
                :, :, :n_hidden
            ]
            self._backward(inputs, cache, d_states.transpose(0, 2, 1).copy(), grads)
        return log_p.reshape(targets.shape), cache.states[-1]

    def log_likelihoods(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document ``tokens[bounds[i]:bounds[i + 1]]``.

        Every document ends in ``END`` and has its own lane, whose state carries across windows.
        """
        totals = np.zeros(len(bounds) - 1)
        active, offset = np.arange(len(totals)), 0
        state = np.zeros((self.settings.hidden, len(active)), self.weights.dtype)
        while len(active):
            starts = bounds[active] + offset
            stops = bounds[active + 1]
            steps = math.ceil(self.settings.lanes * self.settings.window / len(active))
            steps = min(steps, (stops - starts).max())
            positions = starts + np.arange(steps)[:, None]
            targets = np.where(
                positions < stops, tokens.take(positions, mode="clip"), _PADDING
            )
            log_p, state = self.run_window(
                tokens.take(positions - 1, mode="wrap"), targets, state
            )
            totals[active] += log_p.sum(axis=0)
            unfinished = starts + steps < stops
            active = active[unfinished]
            state = state.compress(unfinished, 1)
            offset = offset + steps
        return totals

    def train(self, streams: Iterable[np.ndarray]) -> int:
        """Train for one epoch on token streams of whole documents, and return the token count.

        Each stream is split into equal-length lanes, with one Adam step per window.
        """
        settings, n_tokens = self.settings, 0
        grads = Gru(settings, np.zeros_like(self.weights))
        optimizer = _Adam(self.weights, settings.learning_rate)
        for tokens in streams:
            n_tokens += len(tokens)
            lanes = min(settings.lanes, math.ceil(len(tokens) / settings.window**2))
            padding = (0, -len(tokens) % lanes)
            inputs = np.pad(np.roll(tokens, 1), padding).reshape(lanes, -1).T.copy()
            targets = (
                np.pad(tokens, padding, constant_values=_PADDING)
                .reshape(lanes, -1)
                .T.copy()
            )
            state = np.zeros((settings.hidden, lanes), self.weights.dtype)
            for start in range(0, len(inputs), settings.window):
                window = slice(start, start + settings.window)
                # Reset to a small epsilon so the moments of unused weights don't become subnormal.
                grads.weights.fill(1e-12)
                _, state = self.run_window(
                    inputs[window], targets[window], state, grads
                )
                optimizer.step(grads.weights)
        return n_tokens
