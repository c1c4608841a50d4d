"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

The network predicts integer unit ids. Unit ``u`` is member ``u % class_size`` of class ``u // class_size``,
so a prediction costs two small softmaxes. Texts are batched into parallel sequences (lanes), and the
last axis of every hidden state is the batch axis.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import prod

import numpy as np

from tidetable.llm.arrays import counts_to_bounds, run_bounds

END_TOKEN_ID = 0
"""The end-of-text unit id. As an input, it resets the hidden state to zero for the next text."""

MAX_LANES = 256
MIN_UPDATES = 64
SCORING_WINDOW = 32
LOGIT_LIMIT = 40


@dataclass(frozen=True)
class GruShape:
    """The layer dimensions of a GRU."""

    n_classes: int = 40
    class_size: int = 40
    embedding: int = 12
    hidden: int = 16

    @property
    def n_units(self) -> int:
        """The size of the network's vocabulary."""
        return self.n_classes * self.class_size

    def split(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector into views of the embedding, input, recurrent, class and member weights."""
        shapes = self._shapes()
        bounds = counts_to_bounds(list(map(prod, shapes)))
        return [
            vector[start:end].reshape(shape)
            for (start, end), shape in zip(pairwise(bounds), shapes)
        ]

    def initial_weights(self, unit_counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Initialize weights with unigram output biases and update gate biases that span many time scales."""
        rng = np.random.default_rng(seed)
        vector = np.zeros(sum(map(prod, self._shapes())), np.float32)
        embeddings, w_input, w_recurrent, w_class, w_member = self.split(vector)
        for weights, scale in ((embeddings, 0.3), (w_input, 0.3), (w_recurrent, 0.1)):
            weights[:] = rng.normal(0, scale, weights.shape)
        w_input[: self.hidden, -1] = np.linspace(-1, 3, self.hidden)
        counts = unit_counts.reshape(self.n_classes, self.class_size)
        w_class[-1] = np.log(counts.sum(axis=1) / counts.sum())
        w_member[:, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return vector

    def _shapes(self) -> list[tuple[int, ...]]:
        # The input, class and member layers take an extra constant input of 1, whose weights are the biases.
        return [
            (self.n_units, self.embedding),
            (3 * self.hidden, self.embedding + 1),
            (3 * self.hidden, self.hidden),
            (self.hidden + 1, self.n_classes),
            (self.n_classes, self.hidden + 1, self.class_size),
        ]


class Gru:
    """A GRU whose weight matrices are views of one flat parameter vector."""

    def __init__(self, shape: GruShape, weights: np.ndarray) -> None:
        self.shape, self.weights = shape, weights
        self.embeddings, self.inputs, self.recurrent, self.classes, self.members = (
            shape.split(weights)
        )

    def blank_state(self, batch_size: int) -> np.ndarray:
        """Return the all-zero initial hidden state."""
        return np.zeros((self.shape.hidden, batch_size), self.weights.dtype)

    def train(
        self,
        units: np.ndarray,
        accumulator: np.ndarray,
        window: int,
        learning_rate: float,
    ) -> None:
        """Train on concatenated texts with Adagrad, updating the squared-gradient ``accumulator`` in place.

        Uses truncated backpropagation through time: the hidden state carries across windows, but gradients do not.
        """
        batch_size = int(np.clip(len(units) // (window * MIN_UPDATES), 1, MAX_LANES))
        padded = np.pad(
            units, (1, -len(units) % batch_size), constant_values=END_TOKEN_ID
        )
        is_valid = np.arange(len(padded) - 1) < len(units)
        inputs, targets, mask = (
            values.reshape(batch_size, -1).T
            for values in (padded[:-1], padded[1:], is_valid)
        )
        state = self.blank_state(batch_size)
        for start in range(0, len(inputs), window):
            steps = slice(start, start + window)
            forward = ForwardPass(self, state, inputs[steps], targets[steps])
            gradient = forward.gradient(mask[steps])
            accumulator += gradient * gradient
            self.weights -= learning_rate * gradient / np.sqrt(accumulator)
            state = forward.last_state

    def log_likelihoods(self, units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each text, batching texts of similar length together."""
        lengths = np.diff(bounds)
        totals = np.zeros(len(bounds) - 1)
        inputs = np.pad(units, (1, 0), constant_values=END_TOKEN_ID)
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), MAX_LANES):
            batch = longest_first[batch_start : batch_start + MAX_LANES]
            state = self.blank_state(len(batch))
            for start in range(0, lengths[batch[0]], SCORING_WINDOW):
                batch = batch[lengths[batch] > start]
                steps = np.arange(start, start + SCORING_WINDOW)[:, None]
                indices = bounds[batch] + np.minimum(steps, lengths[batch] - 1)
                forward = ForwardPass(
                    self, state[:, : len(batch)], inputs[indices], units[indices]
                )
                totals[batch] += forward.log_probabilities().sum(
                    0, np.float64, where=steps < lengths[batch]
                )
                state = forward.last_state
        return totals


class ForwardPass:
    """A forward pass over one window of a batch, with activations cached for scoring or backpropagation."""

    def __init__(
        self, network: Gru, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> None:
        self._network = network
        self._inputs = np.ascontiguousarray(inputs, np.intp)
        self._recur(state)
        self._predict(targets.ravel())

    @property
    def last_state(self) -> np.ndarray:
        """The final hidden state, which initializes the next window."""
        return self._states[-1]

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target, with shape (steps, batch size)."""
        rows = np.arange(len(self._order))
        log_probs = np.empty(len(rows), self._states.dtype)
        log_probs[self._order] = sum(
            np.log(exps[rows, labels] / total)
            for exps, total, labels in self._softmaxes
        )
        return log_probs.reshape(self._inputs.shape)

    def gradient(self, mask: np.ndarray) -> np.ndarray:
        """Return the flat weight gradient of the negative log-likelihood, summed over targets where ``mask`` is set."""
        network = self._network
        grad = np.zeros_like(self._network.weights)
        d_embeddings, dw_input, dw_recurrent, dw_class, dw_member = network.shape.split(
            grad
        )
        d_input_proj, d_state_proj = self._gate_errors(
            self._state_errors(mask.ravel(), dw_class, dw_member)
        )
        dw_recurrent[:] = (d_state_proj @ self._before.swapaxes(1, 2)).sum(axis=0)
        dw_input[:] = (d_input_proj @ self._embedded).sum(axis=0)
        for column, d_column in enumerate(
            (network.inputs[:, :-1].T @ d_input_proj).swapaxes(0, 1)
        ):
            d_embeddings[:, column] = np.bincount(
                self._inputs.ravel(), d_column.ravel(), len(d_embeddings)
            )
        return grad

    def _recur(self, state: np.ndarray) -> None:
        network = self._network
        hidden = self._network.shape.hidden
        self._embedded = _with_ones(network.embeddings).take(self._inputs, axis=0)
        self._gates = network.inputs @ self._embedded.swapaxes(1, 2)
        self._continues = (self._inputs != END_TOKEN_ID).astype(state.dtype)
        self._recalled = np.empty_like(self._gates)
        self._before, self._states = np.empty(
            (2, len(self._inputs), *state.shape), state.dtype
        )
        steps = zip(
            self._gates, self._recalled, self._continues, self._before, self._states
        )
        for gates, state_proj, state_mask, prev_state, next_state in steps:
            np.multiply(state, state_mask, out=prev_state)
            np.dot(network.recurrent, prev_state, out=state_proj)
            update_and_reset = gates[: 2 * hidden]
            candidate = gates[2 * hidden :]
            update_and_reset += state_proj[: 2 * hidden]
            _sigmoid_in_place(update_and_reset)
            candidate += update_and_reset[hidden:] * state_proj[2 * hidden :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate,
                update_and_reset[:hidden] * (prev_state - candidate),
                out=next_state,
            )

    def _predict(self, targets: np.ndarray) -> None:
        """Compute the class and member softmaxes for every target, sorted by target class."""
        network = self._network
        self._order = np.argsort(targets, kind="stable")
        self._classes, member_ids = np.divmod(
            targets[self._order], network.shape.class_size
        )
        self._outputs = (
            _with_ones(self._states.swapaxes(1, 2))
            .reshape(len(targets), -1)
            .take(self._order, axis=0)
        )
        member_logits = np.empty(
            (len(targets), network.shape.class_size), self._states.dtype
        )
        for class_id, rows in self._class_rows():
            np.dot(
                self._outputs[rows], network.members[class_id], out=member_logits[rows]
            )
        self._softmaxes = [
            (*_odds_and_total(self._outputs @ network.classes), self._classes),
            (*_odds_and_total(member_logits), member_ids),
        ]

    def _class_rows(self) -> Iterator[tuple[int, slice]]:
        bounds = run_bounds(self._classes)
        return zip(
            self._classes[bounds[:-1]].tolist(),
            map(slice, bounds[:-1].tolist(), bounds[1:].tolist()),
        )

    def _state_errors(
        self, mask: np.ndarray, dw_class: np.ndarray, dw_member: np.ndarray
    ) -> np.ndarray:
        """Backpropagate through the softmaxes to the hidden states, filling in ``dw_class`` and ``dw_member``."""
        network = self._network
        loss_mask = mask[self._order].astype(self._states.dtype)
        d_class, d_member = logit_grads = [
            exps * (loss_mask / total)[:, None] for exps, total, _ in self._softmaxes
        ]
        for d_logits, (_, _, labels) in zip(logit_grads, self._softmaxes):
            d_logits[np.arange(len(loss_mask)), labels] -= loss_mask
        np.dot(self._outputs.T, d_class, out=dw_class)
        d_outputs = d_class @ network.classes[:-1].T
        for class_id, rows in self._class_rows():
            np.dot(self._outputs[rows].T, d_member[rows], out=dw_member[class_id])
            d_outputs[rows] += d_member[rows] @ network.members[class_id, :-1].T
        d_states = np.empty_like(d_outputs)
        d_states[self._order] = d_outputs
        return np.ascontiguousarray(
            d_states.reshape(*self._inputs.shape, -1).swapaxes(1, 2)
        )

    def _gate_errors(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time and return the gradients of the gates' input and state projections."""
        n_steps, hidden, batch_size = d_states.shape
        update, reset, candidate = np.split(self._gates, 3, axis=1)
        d_candidate = (1 - update) * (1 - candidate * candidate)
        d_update = (self._before - candidate) * update * (1 - update)
        d_candidate_proj = d_candidate * reset
        d_reset = d_candidate_proj * self._recalled[:, 2 * hidden :] * (1 - reset)
        d_state_proj = np.stack([d_update, d_reset, d_candidate_proj], axis=1)
        d_prev_state = 0
        w_recurrent_t = self._network.recurrent.T
        for step in reversed(range(n_steps)):
            d_state = d_states[step]
            d_state += d_prev_state
            d_state_proj[step] *= d_state
            d_prev_state = d_state * update[step] + w_recurrent_t @ d_state_proj[
                step
            ].reshape(-1, batch_size)
            d_prev_state *= self._continues[step]
        d_input_proj = d_state_proj.copy()
        d_input_proj[:, 2] = d_candidate * d_states
        return d_input_proj.reshape(n_steps, -1, batch_size), d_state_proj.reshape(
            n_steps, -1, batch_size
        )


def _with_ones(values: np.ndarray) -> np.ndarray:
    extended = np.ones((*values.shape[:-1], values.shape[-1] + 1), values.dtype)
    extended[..., :-1] = values
    return extended


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _odds_and_total(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    exps = np.exp(np.clip(logits, -LOGIT_LIMIT, LOGIT_LIMIT, out=logits), out=logits)
    return exps, exps @ np.ones(exps.shape[1], exps.dtype)
