"""A character-level bidirectional LSTM with CRF transitions, in NumPy.

Two LSTMs read a window of text, one from each end. Their states score the labels
of each character, and a linear-chain CRF weighs how labels follow each other.
``fit_tagger`` maximises the likelihood of labelled windows, and ``find_spans``
takes the best label sequence of each window. Both work on many windows at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

UNITS = 12
# Characters with a class of their own; digits, capitals, other letters and the rest share one each.
_MARKS = "@.-+()_%:/=\"' \n,"
_N_CLASSES = len(_MARKS) + 4
_CLASS = np.full(0x110000, _N_CLASSES - 2, dtype=np.uint8)
_CLASS[:128] = _N_CLASSES - 1
_CLASS[0x30:0x3A] = _N_CLASSES - 4
_CLASS[0x41:0x5B] = _N_CLASSES - 3
_CLASS[0x61:0x7B] = _N_CLASSES - 2
_CLASS[[ord(c) for c in _MARKS]] = np.arange(len(_MARKS))
PADDING = int(_CLASS[ord("\n")])


def character_classes(text: str) -> np.ndarray:
    """Class of each code point."""
    return _CLASS[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]


@dataclass
class Tagger:
    """Weights. The first axis of all but the last two is the reading direction; label 0 is no span.

    Gates come in the order new content, enter, stay, leave.
    """

    inputs: np.ndarray  # direction, gate, character class, unit
    recurrent: np.ndarray  # direction, gate, unit before, unit
    outputs: np.ndarray  # direction, unit, label
    bias: np.ndarray
    follows: np.ndarray  # label, next label

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias, self.follows]


def _read(model: Tagger, classes: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Label scores (place, window, label) of windows given as (place, window); ``keep`` collects what training needs."""
    length, n = classes.shape
    units = model.recurrent.shape[-1]
    state, cell = np.zeros((2, 1, n, units), dtype=np.float32), np.zeros((2, n, units), dtype=np.float32)
    gates, seen = np.empty((2, 2, 4, n, units), dtype=np.float32)
    scores = np.empty((length, n, len(model.bias)), dtype=np.float32)
    scores[:] = model.bias
    for t in range(length):
        np.matmul(state, model.recurrent, out=gates)
        model.inputs[0].take(classes[t], axis=1, out=seen[0], mode="clip")
        model.inputs[1].take(classes[length - 1 - t], axis=1, out=seen[1], mode="clip")
        gates += seen
        # One tanh serves all gates, as a sigmoid is (1 + tanh(x / 2)) / 2; the weights take up the inner half.
        np.tanh(gates, out=gates)
        gates[:, 1:] += 1
        if keep is not None:
            keep.append([gates.copy(), cell.copy(), state[:, 0].copy()])
        cell *= gates[:, 2]
        gates[:, 0] *= gates[:, 1]
        cell += gates[:, 0]
        cell *= 0.5
        np.tanh(cell, out=state[:, 0])
        if keep is not None:
            keep[-1].append(state[:, 0].copy())
        state[:, 0] *= gates[:, 3]
        found = np.matmul(state[:, 0], model.outputs)
        scores[t] += found[0]
        scores[length - 1 - t] += found[1]
    return scores


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _gradients(model: Tagger, classes: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean negative log-likelihood per character, and its gradient for each parameter."""
    length, n = classes.shape
    steps: list = []
    scores = _read(model, classes, steps)
    follows, n_labels = model.follows, len(model.bias)

    # Forward and backward sums of the chain give the expected labels and transitions.
    ahead, back = scores.copy(), np.zeros_like(scores)
    for t in range(1, length):
        ahead[t] += _log_sum(ahead[t - 1][:, :, None] + follows, 1)
    for t in range(length - 2, -1, -1):
        back[t] = _log_sum(follows + (scores[t + 1] + back[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    known = np.eye(n_labels, dtype=np.float32)[labels]
    wrong = np.exp(ahead + back - total[:, None]) - known
    moves = np.exp(ahead[:-1, :, :, None] + follows + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
    np.subtract.at(moves, (labels[:-1], labels[1:]), 1)
    loss = total.sum() - (scores * known).sum() - follows[labels[:-1], labels[1:]].sum()

    # Then back through both LSTMs.
    d_inputs, d_recurrent, d_outputs = (np.zeros_like(p) for p in (model.inputs, model.recurrent, model.outputs))
    d_state, d_cell = (np.zeros_like(steps[0][1]) for _ in range(2))
    for t in range(length - 1, -1, -1):
        gates, before, state, bent = steps[t]
        fresh, enter, stay, leave = gates.swapaxes(0, 1)
        error = np.stack([wrong[t], wrong[length - 1 - t]])
        d_outputs += np.matmul((leave * bent).swapaxes(1, 2), error)
        d_state = d_state + np.matmul(error, model.outputs.swapaxes(1, 2))
        d_cell = d_cell + d_state * leave * (1 - bent * bent)
        d_sums = np.stack([d_cell * enter / 2, d_cell * fresh / 2, d_cell * before / 2, d_state * bent], axis=1)
        bend = np.stack([fresh, enter - 1, stay - 1, leave - 1], axis=1)
        d_gates = d_sums * (1 - bend * bend)
        for way, seen in enumerate((classes[t], classes[length - 1 - t])):
            d_inputs[way] += np.matmul(np.eye(_N_CLASSES, dtype=np.float32)[seen].T, d_gates[way])
        d_recurrent += np.matmul(state[:, None].swapaxes(2, 3), d_gates)
        d_state, d_cell = np.matmul(d_gates, model.recurrent.swapaxes(2, 3)).sum(axis=1), d_cell * stay / 2
    size = length * n
    return float(loss) / size, [g / size for g in (d_inputs, d_recurrent, d_outputs, wrong.sum(axis=(0, 1)), moves)]


def fit_tagger(batches: Sequence[tuple[np.ndarray, np.ndarray]], n_labels: int, units: int = UNITS, rate: float = 0.02, seed: int = 1) -> Tagger:
    """Learn from batches of (classes, labels), both (place, window), with one Adam step each."""
    rng = np.random.default_rng(seed)

    def weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.15, shape).astype(np.float32)

    model = Tagger(weights(2, 4, _N_CLASSES, units), weights(2, 4, units, units), weights(2, units, n_labels), weights(n_labels), weights(n_labels, n_labels))
    model.inputs[:, 2] += 0.5  # remember at first
    mean, spread = ([np.zeros_like(p) for p in model.parameters()] for _ in range(2))
    for step, (classes, labels) in enumerate(batches, 1):
        _, gradients = _gradients(model, classes, labels)
        size = min(1.0, 0.25 / max(1e-9, float(np.sqrt(sum((g * g).sum() for g in gradients)))))
        now = rate * (1 - 0.95 * step / len(batches))
        for p, g, m, v in zip(model.parameters(), gradients, mean, spread):
            m += 0.1 * (g * size - m)
            v += 0.01 * ((g * size) ** 2 - v)
            p -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def find_spans(model: Tagger, classes: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """Spans of the best label sequences: (window, first place, end, label, score).

    The score is the log-odds of the span's labels against no span in its place.
    """
    scores = _read(model, classes)
    follows = model.follows
    # A span gains at most its margins plus this much per character from the transitions, so most windows hold none for certain.
    inside = follows[1:, 1:].max() - follows[0, 0]
    around = follows[0, 1:].max() + follows[1:, 0].max() - 2 * follows[0, 0]
    edge = max(follows[0, 1:].max(), follows[1:, 0].max()) - follows[0, 0]
    gain = max(inside, around, edge, 0)
    some = np.flatnonzero(np.any([(scores[:, :, k] + gain > scores[:, :, 0]).any(axis=0) for k in range(1, len(model.bias))], axis=0))
    if not len(some):
        return []
    scores = scores[:, some]
    best, came = scores[0], np.zeros(scores.shape, dtype=np.int8)
    for t in range(1, len(scores)):
        ways = best[:, :, None] + follows
        came[t] = ways.argmax(axis=1)
        best = ways.max(axis=1) + scores[t]
    labels = np.empty(scores.shape[:2], dtype=np.int8)
    labels[-1] = best.argmax(axis=1)
    each = np.arange(len(some))
    for t in range(len(scores) - 1, 0, -1):
        labels[t - 1] = came[t, each, labels[t]]
    out = []
    padded = np.pad(labels, ((1, 1), (0, 0)))
    for w in np.flatnonzero(labels.any(axis=0)):
        edges = np.flatnonzero(np.diff(padded[:, w]))
        for a, b in zip(edges, edges[1:]):
            label = int(labels[a, w])
            if label:
                odds = (scores[a:b, w, label] - scores[a:b, w, 0]).sum() + (b - a - 1) * (follows[label, label] - follows[0, 0])
                odds += (follows[0, label] - follows[0, 0]) * (a > 0) + (follows[label, 0] - follows[0, 0]) * (b < len(labels))
                out.append((int(some[w]), int(a), int(b), label, float(odds)))
    return out
