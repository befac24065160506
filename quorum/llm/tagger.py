"""A character tagger: bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

HIDDEN = 16
# Letters by case, digits, and the punctuation that personal data is written with.
_PUNCTUATION = " @.+-_%()/:;,='\"#&<>\n"
SYMBOLS = 4 + len(_PUNCTUATION)


def read_symbols(text: str) -> np.ndarray:
    """A small integer for each character."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return _symbol[np.minimum(points, 128)]


_symbol = np.zeros(129, np.int8)
for _i in range(128):
    _c = chr(_i)
    _symbol[_i] = 1 if _c.islower() else 2 if _c.isupper() else 3 if _c.isdigit() else 4 + _PUNCTUATION.find(_c) if _c in _PUNCTUATION else 0


class Tagger(NamedTuple):
    """Weights; the first axis of the LSTM's ones is the direction."""

    inputs: np.ndarray  # direction, symbol, 4 * hidden
    recurrent: np.ndarray  # direction, hidden, 4 * hidden
    output: np.ndarray  # 2 * hidden, tag
    bias: np.ndarray  # tag
    transitions: np.ndarray  # tag before, tag


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(model: Tagger, x: np.ndarray, direction: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """States, cells and gates for each step of symbols ``x`` (step, row)."""
    steps, rows = x.shape
    h, c = np.zeros((steps + 1, rows, HIDDEN), np.float32), np.zeros((steps + 1, rows, HIDDEN), np.float32)
    gates = np.empty((steps, rows, 4 * HIDDEN), np.float32)
    for t in range(steps):
        z = model.inputs[direction][x[t]] + h[t] @ model.recurrent[direction]
        gates[t, :, : 3 * HIDDEN] = _sigmoid(z[:, : 3 * HIDDEN])
        gates[t, :, 3 * HIDDEN :] = np.tanh(z[:, 3 * HIDDEN :])
        keep, write, show, new = np.split(gates[t], 4, 1)
        c[t + 1] = keep * c[t] + write * new
        h[t + 1] = show * np.tanh(c[t + 1])
    return h, c, gates


def emissions(model: Tagger, x: np.ndarray) -> np.ndarray:
    """Scores of each tag (step, row, tag) for symbols ``x`` (row, step)."""
    forward = _read(model, x.T, 0)[0][1:]
    backward = _read(model, x.T[::-1], 1)[0][1:][::-1]
    return np.concatenate([forward, backward], 2) @ model.output + model.bias


def decode(model: Tagger, x: np.ndarray) -> np.ndarray:
    """The best sequence of tags for each row of symbols."""
    scores = emissions(model, x)
    steps, rows, tags = scores.shape
    total, back = scores[0], np.zeros((steps, rows, tags), np.int8)
    for t in range(1, steps):
        ways = total[:, :, None] + model.transitions
        back[t] = ways.argmax(1)
        total = ways.max(1) + scores[t]
    out = np.zeros((rows, steps), np.int8)
    out[:, -1] = total.argmax(1)
    for t in range(steps - 1, 0, -1):
        out[:, t - 1] = back[t, np.arange(rows), out[:, t]]
    return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis, keepdims=True)) + top).squeeze(axis)


def _crf_gradient(scores: np.ndarray, transitions: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log-likelihood of tags ``y`` (step, row)."""
    steps, rows, tags = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = _log_sum(ahead[t - 1][:, :, None] + transitions, 1) + scores[t]
    for t in range(steps - 2, -1, -1):
        behind[t] = _log_sum(transitions + (scores[t + 1] + behind[t + 1])[:, None], 2)
    total = _log_sum(ahead[-1], 1)[:, None]
    unary = np.exp(ahead + behind - total)
    pairs = np.exp(
        ahead[:-1][..., None] + transitions + (scores[1:] + behind[1:])[:, :, None] - total[..., None]
    ).sum((0, 1))
    np.subtract.at(pairs, (y[:-1].ravel(), y[1:].ravel()), 1)
    unary[np.arange(steps)[:, None], np.arange(rows), y] -= 1
    return unary, pairs


def _lstm_gradient(model: Tagger, x, states, up, direction) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and recurrent weights, given those of all states."""
    h, c, gates = states
    inputs, recurrent = np.zeros_like(model.inputs[0]), np.zeros_like(model.recurrent[0])
    dh, dc = np.zeros_like(h[0]), np.zeros_like(c[0])
    for t in range(len(x) - 1, -1, -1):
        keep, write, show, new = np.split(gates[t], 4, 1)
        shown = np.tanh(c[t + 1])
        dh = dh + up[t]
        dc = dc + dh * show * (1 - shown**2)
        dz = np.concatenate(
            [
                dc * c[t] * keep * (1 - keep),
                dc * new * write * (1 - write),
                dh * shown * show * (1 - show),
                dc * write * (1 - new**2),
            ],
            1,
        )
        np.add.at(inputs, x[t], dz)
        recurrent += h[t].T @ dz
        dh, dc = dz @ model.recurrent[direction].T, dc * keep
    return inputs, recurrent


def gradients(model: Tagger, x: np.ndarray, y: np.ndarray) -> Tagger:
    """Mean gradient over rows of symbols ``x`` and tags ``y`` (row, step)."""
    x, y = x.T, y.T
    ahead, behind = _read(model, x, 0), _read(model, x[::-1], 1)
    states = np.concatenate([ahead[0][1:], behind[0][1:][::-1]], 2)
    scores, transitions = _crf_gradient(states @ model.output + model.bias, model.transitions, y)
    up = scores @ model.output.T
    parts = [
        _lstm_gradient(model, x, ahead, up[..., :HIDDEN], 0),
        _lstm_gradient(model, x[::-1], behind, up[::-1, :, HIDDEN:], 1),
    ]
    output = states.reshape(-1, 2 * HIDDEN).T @ scores.reshape(-1, scores.shape[2])
    found = (np.stack([p[0] for p in parts]), np.stack([p[1] for p in parts]), output, scores.sum((0, 1)), transitions)
    return Tagger(*(g / x.shape[1] for g in found))


def start_tagger(tags: int, rng: np.random.Generator) -> Tagger:
    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.2, shape).astype(np.float32)

    inputs = draw(2, SYMBOLS, 4 * HIDDEN)
    inputs[:, :, :HIDDEN] += 1  # remember at first
    return Tagger(inputs, draw(2, HIDDEN, 4 * HIDDEN), draw(2 * HIDDEN, tags), np.zeros(tags, np.float32), draw(tags, tags))


def train(x: np.ndarray, y: np.ndarray, tags: int, steps: int = 400, batch: int = 64, rate: float = 0.02) -> Tagger:
    """Fit a tagger to rows of symbols and tags with Adam; the same rows give the same tagger."""
    rng = np.random.default_rng(11)
    model = start_tagger(tags, rng)
    if not len(x):
        return model._replace(bias=np.array([9.0] + [0.0] * (tags - 1), np.float32))
    mean, spread = [np.zeros_like(w) for w in model], [np.zeros_like(w) for w in model]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), batch)
        slower = rate * min(1, 2 * (1 - step / (steps + 1)))
        weights = []
        for i, (w, g) in enumerate(zip(model, gradients(model, x[rows], y[rows]))):
            g = np.clip(g, -1, 1)
            mean[i] += 0.1 * (g - mean[i])
            spread[i] += 0.01 * (g * g - spread[i])
            move = mean[i] / (1 - 0.9**step) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-6)
            weights.append((w - slower * move).astype(np.float32))
        model = Tagger(*weights)
    return model
