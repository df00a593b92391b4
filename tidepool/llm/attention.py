"""A small causal self-attention model in numpy.

It predicts the class of the next token from the classes before it. Texts are cut
into windows that overlap: each scores ``STEP`` tokens and sees as many more before
them, so every token is scored once.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np

CLASSES, WIDTH, STEP = 256, 32, 16
CONTEXT = 2 * STEP
#: A class is predicted as one of as many groups, then as one of the group's as many members.
GROUPS = 16
_START = CLASSES
_SCALE = np.float32(WIDTH ** -0.5)
_MASK = np.where(np.arange(CONTEXT) > np.arange(STEP)[:, None] + STEP, -1e9, 0).astype(np.float32)

Model = dict[str, np.ndarray]


def windows(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts (``classes[bounds[i]:bounds[i + 1]]``) into windows: the inputs, the
    places of the tokens to score (-1: none), and each window's text."""
    sizes = np.diff(bounds)
    counts = -(-sizes // STEP)
    owner = np.repeat(np.arange(len(sizes)), counts)
    first = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * STEP + bounds[owner]
    seen = first[:, None] + np.arange(-STEP - 1, STEP - 1)
    known = (seen >= bounds[owner][:, None]) & (seen < bounds[owner + 1][:, None])
    inputs = np.where(known, classes[np.where(known, seen, 0)], _START) if len(owner) else np.empty((0, CONTEXT), int)
    places = first[:, None] + np.arange(STEP)
    return inputs, np.where(places < bounds[owner + 1][:, None], places, -1), owner


def new_model(seed: int = 0) -> Model:
    random = np.random.default_rng(seed)
    shapes = {"embed": (CLASSES + 1, WIDTH), "place": (CONTEXT, WIDTH), "query": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
              "up": (WIDTH, 2 * WIDTH), "down": (2 * WIDTH, WIDTH), "group": (WIDTH, GROUPS), "member": (GROUPS, WIDTH, GROUPS)}
    model = {k: (random.standard_normal(s) / np.sqrt(WIDTH)).astype(np.float32) for k, s in shapes.items()}
    return model | {"up_bias": np.zeros(2 * WIDTH, np.float32)}


def _safe(logits: np.ndarray) -> np.ndarray:
    """Shift rows of logits only where their exponentials could overflow."""
    if logits.max(initial=0) > 60:
        logits -= logits.max(axis=-1, keepdims=True)
    return logits


def _sums(x: np.ndarray) -> np.ndarray:
    """``x.sum(axis=-1, keepdims=True)``, which is slow for short rows."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones(x.shape[-1], np.float32)).reshape(*x.shape[:-1], 1)


def _forward(m: Model, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """All layers below the prediction.

    The one head is as wide as a token. So a projection of keys would add nothing to that of
    queries, and the mean of what a token sees is projected instead of every value.
    """
    x = m["embed"].take(inputs, axis=0)
    x += m["place"]
    own = x[:, STEP:].reshape(-1, WIDTH)
    q = (own @ (m["query"] * _SCALE)).reshape(-1, STEP, WIDTH)
    a = q @ x.transpose(0, 2, 1)
    a += _MASK
    a = np.exp(_safe(a), out=a)
    a /= _sums(a)
    seen = (a @ x).reshape(-1, WIDTH)
    z = seen @ m["value"]
    z += own
    h = z @ m["up"]
    h += m["up_bias"]
    np.maximum(h, 0, out=h)
    y = h @ m["down"]
    y += z
    return x, own, q, a, seen, z, h, y


def _by_group(targets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The order of ``targets`` by group, and each group with its first and last place there."""
    groups = (targets // GROUPS).astype(np.uint8)
    ends = np.cumsum(np.bincount(groups, minlength=GROUPS)).tolist()
    return np.argsort(groups, kind="stable"), [(k, first, last) for k, (first, last) in enumerate(pairwise([0, *ends])) if first < last]


def _logits(m: Model, y: np.ndarray, parts: list[tuple[int, int, int]]) -> np.ndarray:
    """For rows ordered by group: logits of all groups, and of the members of the row's own group."""
    logits = np.empty((len(y), 2, GROUPS), y.dtype)
    np.matmul(y, m["group"], out=logits[:, 0])
    for k, first, last in parts:
        np.matmul(y[first:last], m["member"][k], out=logits[first:last, 1])
    return _safe(logits)


def log_likelihood(m: Model, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log probability of each target class, window by window."""
    flat = targets.ravel()
    order, parts = _by_group(flat)
    logits, wanted, row = _logits(m, _forward(m, inputs)[-1].take(order, axis=0), parts), flat[order], np.arange(len(flat))
    picked = logits[row, 0, wanted // GROUPS] + logits[row, 1, wanted % GROUPS]
    total = _sums(np.exp(logits, out=logits))
    found = np.empty(len(flat), logits.dtype)
    found[order] = picked - np.log(total[:, 0, 0] * total[:, 1, 0])
    return found.reshape(targets.shape)


def _gradients(m: Model, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> Model:
    x, own, q, a, seen, z, h, y = _forward(m, inputs)
    rows = np.flatnonzero(scored)
    order, parts = _by_group(targets.ravel()[rows])
    rows = rows[order]
    top, wanted, row = y.take(rows, axis=0), targets.ravel()[rows], np.arange(len(rows))
    d = _logits(m, top, parts)
    np.exp(d, out=d)
    d /= _sums(d)
    d[row, 0, wanted // GROUPS] -= 1
    d[row, 1, wanted % GROUPS] -= 1
    d /= np.float32(max(1, len(rows)))
    g = {"group": top.T @ d[:, 0], "member": np.zeros_like(m["member"])}
    dtop = d[:, 0] @ m["group"].T
    for k, first, last in parts:
        np.matmul(top[first:last].T, d[first:last, 1], out=g["member"][k])
        dtop[first:last] += d[first:last, 1] @ m["member"][k].T
    dy = np.zeros_like(y)
    dy[rows] = dtop
    dh = dy @ m["down"].T
    dh *= h > 0
    g |= {"down": h.T @ dy, "up": z.T @ dh, "up_bias": dh.sum(axis=0)}
    dz = dh @ m["up"].T
    dz += dy
    g["value"] = seen.T @ dz
    dseen = dz @ m["value"].T
    ds = dseen.reshape(q.shape) @ x.transpose(0, 2, 1)
    ds -= _sums(dseen * seen).reshape(-1, STEP, 1)
    ds *= a
    dq = (ds @ x).reshape(-1, WIDTH)
    dq *= _SCALE
    g["query"] = own.T @ dq
    dx = a.transpose(0, 2, 1) @ dseen.reshape(q.shape)
    dx += ds.transpose(0, 2, 1) @ q
    dz += dq @ m["query"].T
    dx[:, STEP:] += dz.reshape(q.shape)
    order = np.argsort(inputs.astype(np.uint16), axis=None, kind="stable")
    counts = np.bincount(inputs.ravel(), minlength=CLASSES + 1)
    present = np.flatnonzero(counts)
    g["embed"] = np.zeros_like(m["embed"])
    g["embed"][present] = np.add.reduceat(dx.reshape(-1, WIDTH).take(order, axis=0), (np.cumsum(counts) - counts)[present])
    return g | {"place": dx.sum(axis=0)}


class _Adam:
    """Moves the weights of one model, in place, along gradients that it smooths."""

    def __init__(self, model: Model):
        self.model, self.steps = model, 0
        self.slow, self.square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))

    def move(self, gradient: Model, rate: float) -> None:
        self.steps += 1
        rate, spread = rate / (1 - 0.9 ** self.steps), (1 - 0.99 ** self.steps) ** -0.5
        for k, g in gradient.items():
            slow, square = self.slow[k], self.square[k]
            slow *= 0.9
            slow += 0.1 * g
            square *= 0.99
            g *= g
            g *= 0.01
            square += g
            step = np.sqrt(square)
            step *= spread
            step += 1e-8
            np.divide(slow, step, out=step)
            step *= rate
            self.model[k] -= step


def train(classes: np.ndarray, bounds: np.ndarray, steps: int = 1500, batch: int = 128, seed: int = 0) -> Model:
    """Fit a new model by Adam on random windows of the given texts."""
    model, random = new_model(seed), np.random.default_rng(seed)
    inputs, places, _ = windows(classes, bounds)
    adam = _Adam(model)
    for step in range(1, steps + 1 if len(inputs) else 1):
        rows = random.integers(0, len(inputs), batch)
        adam.move(_gradients(model, inputs[rows], classes[places[rows]], places[rows] >= 0),
                  0.01 * min(1, step / 50) * (1 - step / (steps + 1)))
    return model


def train_on_all(start: Model, texts: Iterable[tuple[np.ndarray, np.ndarray]], batch: int = 128,
                 rate: float = 0.001, seed: int = 0) -> tuple[Model, int]:
    """Go on from ``start`` with every token of ``texts`` (classes and bounds) once.

    Returns a new model and the number of tokens it has learned from.
    """
    model, random, tokens = {k: v.copy() for k, v in start.items()}, np.random.default_rng(seed), 0
    adam = _Adam(model)
    for classes, bounds in texts:
        inputs, places, _ = windows(classes, bounds)
        order = random.permutation(len(inputs))
        for k in range(0, len(order), batch):
            rows = order[k:k + batch]
            adam.move(_gradients(model, inputs[rows], classes[places[rows]], places[rows] >= 0), rate * min(1, (adam.steps + 1) / 50))
        tokens += len(classes)
    return model, tokens
