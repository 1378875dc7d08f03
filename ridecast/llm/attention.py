"""A small causal self-attention model in NumPy: one head, one layer, trained by gradient descent."""

from __future__ import annotations

import numpy as np

#: Tokens of a window, and how many of them a window after the first has in common with the one before.
WINDOW, OVERLAP = 64, 16
WIDTH = 32


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=-1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=-1, keepdims=True)
    return x


def _flat(x: np.ndarray) -> np.ndarray:
    return x.reshape(-1, x.shape[-1])


def _times(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """x @ w as one product of matrices."""
    return (_flat(x) @ w).reshape(*x.shape[:-1], w.shape[1])


class AttentionModel:
    """Predicts the class of the next token from the ids before it."""

    def __init__(self, ids: int, classes: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        make = lambda *shape: (rng.normal(size=shape) / np.sqrt(WIDTH)).astype(np.float32)
        self.w = {
            "ids": make(ids, WIDTH), "places": 0.1 * make(WINDOW, WIDTH), "q": make(WIDTH, WIDTH), "k": make(WIDTH, WIDTH),
            "v": make(WIDTH, WIDTH), "o": make(WIDTH, WIDTH), "out": make(WIDTH, classes), "bias": np.zeros(classes, np.float32),
        }
        self.mask = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)

    def forward(self, ids: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Class probabilities after each token of (windows, WINDOW) ids."""
        w = self.w
        x = w["ids"][ids] + w["places"]
        q, k, v = (_times(x, w[n]) for n in "qkv")
        q *= np.float32(1 / np.sqrt(WIDTH))
        a = q @ k.transpose(0, 2, 1)
        a += self.mask
        a = _softmax(a)
        o = a @ v
        h = x + _times(o, w["o"])
        p = _times(h, w["out"])
        p += w["bias"]
        return _softmax(p), (ids, x, q, k, v, a, o, h)

    def gradients(self, p: np.ndarray, state: tuple, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy; targets below 0 do not count. ``p`` is overwritten."""
        ids, x, q, k, v, a, o, h = state
        w, counted = self.w, targets >= 0
        _flat(p)[np.arange(targets.size), np.maximum(targets, 0).ravel()] -= 1
        p *= (counted[..., None] / max(1, counted.sum())).astype(np.float32)
        dh = _times(p, w["out"].T)
        do = _times(dh, w["o"].T)
        ds = do @ v.transpose(0, 2, 1)
        ds -= (do * o).sum(axis=-1, keepdims=True)
        ds *= a
        dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ do
        dq *= np.float32(1 / np.sqrt(WIDTH))
        dx = dh + _times(dq, w["q"].T) + _times(dk, w["k"].T) + _times(dv, w["v"].T)
        dids = np.zeros_like(w["ids"])
        order = np.argsort(ids, axis=None, kind="stable")
        found, first = np.unique(ids.ravel()[order], return_index=True)
        dids[found] = np.add.reduceat(_flat(dx)[order], first, axis=0)
        return {
            "ids": dids, "places": dx.sum(axis=0), "q": _flat(x).T @ _flat(dq), "k": _flat(x).T @ _flat(dk), "v": _flat(x).T @ _flat(dv),
            "o": _flat(o).T @ _flat(dh), "out": _flat(h).T @ _flat(p), "bias": _flat(p).sum(axis=0),
        }


class Adam:
    """Steps of gradient descent that change the weights of ``model`` in place."""

    def __init__(self, model: AttentionModel, rate: float):
        self.model, self.rate, self.steps = model, rate, 0
        self.mean = {n: np.zeros_like(v) for n, v in model.w.items()}
        self.square = {n: np.zeros_like(v) for n, v in model.w.items()}

    def step(self, ids: np.ndarray, targets: np.ndarray) -> None:
        self.steps += 1
        pace = self.rate * min(1, self.steps / 10) / (1 - 0.9**self.steps)
        spread = np.float32(1 / np.sqrt(1 - 0.99**self.steps))
        for n, g in self.model.gradients(*self.model.forward(ids), targets).items():
            rows = np.unique(ids) if n == "ids" else slice(None)  # the others have no gradient
            g = g[rows]
            mean = np.float32(0.9) * self.mean[n][rows] + np.float32(0.1) * g
            square = np.float32(0.99) * self.square[n][rows] + np.float32(0.01) * g * g
            self.mean[n][rows], self.square[n][rows] = mean, square
            self.model.w[n][rows] -= np.float32(pace) * mean / (np.sqrt(square) * spread + np.float32(1e-8))


def windows(ids: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut a text into overlapping windows; each target counts in one window, elsewhere it is -1."""
    step = WINDOW - OVERLAP
    starts = np.arange(0, max(1, len(ids) - OVERLAP), step)
    at = starts[:, None] + np.arange(WINDOW)
    inside = at < len(ids)
    at = np.where(inside, at, 0)
    counted = inside & ((np.arange(WINDOW) >= OVERLAP) | (starts[:, None] == 0))
    return np.where(inside, ids[at], 0), np.where(counted, targets[at], -1)
