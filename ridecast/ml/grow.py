"""Growing many regression trees at once from binned rows, in NumPy.

The functions work on the nodes of any number of trees together. The same ones search the splits of summed histograms and finish
small subtrees, so a tree does not depend on where its nodes were grown.

Split criteria (gain = f(left) + f(right) - f(parent)):

* ``squared``: f = s^2 / n, the reduction in squared error; leaf value s / n.
* ``poisson``: f = s * ln(s / n), half the Poisson-deviance reduction; each child needs s > 0; leaf value s / n.
* ``newton``: f = s^2 / (n + l2) over residual sums, second-order boosting for squared loss; leaf value leaf_scale * s / (n + l2).

Ties go to the lower feature, then the lower bin.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_DEPTH_LIMIT = 1 << 30
#: Targets are rounded to this step, so their sums are the same in any order.
STEP = 2.0**-30
_CDF = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 16)]))


@dataclass(frozen=True)
class TreeParams:
    criterion: str = "squared"
    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    max_features: int | None = None
    l2: float = 0.0
    leaf_scale: float = 1.0


@dataclass(frozen=True)
class Tree:
    """A tree to grow: its parameters, the features it may use, and the rows it sees.

    ``sample`` names the row draw: (number, None) for a bootstrap sample, (number, fraction) for a share of the rows, None for all. Rows of the fold
    ``holdout`` have no weight. The tree adds ``share`` of its value to prediction ``slot``; ``keep`` says whether its nodes are stored.
    """

    params: TreeParams
    features: tuple[int, ...]
    seed: int
    sample: tuple[int, float | None] | None = None
    holdout: int | None = None
    slot: int = 0
    share: float = 1.0
    keep: bool = True

    @property
    def tried(self) -> int:
        return min(self.params.max_features or len(self.features), len(self.features))

    @property
    def depth(self) -> int:
        return NO_DEPTH_LIMIT if self.params.max_depth is None else self.params.max_depth


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each value (splitmix64)."""
    x = np.asarray(x, np.uint64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def row_weights(keys: np.ndarray, seed: int, sample: tuple[int, float | None] | None) -> np.ndarray:
    """How often each row is drawn, from a hash of its key: the same wherever the row is read."""
    if sample is None:
        return np.ones(len(keys))
    number, fraction = sample
    with np.errstate(over="ignore"):
        start = mix(np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(number))
        unit = (mix(keys.view(np.uint64) ^ start) >> np.uint64(11)) / float(1 << 53)
    return (unit < fraction).astype(float) if fraction is not None else np.searchsorted(_CDF, unit, side="right").astype(float)


def root_path(seed: int) -> np.uint64:
    return mix(np.array([seed]))[0]


def child_paths(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ways to the left and to the right child of each node."""
    return mix(paths ^ np.uint64(0x5851F42D4C957F2D)), mix(paths ^ np.uint64(0x14057B7EF767814F))


def tried_features(features: np.ndarray, tried: int, paths: np.ndarray) -> np.ndarray:
    """(nodes, tried) ascending features to try at each node, drawn by the node's path from the root.

    ``features`` holds the allowed ones: one list for all nodes, or one for each.
    """
    allowed = np.broadcast_to(features, (len(paths), np.shape(features)[-1]))
    if tried >= allowed.shape[1]:
        return allowed
    with np.errstate(over="ignore"):
        keys = mix(paths[:, None] ^ (allowed.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
    return np.sort(np.take_along_axis(allowed, np.argsort(keys, axis=1, kind="stable")[:, :tried], axis=1), axis=1)


def leaf_values(p: TreeParams, n: np.ndarray, s: np.ndarray) -> np.ndarray:
    if p.criterion == "newton":
        return p.leaf_scale * s / np.maximum(n + p.l2, 1e-300)
    return s / np.maximum(n, 1e-300)


def histograms(bins: np.ndarray, rows: np.ndarray, node: np.ndarray, w: np.ndarray, wg: np.ndarray, tried: np.ndarray, width: int) -> np.ndarray:
    """(2, nodes, tried, width) sums of weights and of weighted targets in every bin."""
    m, k = tried.shape
    out, start = np.empty((2, m, k, width)), node * width
    every, once = bool((tried == tried[:1]).all()), bool((w == 1).all())
    for j in range(k):
        cell = start + (bins[tried[0, j]].take(rows) if every else bins.ravel().take(tried[:, j].take(node) * bins.shape[1] + rows))
        out[0, :, j] = np.bincount(cell, None if once else w, m * width).reshape(m, width)
        out[1, :, j] = np.bincount(cell, wg, m * width).reshape(m, width)
    return out


def best_splits(hist: np.ndarray, tried: np.ndarray, p: TreeParams) -> dict[str, np.ndarray]:
    """The best valid split of every node; ``feature`` is -1 where there is none."""
    left = np.cumsum(hist, axis=3)
    (nl, sl), (nt, st) = left, left[:, :, 0, -1]
    least = np.maximum(p.min_leaf, 1e-9)
    splits = (hist[0] > 0) & (nl >= least) & (nl <= (nt - least)[:, None, None])
    splits &= (nt >= p.min_split)[:, None, None]
    cell = np.flatnonzero(splits)
    node = cell // splits[0].size

    def f(n, s):
        if p.criterion == "poisson":
            ok = s > 0
            return np.where(ok, s * np.log(np.where(ok, s, 1) / np.where(ok, n, 1)), 0)
        return s * s / np.maximum(n + p.l2, 1e-300)

    n, s = nl.ravel()[cell], sl.ravel()[cell]
    gain = f(n, s) + f(nt[node] - n, st[node] - s) - f(nt, st)[node]
    ok = gain > ((st * st / np.maximum(nt + p.l2, 1e-300) + 1) * 1e-11)[node]
    if p.criterion == "poisson":
        ok &= (s > 0) & (st[node] - s > 0)
    flat = np.full((len(tried), splits[0].size), -np.inf)
    flat.ravel()[cell[ok]] = gain[ok]
    best, node = flat.argmax(axis=1), np.arange(len(tried))
    found = np.isfinite(flat[node, best])
    at, cut = np.divmod(best, hist.shape[3])
    return {
        "n": nt, "s": st, "feature": np.where(found, tried[node, at], -1), "bin": np.where(found, cut, -1),
        "gain": np.where(found, flat[node, best], 0), "n_left": nl[node, at, cut], "s_left": sl[node, at, cut],
    }


def finish_subtrees(
    p: TreeParams, tried: int, width: int, bins: np.ndarray, w: np.ndarray, g: np.ndarray, group: np.ndarray,
    features: np.ndarray, paths: np.ndarray, depth: np.ndarray,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Grow the subtrees of many groups of rows, of trees with equal parameters, level by level.

    Group i starts at the path ``paths[i]`` and the depth ``depth[i]`` and uses ``features[i]``. Returns the nodes, the first of which are the groups' roots,
    and the value of each row's leaf.
    """
    value, rows, wg = np.zeros(len(w)), np.arange(len(w)), w * g
    owner, node, parts, first = np.arange(len(paths)), group, [], 0
    limit = NO_DEPTH_LIMIT if p.max_depth is None else p.max_depth
    while len(owner):
        m = len(owner)
        n, s = np.bincount(node, w[rows], m), np.bincount(node, wg[rows], m)
        out = {"owner": owner, "depth": depth, "n": n, "s": s, "value": leaf_values(p, n, s)}
        out |= {c: np.full(m, -1, np.int64) for c in ("feature", "bin", "left", "right")} | {"gain": np.zeros(m)}
        can = np.flatnonzero((n >= max(p.min_split, 2 * p.min_leaf)) & (depth < limit))
        place = np.full(m, -1, np.int64)
        place[can] = np.arange(len(can))
        inside = (place[node] >= 0) & (w[rows] > 0)
        for at in range(0, len(can), 4096):  # nodes whose histograms are held at once
            some = can[at : at + 4096]
            mine = inside & (place[node] >= at) & (place[node] < at + 4096) if len(can) > 4096 else inside
            r = rows[mine]
            tries = tried_features(features[owner[some]], tried, paths[some])
            best = best_splits(histograms(bins, r, place[node[mine]] - at, w[r], wg[r], tries, width), tries, p)
            for c in ("feature", "bin", "gain"):
                out[c][some] = best[c]
        split = np.flatnonzero(out["feature"] >= 0)
        out["left"][split] = first + m + 2 * np.arange(len(split))
        out["right"][split] = out["left"][split] + 1
        parts.append(out)
        ends = out["feature"][node] < 0
        value[rows[ends]] = out["value"][node[ends]]
        rows, node = rows[~ends], node[~ends]
        right = bins[out["feature"][node], rows] > out["bin"][node]
        node = out["left"][node] - first - m + right
        owner, depth = np.repeat(owner[split], 2), np.repeat(depth[split] + 1, 2)
        paths = np.stack(child_paths(paths[split]), axis=1).ravel()
        first += m
    return {c: np.concatenate([x[c] for x in parts]) for c in parts[0]}, value
