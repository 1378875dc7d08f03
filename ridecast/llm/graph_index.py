"""A hierarchical navigable small-world graph over one shard of vectors, in NumPy.

After Malkov and Yashunin (2016), with two changes that let NumPy work on whole batches. The upper layers are prefixes of the node order,
so a layer is finished before the one below it begins. And nodes join in batches: each searches the graph as it was before the batch, and also
meets the other nodes of its batch.
"""

from __future__ import annotations

import numpy as np

#: Links of a node in the upper layers and in the lowest, and how much rarer nodes are from layer to layer.
LINKS, LOWEST, RARER = 16, 32, 16
#: Nodes that join together, and cells of the table of visited nodes.
BATCH, VISITED = 512, 1 << 25


class Graph:
    """``vectors`` in any random order; ``layers[i][node]`` holds the links of ``node`` in layer i, padded with -1."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None, width: int = 64):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.squares = (self.vectors * self.vectors).sum(axis=1)
        self.layers = layers or []
        if layers is None:
            sizes = [len(vectors)]
            while sizes[-1] > 4 * RARER:
                sizes.append(-(-sizes[-1] // RARER))
            for level in reversed(range(len(sizes))):
                self._add_layer(sizes[level], LINKS if level else LOWEST, width)

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """The ``width`` nodes nearest to each query that the graph leads to, nearest first, padded with -1."""
        queries = np.ascontiguousarray(queries, np.float32)
        out = np.full((len(queries), width), -1, np.int64)
        step = max(16, VISITED // max(len(self.vectors), 1))
        for at in range(0, len(queries), step):
            part = queries[at : at + step]
            entry = self._descend(part, self.layers[1:])
            out[at : at + step] = self._beam(self.layers[0], part, entry, width)[0]
        return out

    def _descend(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        entry = np.zeros(len(queries), np.int64)
        for layer in reversed(layers):
            entry = self._beam(layer, queries, entry, 4)[0][:, 0]
        return entry

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distances but for the query's own square, which changes no order."""
        return self.squares[nodes] - 2 * np.matmul(self.vectors[nodes], queries[:, :, None])[:, :, 0]

    def _beam(self, layer: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Walk from ``entry`` to ever nearer nodes, keeping the nearest ``width``, until the links of all of them are seen."""
        n = len(queries)
        nodes = np.full((n, width), -1, np.int64)
        far = np.full((n, width), np.inf, np.float32)
        fresh = np.zeros((n, width), bool)
        seen = np.zeros((n, len(layer) + 1), bool)  # the last column stands for -1
        seen[:, -1] = True
        nodes[:, 0], fresh[:, 0] = entry, True
        far[:, 0] = self._distances(queries, entry[:, None])[:, 0]
        seen[np.arange(n), entry] = True
        rows = np.arange(n)
        while len(rows):
            best = np.where(fresh[rows], far[rows], np.inf).argmin(axis=1)
            going = fresh[rows, best]
            rows, best = rows[going], best[going]
            fresh[rows, best] = False
            linked = layer[nodes[rows, best]]
            new = ~seen[rows[:, None], linked]
            seen[rows[:, None], linked] = True
            distance = np.where(new, self._distances(queries[rows], linked), np.inf)
            all_far = np.concatenate([far[rows], distance], axis=1)
            keep = np.argpartition(all_far, width - 1, axis=1)[:, :width]
            pick = lambda old, add: np.take_along_axis(np.concatenate([old[rows], add], axis=1), keep, axis=1)
            nodes[rows], fresh[rows] = pick(nodes, linked), pick(fresh, new)
            far[rows] = np.take_along_axis(all_far, keep, axis=1)
        order = far.argsort(axis=1, kind="stable")
        far = np.take_along_axis(far, order, axis=1)
        return np.where(np.isfinite(far), np.take_along_axis(nodes, order, axis=1), -1), far

    def _add_layer(self, size: int, links: int, width: int) -> None:
        layer, done = np.full((size, links), -1, np.int64), 0
        above = len(self.layers[0]) if self.layers else 0
        while done < size:
            new = np.arange(done, min(size, done + min(max(done, 2 * LINKS), BATCH, max(16, VISITED // size))))
            queries = self.vectors[new]
            near, far = np.zeros((len(new), 0), np.int64), np.zeros((len(new), 0), np.float32)
            if done:
                entry = self._descend(queries, self.layers) if done >= above > 0 else np.zeros(len(new), np.int64)
                near, far = self._beam(layer, queries, entry, width)
            among = self.squares[new] - 2 * queries @ queries.T
            np.fill_diagonal(among, np.inf)
            near = np.concatenate([near, np.broadcast_to(new, among.shape)], axis=1)
            far = np.concatenate([far, among], axis=1)
            layer[new] = self._choose(new, near, far, width, links)[:, :links]
            self._link_back(layer, new, links)
            done += len(new)
        self.layers.insert(0, layer)

    def _choose(self, base: np.ndarray, near: np.ndarray, far: np.ndarray, width: int, links: int) -> np.ndarray:
        """Up to ``links`` of the nearest ``width`` candidates: first those nearer to the base than to one chosen before, then the nearest others."""
        order = far.argsort(axis=1, kind="stable")[:, :width]
        near, far = np.take_along_axis(near, order, axis=1), np.take_along_axis(far, order, axis=1)
        valid = np.isfinite(far) & (near >= 0)
        points = self.vectors[near]
        between = self.squares[near][:, None, :] - 2 * points @ points.transpose(0, 2, 1)  # [i, j]: from i to j, without the square of i
        own = self.squares[base][:, None] + far  # full squared distances to the base
        chosen = np.zeros(near.shape, bool)
        for i in range(near.shape[1]):
            covered = (chosen & (between[:, i] + self.squares[near[:, i]][:, None] < own[:, i, None])).any(axis=1)
            chosen[:, i] = valid[:, i] & ~covered
        rank = np.where(chosen, 0, np.where(valid, 1, 2)).argsort(axis=1, kind="stable")[:, :links]
        out = np.where(np.take_along_axis(valid, rank, axis=1), np.take_along_axis(near, rank, axis=1), -1)
        return np.pad(out, ((0, 0), (0, links - out.shape[1])), constant_values=-1)

    def _link_back(self, layer: np.ndarray, new: np.ndarray, links: int) -> None:
        """Add the new nodes to the links of the nodes that they link to; full lists are chosen anew."""
        source, target = np.repeat(new, links), layer[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        known = (layer[target] == source[:, None]).any(axis=1)
        source, target = source[~known], target[~known]
        if not len(source):
            return
        far = self.squares[source] - 2 * np.einsum("nd,nd->n", self.vectors[source], self.vectors[target])
        order = np.lexsort((far, target))
        source, target = source[order], target[order]
        base, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        row = np.repeat(np.arange(len(base)), count)
        fits = place < links  # no list is longer, so farther ones could not stay
        added = np.full((len(base), int(min(count.max(), links))), -1, np.int64)
        added[row[fits], place[fits]] = source[fits]
        near = np.concatenate([layer[base], added], axis=1)
        distance = np.where(near >= 0, self._distances(self.vectors[base], near), np.inf)
        for at in range(0, len(base), BATCH):
            part = slice(at, at + BATCH)
            layer[base[part]] = self._choose(base[part], near[part], distance[part], near.shape[1], links)
