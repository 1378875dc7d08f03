"""Growing trees over row blocks with Spark: level by level while nodes are large, subtree by subtree once they are small.

A block holds a few thousand rows as one record: their bins, label, key, fold and one running prediction for each model, so a row is stored once
however many trees it trains. A level is one pass over the blocks: tasks build histograms of every open node, and a shuffle adds them up and
finds each node's best split. Nodes with few rows leave the levels. Their rows are shuffled by (tree, node) in compact pieces, and executors grow the
subtrees, write the nodes and send each row's leaf value back to its block.

The driver sees one record for each node of more than ``local_rows`` rows. That limit grows with the table, so there are a few thousand of them at most;
it does not change the trees. Trees of few levels have few nodes too: their levels go on until nodes are so small that their rows take less room than
their histograms, and the driver sends the trees whole to the blocks, which saves the way back.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.ml.grow import (
    STEP, Tree, best_splits, child_paths, finish_subtrees, histograms, leaf_values, root_path, row_weights, tried_features,
)

#: Cells of the histograms that one pass builds, and nodes whose histograms travel together.
CELLS, TOGETHER = 1 << 23, 64
#: Rows of small nodes that a task grows at once.
BATCH_ROWS = 1 << 17
#: Rows, counted for every tree, that are shuffled at once to grow trees to keep, unless four trees have more.
SHUFFLED_ROWS = 1 << 24
#: Nodes of up to so many rows are grown by one task, at least: in trees of any depth, and in shallow ones.
LOCAL_ROWS, SHALLOW_LOCAL_ROWS = 1 << 18, 1 << 12
#: Trees of up to so many levels (511 nodes at most) are sent to the blocks.
SHALLOW = 8

STATE = "block long, n int, bins binary, y binary, keys binary, fold binary, pred binary"
NODES = "tree int, node long, depth int, feature int, threshold double, left long, right long, n double, s double, gain double, value double"
SPLITS = "tree int, node int, n double, s double, feature int, bin int, gain double, n_left double, s_left double"
LEAVES = "block long, tree int, at binary, add binary"


def to_blocks(rows: DataFrame, d: int) -> DataFrame:
    """Pack rows (key, y, fold, b0..) into blocks, one for each Arrow batch. Store the result: block numbers come from its partitions."""

    def pack(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            if batch.num_rows:
                column = lambda name, kind: batch.column(name).to_numpy(zero_copy_only=False).astype(kind)
                bins = np.stack([column(f"b{i}", np.uint8) for i in range(d)])
                y = np.round(column("y", float) / STEP) * STEP
                values = [bins, y, column("key", np.int64), column("fold", np.int8), b""]
                yield _records(STATE, [[number], [batch.num_rows], *([v.tobytes() if len(v) else v] for v in values)])
                number += 1

    return rows.mapInArrow(pack, STATE)


def _records(schema: str, columns: list) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [name for name, _ in fields])


def _names(schema: str) -> list[str]:
    return [f.split()[0] for f in schema.split(", ")]


class _Block:
    def __init__(self, batch: pa.RecordBatch, i: int, spec: dict):
        get = lambda name, kind: np.frombuffer(batch.column(name)[i].as_buffer(), kind)
        self.number, self.n = batch.column("block")[i].as_py(), batch.column("n")[i].as_py()
        self.bins = get("bins", np.uint8).reshape(-1, self.n)
        self.y, self.keys, self.fold = get("y", float), get("keys", np.int64), get("fold", np.int8)
        self.pred = get("pred", float).reshape(-1, self.n)
        self.record = batch.slice(i, 1)
        self._seed, self._weights = spec["seed"], {}

    def weights(self, t: Tree) -> np.ndarray:
        key = t.sample, t.holdout
        if key not in self._weights:
            w = row_weights(self.keys, self._seed, t.sample)
            self._weights[key] = w if t.holdout is None else np.where(self.fold == t.holdout, 0, w)
        return self._weights[key]

    def target(self, t: Tree) -> np.ndarray:
        if t.params.criterion != "newton":
            return self.y
        return np.round((self.y - self.pred[t.slot]) / STEP) * STEP


def _blocks(batches, spec: dict) -> Iterator[_Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield _Block(batch, i, spec)


class _Top:
    """The large nodes of one tree, on the driver and in each task."""

    def __init__(self, tree: Tree):
        self.tree = tree
        self.feature, self.bin, self.left = [-1], [-1], [-1]
        self.depth, self.paths = [0], [root_path(tree.seed)]
        self.n, self.s, self.gain = [0.0], [0.0], [0.0]
        self.open, self.small = [0], []

    def split(self, r, local_rows: int) -> None:
        """Record a node's totals and best split; its children stay open, become small nodes or are leaves."""
        p, i = self.tree.params, r["node"]
        self.n[i], self.s[i] = r["n"], r["s"]
        if r["feature"] < 0:
            return
        self.feature[i], self.bin[i], self.gain[i], self.left[i] = r["feature"], r["bin"], r["gain"], len(self.n)
        ways = child_paths(np.array([self.paths[i]]))
        for n, s, way in zip((r["n_left"], r["n"] - r["n_left"]), (r["s_left"], r["s"] - r["s_left"]), ways):
            child, depth = len(self.n), self.depth[i] + 1
            for values, v in zip((self.feature, self.bin, self.left, self.depth, self.paths, self.n, self.s, self.gain), (-1, -1, -1, depth, way[0], n, s, 0.0)):
                values.append(v)
            if depth < self.tree.depth and n >= max(p.min_split, 2 * p.min_leaf):
                (self.small if n <= local_rows else self.open).append(child)

    def route(self) -> dict:
        """What tasks need to send rows down the tree."""
        index = lambda nodes: _index(len(self.n), nodes)
        value = leaf_values(self.tree.params, np.array(self.n), np.array(self.s))
        value[[*self.open, *self.small, *np.flatnonzero(np.array(self.feature) >= 0)]] = 0
        return {
            "tree": self.tree, "value": value, **_steps(np.array(self.feature), np.array(self.bin), np.array(self.left), np.array(self.left) + 1, max(self.depth)),
            "open": index(self.open), "small": index(self.small), "nodes": np.array(self.open), "small_nodes": np.array(self.small, np.int64),
            "paths": np.array(self.paths), "depth": np.array(self.depth),
        }

    def records(self, number: int, thresholds: np.ndarray) -> list[tuple]:
        value = leaf_values(self.tree.params, np.array(self.n), np.array(self.s))
        small = set(self.small)
        out = []
        for i, f in enumerate(self.feature):
            if i not in small:  # the executors write those
                ends = [float("nan"), -1, -1] if f < 0 else [float(thresholds[f, self.bin[i]]), *(_node_id(self.left[i] + j, self.left[i] + j in small) for j in (0, 1))]
                out.append((number, i, self.depth[i], int(f), *ends, self.n[i], self.s[i], self.gain[i], float(value[i])))
        return out


def _node_id(node: int, small: bool) -> int:
    """Nodes below a small one are numbered from its own number in the high half."""
    return (node + 1) << 32 if small else node


def _index(size: int, nodes: list[int]) -> np.ndarray:
    out = np.full(size, -1, np.int64)
    out[nodes] = np.arange(len(nodes))
    return out


def _steps(feature: np.ndarray, cut: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int) -> dict:
    """A tree in which every way down takes ``depth`` steps, since leaves lead to themselves."""
    leaf, own = feature < 0, np.arange(len(feature))
    children = np.stack([np.where(leaf, own, left), np.where(leaf, own, right)], axis=1).ravel()
    return {"feature": np.where(leaf, 0, feature), "cut": np.where(leaf, 255, cut).astype(np.uint8), "children": children, "steps": int(depth)}


def _descend(route: dict, bins: np.ndarray) -> np.ndarray:
    """The node that each row reaches."""
    n, flat = bins.shape[1], bins.ravel()
    node, rows = np.zeros(n, np.int64), np.arange(n)
    for _ in range(route["steps"]):
        right = flat.take(route["feature"].take(node) * n + rows) > route["cut"].take(node)
        node = route["children"].take(2 * node + right)
    return node


def _tries(route: dict) -> np.ndarray:
    t = route["tree"]
    return tried_features(np.array(t.features), t.tried, route["paths"][route["nodes"]])


def _level_sums(sent, width: int):
    """Histograms of the open nodes over the blocks of a task."""

    def run(batches):
        spec, sums = sent.value, {}
        tries = {i: _tries(r) for i, r in spec["routes"].items()}
        for block in _blocks(batches, spec):
            for i, r in spec["routes"].items():
                w, slot = block.weights(r["tree"]), r["open"][_descend(r, block.bins)]
                rows = np.flatnonzero((slot >= 0) & (w > 0))
                part = histograms(block.bins, rows, slot[rows], w[rows], (w * block.target(r["tree"]))[rows], tries[i], width)
                sums[i] = sums[i] + part if i in sums else part
        for i, h in sums.items():
            for at in range(0, h.shape[1], TOGETHER):
                yield _records("tree int, at int, sums binary", [[i], [at], [np.ascontiguousarray(h[:, at : at + TOGETHER]).tobytes()]])

    return run


def _level_splits(sent, width: int):
    """Add up the histograms of each node and find its best split."""

    def run(batches):
        sums, routes = {}, sent.value["routes"]
        for batch in batches:
            for i, at, h in zip(batch.column("tree").to_pylist(), batch.column("at").to_pylist(), batch.column("sums")):
                h = np.frombuffer(h.as_buffer(), float)
                sums[i, at] = sums[i, at] + h if (i, at) in sums else h
        for (i, at), h in sums.items():
            tree, nodes = routes[i]["tree"], routes[i]["nodes"][at : at + TOGETHER]
            best = best_splits(h.reshape(2, len(nodes), tree.tried, width), _tries(routes[i])[at : at + TOGETHER], tree.params)
            yield _records(SPLITS, [np.full(len(nodes), i), nodes, *(best[c] for c in _names(SPLITS)[2:])])

    return run


def _small_rows(sent):
    """The rows of the small nodes, in one piece for each block, tree and node."""

    def run(batches):
        spec = sent.value
        for block in _blocks(batches, spec):
            out = []
            for i, r in spec["routes"].items():
                t = r["tree"]
                w, slot = block.weights(t), r["small"][_descend(r, block.bins)]
                wanted = spec["answers"] and (t.params.criterion == "newton" or (t.holdout is not None and block.fold == t.holdout))
                rows = np.flatnonzero((slot >= 0) & ((w > 0) | wanted))
                rows = rows[np.argsort(slot[rows], kind="stable")]
                cuts = np.searchsorted(slot[rows], np.arange(len(r["small_nodes"]) + 1))
                g = block.target(t)
                for a, b, node in zip(cuts[:-1], cuts[1:], r["small_nodes"]):
                    if b > a:
                        some = rows[a:b]
                        out.append((i, node, block.number, block.bins[:, some].tobytes(), w[some].astype(np.uint8).tobytes(), g[some].tobytes(), some.astype(np.int32).tobytes()))
            for at in range(0, len(out), 1000):
                yield _records(PIECES, list(zip(*out[at : at + 1000])))

    return run


PIECES = "tree int, root int, block long, bins binary, w binary, g binary, at binary"
FINISHED = f"{LEAVES}, {NODES.replace('tree int', 'owner int')}"


def _finish(sent, width: int):
    """Grow the subtrees of whole groups of pieces; give leaf values for the rows and, for trees that are kept, the nodes."""

    def grow(groups: list[tuple[int, int, list]]):
        spec = sent.value
        routes, thresholds = spec["routes"], spec["thresholds"]
        alike = defaultdict(list)
        for group in groups:
            t = routes[group[0]]["tree"]
            alike[t.params, t.tried, len(t.features)].append(group)
        for (p, tried, _), some in alike.items():
            pieces = [(j, i, piece) for j, (i, _, parts) in enumerate(some) for piece in parts]
            raw = lambda c, kind: [np.frombuffer(piece[c], kind) for _, _, piece in pieces]
            w, g = np.concatenate(raw("w", np.uint8)).astype(float), np.concatenate(raw("g", float))
            sizes = [len(piece["w"]) for _, _, piece in pieces]
            bins = np.concatenate([b.reshape(-1, n) for b, n in zip(raw("bins", np.uint8), sizes)], axis=1)
            trees, roots = np.array([i for i, _, _ in some]), np.array([root for _, root, _ in some])
            nodes, value = finish_subtrees(
                p, tried, width, bins, w, g, np.repeat([j for j, _, _ in pieces], sizes), np.array([routes[i]["tree"].features for i in trees]),
                np.array([routes[i]["paths"][r] for i, r in zip(trees, roots)]), np.array([routes[i]["depth"][r] for i, r in zip(trees, roots)]),
            )
            if spec["answers"]:
                ends = np.cumsum(sizes)
                values = [value[b - n : b].tobytes() for b, n in zip(ends, sizes)]
                yield _finished(LEAVES, [[piece["block"] for _, _, piece in pieces], [i for _, i, _ in pieces], [piece["at"] for _, _, piece in pieces], values])
            keep = np.array([routes[i]["tree"].keep or not spec["answers"] for i in trees])[nodes["owner"]]
            if keep.any():
                # A group's root has the number that its parent refers to; the others follow in the group's own range.
                base = (roots[nodes["owner"]] + 1) << 32
                local = np.arange(len(base))
                number = np.where(local < len(some), base, base + 1 + local)
                child = lambda side: np.where(nodes[side] >= 0, base + 1 + nodes[side], -1)[keep]
                inner = nodes["feature"] >= 0
                threshold = np.where(inner, thresholds[np.maximum(nodes["feature"], 0), np.maximum(nodes["bin"], 0)], np.nan)
                plain = [nodes[c][keep] for c in ("n", "s", "gain", "value")]
                columns = [trees[nodes["owner"]], number, nodes["depth"], nodes["feature"], threshold]
                yield _finished(FINISHED[len(LEAVES) + 2 :], [*(c[keep] for c in columns), child("left"), child("right"), *plain])

    def run(batches):
        groups, rows = [], 0
        for batch in batches:
            for piece in batch.to_pylist():
                key = piece["tree"], piece["root"]
                if not groups or groups[-1][:2] != key:
                    if rows >= BATCH_ROWS:
                        yield from grow(groups)
                        groups, rows = [], 0
                    groups.append((*key, []))
                groups[-1][2].append(piece)
                rows += len(piece["w"])
        if groups:
            yield from grow(groups)

    return run


def _finished(schema: str, columns: list) -> pa.RecordBatch:
    """Records that fill some of the columns of FINISHED."""
    some = _records(schema, columns)
    kinds = _records(FINISHED, [[]] * len(FINISHED.split(", "))).schema
    return pa.RecordBatch.from_arrays(
        [some.column(f.name) if f.name in some.schema.names else pa.nulls(some.num_rows, f.type) for f in kinds], schema=kinds
    )


def _add_values(sent):
    """Add the trees' values to the running predictions of each block, which comes before its rows' leaf values."""

    def run(batches):
        routes, spec, block = sent.value["routes"], sent.value, None
        for batch in batches:
            for i in range(batch.num_rows):
                tree = batch.column("tree")[i].as_py()
                if tree is None:
                    if block:
                        yield _with_predictions(block, pred)
                    block = _Block(batch, i, spec)
                    pred = block.pred.copy()
                    for r in routes.values():
                        pred[r["tree"].slot] += r["tree"].share * r["value"][_descend(r, block.bins)]
                else:
                    t = routes[tree]["tree"]
                    at, add = (np.frombuffer(batch.column(c)[i].as_buffer(), k) for c, k in (("at", np.int32), ("add", float)))
                    pred[t.slot, at] += t.share * add
        if block:
            yield _with_predictions(block, pred)

    return run


def _with_predictions(block: _Block, pred: np.ndarray) -> pa.RecordBatch:
    columns = [block.record.column(c) for c in _names(STATE)[:-1]]
    return pa.RecordBatch.from_arrays([*columns, pa.array([pred.tobytes()], pa.binary())], _names(STATE))


def _add_sent_values(sent):
    """Add the values of small trees, which every task has."""

    def run(batches):
        for block in _blocks(batches, sent.value):
            pred = block.pred.copy()
            for r in sent.value["routes"].values():
                pred[r["tree"].slot] += r["tree"].share * r["value"][_descend(r, block.bins)]
            yield _with_predictions(block, pred)

    return run


def _whole_routes(trees: list[Tree], records: list[tuple], thresholds: np.ndarray) -> dict[int, dict]:
    """Complete trees from the records of their nodes, as tasks need them."""
    by_tree = defaultdict(list)
    for record in records:
        by_tree[record[0]].append(record[1:])
    out = {}
    for i, nodes in by_tree.items():
        number, depth, feature, threshold, left, right, *_, value = (np.array(c) for c in zip(*sorted(nodes)))
        cut = [np.searchsorted(thresholds[f], t) if f >= 0 else -1 for f, t in zip(feature, threshold)]
        left, right = np.searchsorted(number, left), np.searchsorted(number, right)
        out[i] = {"tree": trees[i], "value": value, **_steps(feature, np.array(cut), left, right, depth.max())}
    return out


class Grower:
    """Grows batches of trees over the same blocks. ``thresholds[f, b]`` is the upper end of bin b of feature f."""

    def __init__(self, blocks: DataFrame, thresholds: np.ndarray, width: int, rows: int, seed: int, local_rows: int | None = None):
        self.spark, self.thresholds, self.width, self.seed = blocks.sparkSession, thresholds, width, seed
        self.local_rows = local_rows
        self.rows = max(rows, 1)
        self.parts = max(self.spark.sparkContext.defaultParallelism, rows // 1_000_000)

    def grow(self, blocks: DataFrame, trees: list[Tree], answers: bool) -> tuple[DataFrame | None, DataFrame | list[DataFrame] | None, object]:
        """Grow one tree for each entry. Returns the blocks with updated predictions (with ``answers``), a table with the nodes of small subtrees (none
        where trees are sent whole), and a function that gives the records of the other nodes of the trees to keep. Without ``answers``, the nodes of
        small subtrees come as a list of tables, each for a few trees."""
        tops = {i: _Top(t) for i, t in enumerate(trees)}
        shallow = answers and all(t.depth <= SHALLOW for t in trees)
        local_rows = self.local_rows or max(SHALLOW_LOCAL_ROWS if shallow else LOCAL_ROWS, self.rows // 4096)
        while any(t.open for t in tops.values()):
            for some in self._passes(tops):
                sent = self._send({i: tops[i].route() for i in some})
                sums = blocks.mapInArrow(_level_sums(sent, self.width), "tree int, at int, sums binary").repartition(self.parts, "tree", "at")
                found = sums.mapInArrow(_level_splits(sent, self.width), SPLITS).toArrow().to_pylist()
                for i in some:
                    tops[i].open = []
                for r in sorted(found, key=lambda r: (r["tree"], r["node"])):
                    tops[r["tree"]].split(r, local_rows)
                sent.destroy()
        if not answers:
            # Only the rows of a few trees are shuffled at once.
            some = max(4, SHUFFLED_ROWS // self.rows)
            parts = [self._small_trees(blocks, {i: tops[i] for i in range(at, min(at + some, len(trees)))}) for at in range(0, len(trees), some)]
            return None, parts, lambda: [r for i, t in tops.items() if t.tree.keep for r in t.records(i, self.thresholds)]
        if shallow and not any(t.small for t in tops.values()):
            return self._add_whole(blocks, trees, [r for i, t in tops.items() for r in t.records(i, self.thresholds)])
        sent = self._send({i: t.route() for i, t in tops.items()}, not shallow)
        pieces = blocks.mapInArrow(_small_rows(sent), PIECES).repartition(self.parts, "tree", "root").sortWithinPartitions("tree", "root", "block")
        finished = pieces.mapInArrow(_finish(sent, self.width), FINISHED)
        if shallow:
            records = [r for i, t in tops.items() for r in t.records(i, self.thresholds)]
            records += [tuple(r.values()) for r in finished.where("owner is not null").select(*_names(FINISHED)[len(_names(LEAVES)) :]).toArrow().to_pylist()]
            return self._add_whole(blocks, trees, records)
        top_nodes = lambda: [r for i, t in tops.items() if t.tree.keep for r in t.records(i, self.thresholds)]
        finished = finished.persist()
        state = blocks.select("*", *(F.lit(None).cast(k).alias(c) for c, k in (x.split() for x in LEAVES.split(", ")[1:])))
        leaves = finished.where("at is not null").select(*_names(LEAVES))
        both = state.unionByName(leaves, allowMissingColumns=True).repartition(self.parts, "block")
        return both.sortWithinPartitions("block", F.asc_nulls_first("tree")).mapInArrow(_add_values(sent), STATE), finished, top_nodes

    def _add_whole(self, blocks: DataFrame, trees: list[Tree], records: list[tuple]) -> tuple:
        whole = self._send(_whole_routes(trees, records, self.thresholds))
        return blocks.mapInArrow(_add_sent_values(whole), STATE), None, lambda: [r for r in records if trees[r[0]].keep]

    def _small_trees(self, blocks: DataFrame, tops: dict[int, _Top]) -> DataFrame:
        sent = self._send({i: t.route() for i, t in tops.items()})
        pieces = blocks.mapInArrow(_small_rows(sent), PIECES).repartition(self.parts, "tree", "root").sortWithinPartitions("tree", "root", "block")
        return pieces.mapInArrow(_finish(sent, self.width), FINISHED)

    def _send(self, routes: dict, answers: bool = False):
        return self.spark.sparkContext.broadcast({"routes": routes, "seed": self.seed, "answers": answers, "thresholds": self.thresholds})

    def _passes(self, tops: dict[int, _Top]) -> Iterator[list[int]]:
        """Trees whose histograms fit into one pass."""
        some, cells = [], 0
        for i, t in tops.items():
            size = 2 * len(t.open) * t.tree.tried * self.width
            if some and cells + size > CELLS:
                yield some
                some, cells = [], 0
            if size:
                some.append(i)
                cells += size
        if some:
            yield some
