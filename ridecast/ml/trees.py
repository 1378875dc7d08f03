"""Fitted trees as a table of nodes, and scoring rows with them."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.scratch import Scratch
from ridecast.ml.grow import TreeParams
from ridecast.session import freed_shuffles

#: Up to so many nodes (about 100 MB) a whole model is sent to the tasks that score. Of larger ones only the top nodes are, which have lower numbers than PART.
SENT_NODES, PART = 2_000_000, 1 << 32
#: Rows and nodes that are shuffled at once, counted for every tree, unless four trees have more.
VISITS = 1 << 24
#: Rows with equal higher bits in their numbers make a block.
BLOCK_BITS = 18


@dataclass
class TreeEnsemble:
    """Trees over raw feature values: x[feature] <= threshold goes left.

    ``nodes`` has one row per (tree, node), and every tree starts at node 0. ``kind`` is 'mean' (forests: average of trees) or 'sum' (boosting: base plus
    the sum of trees).
    """

    features: list[str]
    nodes: DataFrame
    trees: int
    kind: str = "mean"
    base: float = 0.0

    def transform(self, df: DataFrame, output: str = "prediction", sent_nodes: int = SENT_NODES) -> DataFrame:
        """Add the prediction of every row. Models of more than ``sent_nodes`` nodes stay where they are stored, and the rows go there."""
        if self.nodes.count() <= sent_nodes:
            return df.withColumn(output, self._walk())
        return self._transform_by_parts(df, output)

    def _walk(self) -> F.Column:
        packed = self.nodes.sparkSession.sparkContext.broadcast(_packed(self.nodes, self.trees))
        kind, base = self.kind, self.base

        # Self-contained so that it is shipped to the Python workers by value.
        @F.pandas_udf("double")
        def walk(*series: pd.Series) -> pd.Series:
            import numpy as np
            import pandas as pd

            m = packed.value
            x = np.column_stack([s.to_numpy(dtype=float) for s in series])
            rows, total = np.arange(len(x)), np.zeros(len(x))
            for root in m["roots"]:
                at = np.full(len(x), root)
                while True:
                    feature = m["feature"][at]
                    inner = feature >= 0
                    if not inner.any():
                        break
                    left = x[rows, np.maximum(feature, 0)] <= m["threshold"][at]
                    at = np.where(inner, np.where(left, m["left"][at], m["right"][at]), at)
                total += m["value"][at]
            return pd.Series(total / len(m["roots"]) if kind == "mean" else base + total)

        return walk(*[F.col(c) for c in self.features])

    def _transform_by_parts(self, df: DataFrame, output: str) -> DataFrame:
        """Rows are sent to the parts of each tree that they reach; no task or driver holds a whole model.

        A few trees at a time are passed, and their shuffled rows are gone before the next ones. Values are added in the order of the trees.
        """
        scratch = Scratch(df.sparkSession, "scores")
        with freed_shuffles(df.sparkSession):
            rows = scratch.save(df.withColumn("row_", F.monotonically_increasing_id()))
            part = F.when(F.col("node") < PART, F.col("node")).otherwise(F.shiftleft(F.shiftright("node", 32), 32))
            nodes = self.nodes.select("tree", part.alias("part"), "node", "feature", "threshold", "left", "right", "value")
            top = nodes.where("node = part").withColumn("feature", F.when(F.col("node") < PART, F.col("feature")).otherwise(-1))
            cuts = [[] for _ in self.features]
            for f, t in self.nodes.where("feature >= 0").select("feature", "threshold").distinct().collect():
                cuts[f].append(t)
            cuts = [np.sort(c) for c in cuts]
            sent = df.sparkSession.sparkContext.broadcast(_packed(top, self.trees) | {"cuts": cuts})
            x = rows.select("row_", *(F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(self.features)))
            together = max(4, VISITS // (rows.count() + self.nodes.count() // self.trees + 1))
            totals = None
            for at in range(0, self.trees, together):
                trees = range(at, min(at + together, self.trees))
                visits = x.mapInArrow(_visits(sent, trees), "tree int, part long, block long, at binary, x binary").groupBy("tree", "part")
                some = nodes.where(F.col("tree").between(trees[0], trees[-1]) & ((F.col("node") >= PART) | (F.col("feature") < 0))).groupBy("tree", "part")
                found = visits.cogroup(some).applyInArrow(_leaf_values(cuts), "block long, tree int, at binary, value binary")
                found = found if totals is None else found.unionByName(totals)
                totals = scratch.save(found.groupBy("block").applyInArrow(_add_up, "block long, tree int, at binary, value binary"))
            values = totals.mapInArrow(_row_values(self.trees if self.kind == "mean" else None, self.base), "row_ long, value_ double")
            return rows.join(values, "row_", "left").withColumnRenamed("value_", output).drop("row_")

    def feature_importances(self) -> pd.DataFrame:
        """Gain per feature summed over all splits of all trees, normalised to sum to 1."""
        total = np.zeros(len(self.features))
        for f, gain in self.nodes.where("feature >= 0").groupBy("feature").agg(F.sum("gain")).collect():
            total[f] = gain
        return pd.DataFrame({"feature": self.features, "importance": total / total.sum() if total.sum() > 0 else total})

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"features": self.features, "trees": self.trees, "kind": self.kind, "base": self.base}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").json(f"{path}/meta")
        self.nodes.write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeEnsemble":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        return cls(meta["features"], spark.read.parquet(f"{path}/nodes"), meta["trees"], meta["kind"], meta["base"])


def _packed(nodes: DataFrame, trees: int) -> dict[str, np.ndarray]:
    """Nodes in flat arrays whose children are places in the same arrays."""
    table = nodes.select("tree", "node", "feature", "threshold", "left", "right", "value").toArrow()
    m = {c: table[c].to_numpy() for c in table.column_names}
    order = np.lexsort((m["node"], m["tree"]))
    m = {c: v[order] for c, v in m.items()}
    bounds = np.searchsorted(m["tree"], np.arange(trees + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        for side in ("left", "right"):
            m[side][a:b] = a + np.searchsorted(m["node"][a:b], m[side][a:b])
    return m | {"roots": bounds[:-1]}


def _visits(sent, trees: range):
    """The rows that reach each part of the trees, with the number of thresholds below each of their values."""

    def run(batches):
        m, held, size = sent.value, [], 0
        for batch in batches:
            held, size = [*held, batch], size + batch.num_rows
            if size >= 1 << BLOCK_BITS:
                yield from visit(m, pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield from visit(m, pa.Table.from_batches(held))

    def visit(m, table):
        number = table["row_"].to_numpy()
        values = [table[f"x{i}"].to_numpy() for i in range(len(m["cuts"]))]  # a null becomes NaN, which is above every threshold
        codes = np.stack([np.searchsorted(c, v).astype(np.uint8) for c, v in zip(m["cuts"], values)])
        block, place = number >> BLOCK_BITS, (number & ((1 << BLOCK_BITS) - 1)).astype(np.int32)
        cut = _cuts(m["cuts"], m["feature"], m["threshold"])
        for t in trees:
            part = m["node"][_descend(codes, np.full(len(number), m["roots"][t]), m["feature"], cut, m["left"], m["right"])]
            order = np.lexsort((place, part, block))
            ends = np.flatnonzero(np.diff(block[order]) | np.diff(part[order])) + 1
            pieces = [order[a:b] for a, b in zip([0, *ends], [*ends, len(order)])]
            first = order[[0, *ends]]
            columns = [
                pa.array(np.full(len(pieces), t, np.int32)), pa.array(part[first]), pa.array(block[first]),
                pa.array([place[p].tobytes() for p in pieces], pa.binary()), pa.array([codes[:, p].tobytes() for p in pieces], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "part", "block", "at", "x"])

    return run


def _cuts(cuts: list[np.ndarray], feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """The place of each node's threshold among those of its feature."""
    out = np.zeros(len(feature), np.uint8)
    for f, c in enumerate(cuts):
        mine = feature == f
        out[mine] = np.searchsorted(c, threshold[mine])
    return out


def _descend(codes: np.ndarray, at: np.ndarray, feature: np.ndarray, cut: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The leaf below each row's node ``at``."""
    going = np.flatnonzero(feature[at] >= 0)
    while len(going):
        node = at[going]
        node = np.where(codes[feature[node], going] <= cut[node], left[node], right[node])
        at[going] = node
        going = going[feature[node] >= 0]
    return at


def _leaf_values(cuts: list[np.ndarray]):
    """The values of the leaves that rows reach in one part of a tree."""

    def run(visits: pa.Table, nodes: pa.Table) -> pa.Table:
        sizes = [len(a) // 4 for a in visits["at"].to_pylist()]
        out = []
        if sizes:
            m = {c: nodes[c].to_numpy() for c in ("node", "feature", "threshold", "left", "right", "value")}
            order = np.argsort(m["node"])
            m = {c: v[order] for c, v in m.items()}
            left, right = (np.searchsorted(m["node"], m[side]) for side in ("left", "right"))
            codes = np.concatenate([np.frombuffer(x, np.uint8).reshape(len(cuts), -1) for x in visits["x"].to_pylist()], axis=1)
            leaf = _descend(codes, np.zeros(codes.shape[1], np.int64), m["feature"], _cuts(cuts, m["feature"], m["threshold"]), left, right)
            ends = np.cumsum(sizes)
            out = [m["value"][leaf[b - n : b]].tobytes() for b, n in zip(ends, sizes)]
        return pa.table({"block": visits["block"], "tree": visits["tree"], "at": visits["at"], "value": pa.array(out, pa.binary())})

    return run


def _add_up(found: pa.Table) -> pa.Table:
    """The sums of a block's rows, tree by tree; sums of earlier trees stand under tree -1."""
    found = found.sort_by("tree")
    places = [np.frombuffer(a, np.int32) for a in found["at"].to_pylist()]
    total = np.zeros(max(p.max() for p in places) + 1)
    for place, value in zip(places, found["value"].to_pylist()):
        total[place] += np.frombuffer(value)
    every = np.arange(len(total), dtype=np.int32)
    return pa.table(
        {"block": found["block"][:1], "tree": pa.array([-1], pa.int32()), "at": pa.array([every.tobytes()], pa.binary()), "value": pa.array([total.tobytes()], pa.binary())}
    )


def _row_values(trees: int | None, base: float):
    """The prediction of every row: the mean over ``trees``, or the base plus the sum."""

    def run(batches):
        for batch in batches:
            for block, value in zip(batch.column("block").to_pylist(), batch.column("value").to_pylist()):
                total = np.frombuffer(value)
                rows = (block << BLOCK_BITS) + np.arange(len(total))
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(total / trees if trees else base + total)], ["row_", "value_"])

    return run


__all__ = ["TreeEnsemble", "TreeParams"]
