"""Linking embedding vectors by cosine similarity with an epsilon grid order.

Unit vectors with a cosine of c lie sqrt(2 - 2c) apart, and no farther in a projection. The vectors are
sorted by the cells of a grid of that width over their leading principal axes and cut into intervals. Two intervals are
joined by halving them again and again, leaving out parts whose bounding boxes are too far apart. Neighbouring intervals
travel together: a task gets two bundles and joins all their pairs, so an interval is shuffled once per bundle, not per pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.components import connected_components
from ridecast.llm.scratch import Scratch

#: Vectors of an interval, and of the parts that are compared directly.
INTERVAL, DIRECT = 2048, 256
#: Bytes of the vectors of a bundle of intervals.
BUNDLE = 16 << 20
#: Principal axes of the grid and of the bounding boxes.
GRID, BOX = 2, 8


def link_vectors(vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Return (id, n_links, component_id, kept) for every row.

    ``n_links`` counts the other rows with at least the given cosine, in double precision; ``component_id`` is
    the smallest id reachable by links, and ``kept`` marks the rows that have it themselves.

    Vectors that are null, empty, zero or hold a null or non-finite component link with nothing. Equal vectors are compared
    once. A vector that is shorter than others counts as padded with zeros.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    v = F.col(vector_column).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.when(finite, v).alias("v"))
    keys = {"k": F.when(F.col("v").isNotNull(), F.xxhash64("v")), "k2": F.xxhash64(F.lit(1), "v")}
    rows = rows.withColumns(keys)
    classes = scratch.save(
        rows.where("k is not null and id is not null").groupBy("k", "k2").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("v").alias("v"))
    )
    parts = scratch.save(_linked(classes, cosine, scratch))
    groups = connected_components(parts.select("id", "root"), scratch)
    counts = parts.groupBy("id").agg(F.sum("links").alias("links"))
    found = classes.select("k", "k2", "id", "n").join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    found = found.select(
        "k", "k2", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    linked = rows.select("id", "k", "k2").join(found, ["k", "k2"], "left")
    return linked.select(
        F.col("id").alias(id_column),
        F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False)))


def _units(values: list, width: int) -> np.ndarray:
    out = np.zeros((len(values), width))
    for i, v in enumerate(values):
        out[i, : len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _axes(classes: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and leading principal axes of all unit vectors, from sums that are as large as one covariance matrix."""

    def add(batches):
        total, square, n = np.zeros(width), np.zeros((width, width)), 0
        for batch in batches:
            units = _units(batch.column(0).to_pylist(), width)
            total, square, n = total + units.sum(axis=0), square + units.T @ units, n + len(units)
        rows = np.column_stack([np.arange(width), total, square]) if n else np.zeros((0, width + 2))
        columns = [pa.array(rows[:, 0].astype(np.int64)), pa.array(np.full(len(rows), n)), pa.array(rows[:, 1:].tolist(), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["row", "n", "sums"])

    sums = classes.select("v").mapInArrow(add, "row long, n long, sums array<double>")
    sums = sums.select("row", "n", F.posexplode("sums")).groupBy("row", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("s")).toPandas()
    table = np.zeros((width, width + 1))
    table[sums["row"], sums["pos"]] = sums["s"]
    mean = table[:, 0] / sums["n"].max()
    _, axes = np.linalg.eigh(table[:, 1:] / sums["n"].max() - np.outer(mean, mean))
    return mean, axes[:, ::-1][:, :BOX]


def _linked(classes: DataFrame, cosine: float, scratch: Scratch) -> DataFrame:
    """(id, links, root): how many rows each class is linked to in a pair of intervals, and the least class it reaches there."""
    schema = "id long, links long, root long"
    width = classes.agg(F.max(F.size("v"))).first()[0]
    if not width:
        return classes.sparkSession.createDataFrame([], schema)
    mean, axes = _axes(classes, width)
    reach = math.sqrt(2 - 2 * cosine) + 1e-9

    @F.pandas_udf("array<int>")
    def cell(v):
        import pandas as pd

        return pd.Series((np.floor((_units(v.tolist(), width) - mean) @ axes[:, :GRID] / reach)).astype(np.int32).tolist())

    together = max(1, BUNDLE // (8 * INTERVAL * width))

    def intervals(batches):
        from pyspark import TaskContext

        first, number = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for at in range(0, batch.num_rows, INTERVAL):
                part = batch.slice(at, INTERVAL)
                units = _units(part.column("v").to_pylist(), width)
                spots = (units - mean) @ axes
                cells = np.unique(np.array(part.column("cell").to_pylist()), axis=0).tolist()
                ids, n = (part.column(c).to_numpy().astype(np.int64) for c in ("id", "n"))
                row = [int(ids[0])], [cells], [spots.min(axis=0).tolist()], [spots.max(axis=0).tolist()]
                bundle, number = first + number // together, number + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bundle]), pa.array(row[0]), pa.array(cells and row[1], pa.list_(pa.list_(pa.int32()))), pa.array(row[2]), pa.array(row[3]),
                     pa.array([ids.tobytes()]), pa.array([n.tobytes()]), pa.array([units.tobytes()])],
                    ["bundle", "block", "cells", "low", "high", "ids", "n", "units"],
                )

    placed = classes.select("id", "n", "v", cell("v").alias("cell"))
    ordered = placed.repartitionByRange("cell", "id").sortWithinPartitions("cell", "id")
    blocks = scratch.save(
        ordered.mapInArrow(
            intervals, "bundle long, block long, cells array<array<int>>, low array<double>, high array<double>, ids binary, n binary, units binary"
        )
    )

    # Intervals meet where one holds a cell next to a cell of the other.
    around = F.transform(F.sequence(F.lit(0), F.lit(3**GRID - 1)), lambda k: F.array(*((k / 3**i).cast("int") % 3 - 1 for i in range(GRID))))
    boxes = blocks.select("bundle", "block", "low", "high", F.explode("cells").alias("cell"))
    wide = boxes.withColumn("step", F.explode(around)).withColumn("cell", F.zip_with("cell", "step", lambda a, b: a + b)).drop("step").distinct()
    other = boxes.select("cell", *(F.col(c).alias(f"other_{c}") for c in ("bundle", "block", "low", "high")))
    gaps = F.zip_with(
        F.zip_with("low", "other_high", lambda a, b: F.greatest(a - b, F.lit(0.0))),
        F.zip_with("other_low", "high", lambda a, b: F.greatest(a - b, F.lit(0.0))),
        lambda a, b: a + b,
    )
    close = F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g * g) <= reach * reach
    pairs = wide.join(other, "cell").where((F.col("block") <= F.col("other_block")) & close)
    bundles = F.least("bundle", "other_bundle").alias("a"), F.greatest("bundle", "other_bundle").alias("b")
    pairs = scratch.save(pairs.select(*bundles, "block", "other_block").distinct())

    def join(held: pa.Table, pairs: pa.Table) -> pa.Table:
        rows = {row["block"]: row for row in held.select(["block", "ids", "n", "units"]).to_pylist()}
        both = ((rows[a], rows[b]) for a, b in zip(pairs["block"].to_pylist(), pairs["other_block"].to_pylist()))
        return pa.Table.from_batches([_join_intervals(x | {f"other_{c}": v for c, v in y.items()}, axes, mean, reach, cosine, width) for x, y in both])

    held = _places(pairs).join(blocks.select("block", "ids", "n", "units"), "block")
    return held.groupBy("first", "second").cogroup(pairs.groupBy("a", "b")).applyInArrow(join, schema)


def _places(pairs: DataFrame) -> DataFrame:
    """The pairs of bundles to which each interval is sent, once for all of its pairs there."""
    return pairs.select("a", "b", "block").union(pairs.select("a", "b", "other_block")).toDF("first", "second", "block").distinct()


def _join_intervals(row: dict, axes, mean, reach: float, cosine: float, width: int) -> pa.RecordBatch:
    read = lambda p: (np.frombuffer(row[p + "ids"], np.int64), np.frombuffer(row[p + "n"], np.int64), np.frombuffer(row[p + "units"]).reshape(-1, width))
    (ids, n, a), (other_ids, other_n, b) = read(""), read("other_")
    same = row["block"] == row["other_block"]
    spots, other_spots = (a - mean) @ axes, (b - mean) @ axes
    found = []

    def compare(i: int, j: int, k: int, m: int) -> None:
        """Find the links between a[i:j] and b[k:m]."""
        if same and m <= i:
            return
        gap = np.maximum(spots[i:j].min(0) - other_spots[k:m].max(0), 0) + np.maximum(other_spots[k:m].min(0) - spots[i:j].max(0), 0)
        if gap @ gap > reach * reach:
            return
        if max(j - i, m - k) <= DIRECT:
            x, y = np.nonzero(a[i:j] @ b[k:m].T >= cosine)
            x, y = x + i, y + k
            found.append((x[x < y], y[x < y]) if same else (x, y))
        elif j - i >= m - k:
            compare(i, (i + j) // 2, k, m)
            compare((i + j) // 2, j, k, m)
        else:
            compare(i, j, k, (k + m) // 2)
            compare(i, j, (k + m) // 2, m)

    compare(0, len(a), 0, len(b))
    x, y = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
    if not same:
        y, ids, n = y + len(ids), np.append(ids, other_ids), np.append(n, other_n)
    links = (np.bincount(x, n[y], len(ids)) + np.bincount(y, n[x], len(ids))).astype(np.int64)
    root = ids.copy()
    while len(x):
        low, before = np.minimum(root[x], root[y]), root.copy()
        np.minimum.at(root, x, low)
        np.minimum.at(root, y, low)
        if np.array_equal(root, before):
            break
    keep = links > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(links[keep]), pa.array(root[keep])], ["id", "links", "root"])
