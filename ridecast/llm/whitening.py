"""Whitening embedding vectors: centred, turned onto their leading principal components and scaled to unit variance.

Vectors are first rounded down to whole steps, so sums over any number of rows are exact and do not depend on how the rows
are dealt. The moments of all distinct vectors are added up by Spark; only matrices as large as one covariance reach the driver.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.eigen import leading_eigenpairs
from ridecast.llm.scratch import Scratch

WORD = 2**63
MOMENTS = "i int, j int, v double"


def whiten(
    vectors: DataFrame, components: int = 4, steps: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return (id, component, n, deviation, whitened, explained, identity_error) for every row and leading component.

    An entry c counts as floor(steps * c). ``n`` is the number of distinct vectors x and S their sum; mean and covariance are
    taken over these. ``deviation`` is the squared length of n * x - S, null where it exceeds 64 bits. ``whitened`` is the centred
    vector's part along the component in standard deviations, ``explained`` the component's share of the total variance and
    ``identity_error`` the largest entry by which the covariance of all whitened vectors differs from the identity.

    Rows whose vector is null or holds a null or non-finite entry are dropped. Repeated rows count once in the fit, and each has its
    own result. A vector shorter than others counts as padded with zeros. Components without variance are left out, so a table
    with fewer than two distinct vectors gives no rows.
    """
    v = F.col(vector_column)
    usable = v.isNotNull() & F.forall(v, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = vectors.where(usable).select(
        F.col(id_column).alias("id"), F.transform(v, lambda c: F.floor(c.cast("double") * steps).cast("long")).alias("x")
    )
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))
    rows = rows.withColumn("x", F.concat("x", zeros))
    scratch = Scratch(vectors.sparkSession, "whitening")
    distinct = scratch.save(rows.select("x").distinct())
    sums = distinct.mapInArrow(_sums(width), "i int, v decimal(38,0)").groupBy("i").agg(F.sum("v")).collect()
    total = [int(s) for _, s in sorted(tuple(r) for r in sums)]
    n, total = (total[0], total[1:]) if total else (0, [0] * width)
    variances = _collect(distinct.mapInArrow(_products(n, total), MOMENTS), width) / max(n, 1)
    values, axes = leading_eigenpairs(variances, components)
    turn = axes / np.sqrt(values)
    got = _collect(distinct.mapInArrow(_products(n, total, turn), MOMENTS), len(values)) / max(n, 1)
    error = float(np.abs(got - np.eye(len(values))).max(initial=0.0))
    schema = f"`{id_column}` {dict(rows.dtypes)['id']}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInArrow(_results(n, total, turn, values / max(variances.trace(), 1e-300), error, id_column), schema)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _deviations(x: np.ndarray, n: int, total: list[int]) -> np.ndarray:
    """n * x - total, exactly: as Python's integers where 64 bits are too few."""
    largest = int(np.abs(x.astype(float)).max(initial=0)) * n + max(map(abs, total), default=0)
    kind = np.int64 if largest < WORD // 2 else object
    return x.astype(kind) * n - np.array(total, kind)


def _sums(width: int):
    """Number of rows (as i = 0) and their sum in every dimension."""

    def add(batches):
        count, high, low = 0, [0] * width, [0] * width
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                count += len(x)
                high = [a + int(b) for a, b in zip(high, (x >> 32).sum(axis=0))]
                low = [a + int(b) for a, b in zip(low, (x & 0xFFFFFFFF).sum(axis=0))]
        out = [count, *((h << 32) + w for h, w in zip(high, low))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(width + 1), pa.int32()), pa.array([Decimal(s) for s in out], pa.decimal128(38, 0))], ["i", "v"]
        )

    return add


def _products(n: int, total: list[int], turn: np.ndarray | None = None):
    """Sums of products of the centred vectors' entries, or of their whitened entries."""

    def add(batches):
        out = 0.0
        for batch in batches:
            if batch.num_rows:
                centred = _deviations(_matrix(batch), n, total).astype(float) / n
                z = centred if turn is None else centred @ turn
                out = out + z.T @ z
        if np.ndim(out):
            i, j = np.indices(out.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(out.ravel())], ["i", "j", "v"])

    return add


def _collect(parts: DataFrame, width: int) -> np.ndarray:
    out = np.zeros((width, width))
    for i, j, v in parts.groupBy("i", "j").agg(F.sum("v")).collect():
        out[i, j] = v
    return (out + out.T) / 2


def _results(n: int, total: list[int], turn: np.ndarray, explained: np.ndarray, error: float, id_column: str):
    names = [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches):
        k = turn.shape[1]
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            off = _deviations(_matrix(batch), n, total)
            if float(np.abs(off.astype(float)).max(initial=0)) ** 2 * off.shape[1] >= WORD // 2:
                off = off.astype(object)
            squares = (off * off).sum(axis=1)
            rows = len(off)
            each = np.repeat(np.arange(rows), k)
            deviation = pa.array([int(s) if s < WORD else None for s in squares], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * k, n)),
                    deviation.take(pa.array(each)),
                    pa.array((off.astype(float) / n @ turn).ravel()),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * k, error)),
                ],
                names,
            )

    return project
