"""Whitening against NumPy's own eigenvalue solver and plain integer arithmetic, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ridecast.llm.eigen import leading_eigenpairs, negative_pivots
from ridecast.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_pivots_count_negative_eigenvalues():
    rng = np.random.default_rng(1)
    for d in (1, 2, 3, 8, 40):
        a = rng.normal(size=(d, d))
        a = a + a.T
        assert negative_pivots(a) == int((np.linalg.eigvalsh(a) < 0).sum())
    assert negative_pivots(np.array([[0.0, 1.0], [1.0, 0.0]])) == 1
    assert negative_pivots(np.zeros((3, 3))) == 0


@pytest.mark.parametrize("values", [[9, 5, 3, 1, 0.1, 0], [4, 4, 4, 1, 1, 1], [1, 1 - 1e-9, 0.5, 0.5, 0, 0], [1e-8, 1e-9, 0, 0, 0, 0]])
def test_eigenpairs_match_their_construction(values):
    q, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(6, 6)))
    a = (q * np.array(values, float)) @ q.T
    a = (a + a.T) / 2
    got, vectors = leading_eigenpairs(a, 4)
    want = [v for v in values[:4] if v > 0]
    np.testing.assert_allclose(got, want, rtol=1e-9, atol=1e-15 * max(values))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-10)
    np.testing.assert_allclose(a @ vectors, vectors * got, atol=1e-13 * max(values))


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(5)
    made = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0.2] + 7).astype(np.float32)
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(made)]
    rows += [(1000 + i, rows[3][1], "copy") for i in range(50)]
    rows += [(2000, None, "x"), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (2002, [math.nan] * 6, "x"), (2003, [math.inf] * 6, "x")]
    rows += [(None, rows[4][1], "no id"), (2004, [1.0, 2.0], "short")]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()
    kept = {i: np.array([*v, 0, 0, 0, 0][:6], float) for i, v, _ in rows if i not in (2000, 2001, 2002, 2003)}
    x = {i: np.floor(256 * v).astype(np.int64) for i, v in kept.items()}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    cov = np.cov(fit, rowvar=False, bias=True)
    values, axes = np.linalg.eigh(cov)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert len(got) == 4 * len(kept) and (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    table = got.set_index(["vec_id", "component"])
    signs = None
    for i in (0, 3, 1049, 2004):
        row = table.loc[i]
        assert int(row["deviation"].iloc[0]) == int(((n * x[i] - total) ** 2).sum())
        want = (x[i] - total / n) @ axes / np.sqrt(values)
        signs = np.sign(want * row["whitened"]) if signs is None else signs
        np.testing.assert_allclose(row["whitened"] * signs, want, rtol=1e-7, atol=1e-9)
        np.testing.assert_allclose(row["explained"], values / np.trace(cov), rtol=1e-9)


def test_huge_entries_and_tables_without_variance(spark):
    huge = [(i, [2.0**45 + i * 2.0**30, float(i)], "x") for i in range(6)]
    got = whiten(spark.createDataFrame(huge, SCHEMA)).toPandas()
    x = np.array([[math.floor(256 * float(np.float32(c))) for c in v] for _, v, _ in huge], object)
    want = [int(((6 * r - x.sum(axis=0)) ** 2).sum()) for r in x]
    found = got[got["component"] == 1].set_index("vec_id")["deviation"].sort_index()
    assert [None if w >= 2**63 else w for w in want] == [None if f != f else int(f) for f in found]
    assert got["identity_error"].max() < 1e-4
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0], "x"), (2, [1.0], "x"), (3, [], "x")][:2], SCHEMA)).count() == 0
