"""Neighbour search against all inner products, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ridecast.llm.graph_index import Graph
from ridecast.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, score string, v string"


def _exact(rows, queries, k: int) -> dict[int, list[tuple[int, float]]]:
    ids, v = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    out = {}
    for q, x, *_ in queries:
        score = (v * np.array(x)).sum(axis=1)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(score[i])) for i in order]
    return out


def _found(df) -> dict[int, list[tuple[int, float]]]:
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def _recall(got, want) -> float:
    hits = sum(s >= w[-1][1] - 1e-9 for q, w in want.items() for _, s in got[q])
    return hits / sum(map(len, want.values()))


def test_graph_finds_most_neighbours_among_clusters_of_near_copies():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    v = np.concatenate([rng.normal(size=(2000, 16)), centres[rng.integers(0, 40, 1500)] + 0.01 * rng.normal(size=(1500, 16))])
    v = v[rng.permutation(len(v))]
    got = Graph(v).search(v[:300], 64)[:, :20]
    far = ((v[:300, None] - v[None]) ** 2).sum(axis=2)
    want = np.sort(far, axis=1)[:, 19]
    assert (np.take_along_axis(far, got, axis=1) <= want[:, None] + 1e-4).mean() > 0.95


def test_neighbours_match_all_inner_products(spark):
    """Lengths differ widely, and one vector makes up a third of the rows."""
    rng = np.random.default_rng(4)
    made = rng.normal(size=(2500, 12)) * rng.uniform(0.5, 3, size=(2500, 1))
    made[1000:1800] = made[7]
    rows = [(i, [float(c) for c in v], "x", "y") for i, v in enumerate(made)]
    odd = [(5000, None, "", ""), (5020, [0.0] * 12, "", ""), (5040, [math.nan] * 12, "", ""), (5060, [None] * 12, "", ""), (5080, [], "", "")]
    df = spark.createDataFrame(rows + rows[:30] + odd + [(None, rows[0][1], "", "")], SCHEMA).repartition(7)
    got = _found(nearest_neighbours(df, df.where("vec_id % 20 = 0")))
    want = _exact(rows, rows[::20], 20)
    assert got.keys() == want.keys() and all(len(x) == 20 for x in got.values())
    assert _recall(got, want) > 0.97
    scores = {(q, i): float(np.dot(made[q], made[i])) for q, x in got.items() for i, _ in x}
    assert all(s == pytest.approx(scores[q, i], rel=1e-12, abs=1e-12) for q, x in got.items() for i, s in x)
    assert all(q not in dict(x) for q, x in got.items())


def test_small_and_empty_tables_are_searched_whole(spark):
    rows = [(i, [float(i % 5), 1.0], "x", "y") for i in range(15)]
    df = spark.createDataFrame(rows + [(99, [2.0], "x", "y")], SCHEMA)
    want = _exact([*rows, (99, [2.0, 0.0])], rows, 20)
    assert _found(nearest_neighbours(df, df.where("vec_id < 15"))) == want
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty, df).count() == 0 and nearest_neighbours(df, empty).count() == 0
