"""The distributed learners against brute-force versions written with numpy.

The inputs are small tables built here, with repeated rows and repeated
feature values. With few distinct values per feature every value is a
candidate threshold, so the histogram learner must find the same splits as
an exhaustive search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ridecast.ml import levels, trees
from ridecast.ml.binning import Binning
from ridecast.ml.grow import mix, tried_features
from ridecast.ml.learners import BoostSpec, ForestSpec, binned_rows, fit_batch, fit_boosting, fit_forests
from ridecast.ml.trees import TreeParams

FEATURES = ["a", "b", "c"]


def _table(seed: int = 7, n: int = 240) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    df = pd.DataFrame({
        "a": rng.integers(0, 12, n).astype(float),
        "b": rng.integers(0, 5, n).astype(float),
        "c": np.round(rng.normal(size=n), 1),
    })
    df["y"] = 3 * (df["a"] > 6) + df["b"] * df["c"] + rng.normal(scale=0.5, size=n)
    # repeated rows: the first twenty rows appear twice
    return pd.concat([df, df.iloc[:20]], ignore_index=True)


def _exact_tree(x: np.ndarray, g: np.ndarray, depth: int, max_depth: int, min_split: int, min_leaf: int,
                l2: float, rate: float):
    """Exhaustive second-order split search; returns a function predicting the leaf values."""
    n, total = len(g), g.sum()
    leaf = rate * total / (n + l2)
    if depth >= max_depth or n < min_split:
        return lambda z: np.full(len(z), leaf)
    parent = total * total / (n + l2)
    best = None
    for j in range(x.shape[1]):
        for t in np.unique(x[:, j])[:-1]:
            left = x[:, j] <= t
            nl = int(left.sum())
            if nl < min_leaf or n - nl < min_leaf:
                continue
            gl = g[left].sum()
            gain = gl * gl / (nl + l2) + (total - gl) ** 2 / (n - nl + l2) - parent
            if best is None or gain > best[0] + 1e-12:
                best = (gain, j, t, left)
    if best is None or best[0] <= 1e-12:
        return lambda z: np.full(len(z), leaf)
    _, j, t, left = best
    lo = _exact_tree(x[left], g[left], depth + 1, max_depth, min_split, min_leaf, l2, rate)
    hi = _exact_tree(x[~left], g[~left], depth + 1, max_depth, min_split, min_leaf, l2, rate)

    def predict(z):
        go = z[:, j] <= t
        out = np.empty(len(z))
        if go.any():
            out[go] = lo(z[go])
        if (~go).any():
            out[~go] = hi(z[~go])
        return out

    return predict


@pytest.fixture(scope="module")
def table(spark):
    pdf = _table()
    return pdf, spark.createDataFrame(pdf)


def test_regression_tree_matches_exhaustive_search(spark, table):
    pdf, df = table
    binning = Binning.fit(df, FEATURES)
    rows = binned_rows(df, binning, "y")
    spec = ForestSpec(TreeParams("squared", 4, 6, 3), 1, False, None)
    model = fit_forests(spark, rows, binning, {"all": FEATURES}, spec)["all"]
    got = model.transform(df).toPandas()
    x, y = got[FEATURES].to_numpy(float), got["y"].to_numpy(float)
    mean = y.mean()
    want = mean + _exact_tree(x, y - mean, 0, 4, 6, 3, 0.0, 1.0)(x)
    np.testing.assert_allclose(got["prediction"].to_numpy(float), want, rtol=1e-9, atol=1e-9)


def test_one_boosting_round_matches_exhaustive_search(spark, table):
    pdf, df = table
    binning = Binning.fit(df, FEATURES)
    rows = binned_rows(df, binning, "y")
    spec = BoostSpec(rounds=1, rate=0.3, max_depth=3, l2=1.0, subsample=1.0, min_split=2, min_leaf=1)
    model = fit_boosting(spark, rows, binning, {"all": FEATURES}, spec)["all"]
    got = model.transform(df).toPandas()
    x, y = got[FEATURES].to_numpy(float), got["y"].to_numpy(float)
    mean = y.mean()
    want = mean + _exact_tree(x, y - mean, 0, 3, 2, 1, 1.0, 0.3)(x)
    np.testing.assert_allclose(got["prediction"].to_numpy(float), want, rtol=1e-9, atol=1e-9)


def _exact_poisson_tree(x: np.ndarray, y: np.ndarray, depth: int, max_depth: int, min_split: int, min_leaf: int):
    """Exhaustive search with the Poisson-deviance gain; leaves predict the mean count."""
    n, total = len(y), y.sum()
    leaf = total / n

    def xlogx(s, m):
        return s * np.log(s / m) if s > 0 else 0.0

    if depth >= max_depth or n < min_split:
        return lambda z: np.full(len(z), leaf)
    best = None
    for j in range(x.shape[1]):
        for t in np.unique(x[:, j])[:-1]:
            left = x[:, j] <= t
            nl = int(left.sum())
            sl = y[left].sum()
            if nl < min_leaf or n - nl < min_leaf or sl <= 0 or total - sl <= 0:
                continue
            gain = xlogx(sl, nl) + xlogx(total - sl, n - nl) - xlogx(total, n)
            if best is None or gain > best[0] + 1e-12:
                best = (gain, j, t, left)
    if best is None or best[0] <= 1e-9:
        return lambda z: np.full(len(z), leaf)
    _, j, t, left = best
    lo = _exact_poisson_tree(x[left], y[left], depth + 1, max_depth, min_split, min_leaf)
    hi = _exact_poisson_tree(x[~left], y[~left], depth + 1, max_depth, min_split, min_leaf)

    def predict(z):
        go = z[:, j] <= t
        out = np.empty(len(z))
        if go.any():
            out[go] = lo(z[go])
        if (~go).any():
            out[~go] = hi(z[~go])
        return out

    return predict


def test_poisson_tree_matches_exhaustive_search(spark, table):
    pdf, _ = table
    counts = pdf.assign(y=np.floor(np.abs(pdf["y"]) * 3))
    df = spark.createDataFrame(counts)
    binning = Binning.fit(df, FEATURES)
    rows = binned_rows(df, binning, "y")
    spec = ForestSpec(TreeParams("poisson", 5, 14, 7), 1, False, None)
    model = fit_forests(spark, rows, binning, {"all": FEATURES}, spec)["all"]
    got = model.transform(df).toPandas()
    x, y = got[FEATURES].to_numpy(float), got["y"].to_numpy(float)
    want = _exact_poisson_tree(x, y, 0, 5, 14, 7)(x)
    np.testing.assert_allclose(got["prediction"].to_numpy(float), want, rtol=1e-9, atol=1e-9)


def test_feature_sampling_is_per_node_and_order_free():
    allowed = np.array([0, 2, 3, 5, 8, 9, 11])
    paths = mix(np.array([4, 0, 17, 3]))
    table = tried_features(allowed, 3, paths)
    assert table.shape == (4, 3)
    for row in table:
        assert list(row) == sorted(set(row)) and set(row) <= set(allowed)
    again = tried_features(allowed, 3, paths[::-1])
    np.testing.assert_array_equal(table, again[::-1])
    every = tried_features(allowed, 7, paths)
    assert all(list(r) == list(allowed) for r in every)
    many = tried_features(allowed, 3, mix(np.arange(2000)))
    counts = np.bincount(many.ravel(), minlength=12)[allowed]
    # each feature should be drawn about 3/7 of the time
    assert counts.min() > 0.8 * 2000 * 3 / 7 and counts.max() < 1.2 * 2000 * 3 / 7


def _brute_elastic_net(x: np.ndarray, y: np.ndarray, alpha: float, l1_ratio: float) -> np.ndarray:
    """Proximal gradient on standardised, principal-axis features; returns predictions."""
    mean, scale = x.mean(axis=0), x.std(axis=0)
    z = (x - mean) / scale
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))
    p = z @ vecs[:, np.argsort(vals)[::-1]]
    n, d = p.shape
    yc = y - y.mean()
    w = np.zeros(d)
    step = 1.0 / (np.linalg.eigvalsh(p.T @ p / n).max() + alpha * (1 - l1_ratio))
    for _ in range(20000):
        grad = p.T @ (p @ w - yc) / n + alpha * (1 - l1_ratio) * w
        v = w - step * grad
        w = np.sign(v) * np.maximum(np.abs(v) - step * alpha * l1_ratio, 0.0)
    return y.mean() + p @ w


def _same_trees(models) -> None:
    """Models have the same nodes, whatever numbers these have."""
    columns = ["tree", "depth", "feature", "threshold", "n", "s", "gain", "value"]
    first, *others = (m.nodes.select(columns).toPandas().sort_values(columns).reset_index(drop=True) for m in models)
    for other in others:
        pd.testing.assert_frame_equal(first, other)


@pytest.mark.parametrize("spec", [
    ForestSpec(TreeParams("poisson", 12, 6, 3), 3, True, "sqrt"),
    BoostSpec(rounds=3, rate=0.3, max_depth=12, subsample=0.8, min_leaf=3, max_features="sqrt"),
    BoostSpec(rounds=3, rate=0.3, max_depth=4, l2=1.0, subsample=0.8),
])
def test_trees_do_not_depend_on_partitions_or_on_where_nodes_are_grown(spark, table, spec):
    pdf, _ = table
    counts = pdf.assign(y=np.floor(np.abs(pdf["y"]) * 3))
    models = []
    for partitions, local_rows in ((1, 1), (5, 40), (3, 10_000)):
        df = spark.createDataFrame(counts).repartition(partitions)
        binning = Binning.fit(df, FEATURES)
        job = {"key": "m", "features": FEATURES, "spec": spec}
        models.append(fit_batch(spark, binned_rows(df, binning, "y"), binning, [job], local_rows=local_rows)[0]["m"])
    _same_trees(models)


@pytest.mark.parametrize("spec", [
    ForestSpec(TreeParams("squared", 8, 4, 2), 4, True, None),
    BoostSpec(rounds=4, rate=0.5, max_depth=12, min_leaf=4),
    BoostSpec(rounds=12, rate=0.5, max_depth=3, l2=1.0),
])
def test_fold_errors_equal_those_of_separate_fits(spark, table, spec):
    """A model that holds out a fold, grown among others, equals a fit on the other rows alone."""
    _, df = table
    from pyspark.sql import functions as F

    df = df.withColumn("fold", (F.col("b") % 2).cast("int"))
    binning = Binning.fit(df, FEATURES)
    jobs = [{"key": k, "features": FEATURES[:3 - k], "spec": spec, "holdout": k} for k in (0, 1)] + [{"key": "all", "features": FEATURES, "spec": spec}]
    models, errors = fit_batch(spark, binned_rows(df, binning, "y", extra=("fold",)), binning, jobs)
    assert list(models) == ["all"] and set(errors) == {0, 1}
    for k in (0, 1):
        rest = binned_rows(df.where(F.col("fold") != k), binning, "y", extra=("fold",))
        alone = fit_batch(spark, rest, binning, [{**jobs[k], "holdout": None}])[0][k]
        held = alone.transform(df.where(F.col("fold") == k)).toPandas()
        assert errors[k] == (len(held), pytest.approx(((held["y"] - held["prediction"]) ** 2).mean(), rel=1e-6))


def test_large_models_score_the_same_by_joins(spark, table):
    _, df = table
    binning = Binning.fit(df, FEATURES)
    model = fit_forests(spark, binned_rows(df, binning, "y"), binning, {"m": FEATURES}, ForestSpec(TreeParams("squared", None, 2, 1), 3, True))["m"]
    assert model.nodes.where("depth > 9").count() > 0
    sent, joined = (model.transform(df, sent_nodes=n).toPandas().sort_values([*FEATURES, "y"]) for n in (10**6, 0))
    np.testing.assert_allclose(sent["prediction"], joined["prediction"], rtol=1e-12)


def test_forests_are_the_same_when_few_trees_shuffle_their_rows_at_once(spark, table, monkeypatch):
    _, df = table
    binning = Binning.fit(df, FEATURES)
    rows, spec = binned_rows(df, binning, "y"), ForestSpec(TreeParams("squared", None, 6, 3), 6, True)
    fit = lambda: fit_forests(spark, rows, binning, {"m": FEATURES}, spec)["m"].transform(df).groupBy(*FEATURES, "y", "prediction").count()
    together = fit()
    monkeypatch.setattr(levels, "SHUFFLED_ROWS", 1)  # four trees, then two
    apart = fit()
    assert together.exceptAll(apart).count() == apart.exceptAll(together).count() == 0


def test_deep_trees_leave_the_levels_early_and_shallow_ones_late(spark, monkeypatch):
    """Passes over the rows: a deep tree's nodes of some 20,000 rows are grown by single tasks, a shallow tree's are not."""
    df = spark.range(40_000).selectExpr("cast(id % 2 as double) a", "cast(id % 7 as double) b", "cast(id % 11 as double) c", "cast(20 * (id % 2) + id % 7 as double) y")
    binning, passes, splits = Binning.fit(df, FEATURES), [], levels._level_splits
    rows = binned_rows(df, binning, "y")
    monkeypatch.setattr(levels, "_level_splits", lambda *a: passes.append(1) or splits(*a))
    fit_forests(spark, rows, binning, {"m": FEATURES}, ForestSpec(TreeParams("squared", None, 14, 7), 1))
    assert len(passes) == 1
    fit_boosting(spark, rows, binning, {"m": FEATURES}, BoostSpec(rounds=1, max_depth=2))
    assert len(passes) == 3


def test_scores_do_not_depend_on_how_many_trees_are_passed_at_once(spark, table, monkeypatch):
    _, df = table
    binning = Binning.fit(df, FEATURES)
    spec = ForestSpec(TreeParams("poisson", None, 2, 1), 6, True)
    model = fit_forests(spark, binned_rows(df, binning, "y"), binning, {"m": FEATURES}, spec)["m"]
    df = df.unionByName(df.limit(1).drop("b").selectExpr("*", "cast(null as double) as b"))  # a row without a value
    monkeypatch.setattr(trees, "VISITS", 1)  # passes of four trees and of two
    sent, visited = (model.transform(df, sent_nodes=n).groupBy(*FEATURES, "y", "prediction").count() for n in (10**6, 0))
    assert sent.exceptAll(visited).count() == visited.exceptAll(sent).count() == 0


def test_a_model_needs_only_its_own_features(spark, table):
    _, df = table
    binning = Binning.fit(df, FEATURES)
    spec = ForestSpec(TreeParams("squared", 4, 6, 3), 1)
    both = fit_forests(spark, binned_rows(df, binning, "y"), binning, {"few": ["c", "b"], "all": FEATURES}, spec)
    alone = Binning.fit(df, ["c", "b"])
    want = fit_forests(spark, binned_rows(df, alone, "y"), alone, {"few": ["c", "b"]}, spec)["few"]
    rows = df.select("b", "c").distinct()
    got, want = (m.transform(rows).toPandas().sort_values(["b", "c"])["prediction"] for m in (both["few"], want))
    np.testing.assert_allclose(got, want, rtol=1e-12)
    assert set(both["few"].feature_importances()["feature"]) == {"b", "c"}
