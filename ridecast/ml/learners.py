"""Forests and boosting over shared row blocks.

All models of a batch grow together: feature sets, cross-validation candidates and folds differ only in what their trees may see. Models with a
held-out fold are scored on it from their running predictions and never stored; the others return as :class:`TreeEnsemble`.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.ml.binning import Binning
from ridecast.ml.grow import Tree, TreeParams
from ridecast.ml.levels import NODES, STATE, Grower, to_blocks
from ridecast.ml.trees import TreeEnsemble
from ridecast.session import checkpoint_root, freed_shuffles

#: Rounds between two stored states; a lost executor repeats at most that many.
STORE_EVERY = 10


def binned_rows(df: DataFrame, binning: Binning, label: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The training rows as stored blocks; ``extra`` may name a ``fold`` column.

    Rows are drawn into samples by a hash of all their columns, so fits do not depend on how the table is partitioned.
    """
    keyed = binning.transform(df.withColumn("key_", F.xxhash64(*df.columns)))
    fold = F.col("fold") if "fold" in extra else F.lit(-1)
    bins = [F.col("bins")[i].alias(f"b{i}") for i in range(len(binning.features))]
    rows = keyed.select(F.col("key_").alias("key"), F.col(label).cast("double").alias("y"), fold.cast("int").alias("fold"), *bins)
    checkpoint_root(df.sparkSession)
    parallel = df.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < parallel:
        rows = rows.repartition(parallel)
    return to_blocks(rows, len(binning.features)).checkpoint(eager=True)


def max_features_count(spec: str | int | None, n: int) -> int | None:
    if spec in (None, "all"):
        return None
    if spec == "sqrt":
        return max(1, int(np.floor(np.sqrt(n))))
    return int(spec)


@dataclass
class ForestSpec:
    params: TreeParams
    trees: int = 1
    bootstrap: bool = False
    max_features: str | int | None = None


@dataclass
class BoostSpec:
    rounds: int = 100
    rate: float = 0.1
    max_depth: int | None = 3
    l2: float = 0.0
    subsample: float = 1.0
    min_split: int = 2
    min_leaf: int = 1
    max_features: str | int | None = None

    @property
    def params(self) -> TreeParams:
        return TreeParams("newton", self.max_depth, self.min_split, self.min_leaf, None, self.l2, self.rate)


def fit_batch(
    spark: SparkSession, blocks: DataFrame, binning: Binning, jobs: list[dict], seed: int = 42, local_rows: int | None = None
) -> tuple[dict, dict]:
    """Fit all ``jobs`` in the same passes: dicts with ``key``, ``features``, ``spec`` and optionally ``holdout``, a fold to leave out.

    A forest (:class:`ForestSpec`) averages its trees, on bootstrap samples drawn as Poisson(1) weights. Boosting (:class:`BoostSpec`) starts from the mean
    label, and each round adds a tree fitted to the residuals. Returns the models by key and, for jobs with a held-out fold, (rows, mean squared
    error) on it. ``local_rows`` sets when a node counts as small; the models are the same for any value.
    """
    totals = _fold_totals(blocks)
    n, s = (sum(t[i] for t in totals.values()) for i in (0, 1))
    slots, bases = [], []
    for job in jobs:
        held = totals.get(job.get("holdout"), (0, 0.0))
        boosts = isinstance(job["spec"], BoostSpec)
        bases.append((s - held[1]) / max(n - held[0], 1) if boosts else 0.0)
        slots.append(boosts or job.get("holdout") is not None)
    thresholds = np.full((len(binning.features), 256), np.inf)
    for i, t in enumerate(binning.thresholds):
        thresholds[i, : len(t)] = t
    width = max(len(t) for t in binning.thresholds) + 2
    grower = Grower(blocks, thresholds, width, n, seed, local_rows)
    store = _NodeStore(spark)
    cur = blocks.mapInArrow(_start(bases), STATE) if any(slots) else blocks
    forests = [i for i, job in enumerate(jobs) if isinstance(job["spec"], ForestSpec)]
    for scored in (True, False):
        trees, owner = [], []
        for i in forests:
            if (jobs[i].get("holdout") is not None) == scored:
                spec = jobs[i]["spec"]
                first = _tree(jobs[i], binning, i, seed, not scored)
                trees += [replace(first, seed=seed + t, sample=(t, None) if spec.bootstrap else None, share=1 / spec.trees) for t in range(spec.trees)]
                owner += [(i, t) for t in range(spec.trees)]
        if trees:
            state, finished, top = grower.grow(cur, trees, scored)
            if scored:
                cur = state.checkpoint(eager=True)
                if finished:
                    finished.unpersist()
            else:
                with freed_shuffles(spark):
                    for part in finished:
                        store.add(part, list, owner)
                        store.write()
                    store.add(None, top, owner)
                    store.write()
    rounds = max((job["spec"].rounds for job in jobs if isinstance(job["spec"], BoostSpec)), default=0)
    held, cur = [], cur.persist() if rounds else cur
    for r in range(rounds):
        live = [i for i, job in enumerate(jobs) if isinstance(job["spec"], BoostSpec) and job["spec"].rounds > r]
        trees = []
        for i in live:
            share = jobs[i]["spec"].subsample
            first = _tree(jobs[i], binning, i, seed, jobs[i].get("holdout") is None)
            trees.append(replace(first, seed=seed + 7919 * r, sample=(r, share) if share < 1 else None))
        state, finished, top = grower.grow(cur, trees, True)
        if any(t.keep for t in trees):
            store.add(finished, top, [(i, r) for i in live])
        held += [cur, finished] if finished else [cur]
        if (r + 1) % STORE_EVERY == 0 or r + 1 == rounds:
            cur = state.checkpoint(eager=True)
            store.write()
            for df in held:
                df.unpersist()
            held = []
        else:
            cur = state.persist()
    errors = _held_out_errors(cur, {i: job["holdout"] for i, job in enumerate(jobs) if job.get("holdout") is not None})
    models = {}
    for i, job in enumerate(jobs):
        if job.get("holdout") is None:
            spec = job["spec"]
            kind, trees = ("sum", spec.rounds) if isinstance(spec, BoostSpec) else ("mean", spec.trees)
            # A model names its own features only, so rows to score need no others.
            own = F.lit([job["features"].index(f) if f in job["features"] else -1 for f in binning.features])
            nodes = store.read().where(F.col("model") == i).drop("model")
            nodes = nodes.withColumn("feature", F.when(F.col("feature") >= 0, F.get(own, "feature")).otherwise(-1))
            models[job["key"]] = TreeEnsemble(list(job["features"]), nodes, trees, kind, bases[i])
    return models, {jobs[i]["key"]: e for i, e in errors.items()}


def _tree(job: dict, binning: Binning, slot: int, seed: int, keep: bool) -> Tree:
    features = tuple(binning.features.index(f) for f in job["features"])
    params = replace(job["spec"].params, max_features=max_features_count(job["spec"].max_features, len(features)))
    return Tree(params, features, seed, None, job.get("holdout"), slot, 1.0, keep)


class _NodeStore:
    """The nodes of all kept trees of a batch, written by the executors."""

    def __init__(self, spark: SparkSession):
        self.spark, self.path, self.waiting = spark, f"{checkpoint_root(spark)}/ridecast/trees-{uuid.uuid4().hex[:12]}", []
        self.records = []
        self.schema = "model int, " + NODES

    def add(self, finished: DataFrame | None, top, owner: list[tuple[int, int]]) -> None:
        """``owner`` names the model and the tree number of each tree."""
        names = [c.split()[0] for c in NODES.split(", ")[1:]]
        pick = lambda k: F.get(F.lit([o[k] for o in owner]), F.col("owner")).cast("int")
        if finished:
            self.waiting.append(finished.where("owner is not null").select(pick(0).alias("model"), pick(1).alias("tree"), *names))
        self.records += [(*owner[r[0]], *r[1:]) for r in top()]

    def write(self) -> None:
        if self.records:
            self.waiting.append(self.spark.createDataFrame(self.records, self.schema))
            self.records = []
        if self.waiting:
            both = self.waiting[0]
            for df in self.waiting[1:]:
                both = both.unionByName(df)
            both.write.mode("append").option("compression", "zstd").parquet(self.path)
            self.waiting = []

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


def _start(bases: list[float]):
    def run(batches):
        for batch in batches:
            pred = [np.repeat(np.array(bases), n).tobytes() for n in batch.column("n").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("pred"), "pred", pa.array(pred, pa.binary()))

    return run


def _fold_totals(blocks: DataFrame) -> dict[int, tuple[int, float]]:
    """Rows and label sum of each fold."""

    def run(batches):
        for batch in batches:
            for y, fold in zip(batch.column("y").to_pylist(), batch.column("fold").to_pylist()):
                y, fold = np.frombuffer(y, float), np.frombuffer(fold, np.int8)
                k = np.unique(fold)
                sums = [float(y[fold == f].sum()) for f in k]
                yield pa.RecordBatch.from_arrays([pa.array(k.astype(np.int32)), pa.array([int((fold == f).sum()) for f in k]), pa.array(sums)], ["fold", "n", "s"])

    sums = blocks.mapInArrow(run, "fold int, n long, s double").groupBy("fold").agg(F.sum("n"), F.sum("s"))
    return {f: (n, s) for f, n, s in sums.collect()}


def _held_out_errors(state: DataFrame, holdouts: dict[int, int]) -> dict[int, tuple[int, float]]:
    """Rows and mean squared error of each model on the fold that it has not seen."""
    if not holdouts:
        return {}

    def run(batches):
        for batch in batches:
            out = []
            for y, fold, pred in zip(*(batch.column(c).to_pylist() for c in ("y", "fold", "pred"))):
                y, fold = np.frombuffer(y, float), np.frombuffer(fold, np.int8)
                pred = np.frombuffer(pred, float).reshape(-1, len(y))
                inside = {f: fold == f for f in set(holdouts.values())}
                out += [(i, int(inside[f].sum()), float(((y - pred[i])[inside[f]] ** 2).sum())) for i, f in holdouts.items()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["model", "n", "sse"])

    sums = state.mapInArrow(run, "model long, n long, sse double").groupBy("model").agg(F.sum("n"), F.sum("sse"))
    return {i: (n, sse / n) for i, n, sse in sums.collect() if n}


def fit_forests(
    spark: SparkSession, blocks: DataFrame, binning: Binning, feature_sets: dict[str, list[str]], spec: ForestSpec | BoostSpec, seed: int = 42
) -> dict[str, TreeEnsemble]:
    """One model per feature set, all grown together."""
    return fit_batch(spark, blocks, binning, [{"key": name, "features": cols, "spec": spec} for name, cols in feature_sets.items()], seed)[0]


fit_boosting = fit_forests
