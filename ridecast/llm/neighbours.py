"""Approximate nearest neighbours by inner product: one navigable graph per shard, whose results are merged.

Distinct vectors are dealt over shards of bounded size. Each shard's graph is stored as a table of nodes with flat arrays of links. To search,
every shard meets all queries as a stream, so a task holds one shard and one batch of queries at a time.

Vectors get one more dimension that brings all of them to the length of the longest; then the nearest vector to a query, which has a zero there, is
the one with the largest inner product (Bachrach et al., 2014). Returned scores are computed from the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.graph_index import LINKS, LOWEST, Graph
from ridecast.llm.scratch import Scratch

#: Vectors of a shard at most, and the fewest shards, so that small tables use more than one task too.
SHARD, SHARDS = 100_000, 12
#: Nodes that a search keeps in each shard.
WIDTH = 64


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return (query_id, rank, id, score): for each query the ``k`` rows of ``vectors`` found with the largest inner product.

    Both tables have the id and the vector column. A row is no neighbour of a query with its own id; equal scores go to the smaller id.
    All vectors are indexed. A query finds fewer than ``k`` rows only where there are no more.

    Rows without an id, and vectors that are null, empty, zero or hold a null or non-finite entry, take no part. Rows that repeat an id and its
    vector count once. A vector shorter than others counts as padded with zeros.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    rows = _usable(vectors, id_column, vector_column)
    # Equal vectors share a node. Of their ids, the k smallest and one more are enough for any query.
    order = Window.partitionBy("v").orderBy("id")
    few = rows.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= k + 1)
    classes = scratch.save(few.groupBy("v").agg(F.array_sort(F.collect_set("id")).alias("ids")))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, width, longest = classes.agg(F.count("*"), F.max(F.size("v")), F.max(square)).first()
    shards = max(SHARDS, -(-count // SHARD))
    dealt = classes.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int"))
    dealt = dealt.repartitionById(shards, "shard").sortWithinPartitions("shard", F.xxhash64(F.lit(1), "v"))
    nodes = "shard int, node int, ids array<long>, v array<double>, links array<int>"
    index = scratch.save(dealt.mapInArrow(_build(width or 0, longest or 0.0), nodes))
    asked = _usable(queries, id_column, vector_column).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.lit(None).cast("int").alias("node"),
        F.array("id").alias("ids"),
        F.col("v").cast("array<double>").alias("v"),
        F.lit(None).cast("array<int>").alias("links"),
    )
    # The nodes of a shard come before its queries, in their order.
    met = index.unionByName(asked).repartitionById(shards, "shard").sortWithinPartitions("shard", F.asc_nulls_last("node"))
    found = met.mapInArrow(_search(width or 0, longest or 0.0, k), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _usable(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    v = F.col(vector_column)
    good = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return df.where(F.col(id_column).isNotNull() & good).select(F.col(id_column).cast("long").alias("id"), v.alias("v"))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, with zeros after the shorter ones."""
    offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype(float)
    length = np.diff(offsets)
    if (length == width).all():
        return flat[offsets[0] : offsets[-1]].reshape(-1, width)
    out = np.zeros((len(lists), width))
    row = np.repeat(np.arange(len(lists)), length)
    out[row, np.arange(len(row)) - np.repeat(offsets[:-1] - offsets[0], length)] = flat[offsets[0] : offsets[-1]]
    return out


def _level(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more entry that gives all of them the squared length ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors * vectors).sum(axis=1), 0))])


def _runs(batches, *columns: str) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Parts of the batches in which the given columns stay the same."""
    for batch in batches:
        if batch.num_rows:
            keys = np.column_stack([batch.column(c).is_null() if c == "node" else batch.column(c) for c in columns])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                yield tuple(keys[a].tolist()), batch.slice(a, b - a)


def _build(width: int, longest: float):
    """Make each shard's graph once all of its vectors are there."""

    def finish(shard: int, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts).combine_chunks()
        v = _matrix(table["v"].chunk(0), width)
        graph = Graph(_level(v, longest))
        level = sum((np.arange(len(v)) < len(layer)).astype(np.int64) for layer in graph.layers[1:]) + np.zeros(len(v), np.int64)
        offsets = np.concatenate([[0], np.cumsum(LOWEST + LINKS * level)])
        links = np.empty(offsets[-1], np.int32)
        for i, layer in enumerate(graph.layers):
            start = offsets[: len(layer)] + (LOWEST + LINKS * (i - 1) if i else 0)
            links[start[:, None] + np.arange(layer.shape[1])] = layer
        made = pa.Table.from_arrays(
            [
                pa.array(np.full(len(v), shard, np.int32)),
                pa.array(np.arange(len(v), dtype=np.int32)),
                table["ids"],
                pa.ListArray.from_arrays(pa.array(np.arange(len(v) + 1, dtype=np.int32) * width), pa.array(v.ravel())),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(links)),
            ],
            ["shard", "node", "ids", "v", "links"],
        )
        yield from made.to_batches(max_chunksize=10_000)

    def build(batches):
        now, parts = None, []
        for (shard,), part in _runs(batches, "shard"):
            if shard != now and parts:
                yield from finish(now, parts)
                parts = []
            now = shard
            parts.append(part)
        if parts:
            yield from finish(now, parts)

    return build


class _Shard:
    """A shard's graph, read back from its nodes, with the original vectors and the ids of each node."""

    def __init__(self, parts: list[pa.RecordBatch], width: int, longest: float):
        table = pa.Table.from_batches(parts).combine_chunks()
        self.vectors = _matrix(table["v"].chunk(0), width)
        ids, links = table["ids"].chunk(0), table["links"].chunk(0)
        self.ids, self.first = ids.values.to_numpy(), ids.offsets.to_numpy()
        flat, offsets = links.values.to_numpy(), links.offsets.to_numpy()
        layers, start = [], 0
        while True:
            size, wide = int((np.diff(offsets) > start).sum()), LINKS if start else LOWEST
            if not size:
                break
            layers.append(flat[offsets[:size, None] + start + np.arange(wide)].astype(np.int64))
            start += wide
        self.graph = Graph(_level(self.vectors, longest), layers)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
        nodes = self.graph.search(np.column_stack([queries, np.zeros(len(queries))]), max(WIDTH, 2 * k))
        query, place = np.nonzero(nodes >= 0)
        node = nodes[query, place]
        score = (queries[query] * self.vectors[node]).sum(axis=1)
        count = self.first[node + 1] - self.first[node]
        each = np.repeat(np.arange(len(node)), count)
        ids = self.ids[np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count) + self.first[node][each]]
        query, score = query[each], score[each]
        other = ids != query_ids[query]
        query, score, ids = query[other], score[other], ids[other]
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < k
        return pa.RecordBatch.from_arrays([pa.array(query_ids[query[best]]), pa.array(ids[best]), pa.array(score[best])], ["query_id", "id", "score"])


def _search(width: int, longest: float, k: int):
    """Read the nodes of a shard, then answer its queries batch by batch."""

    def search(batches):
        now, nodes, shard = None, [], None
        for (number, asks), part in _runs(batches, "shard", "node"):
            if number != now:
                now, nodes, shard = number, [], None
            if not asks:
                nodes.append(part)
                continue
            if nodes:
                shard, nodes = _Shard(nodes, width, longest), []
            if shard:
                for at in range(0, part.num_rows, 256):
                    some = part.slice(at, 256)
                    yield shard.search(some.column("ids").flatten().to_numpy(), _matrix(some.column("v"), width), k)

    return search
