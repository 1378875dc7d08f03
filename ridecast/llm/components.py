"""Connected components of a link table, as a series of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Give every linked node the smallest node that it reaches.

    ``links`` has two columns of node numbers, in any order and with repeats.
    Returns (node, component) for every node except those that are their own
    component. Each round attaches neighbours to the smallest node around
    them, so the number of rounds grows with the logarithm of the longest
    path. Only per-node minima are shuffled, no group is gathered in one task,
    and each round is saved, so a lost executor repeats one round at most.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = scratch.save(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    digest = _digest(edges)
    while True:
        around = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = around.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = scratch.save(small.union(low.select("u", F.col("m").alias("v"))).distinct())
        before, digest = digest, _digest(edges)
        if digest == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
