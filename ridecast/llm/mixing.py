"""Mixing sources to target weights along a time-varying curriculum.

Every source has a weight, which fixes how many words the mix takes from it,
and a slope, which says whether it is used more in the beginning or at the end
of training. The integral of a source's schedule tells how many of its words have
been used at each point of training. Inverting it gives each document its position.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.scratch import Scratch
from ridecast.llm.text_columns import split_words

#: Parts into which each source is split by a hash of the id, so that no task sums up a whole source.
PARTS = 1024


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2), slopes: tuple[float, ...] = (-0.5, 0.0, 0.5),
    share: float = 1.5, most: float = 2.0,
) -> DataFrame:
    """Add ``target`` and ``slope`` to (source, source_size).

    Sources in code-point order, null last, take weights and slopes in turn. They
    divide ``share`` times all words by weight. No target exceeds ``most`` times its source:
    what a source cannot give goes to the others by weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    pick = lambda values: F.element_at(F.array(*(F.lit(float(v)) for v in values)), (turn + 1).cast("int"))
    table = sources.select("source", "source_size", pick(weights).alias("weight"), pick(slopes).alias("slope"))
    table = table.withColumn("most", most * F.col("source_size"))
    # Sources reach their limit in the order of limit per weight; those before the first that does not are full.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    table = table.withColumn(
        "level",
        (share * F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        / F.sum("weight").over(after),
    )
    free = F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))
    table = table.withColumn("level", F.first(free, ignorenulls=True).over(everywhere))
    target = F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return table.select("source", "source_size", "slope", target.alias("target"))


def _position(used: Column, slope: Column) -> Column:
    """The point of training, 0 to 1, by which the share ``used`` of a source has been taken.

    With the density 1 + slope * (2t - 1), the share used at t is t + slope * (t * t - t).
    """
    root = F.sqrt((1 - slope) * (1 - slope) + 4 * slope * used)
    return 2 * used / ((1 - slope) + root)


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", most: float = 2.0, **targets
) -> DataFrame:
    """Say how many words of each document the mix takes, and when.

    Returns one row per input row, sorted by position: the id, ``size`` (words),
    ``source``, ``source_size``, ``target`` (of the source), ``taken`` (words, repeats counted),
    ``position`` (of the first use, null if unused) and ``uses``, an array of (position, words).
    ``targets`` are options of ``source_targets``.

    The documents of a source follow one another in the order of a hash of the id, and
    start over until the target is reached. The last document is cut there, so a
    source gives its target to the word, and none exceeds ``most`` times its size,
    rounded up to whole words. Reruns agree. A null text has no words and is
    never used, null sources form one source, and repeated rows and null ids are
    rows like others.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    mark = F.xxhash64(F.col(id_column))
    sizes = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), mark.alias("mark"), F.col(text_column).alias("text")
    ).withColumn("words", split_words(F.col("text")))
    sizes = scratch.save(sizes.select("id", "source", "mark", F.pmod("mark", F.lit(PARTS)).alias("part"), F.size("words").cast("long").alias("size")))

    parts = sizes.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(ahead), F.lit(0)))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sources, most=most, **targets)
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    parts = scratch.save(parts.join(plan, same_source(parts, plan)).drop(plan["source"]).drop("part_size"))

    ahead = Window.partitionBy("source", "part").orderBy("mark", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("start", F.coalesce(F.sum("size").over(ahead), F.lit(0)))
    placed = placed.join(parts, same_source(placed, parts) & (placed["part"] == parts["part"])).drop(parts["source"]).drop(parts["part"])
    goal = F.round("target").cast("long")

    def use(turn: Column) -> Column:
        start = F.col("part_start") + F.col("start") + turn * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), goal - start))
        return F.struct(_position(start / F.col("target"), F.col("slope")).alias("position"), words.alias("words"))

    turns = F.sequence(F.lit(0), F.lit(max(0, math.ceil(most) - 1)))
    used = F.when((F.col("target") > 0) & (F.col("size") > 0), F.filter(F.transform(turns, use), lambda u: u["words"] > 0))
    used = F.coalesce(used, F.array().cast("array<struct<position:double,words:bigint>>"))
    mixed = placed.withColumn("uses", used).select(
        F.col("id").alias(id_column), "size", "source", "source_size", "target",
        F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u["words"]).alias("taken"),
        F.get("uses", F.lit(0))["position"].alias("position"),
        "uses",
    )
    return mixed.orderBy(F.col("position").asc_nulls_last(), id_column)


def training_order(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents as the mix uses them, sorted by their position in training, with the columns of ``docs``.

    A document that is used twice appears twice, one that is not used disappears, and one that is used in
    part keeps its first words. Ids should be unique: rows that repeat an id are all used as the first.
    """
    uses = mix_sources(docs, id_column, text_column, **options).where("taken > 0").dropDuplicates([id_column])
    uses = uses.select(F.col(id_column).alias("id_"), F.col("size").alias("size_"), F.explode("uses").alias("use_"))
    whole = F.col("use_.words") >= F.col("size_")
    first_words = F.slice(split_words(F.col(text_column)), F.lit(1), F.col("use_.words").cast("int"))
    end = F.aggregate(first_words, F.lit(1), lambda at, word: F.position(word, F.col(text_column), at) + F.length(word))
    used = docs.join(uses, F.col(id_column).eqNullSafe(F.col("id_")))
    used = used.withColumn(text_column, F.when(whole, F.col(text_column)).otherwise(F.substring(text_column, F.lit(1), end - 1)))
    return used.orderBy("use_.position", "id_").select(docs.columns)
