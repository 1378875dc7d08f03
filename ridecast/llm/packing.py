"""Packing tokenized documents into training sequences of a fixed length.

The plan is made from the number of pieces of each length, which has at most
``capacity`` entries whatever the number of documents. Pieces above a third of the
capacity are matched in pairs, the longest with the longest that fits beside it.
Shorter ones go where they leave the smallest gap. The pieces then look up
their place by length and rank, so no task holds a sequence's candidates.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.encoder import slices, word_encoder
from ridecast.llm.scratch import Scratch

#: Parts by which the pieces of one length are ranked.
PARTS = 256


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text", end_id: int = 0
) -> DataFrame:
    """Encode every text, end it with ``end_id``, and cut what is longer than ``capacity``.

    Returns (id, piece, start, length, ids), with ``ids`` as little-endian 32-bit numbers.
    ``tokenizer`` is the path of a tokenizers file that treats white space as a word
    boundary. A null or empty text has the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, 1):
                rows = []
                for key, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1)), strict=True):
                    ids += end
                    for i in range(0, len(ids), 4 * capacity):
                        piece = ids[i : i + 4 * capacity]
                        rows.append((key, i // (4 * capacity), i // 4, len(piece) // 4, piece))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        cut, "id long, piece int, start long, length long, ids binary"
    )


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length.

    Returns runs (length, first rank, first sequence, offset, count): the pieces of that length with the ranks from
    ``first rank`` on go to as many consecutive sequences, each at ``offset``.
    """
    left, placed, runs = dict(counts), defaultdict(int), []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    opened = 0

    def put(length: int, first: int, offset: int, count: int) -> None:
        runs.append((length, placed[length], first, offset, count))
        placed[length] += count
        left[length] -= count

    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for i, length in enumerate(large):
        for partner in (p for p in large[i:] if p + length <= capacity):
            count = left[length] // 2 if partner == length else min(left[length], left[partner])
            if count:
                put(length, opened, 0, count)
                put(partner, opened, length, count)
                gaps[capacity - length - partner].append((opened, count))
                opened += count
        if left[length]:
            count = left[length]
            gaps[capacity - length].append((opened, count))
            put(length, opened, 0, count)
            opened += count

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            gap = next((g for g in range(length, capacity) if gaps.get(g)), None)
            if gap is None:  # open sequences with as many pieces of this length as fit; the last may hold fewer
                each = min(capacity // length, left[length])
                count = left[length] // each
                for k in range(each):
                    put(length, opened, k * length, count)
                gaps[capacity - each * length].append((opened, count))
                opened += count
                continue
            first, free = gaps[gap].pop()
            count = min(free, left[length])
            put(length, first, capacity - gap, count)
            gaps[gap - length].append((first, count))
            if count < free:
                gaps[gap].append((first + count, free - count))
    return runs


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each piece a sequence and a place in it, in as few sequences as best-fit matching finds.

    ``pieces`` has the columns (id, piece, length) and any others. Adds ``sequence_id``
    and ``offset``; the pieces of a sequence follow each other from 0 without gaps.
    """
    pieces = pieces.withColumn("part_", F.pmod(F.xxhash64("id", "piece"), F.lit(PARTS)))
    parts = pieces.groupBy("length", "part_").count().withColumnRenamed("count", "n")
    counts = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)
    keys = (runs[:, 0] << 48) + runs[:, 1]
    table = pieces.sparkSession.sparkContext.broadcast((keys, runs[:, 1:4]))

    ahead = Window.partitionBy("length").orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "part_", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("before_"))
    order = Window.partitionBy("length", "part_").orderBy("id", "piece")
    ranked = pieces.withColumn("rank_", F.row_number().over(order)).join(parts, ["length", "part_"])
    ranked = ranked.withColumn("rank_", F.col("rank_") - 1 + F.col("before_")).drop("part_", "before_")

    def place(batches):
        keys, found = table.value
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank_"))
            first, sequence, offset = found[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            batch = batch.drop_columns(["rank_"])
            batch = batch.append_column("sequence_id", pa.array(sequence + rank - first))
            yield batch.append_column("offset", pa.array(offset))

    ranked = ranked.withColumn("rank_", F.col("rank_").cast("long"))
    kept = ", ".join(f"`{n}` {t}" for n, t in ranked.dtypes if n != "rank_")
    return ranked.mapInArrow(place, f"{kept}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each piece of each document goes: (id, piece, start, length, ids_crc32, sequence_id, offset).

    Rows that repeat an id are packed like others. The ids themselves come from ``token_pieces``;
    ``ids_crc32`` lets a writer check that it has the same ones.
    """
    pieces = token_pieces(docs, tokenizer, capacity, id_column, text_column)
    pieces = pieces.select("id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    packed = pack_sequences(Scratch(docs.sparkSession, "packing").save(pieces), capacity)
    return packed.select(F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
