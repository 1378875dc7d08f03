"""Joining documents whose sets of word n-grams have a high Jaccard similarity.

Each document indexes a prefix of its n-grams, rarest first. Two similar
documents share at least one n-gram of their prefixes. Where a prefix reaches
frequent n-grams, single ones would bring together many unlike documents. Such
a prefix is extended instead, and combinations of two or three frequent n-grams
are indexed: the longer prefixes share so many n-grams that some combination is
common to both. Candidates are then verified on their whole sets, so the
result is exact whatever the frequency estimates are.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.components import connected_components
from ridecast.llm.scratch import Scratch
from ridecast.llm.words import mix, shingle_sets, word_batches

#: Counters of the frequency table. Its size is fixed, so it can be sent to every task.
COUNTERS = 1 << 22
BLOCK = 1 << 14
#: Documents of a signature, and n-grams in their sets, that are compared in one part.
PART, PART_SHINGLES = 1024, 1 << 24
#: Bits of the table that tells which documents are candidates.
BITS = 1 << 25
#: How far above the mean counter an n-gram is indexed in pairs, and in triples.
FREQUENT = ((100, 2), (10_000, 3))


def ngram_jaccard_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
    frequent: tuple[tuple[int, int], ...] = FREQUENT,
) -> DataFrame:
    """Group documents that are linked by similar word n-gram sets.

    A document's set holds the distinct hashes of its ``words``-word n-grams,
    or of its whole word sequence if it is shorter. Two documents are linked
    when their common n-grams are at least ``percent`` per cent of their
    union. Returns one row per input row: the id, ``n_shingles`` (size of the
    set) and ``component_id`` (the smallest id reachable by links, its own
    included).

    Null, empty and blank texts have an empty set and no link. Rows with a null
    id get a null component and link with nothing. Rows that repeat an id belong to
    one document, which has the links of all its texts. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "ngram-join")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = scratch.save(texts.mapInArrow(_fingerprint(words), "id long, n long, set_id long"))
    owners = prints.where("n > 0 and id is not null").groupBy("set_id").agg(F.min("id").alias("id"))
    index = _index(texts.where("id is not null"), words, percent, frequent, scratch)
    index = scratch.save(index.join(owners, "set_id").select("signature", "id", "n"))
    members = texts.where(_among(index.select("id"))(F.col("id")))
    members = scratch.save(members.mapInArrow(_sketch(words), "id long, size int, sketch binary, text string"))

    # Pairs that are alike by their sketches are linked first, as few as hold each group together. Then every pair that
    # may be alike is compared, but only between groups: members of one group need no further links.
    near = _candidates(index.withColumn("group", F.col("id")), members, percent, spanning=True)
    links = scratch.save(_verified(near, members, words, percent))
    groups = connected_components(links, scratch)
    rest = _candidates(scratch.save(_apart(index, groups)), members, percent, spanning=False)
    found = scratch.save(_verified(rest, members, words, percent))
    if not found.isEmpty():
        groups = connected_components(links.union(found), scratch)

    found = owners.join(groups.withColumnRenamed("node", "id"), "id", "left")
    found = found.select("set_id", F.coalesce("component", "id").alias("component_id"))
    return prints.join(found, "set_id", "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )


def _among(ids: DataFrame):
    """A test that passes all of ``ids`` and few others, from a bitmap of fixed size."""
    place = lambda i: F.pmod(F.xxhash64(i), F.lit(BITS))
    places = ids.select((place(F.col("id")) + 1).alias("at"))  # these functions number from 1
    blocks = places.groupBy(F.bitmap_bucket_number("at").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")
    )
    bits = np.zeros(BITS, bool)
    for row in blocks.toLocalIterator():
        found = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        start = (row.block - 1) * len(found)
        bits[start : start + len(found)] = found
    table = ids.sparkSession.sparkContext.broadcast(np.packbits(bits))

    @F.pandas_udf("boolean")
    def test(at: pd.Series) -> pd.Series:
        at = at.to_numpy(np.int64)
        return pd.Series((table.value[at >> 3] >> (7 - (at & 7))) & 1 == 1)

    return lambda i: test(place(i))


def _apart(index: DataFrame, groups: DataFrame) -> DataFrame:
    """The index entries, with groups, of signatures whose documents are not all in one group."""
    placed = index.join(groups.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.select("signature", "id", "n", F.coalesce("component", "id").alias("group"))
    mixed = placed.groupBy("signature").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    return placed.join(mixed.where("low != high").select("signature"), "signature")


def _candidates(placed: DataFrame, members: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """Pairs (a, b) of documents of different groups that share a signature and may be alike by their sketches.

    With ``spanning``, only pairs that are probably alike, and only as many as connect them. The documents of a frequent
    signature are dealt into parts of bounded size, and each two parts meet in a task of their own.
    """
    # Both halves of the hashes are summed: unlike in an xor, an id that comes twice, with two texts, does not cancel itself.
    print_of = F.xxhash64("id")
    held = placed.groupBy("signature").agg(
        F.ceil(F.greatest(F.count("*") / PART, F.sum("n") / PART_SHINGLES)).cast("int").alias("parts"),
        F.count("*").alias("c"),
        F.sum(F.shiftrightunsigned(print_of, 32)).alias("high"),
        F.sum(print_of.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
    )
    # Of signatures that the same documents share, one is enough.
    held = held.groupBy("c", "high", "low").agg(F.min_by(F.struct("signature", "parts"), "signature").alias("s")).select("s.*")
    own, other = F.pmod(F.xxhash64("id"), F.col("parts")), F.explode(F.expr("sequence(0, parts - 1)"))
    dealt = placed.join(held, "signature").withColumn("own", own).withColumn("other", other)
    dealt = dealt.where("parts = 1 or own != other")
    key = F.xxhash64("signature", F.least("own", "other"), F.greatest("own", "other"))
    sketched = dealt.select(key.alias("key"), "id", "group").join(members.select("id", "size", "sketch"), "id")
    sketched = sketched.select("key", "id", "group", "size", "sketch").repartition("key").sortWithinPartitions("key", "id")

    def compare(batches):
        for run in _runs(batches):
            ids, group, size = (run.column(c).to_numpy() for c in ("id", "group", "size"))
            a, b = _alike(group, size, run.column("sketch").to_pylist(), percent, spanning)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b]))], ["a", "b"])

    return sketched.mapInArrow(compare, "a long, b long").distinct()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each key, from batches in the order of keys."""
    open_rows: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        if open_rows and open_rows[0].column(0)[0].as_py() != key[0]:
            yield pa.Table.from_batches(open_rows)
            open_rows = []
        bounds = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
        for at, end in zip(bounds[:-1], bounds[1:], strict=True):
            open_rows.append(batch.slice(at, end - at))
            if end < len(key):
                yield pa.Table.from_batches(open_rows)
                open_rows = []
    if open_rows:
        yield pa.Table.from_batches(open_rows)


def _sketch(words: int):
    """Add the size of each text's set and its sketch: for each of 2 to 4 times as many bits, whether an odd number of n-grams has it.

    The bits in which two sketches differ are never more than the n-grams in which the sets differ.
    """

    def run(batches):
        for batch in batches:
            sizes, sketches = [], []
            for _, shingles in _each_set(iter([batch]), words):
                bits = max(64, 2 << max(0, len(shingles) - 1).bit_length())
                odd = np.bincount((shingles >> np.uint64(8)).astype(np.int64) & (bits - 1), minlength=bits) & 1
                sizes.append(len(shingles))
                sketches.append(np.packbits(odd.astype(bool)).tobytes())
            columns = [batch.column(0), pa.array(sizes, pa.int32()), pa.array(sketches, pa.binary()), batch.column(1)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "size", "sketch", "text"])

    return run


def _alike(group: np.ndarray, size: np.ndarray, sketches: list[bytes], percent: int, spanning: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of different groups whose sketches differ no more than those of similar sets can."""
    width = np.array([len(s) for s in sketches])
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for w in np.unique(width):  # similar sets have sketches of one width, or one has twice the width of the other
        rows, wide = np.flatnonzero(width == w), np.flatnonzero(width == 2 * w)
        own = np.frombuffer(b"".join(sketches[i] for i in rows), np.uint64).reshape(len(rows), -1)
        folded = np.frombuffer(b"".join(sketches[i] for i in wide), np.uint64).reshape(len(wide), 2, own.shape[1])
        others, theirs = np.concatenate([rows, wide]), np.concatenate([own, folded[:, 0] ^ folded[:, 1]])
        step = max(1, (1 << 21) // theirs.size)
        for at in range(0, len(rows), step):
            mine = rows[at : at + step, None]
            differ = np.bitwise_count(own[at : at + step, None] ^ theirs).sum(axis=2, dtype=np.int64)
            if spanning:  # the likely number of n-grams behind so many odd bits
                bits = 8.0 * w
                differ = -bits / 2 * np.log(np.maximum(1 - 2 * differ / bits, 1e-9))
            total = size[mine] + size[others].astype(np.int64)
            near = np.maximum(differ, np.abs(size[mine] - size[others])) * (100 + percent) <= total * (100 - percent)
            a, b = np.nonzero(near & (group[mine] != group[others]) & ((mine < others) | (width[others] != w)))
            found_a.append(rows[at + a])
            found_b.append(others[b])
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    return _spanning_forest(a, b, len(size)) if spanning and len(a) > 1 else (a, b)


def _spanning_forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """As few of the pairs as connect what all of them connect, around the first members."""
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.argsort(a, kind="stable")
    b, begins = b[order], np.searchsorted(a[order], np.arange(n + 1))
    left, pairs = np.ones(n, bool), []
    for start in range(n):
        waiting = [start] if left[start] else []
        left[start] = False
        while waiting:
            at = waiting.pop()
            around = b[begins[at] : begins[at + 1]]
            new = around[left[around]]
            left[new] = False
            pairs += [(at, i) for i in new.tolist()]
            waiting += new.tolist()
    return tuple(np.array(pairs, np.int64).reshape(-1, 2).T)


def _set_id(shingles: np.ndarray) -> int:
    total = mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)
    return int(mix(np.array([total]))[0].astype(np.int64))


def _each_set(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for first, hashes, offsets in word_batches(texts):
            for i, shingles in enumerate(shingle_sets(hashes, offsets, words), first):
                yield ids[i], shingles


def _fingerprint(words: int):
    def run(batches):
        for batch in batches:
            rows = [(i, len(s), _set_id(s)) for i, s in _each_set(iter([batch]), words)]
            ids, sizes, sets = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64())],
                ["id", "n", "set_id"],
            )

    return run


def _frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """How many different sets of each task hold the n-grams of each counter, summed over all tasks."""

    def count(batches):
        counts, seen = np.zeros(COUNTERS, np.uint32), set()
        for _, shingles in _each_set(batches, words):
            if len(shingles) and (key := _set_id(shingles)) not in seen:
                seen.add(key)
                np.add.at(counts, (shingles % np.uint64(COUNTERS)).astype(np.int64), 1)
        blocks = [(i, counts[i * BLOCK : (i + 1) * BLOCK]) for i in range(COUNTERS // BLOCK)] if seen else []
        yield pd.DataFrame(
            [(i, zlib.compress(c.tobytes(), 1)) for i, c in blocks if c.any()], columns=["block", "counts"]
        )

    def add(frames):
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for block, counts in zip(frame["block"], frame["counts"], strict=True):
                part = np.frombuffer(zlib.decompress(counts), np.uint32)
                sums[block] = sums.get(block, 0) + part.astype(np.uint64)
        yield pd.DataFrame([(b, c.tobytes()) for b, c in sums.items()], columns=["block", "counts"])

    def count_arrow(batches):
        for frame in count(batches):
            yield pa.RecordBatch.from_pandas(frame, pa.schema([("block", pa.int32()), ("counts", pa.binary())]), False)

    parts = texts.mapInArrow(count_arrow, "block int, counts binary")
    total = np.zeros(COUNTERS, np.uint64)
    for row in parts.repartition("block").mapInPandas(add, "block int, counts binary").toLocalIterator():
        total[row.block * BLOCK : (row.block + 1) * BLOCK] = np.frombuffer(row.counts, np.uint64)
    return total


class _Prefixes:
    """The index entries of one set, for a similarity of ``percent`` and given counters."""

    def __init__(self, ranks: np.ndarray, classes: list[tuple[int, int]], percent: int):
        self.ranks, self.classes, self.percent = ranks, classes, percent
        self.step = -math.log(percent / 100) * 1.001
        self.extra = sum(k - 1 for _, k in classes)

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        n = len(shingles)
        if 100 * n < self.percent * (n + 1):
            return shingles[:0]  # it has links with equal sets only
        rank = self.ranks[(shingles % np.uint64(len(self.ranks))).astype(np.int64)]
        order = np.lexsort((shingles, rank))
        shingles, rank = shingles[order], rank[order]
        base = n - (self.percent * n + 99) // 100 + 1
        lowest = self.classes[0][0]
        single = mix(shingles[:base][rank[:base] < lowest])
        if len(single) == base:
            return single
        found = []
        size_class = int(math.log(n) / self.step)
        for size in (size_class, size_class - 1):  # similar sets are at most one class apart
            parts = max(1, int(math.exp(size * self.step) / 24))
            reach = min(n, base + self.extra * parts)
            part = (shingles[:reach] >> np.uint64(40)) % np.uint64(parts)
            for i, (at, k) in enumerate(self.classes):
                below = self.classes[i + 1][0] if i + 1 < len(self.classes) else 256
                mine = np.flatnonzero((rank[:reach] >= at) & (rank[:reach] < below))
                mine = mine[np.argsort(part[mine], kind="stable")]
                for group in np.split(mine, np.flatnonzero(np.diff(part[mine])) + 1):
                    if len(group) >= k:
                        chosen = shingles[np.array(list(combinations(group, k)))]
                        value = chosen[:, 0].copy()
                        for j in range(1, k):
                            value = mix(value) + chosen[:, j]
                        found.append(mix(value + np.uint64(1000 * size + k)))
        return np.unique(np.concatenate([single, *found]))


def _index(texts: DataFrame, words: int, percent: int, frequent, scratch: Scratch) -> DataFrame:
    """(signature, set_id, n) of all signatures that two or more different sets share."""
    total = _frequencies(texts, words)
    rank = lambda count: np.minimum(255, np.round(8 * np.log2(1 + np.asarray(count, float)))).astype(np.uint8)
    classes = [(int(rank(2 * total.mean() + above)), k) for above, k in frequent]
    ranks = texts.sparkSession.sparkContext.broadcast(rank(total))

    def sign(batches):
        prefixes, seen = _Prefixes(ranks.value, classes, percent), set()
        for batch in batches:
            keys, sizes, found = [], [], []
            for _, shingles in _each_set(iter([batch]), words):
                if len(shingles) and (key := _set_id(shingles)) not in seen:
                    seen.add(key)
                    found.append(prefixes.signatures(shingles))
                    keys.append(key)
                    sizes.append(len(shingles))
            counts = [len(f) for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)),
                    pa.array(np.repeat(np.array(keys, np.int64), counts)),
                    pa.array(np.repeat(np.array(sizes, np.int32), counts)),
                ],
                ["signature", "set_id", "n"],
            )

    entries = texts.mapInArrow(sign, "signature long, set_id long, n int")
    entries = entries.repartition("signature").sortWithinPartitions("signature", "n", "set_id")
    return scratch.save(entries.mapInArrow(_shared, "signature long, set_id long, n int"))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop repeated rows, and signatures that only one set has; the rows come in the order of signatures and sets."""
    opening, passed = None, False  # the first row of the signature that may go on, and whether it was passed on
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy() for i in range(3)]
        signature, key, _ = columns
        new = np.append(last != (signature[0], key[0]), (signature[1:] != signature[:-1]) | (key[1:] != key[:-1]))
        last = signature[-1], key[-1]
        if not new.any():
            continue
        columns = [c[new] for c in columns]
        if opening is not None:
            columns = [np.append(np.array([x], c.dtype), c) for x, c in zip(opening, columns, strict=True)]
        signature, key, _ = columns
        begins = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
        first = np.repeat(key[begins], np.diff(np.append(begins, len(key))))
        keep = key != first
        several = np.logical_or.reduceat(keep, begins)
        keep[begins[several]] = True
        keep[0] &= not passed
        passed = bool(several[-1]) or (passed and len(begins) == 1)
        opening = [c[begins[-1]] for c in columns]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[keep]) for c in columns], ["signature", "set_id", "n"]
        )


def _verified(pairs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids whose whole texts are similar enough."""
    side = lambda name: members.select(F.col("id").alias(name), F.col("text").alias(f"{name}_text"))

    def check(batches):
        for batch in batches:
            keep = []
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                a, b = (
                    [s for _, s in _each_set(iter([part.select([i, f"{i}_text"])]), words)] for i in ("a", "b")
                )
                for x, y in zip(a, b, strict=True):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "a_text", "b", "b_text").mapInArrow(check, "a long, b long")
