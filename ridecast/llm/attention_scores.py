"""Log-probabilities of whole texts under a causal self-attention model.

The model reads words and predicts the class of the next one. A word's probability is that of its class times its share in
the class. Frequent words are units of their own; others share a unit with the words that begin alike. Units with similar neighbours make a class.
Everything is learnt from all training texts: the counts, the classes, and the attention model, of which every task trains a copy
on its texts before the copies are averaged. Words that were never seen are spelled out in subwords.

Counts of the most frequent words are sent to every task; the few other words of each text are joined with the count table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.attention import WINDOW, Adam, AttentionModel, windows
from ridecast.llm.scratch import Scratch
from ridecast.llm.words import hash_words
from ridecast.session import freed_shuffles

#: Word classes; frequent words with a unit of their own; units of the others, by their first letters; words whose counts every task knows.
CLASSES, OWN_UNITS, SHARED_UNITS, FREQUENT = 64, 8192, 1024, 1 << 18
UNITS = OWN_UNITS + SHARED_UNITS
END = 0  # the unit of the end of a text
#: Frequent units whose places next to a unit describe it.
NEIGHBOURS = 100
#: Training has so many rounds, after which the copies of the model are averaged. Each text is learnt in one of them.
ROUNDS = 6
#: Windows of a training step, windows that a task holds, and how many windows are learnt at least: fewer are learnt in every round, several times.
STEP, HELD, LEAST = 16, 2048, 10_000
#: Numbers of a sum that travel together.
PIECE = 1 << 16


@dataclass
class _Words:
    """The words of some texts, with A-Z lower-cased. Text i has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    data: bytes
    start: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> _Words:
        texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
        data = b"\n".join(texts).lower()
        start, hashes = hash_words(data)
        return cls(data, start, hashes, np.searchsorted(start, np.cumsum([0, *(len(t) + 1 for t in texts)])))

    def text(self, some: np.ndarray) -> list[bytes]:
        raw = np.frombuffer(self.data, np.uint8)
        spaces = np.append(np.flatnonzero((raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D))), len(raw))
        start = self.start[some]
        return [self.data[a:b] for a, b in zip(start.tolist(), spaces[np.searchsorted(spaces, start)].tolist())]

    def units(self, own: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The unit of each word; ``own`` has the sorted hashes of frequent words and their units."""
        raw = np.frombuffer(self.data + b"\n", np.uint8).astype(np.int64)
        shared = OWN_UNITS + (raw[self.start] * 37 + raw[self.start + 1]) % SHARED_UNITS
        found, place = _find(own[0], self.hashes)
        shared[found] = own[1][place[found]]
        return shared

    def with_ends(self, values: np.ndarray, end) -> np.ndarray:
        return np.insert(values, self.bounds[1:], end)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are among the sorted ``keys``, and where."""
    place = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return (keys[place] == wanted if len(keys) else np.zeros(len(wanted), bool)), place


def _slices(batches, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _sum(rows: DataFrame, total: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None], size: int) -> np.ndarray:
    """Add up the vectors of ``size`` numbers that ``total`` makes of each partition; tasks add pieces of them, and the driver gets the sum."""

    def make(batches):
        vector = total(batches)
        for part, at in enumerate(range(0, size if vector is not None else 0, PIECE)):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([vector[at : at + PIECE].astype(float).tobytes()], pa.binary())], ["part", "sums"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, piece in zip(batch.column("part").to_pylist(), batch.column("sums").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(piece)
        for part, vector in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([vector.tobytes()], pa.binary())], ["part", "sums"])

    schema, parts = "part int, sums binary", -(-size // PIECE)
    with freed_shuffles(rows.sparkSession):
        found = rows.mapInArrow(make, schema).repartition(min(parts, 8), "part").mapInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(r.sums) for r in sorted(found, key=lambda r: r.part)]) if found else np.zeros(size)


def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _count_words(batches):
    """How often each word occurs; the empty word stands for the ends of texts."""
    for part in _slices(batches, 4000):
        words = _Words.of(part.column(0))
        _, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array([b"", *words.text(first)], pa.binary()).cast(pa.string()), pa.array([part.num_rows, *n])], ["word", "n"])


def word_classes(beside: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Cluster units by how often the frequent units stand next to them; 0 is for rare ones and the last class for the end of a text."""
    points = np.sqrt(beside)
    rows = np.flatnonzero(counts >= 5)
    rows = rows[rows != END]
    found = np.zeros(len(counts), np.int64)
    if len(rows):
        points = points[rows] / (np.linalg.norm(points[rows], axis=1, keepdims=True) + 1e-9)
        centres = points[np.argsort(-counts[rows], kind="stable")[: CLASSES - 2]]
        for _ in range(8):
            near = (points @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, near, points * np.sqrt(counts[rows])[:, None])
            centres = np.where(sums.any(axis=1, keepdims=True), sums, centres)
            centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-9
        found[rows] = near + 1
    found[END] = CLASSES - 1
    return found


def _unit_classes(texts: DataFrame, own) -> np.ndarray:
    """The class of each unit, from all texts."""
    columns = NEIGHBOURS + 1

    def count(batches):
        total = np.zeros(UNITS * columns)
        for part in _slices(batches, 1000):
            words = _Words.of(part.column("text"))
            units = words.with_ends(words.units(own.value), END)
            column = np.minimum(units, NEIGHBOURS)  # frequent units have the lowest numbers
            for k in (1, 2, 3):
                total += np.bincount(units[k:] * columns + column[:-k], minlength=len(total))
                total += np.bincount(units[:-k] * columns + column[k:], minlength=len(total))
        return total

    beside = _sum(texts, count, UNITS * columns).reshape(UNITS, columns)
    return word_classes(beside[:, :NEIGHBOURS], beside.sum(axis=1) / 6)


def _train(texts: DataFrame, own, classes: np.ndarray, tokens: int) -> AttentionModel:
    """Learn from every text: once, or several times if there are few."""
    model = AttentionModel(UNITS, CLASSES)
    shapes = {n: v.shape for n, v in model.w.items()}
    size = sum(v.size for v in model.w.values())
    few = tokens < LEAST * WINDOW
    again = -(-LEAST * WINDOW // (max(1, tokens) * ROUNDS)) if few else 1
    for number in range(ROUNDS):
        sent = texts.sparkSession.sparkContext.broadcast(model.w)
        rate = 0.01 * (1 - 0.9 * number / ROUNDS)

        def learn(batches):
            model, rng, seen = AttentionModel(1, 1), np.random.default_rng(number), 0
            model.w = {n: v.copy() for n, v in sent.value.items()}
            descent, waiting = Adam(model, rate), np.array([END])

            def steps(stream):
                ids = stream[:-1].reshape(-1, WINDOW)
                targets = classes[stream[1:]].reshape(-1, WINDOW)
                for _ in range(again):
                    order = rng.permutation(len(ids))
                    for at in range(0, len(ids), STEP):
                        descent.step(ids[order[at : at + STEP]], targets[order[at : at + STEP]])
                return len(ids)

            for part in _slices(batches, 1000):
                words = _Words.of(part.column("text"))
                waiting = np.append(waiting, words.with_ends(words.units(own.value), END))
                while len(waiting) > HELD * WINDOW:
                    seen += steps(waiting[: HELD * WINDOW + 1])
                    waiting = waiting[HELD * WINDOW :]
            if len(waiting) > 1:  # the last window is filled up with ends
                seen += steps(np.append(waiting, np.full(-(len(waiting) - 1) % WINDOW, END)))
            return np.concatenate([*(v.ravel() * float(seen) for v in model.w.values()), [seen]]) if seen else None

        some = texts if few else texts.where(F.pmod(F.xxhash64("id"), F.lit(ROUNDS)) == number)
        sums = _sum(some, learn, size + 1)
        if sums[-1]:
            at = np.cumsum([0, *(int(np.prod(s)) for s in shapes.values())])
            model.w = {n: (sums[a:b] / sums[-1]).astype(np.float32).reshape(s) for (n, s), a, b in zip(shapes.items(), at[:-1], at[1:])}
        sent.destroy()
    return model


def _spelling(counts: DataFrame, tokenizer: str, own, classes: np.ndarray) -> tuple[dict, np.ndarray, np.ndarray]:
    """How new words are spelled, from all distinct words, and the tokens and distinct words of each class."""
    size = _tokenizer(tokenizer).get_vocab_size() + 1

    def count(batches):
        encoder, first, later = _tokenizer(tokenizer), np.zeros(size), np.zeros(size)
        per_class = np.zeros((2, CLASSES))
        for part in _slices(batches, 10_000):
            words, n = part.column("word"), part.column("n").to_numpy()
            mine = _Words.of(words)
            units = np.full(len(n), END)
            units[np.diff(mine.bounds) > 0] = mine.units(own.value)
            per_class += [np.bincount(classes[units], w, CLASSES) for w in (n, None)]
            ids = [e.ids for e in encoder.encode_batch_fast([w for w in words.to_pylist() if w], add_special_tokens=False)]
            first += np.bincount([i[0] if i else size - 1 for i in ids], minlength=size)
            later += np.bincount([t for i in ids for t in i[1:]], minlength=size)
        return np.concatenate([first, later, *per_class])

    first, later, tokens, types = np.split(_sum(counts, count, 2 * size + 2 * CLASSES), [size, 2 * size, 2 * size + CLASSES])
    stop = max(1, first.sum()) / max(1, first.sum() + later.sum())
    share = lambda n: np.log10((n + 0.05) / (n + 0.05).sum())
    return {"first": share(first), "later": share(later) + np.log10(1 - stop + 1e-9), "stop": np.log10(stop)}, tokens, types


def score_texts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with an attention model and with add-one word frequencies.

    Tokens are the words of the text, A-Z lower-cased, and one end. Texts with crc32(id as text) mod 7 = 2 are held
    out; word counts and the attention model come from all the others.
    Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    and ``score``, both log10 probabilities of the whole text.

    A null or empty text is an end alone. Null ids are scored too and train nothing. Rows that repeat an id are scored
    as one text each only if ids are unique; otherwise their words are summed.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "attention")
    held_out = F.coalesce(F.crc32(F.col(id_column).cast("string")) % 7 == 2, F.lit(True))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), held_out.alias("held_out"))
    learnt = texts.where("not held_out").select("id", "text")
    counts = scratch.save(learnt.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))

    ends = sum(r.n for r in counts.where("word = ''").collect())
    frequent = counts.where("word != ''").orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    hashes = _Words.of(frequent["word"].combine_chunks()).hashes if frequent.num_rows else np.zeros(0, np.uint64)
    order = np.argsort(hashes)
    known = spark.sparkContext.broadcast((hashes[order], frequent["n"].to_numpy()[order]))
    order = np.argsort(hashes[: OWN_UNITS - 1])
    own = spark.sparkContext.broadcast((hashes[order], order + 1))

    classes = _unit_classes(learnt, own)
    spelling, tokens, types = _spelling(counts, tokenizer, own, classes)
    total, kinds = int(tokens.sum()), int(types.sum())
    weights = spark.sparkContext.broadcast(_train(learnt, own, classes, total).w)
    whole = np.log10(tokens + types + 1e-9)  # of a class: its tokens, and one more for each word as room for new ones
    room = np.log10(np.maximum(types, 1e-9)) - whole

    def score(batches):
        attention, encoder = AttentionModel(1, 1), None
        attention.w = weights.value
        for part in _slices(batches, 500):
            words, rows = _Words.of(part.column("text")), part.num_rows
            units = words.units(own.value)
            ids, group = words.with_ends(units, END), classes[units]
            bounds = words.bounds + np.arange(rows + 1)
            cut = [windows(np.append(END, ids[a : b - 1]), classes[ids[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]
            owner = np.repeat(np.arange(rows), np.diff(words.bounds))
            seen, place = _find(known.value[0], words.hashes)
            n = known.value[1][place[seen]]
            add = lambda values: np.bincount(owner[seen], values, rows)
            base = add(np.log10(n + 1)) + np.log10(ends + 1)
            last = np.log10(ends) - whole[classes[END]] if ends else room[classes[END]]
            total = np.array(_class_scores(attention, cut)) + add(np.log10(n) - whole[group[seen]]) + last
            nothing = pa.nulls(rows, pa.string())
            times = np.bincount(owner[seen], minlength=rows) + (ends > 0)
            yield _rows(part.column("id"), nothing, np.diff(bounds), times, base, total, np.zeros(rows), np.zeros(rows))

            rare = np.flatnonzero(~seen)
            rare = rare[np.lexsort((words.hashes[rare], owner[rare]))]
            if len(rare):
                new = np.append(True, (np.diff(owner[rare]) != 0) | (np.diff(words.hashes[rare]) != 0))
                times = np.diff(np.append(np.flatnonzero(new), len(rare)))
                rare = rare[new]
                text = pa.array(words.text(rare), pa.binary()).cast(pa.string())
                spelled = np.zeros(len(rare))
                # Every word of a training text is in the count table.
                strange = np.flatnonzero(part.column("held_out").to_numpy(zero_copy_only=False)[owner[rare]])
                if len(strange):
                    encoder = encoder or _tokenizer(tokenizer)
                    found = [e.ids for e in encoder.encode_batch_fast(text.take(pa.array(strange)).to_pylist(), add_special_tokens=False)]
                    spelled[strange] = [(spelling["first"][i[0]] + spelling["later"][i[1:]].sum() if i else spelling["first"][-1]) + spelling["stop"] for i in found]
                zero, c = np.zeros(len(rare)), group[rare]
                yield _rows(part.column("id").take(pa.array(owner[rare])), text, zero, times, zero, zero, room[c] + spelled, whole[c])

    schema = "id long, word string, n_tokens long, times long, base double, score double, new double, whole double"
    parts = scratch.save(texts.mapInArrow(score, schema))
    rare = parts.where("word is not null").join(counts, "word", "left").select(
        "id", F.lit(0).cast("long").alias("n_tokens"),
        F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0).alias("known"),
        (F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("base"),
        (F.col("times") * F.coalesce(F.log10("n") - F.col("whole"), "new")).alias("score"),
    )
    local = parts.where("word is null").select("id", "n_tokens", F.col("times").alias("known"), "base", "score")
    sums = local.unionByName(rare).groupBy("id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "known", "base", "score")))
    return sums.select(
        F.col("id").alias(id_column),
        F.coalesce(F.crc32(F.col("id").cast("string")) % 7 == 2, F.lit(True)).alias("held_out"),
        "n_tokens", F.col("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"), "score",
    )


def _rows(ids: pa.Array, words: pa.Array, n_tokens, times, *values) -> pa.RecordBatch:
    whole = [pa.array(np.asarray(c, np.int64)) for c in (n_tokens, times)]
    return pa.RecordBatch.from_arrays([ids, words, *whole, *(pa.array(v) for v in values)], ["id", "word", "n_tokens", "times", "base", "score", "new", "whole"])


def _class_scores(attention: AttentionModel, cut: list[tuple[np.ndarray, np.ndarray]], batch: int = 16) -> list[float]:
    """The log10 probability of each text's classes, from batches of windows of several texts."""
    ids, targets = (np.concatenate([c[i] for c in cut]) for i in (0, 1))
    found = np.zeros(len(ids))
    for at in range(0, len(ids), batch):
        p, _ = attention.forward(ids[at : at + batch])
        t = targets[at : at + batch]
        chosen = np.take_along_axis(p, np.maximum(t, 0)[..., None], -1)[..., 0]
        found[at : at + batch] = np.where(t >= 0, np.log10(np.maximum(chosen, 1e-30)), 0).sum(axis=1, dtype=np.float64)
    owner = np.repeat(np.arange(len(cut)), [len(c[0]) for c in cut])
    return np.bincount(owner, found, len(cut)).tolist()
