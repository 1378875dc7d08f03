"""Phrases whose words occur together more often than apart, found with a sample and two passes over all texts.

After Toivonen (VLDB 1996): a sample proposes frequent phrases, and the phrases whose first and last part are proposed but which are not themselves
are their negative border. Nearly all of the border is rare, so the first pass over all texts counts it by hash only, after Park, Chen and Yu (SIGMOD 1995):
the count of a hash is never below that of a phrase that has it. The second pass counts, exactly, the proposed phrases and those of the border whose hash
is frequent. Every other frequent phrase contains a frequent one of the border, and the same pass counts all phrases that do. So the sample decides how
much is counted, never the result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.llm.scratch import Scratch
from ridecast.llm.words import mix

#: Bytes of text counted at once; it bounds the working memory, not what is read.
CHUNK = 1 << 19
#: 64-bit slots of the filter that holds the proposed phrases: 8 MB for any number of phrases. A phrase that it takes for proposed by
#: chance is counted like the others.
SLOTS = 1 << 20
COUNTS = "lang string, phrase string, a long"

_BREAK = re.compile(rb"[.,;:!?\n-\r]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BLANK, _ENDS = np.zeros(256, bool), np.zeros(256, bool)
_BLANK[[0x20, 0x09]] = True
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_BYTE = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def mine_phrases(
    docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, share: float = 0.05, lang_column: str = "lang", text_column: str = "text"
) -> DataFrame:
    """Return (lang, rank, phrase, a, l, r, n, score), the ``top`` phrases of each language by score.

    The letters A-Z are lower-cased, texts end their phrases at ``. , ; : ! ?`` and line breaks, and words are what spaces and tabs
    separate. ``n`` is the number of words of the language and ``a`` that of the phrase's occurrences, ``least`` or more. Cut in two, a phrase has
    the score floor(1000 * a * n / (l * r)), with ``l`` and ``r`` the occurrences of its parts; its lowest score counts. Phrases that never
    occur outside a longer one are left out. Ties go to the more frequent, then to the smaller phrase.

    A null language counts as ``und`` and a null text as empty. Repeated rows count as often as they occur. ``share`` is the part of the
    texts in the sample.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "phrases")
    texts = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text")).where("text is not null")
    sample = scratch.save(texts.sample(share, 7))
    before, proposed = None, np.zeros(SLOTS, np.uint64)
    for _ in range(longest - 1):  # one more word in each pass over the sample
        filters = before, proposed, False
        before, proposed = proposed, _with_frequent(spark, sample, filters, longest - 1, max(2, int(0.8 * share * least)))
        if np.array_equal(before, proposed):
            break
    likely = _with_frequent(spark, texts, (None, proposed, False), longest, least)
    sent = spark.sparkContext.broadcast((proposed, likely, True))
    counts = texts.mapInArrow(_counter(sent, longest), COUNTS).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    counted = scratch.save(counts.where(F.col("a") >= least))
    sent.destroy()
    return _rank(counted, top, scratch)


def _with_frequent(spark: SparkSession, texts: DataFrame, filters: tuple[np.ndarray | None, np.ndarray, bool], longest: int, least: int) -> np.ndarray:
    """The second filter with all phrases that it opens, the first does not, and that occur ``least`` times or more; few others are added."""
    sent = spark.sparkContext.broadcast(filters)
    counts = texts.mapInArrow(_hash_counter(sent, longest), "hash int, a long").groupBy("hash").agg(F.sum("a").alias("a"))
    found = counts.where(F.col("a") >= least).mapInArrow(_marks, "slot int, bits long")
    added = found.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    sent.destroy()
    known = filters[1].copy()
    known[added["slot"].to_numpy()] |= added["bits"].to_numpy().view(np.uint64)
    return known


def _rank(counted: DataFrame, top: int, scratch: Scratch) -> DataFrame:
    words = F.size(F.split("phrase", " "))
    totals = scratch.save(counted.where("phrase = ''").select("lang", F.col("a").alias("n")))  # one row a language
    phrases = counted.where("phrase like '% %'").withColumn("words", words)
    inner = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    around = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = phrases.join(around, ["lang", "phrase"], "left").where("longer is null or longer < a")
    cuts = own.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - words)")})
    part = lambda name, count: counted.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.withColumns({"over": F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(16,0)") * wide("n"), "under": wide("l") * wide("r")})
    scored = cuts.withColumn("score", F.expr("over div under"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("*", "best.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each of a language's shares is cut to its first phrases before the language comes together.
    dealt = best.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    first = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


class _Spans:
    """The words of a stretch of text, as places in a copy that has one space after each, and hashes of any run of them."""

    _powers: dict[int, np.ndarray] = {}

    def __init__(self, data: bytes):
        raw = np.frombuffer(data + b"\n", np.uint8)
        ends = _ENDS[raw]
        inside = np.zeros(len(raw) + 1, bool)
        np.logical_not(ends | _BLANK[raw], out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        self.piece = np.cumsum(ends, dtype=np.int32)[start]
        keep = inside[1:].copy()
        keep[end] = True
        self.text = np.where(inside[1:], _LOWER[raw], np.uint8(0x20))[keep]
        self.end = np.cumsum(end - start + 1) - 1
        self.start = self.end - (end - start)
        self._sums = np.zeros(len(self.text) + 1, np.uint64)
        np.cumsum(_BYTE[self.text] * self._power(_BASE), out=self._sums[1:])

    def _power(self, base: int) -> np.ndarray:
        n = max(len(self.text), 1)
        if len(self._powers.get(base, ())) < n:
            steps = np.full(max(n, CHUNK), base, np.uint64)
            steps[0] = 1
            self._powers[base] = np.cumprod(steps)
        return self._powers[base][: len(self.text)]

    def hashes(self, first: np.ndarray, last: np.ndarray, seed: np.uint64) -> np.ndarray:
        """One hash for each run of words, from its first to its last."""
        a, b = self.start[first], self.end[last]
        return mix((self._sums[b] - self._sums[a]) * self._power(pow(_BASE, -1, 2**64))[a] + (b - a).astype(np.uint64) + seed)

    def strings(self, at: np.ndarray, words: int) -> pa.Array:
        a = self.start[at]
        length = self.end[at + words - 1] - a
        offsets = np.concatenate([[0], np.cumsum(length)])
        places = np.arange(offsets[-1]) + np.repeat(a - offsets[:-1], length)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.text[places]))


def _seed(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(lang.encode()[-7:], "little") * 2654435761 % 2**63)


def _places(hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Slot and bit of the two marks that a phrase has in the filter; they depend on the upper half of its hash only."""
    upper = hashes >> np.uint64(32)
    return [((h >> np.uint64(12)).astype(np.int64), np.uint64(1) << (h & np.uint64(63))) for h in (upper, mix(upper) >> np.uint64(32))]


def _holds(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    (s, b), (t, c) = _places(hashes)
    return ((known[s] & b) != 0) & ((known[t] & c) != 0)


def _stretches(texts: pa.Array) -> Iterator[bytes]:
    """All texts in stretches of about the same size; long texts are cut where phrases end."""
    turn = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // CHUNK
    cuts = [0, *np.flatnonzero(np.diff(turn)) + 1, len(texts)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        data, at = "\n".join(texts.slice(a, b - a).to_pylist()).encode(), 0
        while at < len(data):
            stop = _BREAK.search(data, at + CHUNK)
            end = stop.end() if stop else len(data)
            yield data[at:end]
            at = end


def _counter(filters, longest: int):
    """Occurrences in each stretch of text of the open phrases that the second filter holds or the first did not open.

    The empty phrase occurs once a word.
    """

    def count(batches):
        for lang, spans in _spans(batches):
            yield _batch(lang, pa.array([""]), np.array([len(spans.start)]))
            for words, at, hashes, held, fresh in _open_phrases(spans, _seed(lang), *filters.value, longest):
                counted = held | fresh
                _, first, counts = np.unique(hashes[counted], return_index=True, return_counts=True)
                if len(first):
                    yield _batch(lang, spans.strings(at[counted][first], words), counts)

    return count


def _hash_counter(filters, longest: int):
    """Occurrences in each stretch of text, by the upper half of their hash, of the phrases that only the second filter opens and that it lacks."""

    def count(batches):
        for lang, spans in _spans(batches):
            found = [hashes[fresh & ~held] for _, _, hashes, held, fresh in _open_phrases(spans, _seed(lang), *filters.value, longest)]
            halves, counts = np.unique((np.concatenate(found) >> np.uint64(32)).astype(np.uint32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(halves.view(np.int32)), pa.array(counts.astype(np.int64))], ["hash", "a"])

    return count


def _spans(batches) -> Iterator[tuple[str, _Spans]]:
    """Each stretch of text that has words, with its language."""
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique().to_pylist():
            for data in _stretches(batch.column("text").filter(pc.equal(langs, lang))):
                spans = _Spans(data)
                if len(spans.start):
                    yield lang, spans


def _open_phrases(
    spans: _Spans, seed: np.uint64, before: np.ndarray | None, known: np.ndarray, extend: bool, longest: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Number of words, places and hashes of the open phrases, whether the second filter holds them, and whether the first did not open them.

    A phrase is open where its first and last part are held by the filter or, with ``extend``, around a phrase that is new in it.
    """
    n = len(spans.start)
    now, new, old = np.ones(n, bool), np.zeros(n, bool), np.full(n, before is not None)
    for words in range(1, longest + 1):
        if words > 1:
            whole = spans.piece[words - 1 :] == spans.piece[: max(n - words + 1, 0)]
            now, new, old = whole & now[:-1] & now[1:], new[:-1] | new[1:], whole & old[:-1] & old[1:]
        at = np.flatnonzero(now)
        if not len(at):
            return
        hashes = spans.hashes(at, at + words - 1, seed)
        held = _holds(known, hashes)
        yield words, at, hashes, held, ~old[at]
        if before is not None:
            known_before = _holds(before, hashes)
            old[at] &= known_before
            if extend:
                new[at] |= held & ~known_before
                held |= new[at]
        now[at] = held


def _batch(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    langs = pa.DictionaryArray.from_arrays(pa.array(np.zeros(len(phrases), np.int32)), pa.array([lang])).cast(pa.string())
    return pa.RecordBatch.from_arrays([langs, phrases, pa.array(counts.astype(np.int64))], ["lang", "phrase", "a"])


def _marks(batches):
    """The marks of hashes in the filter."""
    for batch in batches:
        for slots, bits in _places(batch.column("hash").to_numpy().view(np.uint32).astype(np.uint64) << np.uint64(32)):
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(bits.view(np.int64))], ["slot", "bits"])
