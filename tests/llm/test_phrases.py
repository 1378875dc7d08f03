"""Phrase mining against plain counting in Python, on small texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridecast.llm.phrases import COUNTS, SLOTS, _counter, _with_frequent, mine_phrases

SCHEMA = "doc_id long, lang string, text string, rank string, a string"


def _plain(rows, longest: int, least: int, top: int) -> list[tuple]:
    counts, out = defaultdict(Counter), []
    for _, lang, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for k in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inside = Counter()
        for p, c in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], c)
        found = []
        for p, a in frequent.items():
            if inside[p] < a:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, x, y, n, -s) for i, (s, a, p, x, y) in enumerate(sorted(found)[:top])]
    return sorted(out)


def _texts(seed: int, docs: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(30)] + ["Zürich", "naïve", "日本", "a\xa0b"]
    fixed = ["the quick brown fox jumps", "NEW York", "one and one and one", "x y x y x"]
    rows = []
    for i in range(docs):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randrange(60))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "!"]) for p in parts)
        rows.append((i, rng.choice(["en", "en", "fr", None, "und"]), text, "x", "y"))
    rows += [(None, "en", None, "x", "y"), (-1, "fr", "", "x", "y"), (-2, "de", "only once", "x", "y"), (-3, "en", " .,\n", "x", "y")]
    return rows + rows[:10]  # repeated rows count again


@pytest.mark.parametrize("share,top", [(0.5, 2000), (0.02, 15)])
def test_phrases_match_plain_counting(spark, share, top):
    """The small sample proposes next to nothing, so most phrases come from the passes that follow the first."""
    rows = _texts(3, 250)
    got = mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(6), longest=5, least=6, top=top, share=share)
    assert sorted(tuple(r) for r in got.collect()) == _plain(rows, 5, 6, top)


def test_long_texts_are_counted_whole_and_scores_pass_64_bits(spark):
    long = "alpha beta gamma. " * 150_000 + "no break " * 300_000
    rows = [(1, "en", long, "x", "y"), (2, "en", "delta epsilon " * 200, "x", "y")]
    got = mine_phrases(spark.createDataFrame(rows, SCHEMA), longest=3, least=100)
    assert sorted(tuple(r) for r in got.collect()) == _plain(rows, 3, 100, 2000)


def test_an_empty_table_has_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rare_phrases_of_frequent_words_are_counted_by_hash_only(spark):
    """Every word occurs often enough and nearly every pair is rare; only phrases that may be frequent come with their text."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(80)]
    rows = [(i, "en", " ".join(rng.choice(words) for _ in range(100)) + ". new york", "x", "y") for i in range(60)]
    texts = spark.createDataFrame(rows, SCHEMA).select("lang", "text").repartition(3)
    proposed = _with_frequent(spark, texts, (None, np.zeros(SLOTS, np.uint64), False), 4, 30)
    likely = _with_frequent(spark, texts, (None, proposed, False), 5, 30)
    sent = spark.sparkContext.broadcast((proposed, likely, True))
    found = {r.phrase for r in texts.mapInArrow(_counter(sent, 5), COUNTS).collect()}
    assert found == {"", "new", "york", "new york", *words}
