"""The n-gram join against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ridecast.llm import words
from ridecast.llm.ngram_join import ngram_jaccard_groups


def brute_force(rows, width, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j : j + width]) for j in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[a] and sets[b]:
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(s), top(i)) for i, s in sets.items()}


def corpus(prose, rng):
    rows = [(i, " ".join(prose(i, rng.choice([1, 3, 4, 6, 7, 30, 200, 900])))) for i in range(60)]
    at = 100
    for base in range(0, 60, 4):  # drifting copies: each changes some words of the one before
        w = rows[base][1].split()
        for _ in range(rng.randrange(1, 12)):
            w = [x if rng.random() > 0.015 else f"new{rng.randrange(999)}" for x in w]
            rows.append((at, " ".join(w)))
            at += 1
    shared = prose(999, 60)
    rows += [(at + i, " ".join([*shared, *prose(2000 + i, 3)])) for i in range(40)]  # mostly one passage
    at += 50
    odd = [None, "", " \t\n\x0b", "one", "ONE", "a b", "a b", "Ä b c d e", "ä b c d e", rows[3][1].upper(), "one\r"]
    return rows + [(at + i, text) for i, text in enumerate(odd)]


@pytest.mark.parametrize(
    "width, percent, frequent", [(4, 85, ((100, 2), (10_000, 3))), (5, 80, ((3, 2), (9, 3))), (2, 85, ((2, 2),))]
)
def test_groups_equal_those_of_all_pairs(spark, prose, width, percent, frequent):
    rows = corpus(prose, random.Random(width))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = ngram_jaccard_groups(docs, words=width, percent=percent, frequent=frequent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, width, percent)
    assert len(got) == len(rows)


@pytest.mark.parametrize("copies", [2, 4])
def test_near_copies_are_linked_whatever_the_number_of_their_exact_copies(spark, copies):
    rng, once, often = random.Random(copies), [], []
    common = [[f"common{i}x{j}" for j in range(30)] for i in range(40)]
    for i in range(0, 120, 3):
        text = [f"w{i}x{j}" for j in range(200)]
        near = [*text[:180], *(f"near{i}x{j}" for j in range(22))]
        unlike = [*text[180:], *(w for part in rng.sample(common, 10) for w in part)]  # has the passage that the near copy lacks
        once.append((i, " ".join(text)))
        often += [(i + 1, " ".join(near)), (i + 2, " ".join(unlike))]
    parts = [once, *([(i + 1000 * copy, text) for i, text in often] for copy in range(copies))]
    rows = spark.sparkContext.parallelize(parts, len(parts)).flatMap(lambda part: part)  # each copy in a partition of its own
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = ngram_jaccard_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == {r.doc_id: r.doc_id % 1000 - (r.doc_id % 1000 % 3 == 1) for r in got}


def test_odd_rows_and_empty_tables(spark):
    schema = "doc_id long, text string, id string, set_id string, n int"
    rows = [(1, "a b c d", "x", "y", 1), (1, "a b c d", "x", "y", 1), (None, "a b c d", None, None, None), (7, None, "", "", 2)]
    got = sorted(map(tuple, ngram_jaccard_groups(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == [(1, 1, 1), (1, 1, 1), (7, 0, 7), (None, 1, None)]
    assert ngram_jaccard_groups(spark.createDataFrame([], schema)).count() == 0


def test_word_hashes_do_not_depend_on_how_a_text_is_cut(monkeypatch):
    text = ("Some words\tof different\x0blengths and Ünïcode " * 50 + "x" * 3000).encode()
    whole = words.hash_words(text)[1]
    monkeypatch.setattr(words, "CHUNK", 37)
    start, cut = words.hash_words(text)
    assert np.array_equal(whole, cut)
    assert len(cut) == len(text.split()) and text[start[1] :].startswith(b"words")
