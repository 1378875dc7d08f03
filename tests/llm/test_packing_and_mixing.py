"""Packing against direct tokenization, and mixing against a plain-Python plan."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from ridecast.llm.mixing import mix_sources, training_order
from ridecast.llm.packing import pack_documents, plan_sequences

# Invented texts with odd spacing, letters and control strings.
TEXTS = ["Hello,  WORLD's end\x1fhere", None, "", " \n", "é É ß 12345 ...!? <|endoftext|> x", "İstanbul 日本語 🙂", "a b\tc"]


@pytest.fixture
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_pieces_hold_the_tokens_and_fill_sequences_without_gaps(spark, prose, tokenizer):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    texts = TEXTS + [" ".join(prose(i, rng.choice([1, 5, 9, 20, 40, 90]))) for i in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = pack_documents(docs, tokenizer, capacity=64).collect()
    direct = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        ids = np.array([*direct.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in mine] == list(range(0, len(ids), 64))
        for r in mine:
            assert r.length == len(ids[r.start : r.start + 64])
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + 64].tobytes())
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.05 * sum(ends.values()) / 64 + 1
    assert pack_documents(docs.limit(0), tokenizer).count() == 0


def test_plans_place_every_piece_once():
    rng = random.Random(1)
    for _ in range(60):
        capacity = rng.choice([7, 30, 2048])
        counts = {n: rng.choice([1, 2, 5, 1000]) for n in rng.sample(range(1, capacity + 1), min(capacity, 40))}
        filled, ranks = {}, {n: [] for n in counts}
        for length, rank, first, offset, count in plan_sequences(counts, capacity):
            ranks[length].append((rank, count))
            for s in range(first, first + count):
                filled.setdefault(s, []).append((offset, length))
        for n, runs in ranks.items():
            at = 0
            for rank, count in sorted(runs):
                assert rank == at
                at += count
            assert at == counts[n]
        for places in filled.values():
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= capacity


def plain_targets(sizes: dict, weights=(3, 1, 2)):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        target = {s: (left - sum(full.values())) * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if target[s] > 2 * sizes[s]]
        if not over:
            return full | target
        full |= {s: 2 * sizes[s] for s in over}


def test_sources_reach_their_targets(spark, prose):
    rng = random.Random(3)
    sources = ["a", "B", "é", "b", None, "zz", "empty"]
    rows = [(i, " ".join(prose(i, rng.randrange(1, 60))), rng.choice(sources[:3] * 4 + sources[:-1])) for i in range(400)]
    rows += [(900, None, "empty"), (901, "", "a"), (902, " one  two ", "a"), (None, "one", "b"), (902, " one  two ", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", docs_size())
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = plain_targets(sizes)
    taken: dict = {}
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for source, words in taken.items():
        assert abs(words - targets[source]) <= 1
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    places = [r.position for r in got if r.position is not None]
    assert places == sorted(places) and 0 <= places[0] and places[-1] < 1


def docs_size():
    from pyspark.sql import functions as F

    return F.lit("a clashing name")


def test_training_order_repeats_and_cuts_documents(spark, prose):
    rows = [(i, " ".join(prose(i, 10 + i)), "ab"[i % 2]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed, used = mix_sources(docs).collect(), training_order(docs).collect()
    words: dict = {}
    for r in used:
        assert dict((i, t) for i, t, _ in rows)[r.doc_id].startswith(r.text)
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == {r.doc_id: r.taken for r in mixed if r.taken}
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(empty).count() == training_order(empty).count() == 0
