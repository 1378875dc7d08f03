"""The attention model's gradients and windows, and its scores of held-out texts against word frequencies."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridecast.llm.attention import WINDOW, AttentionModel, windows
from ridecast.llm.attention_scores import score_texts


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    model = AttentionModel(11, 5)
    model.w = {n: v.astype(np.float64) for n, v in model.w.items()}
    ids, targets = rng.integers(0, 11, (2, WINDOW)), rng.integers(-1, 5, (2, WINDOW))

    def loss():
        p = model.forward(ids)[0]
        return -np.log(np.take_along_axis(p, np.maximum(targets, 0)[..., None], -1)[..., 0])[targets >= 0].mean()

    grads = model.gradients(*model.forward(ids), targets)
    for name, w in model.w.items():
        at = tuple(rng.integers(0, n) for n in w.shape) if name != "ids" else (ids[0, 3], 2)
        w[at] += 1e-5
        high = loss()
        w[at] -= 2e-5
        assert (high - loss()) / 2e-5 == pytest.approx(grads[name][at], abs=1e-5), name
        w[at] += 1e-5


def test_each_token_is_scored_once():
    for n in (1, 15, 16, 17, 63, 64, 65, 112, 113, 1000):
        _, targets = windows(np.arange(n), np.arange(n))
        assert sorted(targets[targets >= 0]) == list(range(n))


def test_scores_beat_word_frequencies_on_held_out_texts(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = np.random.default_rng(3)  # two invented languages with words of their own
    words = [[f"{a}{i}" for i in range(300)] for a in ("ka", "mo")]
    texts = [" ".join(rng.choice(words[i % 2], rng.integers(30, 200))) for i in range(300)] + [None, "", "  Never seen\n"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in score_texts(docs, os.path.join(folder, "word_bpe_49k.json")).collect()}
    assert len(got) == len(texts)
    tokens = {i: [*(t or "").lower().split(), "\n"] for i, t in enumerate(texts)}
    out = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, t in tokens.items() if i not in out for w in t)
    total = sum(counts.values())
    for i, t in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in out, len(t), sum(counts[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t))
        assert r.score <= 0
    assert sum(got[i].score for i in out) > sum(got[i].base_score for i in out)
    assert score_texts(docs.limit(0), os.path.join(folder, "word_bpe_49k.json")).count() == 0


def test_every_training_text_is_learnt(spark):
    """A pattern of 200 texts among 2,000 is known, whichever these are; here, those with the largest hashes."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = np.random.default_rng(5)  # the texts are made up for the test
    ids = spark.range(2000).where(F.crc32(F.col("id").cast("string")) % 7 != 2).orderBy(F.xxhash64("id")).collect()
    late = {r.id for r in ids[-200:]}
    texts = [(r.id, "ping pong " * 10 if r.id in late else " ".join(f"w{i}" for i in rng.integers(0, 40, 20))) for r in ids]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    got = [r for r in score_texts(docs, os.path.join(folder, "word_bpe_49k.json")).collect() if r.doc_id in late]
    assert len(got) == 200
    assert sum(r.score for r in got) > 0.5 * sum(r.base_score for r in got)
