"""Quality rules, the classifier of trusted texts and the document pipeline on small invented corpora."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from ridecast.llm.quality_rules import judge_quality

SCHEMA = "doc_id long, text string, lang string, source string"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def readable(rng, n):
    """Made-up prose of common words."""
    nouns = "river train station winter morning people letter garden market teacher window summer".split()
    verbs = "waited opened crossed carried followed remembered watched answered".split()
    return " ".join(f"the {rng.choice(nouns)} of that {rng.choice(nouns)} {rng.choice(verbs)} and was {rng.choice(verbs)}" for _ in range(n))


def noise(rng, n):
    """Made-up strings of random letters and signs."""
    return " ".join("".join(rng.choice("qxzjkvw#$%|<>&*") for _ in range(rng.randrange(3, 20))) for _ in range(n))


def test_counts_equal_those_of_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\x0b\r\n", "one", "a a a", "a a a a", "a b c a b c", "x\nx\n \n \nx \nX", "é ü € \U0001f600 #|<>", "a\r\nb\r\na\r\n"]
    texts += ["".join(rng.choice("ab \n#") for _ in range(rng.randrange(200))) for _ in range(100)]
    texts += [" ".join(rng.choice("abcdefgh") for _ in range(20_000)), "long" * 50_000]
    rows = [(i, t, "clashing", 1.5) for i, t in enumerate([*texts, *texts[:3]])]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, n_words string, p_good double")).collect()
    counts = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got}
    assert counts == {i: plain_counts(t) for i, t, *_ in rows}
    assert len(got) == len(rows) and all(0 <= r.p_good <= 1 and r.accepted is not None for r in got)


def test_votes_part_prose_from_noise(spark):
    rng = random.Random(2)
    rows = [(i, noise(rng, 80) if i % 10 == 0 else readable(rng, rng.randrange(3, 9))) for i in range(600)]
    rows = [(i, "\n".join(t[j : j + 60] for j in range(0, len(t), 60))) for i, t in rows]
    accepted = {r.doc_id: r.accepted for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    repetitive = {i for i, t in rows if 2 * plain_counts(t)[4] > plain_counts(t)[0]}
    assert [i for i in accepted if accepted[i] == (i % 10 == 0) and i not in repetitive] == []
    assert len(repetitive) > 100  # the votes against them must not turn the fit against the others


def test_clean_texts_of_other_languages_are_kept(spark):
    # A Polish text made up for this test.
    polish = (
        "W naszym mieście jest stary park, do którego chodzimy w każdą niedzielę. Dzieci bawią się tam na trawie, a dorośli siedzą na ławkach i rozmawiają "
        "o pogodzie. Obok parku stoi mała piekarnia numer {}, w której można kupić świeży chleb i bułki z makiem. Właściciel zna wszystkich klientów po imieniu "
        "i zawsze pyta, co u nich słychać."
    )
    rng = random.Random(4)
    rows = [(i, polish.format(i) if i % 10 == 0 else readable(rng, 9)) for i in range(300)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id % 10 = 0").collect()
    assert len(got) == 30 and all(r.accepted for r in got)


def test_pipeline_keeps_unlike_texts_whatever_their_ids(spark, prose):
    import corpus_pipeline

    a, b, c, d = (" ".join(prose(i, 80)) for i in range(4))
    rows = [(1, a), (2, f"{a} end"), (2, b), (3, c), (3, d), (3, d), (4, d), (None, a), (None, a), (None, None), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    want = [(1, a), (2, b), (3, c), (3, d), (None, a), (None, a), (None, None), (5, None), (6, "")]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pipeline_drops_noise_and_copies(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(4)
    rows = [(i, noise(rng, 80) if i % 10 == 0 else readable(rng, 6), "en", "abc"[i % 3]) for i in range(300)]
    rows += [(1000 + i, f"{rows[i][1]} end", "en", "a") for i in range(1, 10)]  # near copies
    rows += [(2000, None, None, None), (2001, "", "en", "b")]
    spark.createDataFrame(rows, SCHEMA).selectExpr("*", "length(text) as n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 10 > 0), 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert kept and not [i for i in kept if i < 300 and i % 10 == 0 or 1000 <= i < 2000]
    filled: dict = {}
    for r in packed:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in filled.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
