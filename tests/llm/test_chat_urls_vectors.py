"""Chat formatting by round trip, URL rules by hand, and vector links against all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from ridecast.llm import vector_join
from ridecast.llm.chat_format import format_conversations, read_turns, trained_text
from ridecast.llm.url_filter import host_reputation, judge_urls
from ridecast.llm.vector_join import link_vectors

# Invented turns whose texts imitate the template's marks and escapes.
TURNS = [
    (1, 0, "user", "[[user]]\n hi [/]\n"), (1, 1, "assistant", "\\[/]\n\\\\ ok ]]"),
    (2, 1, "assistant", "b\\"), (2, 0, "system", None), (2, 0, "user", "x$1"), (2, 0, "user", "x$1"),
    (3, None, None, None), (None, 2, "us[er]]\n", "é\n\n"), (4, 5, "user", ""),
]


def test_turns_and_loss_text_are_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    made = format_conversations(turns).select("conv_id", "valid", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("loss"))
    got = {r.conv_id: r for r in made.collect()}
    for conv in {t[0] for t in TURNS}:
        mine = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        assert [(t.role, t.text) for t in got[conv].turns] == [(t[2] or "", t[3] or "") for t in mine]
        assert got[conv].loss == "".join(t[3] or "" for t in mine if t[2] == "assistant")
    assert [got[c].valid for c in (1, 2, 3, 4)] == [True, False, False, True]
    assert format_conversations(turns.limit(0)).count() == 0


def test_longest_rule_wins_and_bad_hosts_are_blocked(spark):
    urls = [
        ("https://A.example.ORG/en/1?x", "a.example.org", "/en/1", "example.org/en/1", "block"),
        ("http://x.org/", "x.org", "/", "org/", "allow"), ("http://x.org", "x.org", "", None, "allow"),
        ("a://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://b.com/de/2#z", "b.com", "/de/2", "com/de/", "block"),
        ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"),
        ("http://É.net?u=http://c", "É.net", "", None, "allow"),
    ] + [(f"http://bad.net/{i}", "bad.net", f"/{i}", None, "block") for i in range(80)]
    urls += [(f"http://good.info/{i}", "good.info", f"/{i}", None, "allow") for i in range(400)]
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int(i >= 88)) for i in range(8, len(urls))] + [(1, 1), (2, None)], "page_id long, good int")
    got = {r.page_id: r for r in judge_urls(pages, outcomes).collect()}
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(got.items())] == [u[1:] for u in urls]
    assert host_reputation(outcomes.limit(0).select(F.lit("a").alias("host"), "good")).count() == 0


def test_hosts_without_labels_are_judged_by_their_domain(spark):
    hosts = [f"{name}.{domain}" for domain in ("bad.net", "good.net") for name in "ab" for _ in range(300)]
    hosts += ["new.bad.net", "new.good.net", "unknown.net", "unknown.info"]
    pages = spark.createDataFrame([(i, f"http://{h}/{i}") for i, h in enumerate(hosts)], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int(i >= 600)) for i in range(1200)], "page_id long, good int")
    got = {r.host: (r.verdict, r.n_labelled) for r in judge_urls(pages, outcomes).where("page_id >= 1200").collect()}
    assert got == {"new.bad.net": ("block", 0), "new.good.net": ("allow", 0), "unknown.net": ("allow", 0), "unknown.info": ("allow", 0)}


def test_strangers_under_a_shared_suffix_are_not_one_domain(spark):
    hosts = [f"{name}.co.uk" for name in ("bad", "worse") for _ in range(500)] + ["shop.co.uk", "new.bad.co.uk", "co.uk"]
    pages = spark.createDataFrame([(i, f"http://{h}/{i}") for i, h in enumerate(hosts + ["a.fine.net"] * 1000)], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int(i >= 1003)) for i in range(2003) if not 1000 <= i < 1003], "page_id long, good int")
    got = {r.host: r.verdict for r in judge_urls(pages, outcomes).where("page_id between 1000 and 1002").collect()}
    assert got == {"shop.co.uk": "allow", "new.bad.co.uk": "block", "co.uk": "allow"}


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * rng.choice([0.05, 0.25, 0.6])).tolist() for i in range(700)]
    vectors += vectors[:30] + [[3 * x for x in v] for v in vectors[5:9]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows = list(enumerate(vectors + odd))
    random.Random(2).shuffle(rows)
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, v string")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    group = np.arange(len(near))
    for _ in range(len(near)):
        least = np.where(near, group, len(near)).min(axis=1)
        if (least == group).all():
            break
        group = least
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(table).collect()}
    want = {i: (int(near[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(len(near))}
    want |= {len(near) + i: (0, len(near) + i, True) for i in range(len(odd))}
    assert got == want
    assert link_vectors(table.limit(0)).count() == 0


def test_intervals_travel_once_for_all_their_pairs(spark, monkeypatch):
    # Eight intervals in two bundles, all close to each other.
    pairs = spark.createDataFrame([(i // 4, j // 4, i, j) for i in range(8) for j in range(i, 8)], "a long, b long, block long, other_block long")
    assert vector_join._places(pairs).count() == 16
    monkeypatch.setattr(vector_join, "INTERVAL", 4)
    monkeypatch.setattr(vector_join, "BUNDLE", 8 * 4 * 2 * 3)
    angles = [i * 0.1 for i in range(60)]
    table = spark.createDataFrame([(i, [math.cos(a), math.sin(a)]) for i, a in enumerate(angles)], "vec_id long, embedding array<double>")
    near = [sum(math.cos(a - b) >= 0.9 for b in angles) - 1 for a in angles]
    assert {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(table).collect()} == {i: (n, 0) for i, n in enumerate(near)}
