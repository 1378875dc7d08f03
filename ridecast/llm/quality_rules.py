"""Quality filtering by weak supervision: rules vote, and their accuracies are learnt without labels.

Each rule votes that a text is good, votes that it is bad, or abstains. An
expectation-maximisation over the counts of vote patterns estimates how often
each rule is right on good and on bad texts. A text is kept while the posterior
probability that it is good is high enough, so one failed rule does not decide.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.scratch import Scratch
from ridecast.llm.text_columns import BLANKS, let, repeated_window_words, split_words

#: The least share of good texts on which a voting rule is right.
CAUTION = 0.99


@dataclass(frozen=True)
class Rule:
    """Votes good where ``good`` holds, bad where ``bad`` holds, and abstains elsewhere."""

    name: str
    good: str
    bad: str


RULES = (
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.25 * n_words"),
    Rule("word_length", "word_chars between 3 * n_words and 9 * n_words and n_words >= 20", "n_words > 0 and word_chars not between 2 * n_words and 14 * n_words"),
    Rule("repeated_lines", "n_lines >= 3 and n_dup_lines = 0", "n_dup_lines > 0.5 * n_lines"),
    Rule("repeated_windows", "n_words >= 20 and n_repeat_words <= 0.1 * n_words", "n_repeat_words > 0.5 * n_words"),
    # Running text in any language that puts spaces between words joins its longer words with short ones; lists and noise don't.
    Rule("short_words", "n_words >= 20 and n_short_words >= 0.1 * n_words", "n_words >= 50 and n_short_words < 0.05 * n_words"),
    Rule("exclamations", "n_words >= 20 and n_exclamations <= 0.02 * n_words", "n_exclamations > 0.5 * n_words"),
)


def measure(text: Column) -> dict[str, Column]:
    """The counts that the rules use; ``words`` must be computed in an earlier projection."""
    text = F.coalesce(text, F.lit(""))
    words = F.col("words")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "line_counts": let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))),
        "n_repeat_words": repeated_window_words(words).cast("long"),
        "n_exclamations": F.regexp_count(text, F.lit("!")).cast("long"),
        "n_short_words": F.regexp_count(text, F.lit(r"(?<!\S)\p{L}{1,3}(?!\S)")).cast("long"),
    }


def judge_quality(
    docs: DataFrame, text_column: str = "text", carry: list[str] | None = None, threshold: float = 0.5, rounds: int = 50
) -> DataFrame:
    """Measure every text, let the rules vote, and add the posterior probability ``p_good`` and ``accepted``.

    Returns one row per input row: the ``carry`` columns (all if not given), the
    counts, ``p_good`` and ``accepted``. An input column named like one of them is
    replaced. A null text counts as empty. Rules abstain on an empty text, so
    its probability is the estimated share of good texts. The table is read once;
    the measured rows are saved in the shared work folder.
    """
    carry = docs.columns if carry is None else carry
    kept = docs.select(*(F.col(c).alias(f"in_{i}") for i, c in enumerate(carry)), F.col(text_column).alias("text_"))
    measured = kept.withColumn("words", split_words(F.col("text_"))).select(
        *(f"in_{i}" for i in range(len(carry))), *(c.alias(n) for n, c in measure(F.col("text_")).items())
    )
    measured = measured.withColumns(
        {"n_lines": F.col("line_counts.n").cast("long"), "n_dup_lines": F.expr("cast(line_counts.n - line_counts.distinct as long)")}
    ).drop("line_counts")
    votes = {f"vote_{r.name}": F.expr(f"case when {r.bad} then -1 when {r.good} then 1 else 0 end") for r in RULES}
    measured = Scratch(docs.sparkSession, "quality").save(measured.withColumns(votes))
    patterns = [tuple(r) for r in measured.groupBy(*votes).count().collect()]  # at most 3 to the number of rules
    share, right_good, right_bad = estimate_accuracies(patterns, len(votes), rounds)

    odds = F.lit(_logit(share))
    for vote, good, bad in zip(votes, right_good, right_bad, strict=True):
        odds += F.when(F.col(vote) == 1, math.log(good / (1 - bad))).when(F.col(vote) == -1, math.log((1 - good) / bad)).otherwise(0.0)
    counts = [c for c in measured.columns if c.startswith("n_") or c == "word_chars"]
    new = {"p_good": 1 / (1 + F.exp(-odds)), "accepted": odds >= _logit(threshold)}
    return measured.select(
        *(F.col(f"in_{i}").alias(c) for i, c in enumerate(carry) if c not in {*counts, *new}),
        *counts,
        *(c.alias(n) for n, c in new.items()),
    )


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


def estimate_accuracies(
    patterns: list[tuple], n_rules: int, rounds: int = 50
) -> tuple[float, list[float], list[float]]:
    """Fit the share of good texts and each rule's accuracy on good and on bad texts.

    ``patterns`` holds the votes (1, -1 or 0 for abstaining) and, last, how many
    texts have them. Rules are written so as to spare good texts: the fit starts
    there, and lets no rule be wrong on more than ``1 - CAUTION`` of them. Bad texts
    come in kinds, each of which few rules notice, so accuracy on them may be low.
    Texts without a vote against them count as good in the fit; otherwise a kind that
    one rule alone notices would draw them over to the bad texts. For the same reason the share of good
    texts is at least a half: no text is rejected without a vote against it.
    """
    share, good, bad = 0.9, [0.995] * n_rules, [0.3] * n_rules
    for _ in range(rounds):
        sums = [[9.95, 10.0, 3.0, 10.0] for _ in range(n_rules)]
        all_good, total = 9.0, 10.0
        for *votes, count in patterns:
            odds = _logit(share)
            for v, g, b in zip(votes, good, bad, strict=True):
                odds += math.log(g / (1 - b)) if v == 1 else math.log((1 - g) / b) if v == -1 else 0.0
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds)))) if -1 in votes else 1.0
            all_good, total = all_good + p * count, total + count
            for s, v in zip(sums, votes, strict=True):
                if v:
                    s[0] += p * count * (v == 1)
                    s[1] += p * count
                    s[2] += (1 - p) * count * (v == -1)
                    s[3] += (1 - p) * count
        share = min(0.999, max(0.5, all_good / total))
        good = [min(0.999, max(CAUTION, s[0] / s[1])) for s in sums]
        bad = [min(0.999, max(0.02, s[2] / s[3])) for s in sums]
    return share, good, bad
