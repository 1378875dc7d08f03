"""URL filtering by lists of host and path rules and by the reputation of hosts.

Reputation is an empirical-Bayes estimate. The labelled pages of a host are seen
against a prior from its registered domain, which in turn leans on its suffix, and that on all
pages. Hosts with few or no labels stay near their domain, and a host is
blocked only when even the upper bound of its share of good pages is low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (rule, verdict). A rule is a host and a path; it holds for the host's subdomains too.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Labels that form a public suffix together with a country's: a site under ``co.uk`` has three labels.
SHARED_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "gouv", "govt", "gv", "mil", "ne", "net", "nom", "or", "org", "sch")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for a null url and for one without ``://``."""
    url = F.coalesce(url, F.lit(""))
    part = lambda i: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i)
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def suffix_and_domain(host: Column) -> tuple[Column, Column]:
    """The public suffix of a host and its registered domain, which has one label more."""
    shared = host.rlike(rf"(^|\.)({'|'.join(SHARED_LABELS)})\.[a-z]{{2}}$")
    last = lambda n: F.substring_index(host, ".", -n)
    return F.when(shared, last(2)).otherwise(last(1)), F.when(shared, last(3)).otherwise(last(2))


def host_reputation(outcomes: DataFrame, strength: float = 20.0, z: float = 2.0) -> DataFrame:
    """(host, n_labelled, good_share, upper) from (host, good), where good is 1, 0 or, without a label, null.

    ``strength`` is how many labelled pages the prior of each level counts for; ``upper`` lies ``z``
    standard deviations of the beta posterior above its mean. A host without labels has the prior of its domain. A suffix
    counts each of its domains once, so one large domain does not speak for all others. Null hosts are ignored.
    """
    suffix, domain = suffix_and_domain(F.col("host"))
    hosts = outcomes.where("host is not null").groupBy("host").agg(
        F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("g")
    )
    hosts = hosts.withColumns({"domain": domain, "suffix": suffix})
    total = hosts.agg(F.sum("g"), F.sum("n")).first()
    overall = (total[0] + 1) / (total[1] + 2) if total[1] else 0.5
    share = lambda g, n, prior: (F.col(g) + strength * prior) / (F.col(n) + strength)
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("domain_n"), F.sum("g").alias("domain_g"))
    suffixes = domains.where("domain_n > 0").groupBy("suffix").agg(
        F.count("*").alias("suffix_n"), F.sum(F.col("domain_g") / F.col("domain_n")).alias("suffix_g")
    )
    found = hosts.join(domains.drop("suffix"), "domain").join(suffixes, "suffix", "left").fillna(0, ["suffix_n", "suffix_g"])
    found = found.withColumn("prior", share("suffix_g", "suffix_n", F.lit(overall)))
    found = found.withColumn("prior", share("domain_g", "domain_n", F.col("prior")))
    mean = share("g", "n", F.col("prior"))
    spread = F.sqrt(mean * (1 - mean) / (F.col("n") + strength + 1))
    return found.select("host", F.col("n").alias("n_labelled"), mean.alias("good_share"), (mean + z * spread).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES, least: float = 0.5) -> DataFrame:
    """Add host, path, rule and verdict to (page_id, url).

    The verdict is that of the longest fitting rule. Without one, a page is blocked if the upper bound of its
    host's good share is below ``least``; pages without a host are allowed. ``outcomes`` holds (page_id, good).
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    seen = split.join(outcomes.select("page_id", "good"), "page_id", "left").where("host != ''").select("host", "good")
    judged = split.join(host_reputation(seen), "host", "left").withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(F.col("found.verdict"), F.when(F.col("upper") < least, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "n_labelled", "good_share", "upper")
