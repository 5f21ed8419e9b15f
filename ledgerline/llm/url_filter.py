"""Filtering pages by rules and by the reputation of their hosts.

Outcomes of labelled pages are counted per host. Few hosts have many, so each
estimate leans on the level above: a host's share of bad pages is a beta-
binomial posterior whose prior is the posterior of its registered domain, that
one's prior comes from its public suffix, and the suffix's from all labelled pages. A
page is blocked when even the lower bound of its host's share is high.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.domains import domain_and_suffix, suffix_rules
from ledgerline.llm.tables import read
from ledgerline.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host and path prefix with the verdict; the longest that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def host_of(url: Column) -> Column:
    """Lower-case host of a url as written, with user and port if it has them;
    empty without ``://`` or for null."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def site_of(host: Column) -> Column:
    """The host that a reputation belongs to: without user, port and closing dot."""
    return F.regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?$", "")


def path_of(url: Column) -> Column:
    """Path of a url up to its query or fragment; empty as for the host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that covers the host or a parent domain of it
    and begins the path, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix)
        found = F.when(fits, rule).otherwise(found)
    return found


def _with_domains(batches: Iterator[pd.DataFrame], rules: frozenset[str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [domain_and_suffix(host, rules) for host in batch["host"]]
        yield batch.assign(domain=[domain for domain, _ in found], suffix=[suffix for _, suffix in found])


def reputation(outcomes: DataFrame, others: DataFrame | None = None, z: float = 1.645) -> DataFrame:
    """Share of bad pages per host from ``(host, bad)``: posterior ``mean`` and
    lower ``bound`` at ``z`` standard deviations. Hosts of ``others`` are
    estimated too: without outcomes, from the nearest level that has some.

    The weight of each level's prior is estimated from how much the groups
    below it differ (method of moments), between 2 and 1,000 pages. A group
    alone below its level shows no difference, so it takes the weight found over
    all groups with siblings. Null verdicts and empty hosts are left out.
    """
    counted = outcomes.filter("bad is not null").select("host", F.col("bad").cast("double").alias("bad"), F.lit(1).alias("n"))
    if others is not None:
        counted = counted.union(others.select("host", F.lit(0.0), F.lit(0)))
    hosts = counted.filter("host != ''").groupBy("host").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    levels = hosts.mapInPandas(partial(_with_domains, rules=suffix_rules()), "host string, bad double, n long, domain string, suffix string")
    levels = materialize(levels.withColumn("all", F.lit("all")))
    prior = levels.groupBy("all").agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("mean"), (F.sum("n") + 2.0).alias("pages"))
    chance = F.col("mean") * (1 - F.col("mean"))
    for above, level in (("all", "suffix"), ("suffix", "domain"), ("domain", "host")):
        groups = materialize(levels.groupBy(above, level).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).join(prior, above))
        spread = F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("mean"), 2))
        siblings = groups.filter("n > 0").groupBy(above).agg(F.first("mean").alias("mean"), spread.alias("spread"), F.sum("n").alias("total"), F.count(F.lit(1)).alias("groups"))
        siblings = siblings.filter("groups > 1").select(above, (chance * F.col("total")).alias("chance"), (F.col("spread") - chance * F.col("groups")).alias("between"))
        typical = siblings.agg(_weight(F.sum("chance"), F.sum("between"))).first()[0] or 2.0
        weights = siblings.select(above, _weight(F.col("chance"), F.col("between")).alias("weight"))
        weight = F.coalesce("weight", F.lit(typical))
        # Without outcomes, what is unknown of the level above adds to how much groups differ.
        unseen = F.col("pages") * weight / (F.col("pages") + weight + 1)
        prior = groups.join(weights, above, "left").select(
            level, ((F.col("bad") + F.col("mean") * weight) / (F.col("n") + weight)).alias("mean"), F.when(F.col("n") > 0, F.col("n") + weight).otherwise(unseen).alias("pages")
        )
    return prior.select("host", "mean", (F.col("mean") - z * F.sqrt(chance / (F.col("pages") + 1))).alias("bound"))


def _weight(chance: Column, between: Column) -> Column:
    """Pages that a prior counts for, by the variance within and between groups."""
    return F.least(F.greatest(chance / F.greatest(between, chance / 1000) - 1, F.lit(2.0)), F.lit(1000.0))


def judge(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], block_from: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` and a ``verdict``.

    Rules go by the host as written: ``a.net:80`` is not under ``net``. Without a
    rule, a page is blocked if the lower bound of its host's share of
    bad pages reaches ``block_from``; a host without labelled pages is judged by
    its domain, suffix or all pages. Pages without a host are allowed. Repeated
    pages are judged each.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("site", site_of(F.col("host")))
    known = reputation(outcomes, ruled.select(F.col("site").alias("host")).distinct()).filter(F.col("bound") >= block_from).select(F.col("host").alias("site"), F.lit("block").alias("known"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    # One row per bad host meets many pages: a hot host is split by the adaptive join.
    return ruled.join(known, "site", "left").select("page_id", "host", "path", "rule", F.coalesce(F.try_element_at(verdicts, F.col("rule")), F.col("known"), F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page judged by the rules and by its host's reputation, learned
    from the quality labels of pages (0 is bad), which go by the page's id."""
    pages = read(spark, folder, "pages")
    labels = read(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), (1 - F.col("quality")).alias("bad"))
    outcomes = pages.select("page_id", site_of(host_of(F.col("url"))).alias("host")).join(labels, "page_id").select("host", "bad")
    return judge(pages, outcomes, RULES)
