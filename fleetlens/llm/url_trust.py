"""Filtering page addresses by rules and, where no rule fits, by trust and distrust over links between hosts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import ascii_lower, stored, table

#: (host and path prefix, verdict)
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule whose host is ``host`` or a parent of it and whose path begins ``path``, as (rule, verdict)."""
    choice = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        choice = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted links (source, target) between hosts.

    A link in a page's HTML leads from the page's host to the linked one. Besides, a host
    and its parent domain refer to each other if both have pages, as whoever runs the one answers
    for the other. A suffix that anyone can register under has none and connects nobody.
    """
    linked = F.array_distinct(F.regexp_extract_all("html", F.lit(r"(?i)(?:href|src)\s*=\s*[\"']?\s*((?:https?:)?//[^/?#\"'\s<>]+)"), F.lit(1)))
    seen = pages.select(F.col("host").alias("source"), F.explode(linked).alias("url")) \
        .select("source", ascii_lower(F.regexp_extract("url", "//(.+)$", 1)).alias("target"))
    hosts = pages.select("host").distinct()
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    family = hosts.select(F.col("host").alias("source"), parent.alias("target")).join(hosts.withColumnRenamed("host", "target"), "target", "left_semi").select("source", "target")
    both = family.union(family.select("target", "source"))
    return seen.union(both).filter("source != '' and target != '' and source != target") \
        .groupBy("source", "target").agg(F.count("*").alias("weight"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, error: float = 0.01, chained: int = 5) -> DataFrame:
    """Personalised PageRank: the share of ``seeds`` that reaches each host over ``links``.

    ``graph`` in both tables keeps several graphs apart that are walked at once; the ``seed``
    values of each sum to 1. What is still to move shrinks by ``damping`` each round, so the
    rounds follow from the ``error`` allowed. Scores are stored after every ``chained`` rounds.
    """
    node = ["graph", "host"]
    whole = links.groupBy("graph", "source").agg(F.sum("weight").alias("whole"))
    shares = stored(links.join(whole, ["graph", "source"]).select(
        "graph", F.col("source").alias("host"), "target", (F.col("weight") / F.col("whole") * damping).alias("share")), "shares")
    start = seeds.select(*node, (F.col("seed") * (1 - damping)).alias("score"))
    score = start
    rounds = math.ceil(math.log(error) / math.log(damping))
    for i in range(1, rounds + 1):
        flow = shares.join(score, node).select("graph", F.col("target").alias("host"), (F.col("share") * F.col("score")).alias("score"))
        score = flow.union(start).groupBy(node).agg(F.sum("score").alias("score"))
        if i % chained == 0 or i == rounds:
            score = stored(score, "trust")
    return score


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, threshold: float = 0.5) -> DataFrame:
    """Allow or block each page by its address.

    The longest fitting rule decides. Where none fits, the page's host decides: hosts seed
    trust with their pages that a rule allows, and distrust with those that a rule blocks.
    Trust follows links forwards; distrust follows them backwards, to hosts that link to
    blocked ones. A host is blocked if distrust makes up more than ``threshold`` of both;
    a host that neither reaches is allowed.

    A null url, or one without ``://``, has an empty host and path, fits no rule and is
    allowed. Null HTML has no links; repeated pages are judged alike and a null page_id is
    kept. Other columns are ignored; an empty table gives no rows.
    Returns page_id, host, path, rule (null if none fits), verdict, trust, distrust.
    """
    parts = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    links = stored(host_links(parts), "host-links")
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    both = links.withColumn("graph", F.lit("allow")).union(back.withColumn("graph", F.lit("block")))
    count = judged.filter("host != '' and fit is not null").groupBy(F.col("fit.verdict").alias("graph"), "host").agg(F.count("*").alias("pages"))
    seeds = stored(count, "seeds")
    whole = seeds.groupBy("graph").agg(F.sum("pages").alias("whole"))
    reached = spread(both, seeds.join(F.broadcast(whole), "graph").select("graph", "host", (F.col("pages") / F.col("whole")).alias("seed")))
    scores = reached.groupBy("host").agg(*(F.sum(F.when(F.col("graph") == graph, F.col("score"))).alias(name)
                                           for graph, name in (("allow", "trust"), ("block", "distrust"))))
    out = judged.drop("html").join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    blocked = F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))
    verdict = F.coalesce(F.col("fit.verdict"), F.when(blocked, "block").otherwise("allow"))
    return out.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address judged by the standing rules and the trust of its host."""
    return judge_urls(table(spark, data_dir, "pages"))
