"""Judge web pages by url rules and, where none fits, by the trust that flows along links between hosts."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.llm.shared import stash

#: Share of a host's rank that comes over links; the rest comes from its own seeds.
DAMPING = 0.85
#: Ranks are final when none changes by more than this in a round.
CHANGE = 1e-3
#: Distrust as a share of all that is known of a host, from which it is blocked.
THRESHOLD = 0.4
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """The part between `://` and the next slash, question mark or hash, with A to Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as (rule, verdict), or null.

    A rule is a host with a path, like `example.net/en/`.  It fits the host
    and its subdomains where the url's path starts with the rule's.
    """
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target, links."""
    found = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
    return found.select("source", F.lower("target").alias("target")).where("source != target and source != ''").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread_trust(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Per host: trust and distrust.  `seeds` has host, trusted and blocked, both from 0 to 1.

    Trust follows the links; distrust runs against them, to hosts that link
    to blocked ones.  Each round is a personalised PageRank step for both.
    """
    out_links = links.groupBy("source").agg(F.sum("links").alias("sent"))
    in_links = links.groupBy("target").agg(F.sum("links").alias("received"))
    edges = stash(
        links.join(out_links, "source")
        .join(in_links, "target")
        .select("source", "target", (F.col("links") / F.col("sent")).alias("forward"), (F.col("links") / F.col("received")).alias("back"))
    )
    nodes = edges.select(F.col("source").alias("host")).union(edges.select("target")).distinct().join(seeds, "host", "full")
    seeds = stash(nodes.select("host", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("trusted", "blocked")]))
    own = F.lit(1 - DAMPING)
    ranks = seeds.select("host", (own * F.col("trusted")).alias("trust"), (own * F.col("blocked")).alias("distrust"))
    # The sum of all changes shrinks by DAMPING at least in each round, so this always ends.
    while True:
        sent = edges.join(ranks, edges["source"] == ranks["host"]).select(
            F.col("target").alias("host"), (F.col("trust") * F.col("forward")).alias("trust"), F.lit(0.0).alias("distrust")
        )
        returned = edges.join(ranks, edges["target"] == ranks["host"]).select(
            F.col("source").alias("host"), F.lit(0.0).alias("trust"), (F.col("distrust") * F.col("back")).alias("distrust")
        )
        flow = sent.union(returned).groupBy("host").agg(F.sum("trust").alias("t"), F.sum("distrust").alias("d"))
        step = seeds.join(flow, "host", "left").select(
            "host",
            (own * F.col("trusted") + DAMPING * F.coalesce("t", F.lit(0.0))).alias("trust"),
            (own * F.col("blocked") + DAMPING * F.coalesce("d", F.lit(0.0))).alias("distrust"),
        )
        old = ranks.select("host", F.col("trust").alias("t"), F.col("distrust").alias("d"))
        new = stash(step.join(old, "host"))
        ranks = new.select("host", "trust", "distrust")
        if new.where((F.abs(F.col("trust") - F.col("t")) > CHANGE) | (F.abs(F.col("distrust") - F.col("d")) > CHANGE)).isEmpty():
            return ranks


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    The longest fitting rule decides.  Pages that no rule fits get the
    verdict of their host.  Its seeds are the shares of its pages that rules
    allow and block; trust and distrust spread from there over links, and the
    host is blocked when distrust outweighs trust and its undecided pages.
    Pages without a host are allowed unless a rule says otherwise.  Null urls
    and pages, and repeated page_ids, are rows like others.
    """
    rows = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("by_rule", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col("by_rule.verdict")
    seeds = rows.groupBy("host").agg(
        F.avg(F.when(verdict == "allow", 1.0).otherwise(0.0)).alias("trusted"),
        F.avg(F.when(verdict == "block", 1.0).otherwise(0.0)).alias("blocked"),
    )
    seeds = stash(seeds)
    ranks = spread_trust(seeds, host_links(rows))
    undecided = (1 - DAMPING) * (1 - F.col("trusted") - F.col("blocked"))
    hosts = (
        ranks.join(seeds, "host")
        .where((F.col("host") != "") & (F.col("distrust") > 0))
        .where(F.col("distrust") > THRESHOLD * (F.col("distrust") + F.col("trust") + undecided))
        .select("host", F.lit("block").alias("by_host"))
    )
    return rows.drop("html").join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"), F.coalesce(verdict, "by_host", F.lit("allow")).alias("verdict")
    )
