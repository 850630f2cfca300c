"""Judging URLs by rules and by the link graph around ruled hosts.

Listed rules decide the URLs they fit.  For all others the verdict comes from
the host's place in the link graph: trust starts at hosts whose URLs the rules
allow and follows links forwards, distrust starts at hosts whose URLs they
block and follows links backwards, to those that link there.  Both are
personalised PageRanks over the weighted host graph.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.storage import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK_TARGET = r"(?i)<a\s[^>]*?href\s*=\s*[\"']?\s*((?:https?:)?//[^\s\"'<>]+)"
#: Iterations between two written tables, which keep plans short.
STAGE_EVERY = 8


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Lower-case host; empty for null and for strings without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path with its leading slash, without query and fragment; empty where there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(
            fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        ).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """Links to absolute addresses in the pages' HTML: ``source`` and ``target`` URLs."""
    targets = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK_TARGET), F.lit(1))
    linked = pages.select(F.col("url").alias("source"), F.explode(targets).alias("target"))
    return linked.select("source", F.when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target")).otherwise(F.col("target")).alias("target"))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float, precision: float) -> DataFrame:
    """Personalised PageRank: ``host``, ``trust`` and ``distrust``.

    Scores are passed on until no new host is reached and all of them together
    change by less than ``precision``.  The change shrinks by ``damping`` at
    least in every iteration, so this ends.  ``edges`` has ``source``, ``target`` and ``links``; ``seeds`` has ``host``,
    ``trust`` and ``distrust``, each summing to 1 or, without seeds, to 0.
    """
    shares = edges.join(edges.groupBy("source").agg(F.sum("links").alias("all_out")), "source").join(
        edges.groupBy("target").agg(F.sum("links").alias("all_in")), "target"
    )
    # One row carries a score from a host to another: trust along a link, distrust against it.
    forward = shares.select(
        F.col("source").alias("host"), F.col("target").alias("to"), (F.col("links") / F.col("all_out")).alias("of_trust"), F.lit(0.0).alias("of_distrust")
    )
    backward = shares.select(
        F.col("target").alias("host"), F.col("source").alias("to"), F.lit(0.0).alias("of_trust"), (F.col("links") / F.col("all_in")).alias("of_distrust")
    )
    paths = stage(
        forward.union(backward).groupBy("host", "to").agg(F.sum("of_trust").alias("of_trust"), F.sum("of_distrust").alias("of_distrust")),
        "link-paths",
    )
    fixed = seeds.select("host", (F.col("trust") * (1 - damping)).alias("trust"), (F.col("distrust") * (1 - damping)).alias("distrust"))
    ranks, settled = seeds, False
    while not settled:
        before = ranks
        for _ in range(STAGE_EVERY):
            ranks = passed_on(paths, ranks, fixed, damping)
        ranks = stage(ranks, "link-ranks")
        settled = settled_scores(before, ranks, precision)
    return ranks


def passed_on(paths: DataFrame, ranks: DataFrame, fixed: DataFrame, damping: float) -> DataFrame:
    """One iteration: every host's scores go along its paths, and the seeds get their fixed part."""
    moved = paths.join(ranks, "host").select(
        F.col("to").alias("host"),
        (F.col("trust") * F.col("of_trust") * damping).alias("trust"),
        (F.col("distrust") * F.col("of_distrust") * damping).alias("distrust"),
    )
    return moved.union(fixed).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))


def settled_scores(before: DataFrame, after: DataFrame, precision: float) -> bool:
    """Whether no host has got its first trust or distrust, and the scores' summed change is below ``precision``."""
    both = before.select("host", (-F.col("trust")).alias("trust"), (-F.col("distrust")).alias("distrust"), F.lit(1).alias("old")).union(
        after.select("host", "trust", "distrust", F.lit(0))
    )
    hosts = both.groupBy("host").agg(
        (F.abs(F.sum("trust")) + F.abs(F.sum("distrust"))).alias("change"),
        *[(F.max(c) > 0).alias(f"has_{c}") for c in ("trust", "distrust")],
        *[(F.min(c) < 0).alias(f"had_{c}") for c in ("trust", "distrust")],
    )
    new = (F.col("has_trust") & ~F.col("had_trust")) | (F.col("has_distrust") & ~F.col("had_distrust"))
    change, reached = hosts.agg(F.sum("change"), F.count_if(new)).first()
    return (change or 0.0) < precision and not reached


def judge_urls(
    pages: DataFrame,
    links: DataFrame,
    rules: Sequence[Rule],
    damping: float = 0.85,
    precision: float = 1e-6,
    tolerance: float = 1.0,
) -> DataFrame:
    """A verdict for every page's URL.

    ``pages`` needs ``page_id`` and ``url``; ``links`` holds ``source`` and
    ``target`` URLs.  Returns ``page_id``, ``host``, ``path``, ``rule`` (the
    rule that decided, else null), ``verdict`` and the host's ``trust`` and
    ``distrust``.

    Scores spread until they change by less than ``precision`` in total, however
    long the chains of links are.  Where no rule fits, a host is blocked when its
    distrust exceeds ``tolerance`` times its trust.  Hosts that no score reaches
    are allowed.
    Scores start at hosts in proportion to the pages that rules allow or block.

    URLs that are null or have no ``://`` have an empty host and path and are
    allowed.  Links without a host on either side and links within a host carry
    nothing.  Repeated rows are judged each; other columns are not read.  An
    empty table of pages gives an empty result.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    counted = ruled.where("host != ''").groupBy("host").agg(
        F.count_if(F.col("found.verdict") == "allow").alias("allowed"), F.count_if(F.col("found.verdict") == "block").alias("blocked")
    )
    counted = stage(counted.where("allowed + blocked > 0"), "ruled-hosts")
    allowed, blocked = counted.agg(F.sum("allowed"), F.sum("blocked")).first()
    seeds = counted.select(
        "host", (F.col("allowed") / F.lit(float(allowed or 1))).alias("trust"), (F.col("blocked") / F.lit(float(blocked or 1))).alias("distrust")
    )
    edges = stage(
        links.select(url_host(F.col("source")).alias("source"), url_host(F.col("target")).alias("target"))
        .where("source != '' and target != '' and source != target")
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("links")),
        "host-links",
    )
    ranks = propagate(edges, seeds, damping, precision)
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    # Sums in another order differ in their last digits, which must not decide.
    blocked_host = distrust > trust * tolerance * (1 + 1e-6)
    return ruled.join(ranks, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), F.when(blocked_host, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
