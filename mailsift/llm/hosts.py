"""Judging web pages by rules for hosts and paths, and by the link graph of hosts.

A rule names a host, with all its subdomains, and the beginning of a path; of
the rules that fit a page the longest decides.  Other pages are judged by
their host.  Trust spreads from the hosts of allowed pages along links, and
distrust from those of blocked pages against them, each as a personalised
PageRank; a host that links bring clearly more distrust than trust is blocked,
if a fair share of its own links leads to blocked pages, directly or over other
hosts.  One bad link among many good ones blocks nobody.
What a host was given at the start doesn't count: a rule for one of its paths
is no verdict on the others.

Hosts are what stands between ``://`` and the next ``/``, ``?`` or ``#``.  A
null url, or one without ``://``, has an empty host and path, fits no rule and
is allowed.  Links inside a host say nothing.  Repeated pages count each.
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.storage import stored


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for pages of ``host`` and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str


#: Share of a host's score that links pass on.
DAMPING = 0.85
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add host, path, rule and verdict, the last two null where no rule fits."""
    out = (pages.drop("host", "path", "rule", "verdict").withColumn("host", _host(F.col("url")))
           .withColumn("path", F.coalesce(F.regexp_extract("url", _URL, 2), F.lit(""))))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), "host").endswith("." + r.host) & F.col("path").startswith(r.path)
        rule = F.when(fits, F.lit(r.host + r.path)).otherwise(rule)
        verdict = F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    return out.withColumn("rule", rule).withColumn("verdict", verdict)


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts (source, target, links), from the ``html`` of pages with a ``host``."""
    urls = F.regexp_extract_all("html", F.lit(r"(?i)\b(?:href|src)\s*=\s*[\"']?\s*((?:https?:)?//[^\"'\s>]+)"), F.lit(1))
    found = pages.select(F.col("host").alias("source"), F.explode(urls).alias("_url"))
    target = _host(F.regexp_replace("_url", "^//", "http://"))
    return (found.withColumn("target", target).where("source <> '' and target <> '' and source <> target")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def _shares(rows: DataFrame, *keys: str) -> DataFrame:
    """Replace weight by its share of the sum over rows with the same ``keys``."""
    total = rows.groupBy(*keys).agg(F.sum("weight").alias("_total"))
    return rows.join(total, list(keys)).withColumn("weight", F.col("weight") / F.col("_total")).select(rows.columns)


def spread(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, rounds: int = 20, stored_every: int = 5) -> DataFrame:
    """Spread seeds along edges, each kind by itself: columns kind, host, score and received, its part that links brought.

    ``edges`` has kind, source, target and weight, the share of the source's
    score that the target is passed; ``seeds`` has kind, host and weight.
    What a host without links holds is not passed on.
    """
    start = stored(seeds.select("kind", "host", F.col("weight").alias("score"), F.lit(0.0).alias("received")), "seeds")
    edges = stored(edges.select("kind", F.col("source").alias("host"), "target", F.col("weight").alias("share")), "host-links")
    score = start
    if edges.isEmpty():
        return start
    for i in range(rounds):
        passed = score.join(edges, ["kind", "host"]).select(
            "kind", F.col("target").alias("host"), (damping * F.col("score") * F.col("share")).alias("score")).withColumn(
            "received", F.col("score"))
        again = start.withColumn("score", (1 - damping) * F.col("score"))
        score = passed.union(again).groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("received").alias("received"))
        if (i + 1) % stored_every == 0:
            score = stored(score, "host-scores")
    return score


def judge_pages(pages: DataFrame, rules: Sequence[UrlRule], ratio: float = 2.0, least_bad: float = 0.1) -> DataFrame:
    """Judge every page (page_id, url, html): page_id, host, path, rule and verdict.

    Where no rule fits, pages of hosts with over ``ratio`` times as much
    distrust as trust are blocked if at least a share of ``least_bad`` of their
    links to other hosts leads to blocked pages, and all others allowed.  A
    link counts by the share of blocked pages at its target; links over
    further hosts count less with each.
    """
    judged = apply_rules(pages.select("page_id", "url", "html"), rules)
    ruled = judged.where("rule is not null").groupBy(F.col("verdict").alias("kind"), "host").agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    bad = judged.groupBy("host").agg(F.avg(F.when(F.col("verdict") == "block", 1.0).otherwise(0.0)).alias("weight"))
    seeds = _shares(ruled, "kind").union(bad.where("weight > 0").select(F.lit("bad links"), "host", "weight"))
    links = stored(host_links(judged).withColumnRenamed("links", "weight"), "links")
    along = _shares(links, "source")
    edges = along.select(F.lit("allow").alias("kind"), "source", "target", "weight").union(
        _shares(links, "target").select(F.lit("block"), "target", "source", "weight")).union(
        along.select(F.lit("bad links"), "target", "source", "weight"))
    scores = spread(edges, seeds).groupBy("host").pivot("kind", ["allow", "block", "bad links"]).agg(F.first("received"))
    # What a host receives whose links all lead to blocked pages without further links.
    all_bad = DAMPING * (1 - DAMPING)
    blocked = scores.where((F.coalesce("block", F.lit(0.0)) > ratio * F.coalesce("allow", F.lit(0.0)))
                           & (F.col("bad links") >= least_bad * all_bad)).select("host", F.lit("block").alias("_graph"))
    blocked = stored(blocked, "blocked-hosts")  # written, so that Spark can split a host with very many pages
    return judged.drop("html", "url").join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "_graph", F.lit("allow")).alias("verdict"))
