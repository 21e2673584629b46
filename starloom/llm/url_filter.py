"""Which pages to take, judged by their urls: rules first, then what the hosts link to.

Rules allow or block parts of hosts. Trust starts at hosts whose pages the rules
allow and follows links: good hosts rarely link to bad ones. Distrust starts at
hosts whose pages they block and goes against links: what links to bad hosts is
bad. Both are personalised PageRanks over the graph of hosts. A host is blocked
if more distrust than trust reaches it.

Everything is DataFrame work, so no page leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hosts of links in a page that name one. Links without a host stay on the page's own.
_LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rounds between two checkpoints.
_ROUNDS = 5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path of a url; both are empty without ``://`` or for null."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``rule, verdict`` of the longest rule that fits, else null.

    A rule ``(host, path, verdict)`` fits its host and all subdomains, where
    the url's path starts with the rule's. Each url is held against all rules,
    so this is for a list that people keep by hand.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, weight``: links between the hosts of ``host, html``, weighted by the pages that have them.

    Hosts of one site (the last two labels of a host) answer for each other:
    each is linked with the site's own name, both ways, with the weight of a page.
    """
    linked = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1))
    links = pages.select(F.col("host").alias("source"), F.explode(linked).alias("target")).withColumn("target", F.translate("target", _UPPER, _LOWER))
    links = links.filter("source != '' and source != target").groupBy("source", "target").agg(F.count("*").alias("weight"))
    hosts = pages.select("host").unionAll(links.select("target")).filter("host != ''").distinct()
    site = hosts.select("host", F.substring_index("host", ".", -2).alias("site")).filter("host != site and not host rlike '^[0-9.:]+$'")
    both = site.select("host", "site").unionAll(site.select("site", "host")).withColumn("weight", F.lit(1))
    return links.unionAll(both).groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """``host, trust, distrust``: personalised PageRank from ``host, trust, distrust``, against the links for distrust.

    Each round adds what arrives over paths one link longer, and all longer
    paths together carry at most ``damping`` to the power of the rounds of what the
    seeds hold. So the number of rounds follows from ``tolerance``, that share.
    """
    ways = [("trust", "source", "target"), ("distrust", "target", "source")]
    kinds = lambda of: [of(*way) for way in ways]
    union = lambda parts: parts[0].unionAll(parts[1])
    edges = union(kinds(lambda kind, a, b: links.select(F.lit(kind).alias("kind"), F.col(a).alias("host"), F.col(b).alias("next"), "weight")))
    total = edges.groupBy("kind", "host").agg(F.sum("weight").alias("total"))
    edges = edges.join(total, ["kind", "host"]).select("kind", "host", "next", (damping * F.col("weight") / F.col("total")).alias("share")).checkpoint()
    start = union(kinds(lambda kind, a, b: seeds.select(F.lit(kind).alias("kind"), "host", ((1 - damping) * F.col(kind)).alias("score")))).filter("score > 0").checkpoint()
    scores = start
    for number in range(1, math.ceil(math.log(tolerance) / math.log(damping)) + 1):
        moved = scores.join(edges, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        scores = moved.unionAll(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if number % _ROUNDS == 0:
            scores = scores.checkpoint()
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], least_trust: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``page_id, url, html``.

    Where no rule fits, a page is allowed if its host's trust is at least the
    share ``least_trust`` of its trust and distrust together. Hosts that neither
    reaches are allowed, and so are urls without a host. A host's seeds are the
    shares of its pages that rules allow and block. Repeated pages count each time.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = urls.select("page_id", "host", "path", rule_for(F.col("host"), F.col("path"), rules).alias("found"))
    part = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.filter("host != ''").groupBy("host").agg(part("allow").alias("trust"), part("block").alias("distrust"))
    scores = spread(host_links(urls), seeds)
    blocked = scores.filter(F.col("trust") < least_trust * (F.col("trust") + F.col("distrust"))).select("host", F.lit("block").alias("by_host"))
    return ruled.join(blocked, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "by_host", F.lit("allow")).alias("verdict"))
