"""Url rules and trust over links, on made-up pages."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import url_filter

RULES = [("good.org", "/", "allow"), ("good.org", "/ads/", "block"), ("org", "/ads/x", "block"), ("bad.com", "", "block")]
PAGES = "page_id long, url string, html string, host string, verdict int"


def page(number: int | None, url: str | None, *links: str) -> tuple:
    return number, url, "<p>" + "".join(f'<a class=x href="{link}">' for link in links), "other", 0


@pytest.mark.parametrize(("url", "host", "path"), [
    ("https://A.Example.ORG/En/1?q=/x#y", "a.example.org", "/En/1"), ("http://É.org#top", "É.org", ""), ("//a.org/x", "", ""),
    ("x://h?a/b", "h", ""), ("http://", "", ""), ("a://b://c/d", "b:", "//c/d"), ("", "", ""), (None, "", "")])
def test_url_parts(spark, url, host, path):
    parts = url_filter.url_parts(F.col("url"))
    assert tuple(spark.createDataFrame([(url,)], "url string").select(*parts).first()) == (host, path)


def test_longest_rule_wins(spark):
    rows = [("good.org", "/", "good.org/"), ("a.good.org", "/ads/1", "good.org/ads/"), ("good.org", "/ads/x", "good.org/ads/"), ("notgood.org", "/", None),
            ("b.org", "/ads/xy", "org/ads/x"), ("w.bad.com", "", "bad.com"), ("good.org", "", None), ("", "", None)]
    found = spark.createDataFrame(rows, "host string, path string, expected string").withColumn("found", url_filter.rule_for(F.col("host"), F.col("path"), RULES)).collect()
    assert [r.found and r.found.rule for r in found] == [r.expected for r in found]


def test_pages_are_judged_by_the_hosts_they_are_linked_with(spark):
    pages = [
        page(1, "http://good.org/a", "https://friend.net/x", "/local", "#top"), page(2, "http://bad.com/a", "http://good.org/"),
        page(3, "http://friend.net/a"), page(4, "http://spam.net/a", "//BAD.com/deal", "http://bad.com/2"), page(5, "http://alone.net/a"),
        page(6, "http://www.friend.net/b"), page(7, None), page(8, ""), (None, "http://spam.net/b", None, None, None), page(1, "http://good.org/a")]
    found = url_filter.judge_urls(spark.createDataFrame(pages, PAGES).repartition(3), RULES).collect()
    assert sorted((r.page_id or 0, r.host, r.path, r.rule, r.verdict) for r in found) == [
        (0, "spam.net", "/b", None, "block"), (1, "good.org", "/a", "good.org/", "allow"), (1, "good.org", "/a", "good.org/", "allow"),
        (2, "bad.com", "/a", "bad.com", "block"), (3, "friend.net", "/a", None, "allow"), (4, "spam.net", "/a", None, "block"),
        (5, "alone.net", "/a", None, "allow"), (6, "www.friend.net", "/b", None, "allow"), (7, "", "", None, "allow"), (8, "", "", None, "allow")]
    assert url_filter.judge_urls(spark.createDataFrame([], PAGES), RULES).count() == 0


def test_spread_equals_the_solved_equations(spark):
    draw = np.random.default_rng(5)
    weights = draw.integers(0, 4, (12, 12)) * (draw.random((12, 12)) < 0.3)
    np.fill_diagonal(weights, 0)
    seeds = np.round(draw.random((12, 2)) * (draw.random((12, 2)) < 0.4), 2)
    name = [f"h{i}" for i in range(12)]
    links = spark.createDataFrame([(name[a], name[b], int(weights[a, b])) for a, b in np.argwhere(weights)], "source string, target string, weight long")
    start = spark.createDataFrame([(n, *map(float, s)) for n, s in zip(name, seeds, strict=True)], "host string, trust double, distrust double")
    found = {r.host: (r.trust, r.distrust) for r in url_filter.spread(links, start, tolerance=0.001).collect()}
    for kind, matrix in enumerate((weights, weights.T)):
        moves = matrix / np.maximum(matrix.sum(1, keepdims=True), 1)
        exact = np.linalg.solve(np.eye(12) - 0.85 * moves.T, 0.15 * seeds[:, kind])
        assert np.allclose([found.get(n, (0, 0))[kind] for n in name], exact, atol=0.001 * seeds[:, kind].sum())
