"""Verdicts on web addresses. All hosts and paths are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest

from ladderflow.llm import queries
from ladderflow.llm.url_templates import Rule, alike, judge_urls

SCHEMA = "page_id bigint, url string"


def judged(spark, urls, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), SCHEMA)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}


def plain(url):
    """Host, path and longest rule, stated plainly."""
    _, mark, rest = (url or "").partition("://")
    place = re.split("[?#]", rest, maxsplit=1)[0] if mark else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), place.split("/", 1)[0])
    path = place[len(host) :]
    fits = [r for r in queries.URL_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_decide_by_length(spark):
    urls = [
        "http://A.Example.com/en/1?x=/es/", "https://www.example.com/en/1", "https://wwwexample.com/en/1", "ftp://com", "http://com/",
        "http://b.net/es/#top", "http://b.net/es", "net/es/1", "", None, "x://", "://c.org/a\nb", "http://d.org?u=http://e.com/", "http://É.com/É",
    ]
    got = judged(spark, urls, queries.URL_RULES)
    for k, url in enumerate(urls):
        host, path, rule, verdict = plain(url)
        assert got[k][:3] == (host, path, rule), url
        assert got[k][3] == (verdict or "allow"), url


def test_templates_of_bad_addresses_are_rejected(spark):
    """Known addresses teach the verdict on others of their template, of this host only."""
    users = [a + b for a in "abcdef" for b in "klmnopqrst"]
    rules = [Rule("site.org", f"/user/{u}/spam/", "block") for u in users[:10]] + [Rule("site.org", "/news/1", "allow")]
    urls = [f"http://site.org/user/{u}/{kind}/{k}" for k, u in enumerate(users) for kind in ("spam", "photos")]
    urls += [f"http://site.org/news/{k}" for k in range(100)] + ["http://other.org/user/ak/spam/1"]
    got = judged(spark, urls, rules)
    for k, url in enumerate(urls):
        assert got[k][3] == ("block" if "site.org" in url and "/spam/" in url else "allow"), url


def test_few_bad_addresses_reject_nothing(spark):
    got = judged(spark, ["http://a.org/x/1", "http://a.org/x/2", "http://a.org/x/3"], [Rule("a.org", "/x/1", "block")])
    assert [got[k][3] for k in range(3)] == ["block", "allow", "allow"]


@pytest.mark.parametrize(("a", "b", "same"), [([5, 5], [400, 600], True), ([500, 500], [900, 100], False), ([1, 0], [0, 1], True), ([0, 0], [0, 1], False), ([0, 0], [0, 0], True)])
def test_branches_are_alike_within_chance(a, b, same):
    assert alike(np.array(a), np.array(b)) == same


def test_clashing_columns_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x", "h", "s", 5)], SCHEMA + ", host string, segments string, row int")
    assert judge_urls(pages, queries.URL_RULES).first().asDict() == {
        "page_id": 1, "url": "http://a.com/x", "segments": "s", "row": 5, "host": "a.com", "path": "/x", "rule": "com/", "verdict": "allow",
    }
    assert judge_urls(pages.limit(0), queries.URL_RULES).collect() == []
