"""Url rules against a plain version that tries every rule."""

from __future__ import annotations

import os
import random
import re
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
from _support import assert_same, data_dir

from callscope.llm import queries, url_filters

RULES = "host string, path string, verdict string"


def tried(url, rules):
    """Host, path, rule and verdict, with all rules tried."""
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if None not in (h, p, v) and (host == h or host.endswith(f".{h}")) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def judged(spark, urls, rules):
    pages = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate(urls)], "page_id long, url string, path string, Rule string")
    found = url_filters.judge_urls(pages, spark.createDataFrame(rules, RULES)).collect()
    assert len(found) == len(urls)
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found}


def check(spark, urls, rules):
    assert judged(spark, urls, rules) == {i: tried(url, rules) for i, url in enumerate(urls)}


def test_nested_rules(spark, monkeypatch):
    draw = random.Random(3)
    labels, steps = ["a", "b", "ab", "c-d"], ["/", "/x", "/x/", "/x/y", "/xy"]
    host = lambda n: ".".join(draw.choices(labels, k=draw.randint(1, n)))
    rules = [(host(3), "".join(draw.choices(steps, k=draw.randint(0, 2))), draw.choice(["allow", "block"])) for _ in range(60)]
    urls = [f"http://{host(4)}{''.join(draw.choices(steps, k=draw.randint(0, 3)))}" for _ in range(1_500)]
    check(spark, urls, rules)
    monkeypatch.setattr(url_filters, "RANGE_KEYS", 40)  # rules reach over many ranges
    check(spark, urls, rules)


def test_odd_urls(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), (None, "/", "block"), ("net", "/", "allow"), ("", "", "block")]
    urls = [None, "", "net/", "://", "http://Example.NET/en/?q=/#x", "http://example.net", "http://example.net#/en/", "http://internet/", "http://net.", "x://a://net/", "http://ÄB.net/\n/é", "http://net/" + "long/" * 40_000]
    check(spark, urls + ["http://a.net/"] * 500, rules)


def test_nothing_to_judge_and_no_rules(spark):
    check(spark, [], [("net", "/", "block")])
    check(spark, ["http://a.net/", None], [])


def test_pages_as_reference_sql_judges_them(spark):
    for scale in ("sf0.01", "odd"):
        assert_same(queries.judged_urls(spark, data_dir(scale)), queries.JUDGED_URLS_SQL, data_dir(scale))
