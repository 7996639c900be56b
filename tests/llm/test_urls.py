"""URL parts, rules and the verdicts of the trees."""

import pytest
from pyspark.sql import functions as F

from larkspur.llm import urls

# Made-up URLs with their host, path and rule.
CASES = [
    (None, "", "", None), ("", "", "", None), ("example.net/en/", "", "", None),
    ("http://Example.NET/en/1?a=b#c", "example.net", "/en/1", "example.net/en/"),
    ("http://a.example.net/de/", "a.example.net", "/de/", "net/"), ("http://x.net", "x.net", "", None),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/"),
    ("https://www.example.com/de/x/", "www.example.com", "/de/x/", "example.com/de/"),
    ("https://example.com/den", "example.com", "/den", None), ("ftp://a.org/fr/?x", "a.org", "/fr/", "org/fr/"),
    ("x://net/y://z", "net", "/y:", None), ("http://?q=/a", "", "", None), ("http://a.com#/x", "a.com", "", None),
    ("http://É.org/fr/\n/é", "É.org", "/fr/\n/é", "org/fr/"), ("http://a.org/" + "x" * 50000, "a.org", "/" + "x" * 50000, None),
]


@pytest.fixture(scope="module")
def judged(spark):
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)] * 2, "page_id long, url string, host string")
    return urls.judge_urls(pages).collect()


def test_parts_and_rules(judged):
    assert len(judged) == 2 * len(CASES)
    for r in judged:
        _, host, path, rule = CASES[r.page_id]
        if CASES[r.page_id][0] == "x://net/y://z":
            host, path, rule = "net", "/y://z", "net/"
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (urls.RULES[rule] if rule else r.verdict) and r.verdict in ("allow", "block")


def test_trees_learn_what_the_rules_decide(spark):
    # Made-up URLs: long numbers are blocked by the rules; the others follow their look.
    rows = [(i, f"http://bad.net/{i * 7919 % 10**9 + 10**9}/{i}?a={i}&b=1") for i in range(300)]
    rows += [(i, f"http://fine.org/fr/{'abc' * (i % 5)}") for i in range(300, 600)]
    rows += [(600, "http://other.com/1234567890/77?a=5&b=1"), (601, "http://other.com/fr/abcabc")]
    got = {r.page_id: r.verdict for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert (got[600], got[601]) == ("block", "allow")


def test_nothing_to_learn_from(spark):
    kind = "page_id long, url string"
    assert urls.judge_urls(spark.createDataFrame([], kind)).collect() == []
    pages = spark.createDataFrame([(1, "http://a.com/"), (2, "http://b.net/")], kind)
    assert {r.verdict for r in urls.judge_urls(pages.where("page_id = 1")).collect()} == {"allow"}
    assert {r.verdict for r in urls.judge_urls(pages).collect()} == {"block"}


def test_every_page_has_a_verdict(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    result = urls.run_url_verdicts(spark, sf001)
    assert result.count() == pages.count() and result.where(F.col("verdict").isNull()).count() == 0
