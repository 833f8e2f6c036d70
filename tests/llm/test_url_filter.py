from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstar.llm.url_filter import RULES, judge_pages, judge_urls


def slowly_parsed(url: str | None) -> tuple[str, str]:
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = rest
    for mark in "/?#":
        host = host.split(mark, 1)[0]
    path = rest[len(host) :].split("?", 1)[0].split("#", 1)[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


URLS = [
    None, "", "no scheme", "http://", "https://WWW.Example.NET/en/1?x=/de/#y", "http://example.net", "http://a.net?p=1",
    "http://notexample.net/en/4", "http://example.com/de/", "http://shop.example.com/de", "http://a.org/fr/x#://b.net/en/",
    "x\ny://É.ORG/fr/\n?", "http://net/", "ftp://b.org/fr", "http://example.com//de/",
]
EXPECTED_RULES = [
    None, None, None, None, "example.net/en/", None, None, "net/", "example.com/de/", None, "org/fr/", "org/fr/", "net/", None,
    None,
]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(URLS)] + [(None, URLS[4])], "page_id bigint, url string")
    none = spark.createDataFrame([], "url string, good int")
    found = judge_urls(pages.withColumns({c: F.lit(1) for c in ("id", "host", "rule", "good")}), none, RULES)
    rows = {r.page_id: r for r in found.collect()}
    assert len(rows) == len(URLS) + 1
    for i, url in enumerate(URLS):
        assert (rows[i].host, rows[i].path) == slowly_parsed(url)
        assert rows[i].rule == EXPECTED_RULES[i]
        assert rows[i].verdict == RULES.get(rows[i].rule, "allow")
    assert judge_urls(pages.limit(0), none, RULES).count() == 0


@pytest.fixture(scope="module")
def site(spark):
    """An invented site whose tag pages are poor and whose articles are good."""
    urls = [f"http://site.com/{kind}/{i}" for kind in ("tag", "news", "blog") for i in range(60)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string")
    return pages, pages.filter("page_id % 2 = 0").select("url", F.when(F.col("url").contains("/tag/"), 0).otherwise(1).alias("good"))


def test_poor_branch_is_blocked_and_similar_ones_merge(site):
    pages, labels = site
    found = judge_urls(pages, labels, {"site.com/tag/7": "allow"}).toPandas()
    tags = found.path.str.startswith("/tag/") & found.rule.isna()
    assert (found.verdict[tags] == "block").all()
    assert (found.verdict[~tags] == "allow").all()
    assert set(found.template) == {"/tag/*/", "/news/*/", "/blog/*/"}


def test_small_sections_and_deep_branches_are_judged_on_their_own(spark):
    # An invented host with 100 sections of 1% each, and one whose paths part after seven segments.
    wide = [(f"http://wide.com/part{part}/{i}", int(part != 7)) for part in range(100) for i in range(30)]
    deep = [(f"http://deep.com/a/b/c/d/e/f/g/{kind}/{i}", int(kind == "fine")) for kind in ("fine", "poor") for i in range(40)]
    labels = spark.createDataFrame(wide + deep, "url string, good int")
    pages = labels.select(F.monotonically_increasing_id().alias("page_id"), "url")
    found = judge_urls(pages, labels, {"none.example/": "allow"}).toPandas()
    poor = found.path.str.startswith("/part7/") | found.path.str.contains("/poor/")
    assert (found.verdict[poor] == "block").all()
    assert (found.verdict[~poor] == "allow").all()


def test_all_pages_of_a_folder_get_a_verdict(spark, data_dir):
    found = judge_pages(spark, f"{data_dir}/sf0.01").toPandas()
    assert len(found) == 250 and found.page_id.is_unique
    assert set(found.verdict) == {"allow", "block"}
