import re

import pytest

from retainly.llm.urls import filter_urls

URLS = [
    None, "", "no address", "http://", "https://A.Example.ORG/en/1x?q=/es/", "https://example.org/en/2", "http://notexample.org/es/", "http://example.org/es/x",
    "http://x.com/fr/a", "http://x.com/de/a#b", "http://x.com/DE/a", "http://org/", "http://org", "http://x.net/?a=b://c", "http://" + "a/" * 20_000, "http://é.org/\nb",
]


def parts(url):
    """Host and path by plain string search."""
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


@pytest.mark.parametrize("repeats", [1, 3])
def test_hosts_paths_and_rules(spark, repeats):
    pages = spark.createDataFrame([(i, url, "x", 1) for i, url in enumerate(URLS)] * repeats, "page_id long, url string, gram string, row int")
    rows = filter_urls(pages).collect()
    assert len(rows) == repeats * len(URLS)
    found = {row.page_id: row for row in rows}
    assert [(found[i].host, found[i].path) for i in range(len(URLS))] == [parts(url) for url in URLS]
    rules = {i: row.rule for i, row in found.items() if row.rule}
    assert rules == {4: "example.org/en/1", 5: "org/", 6: "org/", 7: "example.org/es/", 8: "com/fr/", 9: "com/de/", 11: "org/", 15: "org/"}
    assert {found[i].verdict for i in (5, 6, 8, 11)} == {"allow"} and {found[i].verdict for i in (0, 1, 4, 7, 9)} == {"block"}


def test_other_urls_are_judged_by_what_the_ruled_ones_look_like(spark):
    ruled = [f"http://site.org/story/{i}" for i in range(200)] + [f"http://shop.com/de/buy-pills-now-{i}" for i in range(200)]
    free = [f"http://site.net/story/{i}" for i in range(50)] + [f"http://shop.net/x/buy-pills-{i}" for i in range(50)]
    pages = spark.createDataFrame(list(enumerate(ruled + free)), "page_id long, url string")
    verdicts = {row.page_id: row.verdict for row in filter_urls(pages).where("rule IS NULL").collect()}
    assert [verdicts[i] for i in range(400, 500)] == ["allow"] * 50 + ["block"] * 50
    assert filter_urls(pages.where("false")).collect() == []
