"""Address rules against a plain version, with links of all kinds."""

from __future__ import annotations

import random
from urllib.parse import urljoin, urlsplit

from pyspark.sql import functions as F

from termweight.llm.url_rules import full_address, judge_addresses, plain_address


def test_links_lead_where_a_browser_goes(spark):
    pages = ["http://a.example", "http://a.example/", "https://a.example/x/y.html?q=1#top", "http://a.example/x/"]
    links = ["b", "/b/c?d=1&amp;e=2", "../b", "./b/", "../../../b", "//b.example/c", "?z=1", "https://b.example/", "b/./c/.."]
    rows = [(p, k) for p in pages for k in links]
    found = spark.createDataFrame(rows, "page string, link string").select(
        "page", "link", full_address(F.col("page"), F.col("link")).alias("to")).collect()
    for r in found:
        want = urljoin(r.page, r.link.replace("&amp;", "&"))
        assert r.to.rstrip("/") == want.rstrip("/"), r
    none = spark.createDataFrame([("http://a.example/", k) for k in ("", "#top", "mailto:x", "javascript:y")], "page string, link string")
    assert none.where(full_address(F.col("page"), F.col("link")).isNotNull()).count() == 0


def test_only_tracking_parameters_are_dropped(spark):
    rows = [("http://www.a.example/item.html?id=1&utm_source=x#y",), ("https://a.example/item?id=1",),
            ("https://a.example/item/?gclid=5",), ("none",)]
    found = spark.createDataFrame(rows, "url string").select(plain_address(F.col("url"))).collect()
    assert [r[0] for r in found] == ["//a.example/item?id=1", "//a.example/item?id=1", "//a.example/item", None]


def test_verdicts_match_a_plain_version(spark):
    rng = random.Random(4)
    hosts, paths = ["a.example", "b.a.example", "c.example", "d.example"], ["/", "/x", "/x/y", "/z"]
    rules = [(v, h, p) for h in hosts[:3] for p in paths[1:] for v in ("allow", "block") if rng.random() < 0.3]
    rules += [("block", "a.example", "/z"), ("allow", "a.example", "/z")]
    urls = sorted({f"http://{rng.choice(hosts)}{rng.choice(paths)}?id={rng.randint(1, 9)}" for _ in range(90)})
    linked = {u: rng.sample(urls, 2) if rng.random() < 0.2 else [] for u in urls}
    rows = [(k, u, "".join(f'<link href="{t}" rel=canonical>' for t in linked[u])) for k, u in enumerate(urls)]

    def ruled(url):
        host, path = urlsplit(url).hostname, urlsplit(url).path
        fit = [(len(h + p), h + p, v == "allow") for v, h, p in rules
               if ("." + host).endswith("." + h) and path.startswith(p)]
        return max(fit)[1:] if fit else None

    group = {u: {u} for u in urls}
    for u in urls:
        for t in linked[u]:
            joined = group[u] | group[t]
            for x in joined:
                group[x] = joined
    want = {}
    for k, u in enumerate(urls):
        near = [ruled(x)[1] for x in group[u] if ruled(x)]
        own = ruled(u)
        allowed = own[1] if own else any(near) or not near
        want[k] = (own[0] if own else None, "allow" if allowed else "block")
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = judge_addresses(pages, spark.createDataFrame(rules, "verdict string, host string, path string"))
    assert {r.page_id: (r.rule, r.verdict) for r in found.collect()} == want
    assert {(r is None, v) for r, v in want.values()} >= {(True, "allow"), (True, "block")}
