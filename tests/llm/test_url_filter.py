"""URL rules on invented addresses, and the spread of trust against a plain PageRank."""

from __future__ import annotations

import random

import pytest

from pairpath.llm import url_filter

SCHEMA = "page_id long, url string, html string, host int, verdict int"


def _judge(spark, urls, **kw):
    pages = spark.createDataFrame([(i, u, h, 1, 2) for i, (u, h) in enumerate(urls)], SCHEMA)
    return {r.page_id: r for r in url_filter.filter_urls(pages, **kw).collect()}


def test_longest_fitting_rule_wins(spark):
    cases = [  # url, host, path, rule, verdict
        ("http://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://example.net/fr/1#top", "example.net", "/fr/1", "net/", "block"),
        ("https://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        ("https://x.y.example.com/de/a", "x.y.example.com", "/de/a", "example.com/de/", "block"),
        ("https://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"),
        ("https://x.org/FR/", "x.org", "/FR/", None, "allow"),
        ("https://x.net?q=1", "x.net", "", None, "block"),
        ("https://x.net/", "x.net", "/", "net/", "block"),
        ("http:///en/", "", "/en/", None, "allow"),
        ("a.net/en/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
        ("http://É.NET/a://b.org/", "É.net", "/a://b.org/", "net/", "block"),
        ("http://" + "a." * 5000 + "net/", "a." * 5000 + "net", "/", "net/", "block"),
    ]
    got = _judge(spark, [(c[0], None) for c in cases] + [("https://x.net/", None)] * 2)
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(len(cases))] == [c[1:] for c in cases]
    assert len(got) == len(cases) + 2


def test_links_carry_trust_forwards_and_distrust_backwards(spark):
    link = '<a class=x HREF="{}">'.format
    got = _judge(spark, [
        ("http://good.org/fr/", link("https://friend.com/") + link("/local") + link("//Friend.com")),
        ("http://friend.com/", link("http://friend.com/b")),
        ("http://bad.net/", link("http://victim.com/")),
        ("http://farm.com/", "<A href = 'http://bad.net/x?y'>"),
        ("http://victim.com/", "http://bad.net"),
    ])
    assert [got[i].verdict for i in range(5)] == ["allow", "allow", "block", "block", "allow"]
    assert got[1].trust == pytest.approx(0.15 * 0.85) and got[3].distrust == pytest.approx(0.15 * 0.85)
    assert got[4].trust == got[4].distrust == 0


def test_scores_match_a_plain_pagerank(spark):
    rng = random.Random(4)
    links = {(f"h{rng.randrange(12)}", f"h{rng.randrange(12)}"): rng.randint(1, 9) for _ in range(50)}
    links = {k: n for k, n in links.items() if k[0] != k[1]}
    seeds = [("trust", "h1"), ("trust", "h2"), ("distrust", "h5")]
    got = url_filter.spread_scores(spark.createDataFrame([(*k, n) for k, n in links.items()], "host string, to string, n long"),
                                   spark.createDataFrame(seeds, "kind string, host string"))
    got = {(r.kind, r.host): r.score for r in got.collect()}
    for kind, ways in (("trust", links), ("distrust", {(b, a): n for (a, b), n in links.items()})):
        start = {h: 0.15 / sum(k == kind for k, _ in seeds) for k, h in seeds if k == kind}
        score = dict(start)
        for _ in range(url_filter.ROUNDS):
            after = dict(start)
            for (a, b), n in ways.items():
                after[b] = after.get(b, 0) + 0.85 * score.get(a, 0) * n / sum(m for (c, _), m in ways.items() if c == a)
            score = after
        for host in {h for ends in links for h in ends}:
            assert got.get((kind, host), 0) == pytest.approx(score.get(host, 0))


def test_no_pages_give_no_rows(spark):
    assert _judge(spark, [("http://a.net/", "")])[0].verdict == "block"
    assert url_filter.filter_urls(spark.createDataFrame([], SCHEMA)).collect() == []
