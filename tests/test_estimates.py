"""Estimates and models checked against exact values or brute force within their stated error."""

from __future__ import annotations

import math
import os

import pytest
from pairpath.plans import graph_queries, rating_queries
from pairpath.plans.rating_queries import CURRENT_RATINGS_SQL
from tests.compare import duck


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_raters_within_error(spark, sf):
    got = {r.movie_id: r.est_users for r in rating_queries.approx_distinct_raters(spark, sf).collect()}
    exact = dict(duck(sf).sql("SELECT movie_id, count(DISTINCT user_id) FROM rating_events GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - c) <= 0.15 * c + 3 for m, c in exact.items())
    close = sum(abs(got[m] - c) <= 0.05 * c + 3 for m, c in exact.items())
    assert close >= 0.99 * len(exact)


def test_approx_daily_distinct_users_within_error(spark, sf):
    got = {r.day: r.est_users for r in rating_queries.approx_daily_distinct_users(spark, sf).collect()}
    exact = dict(duck(sf).sql(
        "SELECT CAST(timezone('UTC', rated_at) AS DATE), count(DISTINCT user_id) FROM rating_events GROUP BY 1"
    ).fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - c) <= 0.03 * c + 3 for d, c in exact.items())


def test_approx_rating_quantiles_within_rank_error(spark, sf):
    got = {r.movie_id: r for r in rating_queries.approx_rating_quantiles(spark, sf).collect()}
    rows = duck(sf).sql(f"SELECT movie_id, list(rating ORDER BY rating) FROM ({CURRENT_RATINGS_SQL}) GROUP BY 1")
    for movie, values in rows.fetchall():
        r = got[movie]
        n = len(values)
        assert r.n_ratings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1)


def test_pagerank_within_relative_error(spark, sf):
    got = {r.node: r.rank for r in graph_queries.pagerank(spark, sf).collect()}
    want = dict(duck(sf).sql(graph_queries.PAGERANK_SQL).fetchall())
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[v] - w) <= 1e-6 * w for v, w in want.items())


def test_neighborhood_size_within_error(spark, sf):
    got = {r.node: r.est_reach2 for r in graph_queries.approx_neighborhood_size(spark, sf).collect()}
    exact = dict(duck(sf).sql(f"""
        WITH e AS (SELECT DISTINCT src, dst FROM ({graph_queries.CURRENT_LINKS_SQL})),
        v AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
        r AS (SELECT src AS node, dst AS w FROM e UNION SELECT a.src, b.dst FROM e a JOIN e b ON a.dst = b.src)
        SELECT v.node, count(DISTINCT r.w) FILTER (WHERE r.w <> v.node) FROM v LEFT JOIN r USING (node) GROUP BY 1
    """).fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[v] - c) <= 0.3 * c + 2 for v, c in exact.items())
    assert sum(abs(got[v] - c) <= 0.1 * c + 1 for v, c in exact.items()) >= 0.95 * len(exact)


def test_als_beats_the_mean(spark, sf):
    rows = rating_queries.als_factorization(spark, sf).collect()
    assert rows and all(math.isfinite(r.predicted) for r in rows)
    mu = duck(sf).sql(f"""
        WITH c AS (SELECT * FROM ({CURRENT_RATINGS_SQL}) WHERE rating BETWEEN 1 AND 10),
        k AS (SELECT user_id, count(*) AS n, max((rated_at, event_id)) AS l FROM c GROUP BY 1)
        SELECT avg(rating) FROM c JOIN k USING (user_id) WHERE NOT (k.n >= 5 AND (c.rated_at, c.event_id) = k.l)
    """).fetchall()[0][0]
    rmse = math.sqrt(sum((r.actual - r.predicted) ** 2 for r in rows) / len(rows))
    base = math.sqrt(sum((r.actual - mu) ** 2 for r in rows) / len(rows))
    assert rmse <= 0.9 * base
