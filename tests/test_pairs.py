"""How movie pairs are dealt to tasks and added up, on small made-up ratings."""

from __future__ import annotations

import itertools
import re

import pytest

from pairpath.operators import ratings

SCHEMA = "user_id string, movie_id string, rating int"


def _exchanges(df):
    """The columns by which the plan shuffles rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"hashpartitioning\(([^)]*), \d+\)", plan)]


def _rows(n_users=12, n_movies=9):
    return [(f"u{u}", f"m{m}", (u * 7 + m * 3) % 11) for u in range(n_users) for m in range(n_movies) if m == 0 or (u + m) % 3]


@pytest.mark.parametrize("share", [5, 1000])
def test_pairs_are_shuffled_once_and_whole_for_hot_movies(spark, monkeypatch, share):
    monkeypatch.setattr(ratings, "HOT_SHARE", share)
    rows = _rows()
    co = ratings.co_ratings(spark.createDataFrame(rows, SCHEMA))
    assert "item1, group" in _exchanges(co) and not [k for k in _exchanges(co) if "item2" in k]
    expected = {}
    for (u, a, x), (v, b, y) in itertools.product(rows, rows):
        if u == v and a < b:
            expected.setdefault((a, b), []).append((u, x, y))
    got = {(r.item1, r.item2): [tuple(x) for x in r.raters] for r in co.collect()}
    assert got == {pair: sorted(raters, reverse=True) for pair, raters in expected.items()}


def test_pairs_are_made_where_they_are_added_up(spark):
    rows = _rows(40, 60)
    support = ratings.pair_support(spark.createDataFrame(rows, SCHEMA))
    assert _exchanges(support)[0] == "cell" and not [k for k in _exchanges(support) if "item" in k]
    expected = {}
    for (u, a, _), (v, b, _) in itertools.product(rows, rows):
        if u == v and a < b:
            expected[a, b] = expected.get((a, b), 0) + 1
    assert {(r.item1, r.item2): r.n_raters for r in support.collect()} == expected
