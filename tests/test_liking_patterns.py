"""Association rules and liking orders of made-up users, counted by trying every set and sequence."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations, permutations

import pytest

from pairpath.operators import liking_patterns as M

START = dt.datetime(2026, 1, 1)
MOVIES = ["1", "10", "2", "03", "7"]


def _ratings(n_users, seed):
    rng = random.Random(seed)
    return [(f"u{u}", m, rng.choice([3, 7, 8, 10, 11]), START + dt.timedelta(days=rng.randrange(6)))
            for u in range(n_users) for m in MOVIES if rng.random() < 0.7]


@pytest.mark.parametrize("support, confidence", [("0.2", "0.5"), ("0.02", "0.75")])
def test_rules_match_counting_every_set(spark, support, confidence):
    rows = _ratings(50, 1)
    liked = {}
    for user, movie, rating, _ in rows:
        liked.setdefault(user, set()).update([movie] if rating >= 8 else [])
    n = len(liked)
    count = {s: sum(set(s) <= x for x in liked.values()) for k in range(1, 6) for s in combinations(sorted(MOVIES), k)}
    want = {}
    for items, users in count.items():
        for c in items if len(items) > 1 and users * 100 >= round(float(support) * 100) * n else ():
            rest = tuple(m for m in items if m != c)
            if users * 100 >= round(float(confidence) * 100) * count[rest]:
                want[rest, c] = (users, users / count[rest], users / count[rest] / (count[c,] / n))
    df = spark.createDataFrame(rows, "user_id string, movie_id string, rating int, rated_at timestamp")
    got = {(tuple(r.antecedent), r.consequent): r[2:] for r in M.movie_association_rules(df, 8, support, confidence).collect()}
    assert want and got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    assert M.movie_association_rules(df.limit(0)).collect() == []


def test_orders_match_counting_every_sequence(spark):
    rows = _ratings(40, 2) + _ratings(40, 3)
    likes = {}
    for user, movie, rating, at in rows:
        if rating >= 8:
            times = likes.setdefault(user, {})
            times[movie] = min(at, times.get(movie, at))
    want = {}
    for k in range(2, 6):
        for seq in permutations(MOVIES, k):
            users = sum(all(m in t for m in seq) and all(t[a] < t[b] for a, b in zip(seq, seq[1:])) for t in likes.values())
            if users * 10 >= len(likes):
                want[seq] = users
    df = spark.createDataFrame(rows, "user_id string, movie_id string, rating int, rated_at timestamp")
    got = {tuple(r.movies): r.n_users for r in M.frequent_rating_sequences(df, 8, "0.1").collect()}
    assert want and got == want
    assert M.frequent_rating_sequences(df.limit(0)).collect() == []
