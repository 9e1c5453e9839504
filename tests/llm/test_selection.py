"""Quality sampling, mixing and sharding on invented documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from pairpath.llm import mixing, quality, sharding
from pairpath.llm.grams import gram_buckets, word_hashes

SCHEMA = "doc_id long, text string, source string, size int, shard string, mix int, target string"


def _documents(spark, n=600, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        source = None if i % 17 == 0 else "big" if i % 3 == 0 else f"s{i % 5}"
        text = None if i % 50 == 7 else " ".join(rng.choice("one two three four") for _ in range(rng.randint(0, 300)))
        rows.append((i, text, source, 1, "x", 2, "y"))
    rows.append((n, "long " * 30_000, "s1", 1, "x", 2, "y"))
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(9)


def test_every_shard_has_its_share_of_rows_and_sources(spark):
    rows, df = _documents(spark)
    got = sharding.shard_layout(df.unionByName(df.limit(3))).collect()
    assert len(got) == len(rows) + 3
    slots, mixture = {}, {}
    source = {r[0]: r[2] for r in rows}
    text = {r[0]: (r[1] or "").encode() for r in rows}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        mixture.setdefault(r.shard, []).append(source[r.doc_id])
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (
            len(text[r.doc_id]) + 8, zlib.crc32(text[r.doc_id]), "rows", None)
    assert sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    big = [m.count("big") for m in mixture.values()]
    assert max(big) - min(big) <= 2


def test_sharded_documents_keep_their_columns(spark):
    rows, df = _documents(spark, 40)
    out = sharding.with_shards(df.unionByName(df))
    assert set(out.columns) == set(df.columns) | {"slot"}
    assert sorted((r.doc_id, r.text or "") for r in out.collect()) == sorted([(r[0], r[1] or "") for r in rows] * 2)
    assert sharding.shard_layout(df.limit(0)).count() == 0


def test_targets_respect_limits_and_share():
    targets = mixing.target_sizes([100, 10, 1000], [3, 1, 2])
    assert targets == [200, 20, pytest.approx(1.5 * 1110 - 220)]
    assert mixing.target_sizes([0, 0], [3, 1]) == [0, 0]


def test_apportionment_matches_highest_quotients():
    votes, seats = [53_000.0, 24_000.0, 23_000.0, 0.0], 7
    dealt = mixing.apportion(votes, seats, 2)
    best = sorted(((-v / (2 * k + 1), i) for i, v in enumerate(votes) for k in range(seats)))[:seats]
    assert [sum(d) for d in dealt] == [sum(i == j for _, j in best) for i in range(4)]
    assert sum(d[0] for d in dealt) == 4


def test_small_sources_keep_their_share_of_a_large_mix():
    totals = [(f"large{i}", 500_000_000) for i in range(10)] + [("small", 20_000), ("tiny", 1)]
    plan = {name: (target, sum(quota)) for name, _, target, quota in mixing.plan_mix(totals)}
    assert plan["small"] == (40_000, 40_000) and plan["tiny"] == (2, 2)
    assert all(abs(target - words) <= 1 for target, words in plan.values())


def test_seats_dealt_by_divisor_equal_seats_dealt_singly():
    rng = random.Random(8)
    for _ in range(200):
        votes = [float(rng.choice([0, 1, 7, 7, rng.randint(1, 9999)])) for _ in range(rng.randint(1, 9))]
        seats = rng.randint(0, 300) if any(votes) else 0
        best = sorted((-v / (2 * k + 1), i) for i, v in enumerate(votes) if v for k in range(seats))[:seats]
        want = [[0] * 5 for _ in votes]
        for seat, (_, i) in enumerate(best):
            want[i][seat * 5 // seats] += 1
        assert mixing.apportion(votes, seats, 5) == want


def test_mix_meets_its_targets(spark):
    rows, df = _documents(spark)
    got = {r.doc_id: r for r in mixing.mix_sources(df).collect()}
    assert got == {r.doc_id: r for r in mixing.mix_sources(df.repartition(3)).collect()}
    taken, target, total = {}, {}, {}
    for i, text, source, *_ in rows:
        r = got[i]
        assert r["size"] == len((text or "").split()) and 0 <= r.taken <= 2 * r["size"]
        assert (r.shard is None) == (r.taken == 0)
        taken[source] = taken.get(source, 0) + r.taken
        total[source] = total.get(source, 0) + r["size"]
        target[source] = r.target
        assert r.source_size >= r["size"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(total.values()))
    assert all(abs(taken[s] - target[s]) <= 6 for s in taken)
    assert mixing.mix_sources(df.limit(0)).count() == 0
    mixed = mixing.mixed_documents(df)
    assert mixed.columns == df.columns
    assert mixed.groupBy("doc_id").count().agg({"count": "max"}).first()[0] == 2


def _prose(rng, bad):
    words = [f"w{int(rng.paretovariate(0.7)) % 3000}" for _ in range(rng.randint(20, 200))]
    if bad:
        words[rng.randrange(len(words))] = rng.choice(["nasty", "vile", "awful"])
        words[rng.randrange(len(words))] = rng.choice(["nasty", "vile", "awful"])
    return " ".join(words)


def test_held_out_documents_are_judged_right(spark):
    rng = random.Random(6)
    bad = {i: rng.random() < 0.25 for i in range(3000)}
    df = spark.createDataFrame([(i, _prose(rng, b)) for i, b in bad.items()] + [(5000, None), (5001, "")],
                               "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(not b or i % 2), int(b and i % 2)) for i, b in bad.items() if i < 2000] +
                                   [(2500, None, None)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in quality.resample(df, labels).collect()}
    held = [i for i in bad if i >= 2000]
    assert sum(got[i] == (not bad[i]) for i in held) / len(held) > 0.97
    assert got[5000] and got[5001]
    assert quality.resample(df, labels.limit(0)).where("kept").count() == 3002
    assert quality.resample(df.limit(0), labels).count() == 0


def test_junk_that_nobody_judged_is_dropped(spark):
    # Invented junk: a word that no judged document holds.
    rng = random.Random(9)
    rows = [(i, _prose(rng, i % 4 == 0) + (" casino" if i >= 2000 and i % 5 == 1 else "")) for i in range(4000)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(2000)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in quality.resample(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    junk = [i for i, text in rows if "casino" in text]
    clean = [i for i in range(4000) if i % 4 and i not in set(junk)]
    assert sum(got[i] for i in junk) / len(junk) < 0.05
    assert sum(got[i] for i in clean) / len(clean) > 0.95


def test_weights_do_not_depend_on_the_order_of_rows(spark):
    # Invented texts: near-copies that begin alike, so only one of each group counts.
    rng = random.Random(4)
    starts = [_prose(rng, i % 2 == 0) for i in range(60)]
    rows = [(i, f"{starts[i % 60]} {_prose(rng, i % 2 == 0)}") for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(600)], "doc_id long, quality int, toxic int")
    one, other = (quality.fit_weights(spark.createDataFrame(r, "doc_id long, text string").repartition(n), labels)
                  for r, n in ((rows, 3), (rows[::-1], 7)))
    assert one.any() and (one == other).all()


def test_kth_largest_with_ties(spark):
    values = [1.0] * 50 + [2.5] * 30 + [float(i) for i in range(3, 400)] + [1e9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 100, 398, 399, 428, 429, len(values)):
        assert quality.kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]


def test_word_hashes_depend_on_the_word_alone():
    one, two = word_hashes(b"  The cat\n"), word_hashes(b"cat the")
    assert len(one) == 2 and one[0] == two[1] and one[1] == two[0]
    assert len(word_hashes(b"")) == len(word_hashes(b" \t")) == 0
    long = b"word " * 500_000
    assert np.array_equal(gram_buckets(long, 20), gram_buckets(b"word " * 12, 20))


def test_longer_runs_of_a_word_add_grams():
    assert [len(gram_buckets(b"word " * n, 20)) for n in (0, 1, 2, 3, 5, 6, 11, 12, 90)] == [0, 1, 2, 3, 3, 4, 4, 5, 5]
    assert len(gram_buckets(b"a b b b b b b c", 20)) == len(gram_buckets(b"a b b b c", 20)) + 1
