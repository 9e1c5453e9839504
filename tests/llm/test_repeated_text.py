"""Removal of long repeated strings against a brute-force search over invented texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from pairpath.llm.repeated_text import LENGTH, remove_repeats
from pairpath.llm.suffix_order import common_prefix, sort_strings


def _brute(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def _texts():
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("aeiouétn") for _ in range(rng.randint(1, 9))) for _ in range(n))
    passage, long = prose(150), prose(600)
    words = long.split(" ")
    edited = [" ".join(["odd" if i in places else w for i, w in enumerate(words)])
              for places in ({80, 300}, {82, 200, 420}, {400}, set(), set())]
    inside = [f"{prose(60)} {passage} {prose(rng.randint(0, 90))}" for _ in range(9)]
    return [*edited, *inside, passage[:LENGTH - 1], passage[3:LENGTH + 40], "a" * 1500, "a" * LENGTH, "xyz" * 400,
            None, "", "short", prose(300), f"{prose(40)} {passage} {prose(5)} {passage}"]


@pytest.mark.parametrize("group_limit", [20_000, 2])
def test_removed_bytes_match_brute_force(spark, group_limit):
    texts = _texts()
    df = spark.createDataFrame([(i, t, 0, "b") for i, t in enumerate(texts)],
                               "doc_id long, text string, anchor int, context string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
           remove_repeats(df, group_limit).collect()}
    for i, want in enumerate(_brute(texts)):
        assert got[i][:3] == want[:3], i
        assert got[i][3] == want[3], i


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_are_joined_without_a_shuffle(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(_texts())], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = remove_repeats(df)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning(doc_id") == 1  # the spans


def test_string_order_and_common_prefixes():
    rng = random.Random(1)
    for _ in range(500):
        base = bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 30)))
        strings = [base[:rng.randint(0, 30)] + bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 6)))
                   for _ in range(rng.randint(1, 40))]
        order = sort_strings(strings)
        assert [strings[i] for i, _ in order] == sorted(strings)
        assert all(n == common_prefix(strings[order[k][0]], strings[i]) for k, (i, n) in enumerate(order[1:]))
