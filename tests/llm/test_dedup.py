"""Exact and near de-duplication against brute force on invented texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pairpath.llm import exact_dedup, simhash_dedup
from pairpath.llm.components import connected_components

SCHEMA = "doc_id long, text string, hash string, body string, n int"


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts.items()], SCHEMA)


@pytest.mark.parametrize("collide", [False, True])
def test_exact_copies_match_brute_force(spark, collide):
    texts = {9: "a b", 3: "ab", 4: "a  b", 5: None, 6: " \t\r\n", 7: "é x", 8: "éx", 1: "word " * 100_000,
             2: "word" * 100_000, 10: "solo", **{i: "same text" for i in range(20, 60)}}
    groups = {}
    for i, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    want = {}
    for body, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        want.update({i: (keep, len(ids), i == keep, hashlib.sha256(body.encode()).hexdigest()) for i in ids})
    hashed = F.length("body").cast("long") % 2 if collide else None
    out = exact_dedup.find_copies(_frame(spark, texts), capacity=2, hashed=hashed)
    assert {r.doc_id: tuple(r)[1:] for r in out.collect()} == want


def test_directory_splits_only_overfull_buckets(spark):
    values = (0, 1, 2, 4, 5, 8, 16)
    held = lambda depth, bucket: sum(h % (1 << depth) == bucket for h in values)
    cells = exact_dedup.directory(spark.createDataFrame([(h,) for h in values], "hash long"), capacity=2, max_depth=4)
    got = {r.cell: (r.depth, r.bucket) for r in cells.collect()}
    assert set(got) == {h % 16 for h in values}
    for cell, (depth, bucket) in got.items():
        assert cell % (1 << depth) == bucket
        assert held(depth, bucket) <= 2 or depth == 4
        assert held(depth - 1, cell % (1 << (depth - 1))) > 2


def test_fingerprint_follows_its_definition():
    text = "The  quick\tbrown FOX jumps over the lazy dog É"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash_dedup.fingerprint(text.encode()) == want
    assert simhash_dedup.fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash_dedup.fingerprint(None) == simhash_dedup.fingerprint(b" \n") == 0


def test_keys_of_any_two_prints_within_four_bits_meet():
    rng = random.Random(5)
    errors = simhash_dedup._error_table()
    one = [rng.getrandbits(64) for _ in range(20_000)]
    two = [x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for x in one]
    left, _ = simhash_dedup.search_keys(np.array(one, np.uint64), errors)
    _, right = simhash_dedup.search_keys(np.array(two, np.uint64), errors)
    assert all(set(a) & set(b) for a, b in zip(left.tolist(), right.tolist()))


def _brute_components(prints):
    ids = sorted(prints)
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in ids}


@pytest.mark.parametrize("crowd", [simhash_dedup.CROWD, 1])
def test_links_match_brute_force(spark, crowd):
    rng = random.Random(3)
    prints, centre = {}, rng.getrandbits(64)
    for i in range(600):
        base = centre if i % 3 == 0 else rng.getrandbits(64)
        prints[i] = base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5)))
    signed = [(v - (1 << 64) if v >> 63 else v) for v in prints.values()]
    table = spark.createDataFrame([(v, 1) for v in set(signed)], "fingerprint long, n long")
    found = {r.node: r.component for r in simhash_dedup.link_fingerprints(table, crowd).collect()}
    want = _brute_components(prints)
    groups = {}
    for i, v in enumerate(signed):
        groups.setdefault(found.get(v, v), set()).add(want[i])
    assert len(groups) == len(set(want.values())) and all(len(g) == 1 for g in groups.values())


def test_near_copies_of_documents(spark):
    rng = random.Random(8)
    base = [f"w{rng.randrange(5000)}" for _ in range(900)]
    texts = {5: " ".join(base), 2: " ".join([*base[:400], "changed", *base[401:]]), 7: " ".join(base).upper(),
             11: None, 12: "", 13: "something else entirely here", 14: " ".join(f"z{i}" for i in range(300))}
    out = simhash_dedup.near_duplicates(_frame(spark, texts))
    assert out.columns == ["doc_id", "fingerprint", "component_id"]
    got = {r.doc_id: r for r in out.collect()}
    prints = {i: simhash_dedup.fingerprint((t or "").encode()) for i, t in texts.items()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == _brute_components(prints)
    assert {r.doc_id for r in simhash_dedup.one_per_group(_frame(spark, texts)).collect()} == {2, 11, 13, 14}
    assert simhash_dedup.near_duplicates(_frame(spark, texts).limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 560)] + [(7, 7), (900, 900)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(101)} | {i: 500 for i in range(500, 560)}
