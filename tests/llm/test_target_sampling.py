"""Importance weights and the drawn sample against plain sums over spelled-out features."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from pairpath.llm import target_sampling

PARTS = ["a", "B", "cat", "Dog", "é", "É", "中", "7", "x9", " ", "-", "\n", "_", "", "  ", "İ"]


def _features(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def _expected(documents, target):
    s, t = [0] * 10_000, [0] * 10_000
    for counts, texts in ((s, [d[1] for d in documents]), (t, target)):
        for text in texts:
            for bucket in _features(text)[1]:
                counts[bucket] += 1
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in documents:
        n_words, buckets = _features(text)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in buckets)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(buckets), weight, score, None, n_words])
    enough = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for k in range(5 * len(enough) // 100):
        enough[k][4] = k + 1
    return [tuple(r[:5]) for r in rows]


@pytest.mark.parametrize("at_once", [1, 2, 5, 1 << 16])
def test_features_do_not_depend_on_the_block_of_words(monkeypatch, at_once):
    monkeypatch.setattr(target_sampling, "WORDS_AT_ONCE", at_once)
    rng = random.Random(at_once)
    for size in (0, 1, 2, 3, 4, 9, 60):
        text = " ".join(rng.choice(PARTS) for _ in range(size))
        n_words, counts = target_sampling.bucket_counts(text)
        want = _features(text)
        assert n_words == want[0]
        assert sorted(want[1]) == [b for b, n in enumerate(counts) for _ in range(n)]


def test_sample_matches_plain_sums(spark):
    rng = random.Random(5)
    documents = [(i, "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 150)))) for i in range(400)]
    documents += [(400, None), (401, ""), (402, "cat " * 70_000), (403, documents[3][1])]
    target = ["cat Dog 7", "cat é cat", None]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in documents], "doc_id long, text string, rank int, weight string")
    goal = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    got = target_sampling.draw_like_target(df.repartition(6), goal).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == _expected(documents, target)


def test_repeated_missing_and_no_documents(spark):
    text = "one two three four " * 6
    df = spark.createDataFrame([(None, text), (1, text), (1, text), (None, None)], "doc_id long, text string")
    got = target_sampling.draw_like_target(df, df.limit(0), percent=50).collect()
    assert len(got) == 4 and sorted(r["rank"] or 0 for r in got) == [0, 0, 0, 1]
    assert target_sampling.draw_like_target(df.limit(0), df).collect() == []
