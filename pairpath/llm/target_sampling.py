"""Drawing documents that resemble a target text set, by exact integer importance weights.

Every run of one to three words is a feature and falls into one of 10,000
buckets. A bucket's gain says how much likelier the target text is to hold its
features than the whole corpus, and a document's weight is the sum of the gains
of its features. Both factors are kept as bit planes: plane ``j`` of a document
holds bit ``j`` of its count in every bucket, plane ``k`` of the gains holds bit
``k`` of every gain, positive and negative gains apart. The weight is then the
sum of ``2**(j + k)`` times the number of bits that two planes share, which is
exact whatever the order of addition.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpath.functions.ranking import number_within_groups, stored

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WORDS_AT_ONCE = 1 << 16
PLANE_BYTES = -(-BUCKETS // 64) * 8


def bucket_counts(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words in ``text`` and its features per bucket.

    A checksum goes on from the one of the run without its last word, so no
    run is ever spelled out. Long texts are taken in blocks of words that
    carry the checksums of the last runs over.
    """
    counts, n_words = np.zeros(BUCKETS, np.int64), 0
    found = (m.group() for m in WORD.finditer((text or "").encode("utf-8").lower()))
    one_before: list[int] = []
    two_before: list[int] = []
    for words in batched(found, WORDS_AT_ONCE):
        n_words += len(words)
        after = [b" " + w for w in words]
        singles = list(map(crc32, words))
        # The first word of a text ends no pair, the second no triple.
        pair_end = 1 - len(one_before)
        pairs = list(map(crc32, after[pair_end:], one_before + singles))
        triple_end = pair_end + 1 - len(two_before)
        triples = list(map(crc32, after[triple_end:], two_before + pairs))
        counts += np.bincount(np.array(singles + pairs + triples, np.int64) % BUCKETS, minlength=BUCKETS)
        one_before, two_before = singles[-1:], pairs[-1:]
    return n_words, counts


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row ``j`` holds bit ``j`` of all ``values`` (whole, not negative), packed into 64-bit words."""
    bits = int(values.max(initial=0)).bit_length()
    planes = np.zeros((bits, PLANE_BYTES), np.uint8)
    for j in range(bits):
        packed = np.packbits((values >> j & 1).astype(bool))
        planes[j, :len(packed)] = packed
    return planes.view(np.uint64)


def planes_product(counts: np.ndarray, gains: np.ndarray) -> int:
    """Sum over all buckets of count times gain, from their planes."""
    shared = np.bitwise_count(counts[:, None, :] & gains[None, :, :]).sum(axis=2, dtype=np.int64)
    return sum(int(n) << (j + k) for (j, k), n in np.ndenumerate(shared))


def text_features(texts: DataFrame) -> DataFrame:
    """``(bucket, n)``: the features of the column ``text`` per bucket, summed within each task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += bucket_counts(text.as_py())[1]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    return texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> np.ndarray:
    """Gain per bucket in thousandths: the log ratio of the smoothed shares in target and corpus, rounded down."""
    s, t = [0.0] * BUCKETS, [0.0] * BUCKETS
    for counts, features in ((s, text_features(corpus)), (t, text_features(target))):
        for bucket, n in features.collect():  # one row per bucket at most
            counts[bucket] = float(n)
    all_s, all_t = sum(s) + BUCKETS, sum(t) + BUCKETS
    return np.array([np.floor(1000 * log((b + 1) * all_s / ((a + 1) * all_t))) for a, b in zip(s, t)], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` per document row."""
    more, less = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n_words, counts = bucket_counts(text.as_py())
                planes = bit_planes(counts)
                rows.append((n_words, int(counts.sum()), planes_product(planes, more) - planes_product(planes, less)))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {doc_id}, n_words long, n_features long, weight long")


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT,
                     least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """One row ``(doc_id, n_features, weight, score, rank)`` per document row; drawn ones have a rank from 1 up.

    A document's score is its weight plus Gumbel noise made from ``seed`` and
    its ``doc_id``, so the highest scores are a sample without replacement in
    proportion to the exponential of the weights, and reruns draw the same.
    ``percent`` of the documents with ``least_words`` words or more are drawn;
    equal scores go to the smaller ``doc_id``. A NULL text has no words, a row
    that repeats a ``doc_id`` is drawn by itself, a NULL ``doc_id`` counts as an
    empty one, and extra columns are ignored. An empty target weighs documents
    by how rare their features are. No documents give no rows.
    """
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    unit = (F.conv(F.substring(hashed, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(float(1 << 32))
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(unit)))
    weighed = weigh(documents, bucket_gains(documents, target))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "target_sampling")
    long_enough = F.col("n_words") >= least_words
    quota = scored.where(long_enough).count() * percent // 100
    ranked = number_within_groups(scored.where(long_enough).withColumn("_down", -F.col("score")), [], ["_down", "doc_id"])
    rank = F.when(F.col("pos") < quota, F.col("pos") + 1).alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank).unionByName(
        scored.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank")))
