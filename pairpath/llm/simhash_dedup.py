"""Near-duplicates by 64-bit SimHash fingerprints, found with fuzzy keys from the binary Golay code.

Two fingerprints link when they differ in at most four bits. Cut into segments
of 23, 23 and 18 bits, such a pair either agrees on a whole segment or differs
by one bit at most in two of them. The perfect Golay code [23, 12, 7] covers
the second case: every 23-bit word lies within three bits of exactly one
codeword, so the own codeword of a segment lies within four bits of any word
one bit away. Each fingerprint therefore gets keys from its own codeword on
one segment and every codeword within four bits on another. The two sides of a
join use them the other way round, and the bit distance is checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairpath.functions.ranking import stored
from pairpath.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
# Keys with more entries than this are searched by way of components, not by comparing all pairs.
CROWD = 64

SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit and width
GOLAY_GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
NEARBY = 6  # codewords within four bits of a word, at most


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: the majority, bit by bit, of the hashes of its word shingles (0 without words)."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    n = len(words) - k + 1
    spans = map(slice, starts[:n].tolist(), ends[k - 1:].tolist())
    hashes = map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for _ in range(0, n, HASHES_AT_ONCE):
        part = np.fromiter(islice(hashes, HASHES_AT_ONCE), np.uint64)
        ones += np.unpackbits(part.byteswap().view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint's 64 bits as a signed long."""
    schema = T.StructType([documents.schema["doc_id"], T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the code's generator; codewords have 0."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left ^= np.where(left >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return left


def _error_table() -> np.ndarray:
    """For each remainder, the errors of up to four bits that lead to a codeword, lightest first, padded with it."""
    flips = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    table, seen = np.zeros((1 << 11, NEARBY), np.int64), np.zeros(1 << 11, np.int64)
    for error, rest in zip(flips.tolist(), _remainder(flips).tolist()):
        table[rest, seen[rest]:] = error
        seen[rest] += 1
    return np.where(np.arange(NEARBY) < np.maximum(seen, 1)[:, None], table, table[:, :1])


def nearby_codewords(words: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of all codewords within four bits of each 23-bit word; the nearest is in column 0."""
    return (words[:, None] ^ errors[_remainder(words)]) >> 11


def search_keys(prints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the two sides of the join, one row per fingerprint; a row may repeat a key."""
    segments = [(prints.view(np.uint64) >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64)
                for at, width in SEGMENTS]
    whole = [(i << 32 | s)[:, None] for i, s in enumerate(segments)]
    near = [nearby_codewords(s, errors) for s in segments]
    left, right = list(whole), list(whole)
    for tag, (i, j) in enumerate(combinations(range(3), 2), start=len(SEGMENTS)):
        left.append(tag << 32 | near[i][:, :1] << 12 | near[j])
        right.append(tag << 32 | near[i] << 12 | near[j][:, :1])
    return np.hstack(left), np.hstack(right)


def _keyed(prints: DataFrame) -> DataFrame:
    """``(fingerprint, n, key, side)`` with each distinct key of a fingerprint once per side."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = _error_table()
        for batch in batches:
            values, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("fingerprint", "n"))
            for side, keys in enumerate(search_keys(values, errors)):
                keys = np.sort(keys, axis=1)
                fresh = np.hstack((np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]))
                at = np.nonzero(fresh)[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[at]), pa.array(n[at]), pa.array(keys[fresh]),
                     pa.array(np.full(len(at), side, np.int32))], names=["fingerprint", "n", "key", "side"])

    return prints.select("fingerprint", "n").mapInArrow(run, "fingerprint long, n long, key long, side int")


def _close(a: str, b: str):
    return (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MAX_BITS) & (F.col(a) != F.col(b))


def _sides(keyed: DataFrame, *columns: str) -> DataFrame:
    """Pairs of the two sides of each key; the columns ``fingerprint`` and ``part`` become a, b, part_a and part_b."""
    name = lambda column, side: side if column == "fingerprint" else f"{column}_{side}"
    one, two = (keyed.where(F.col("side") == i).select("key", *[F.col(c).alias(name(c, side)) for c in columns])
                for i, side in enumerate("ab"))
    return one.join(two, "key")


def link_fingerprints(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``(node, component)`` for every fingerprint linked to another one, given distinct ``(fingerprint, n)``.

    Fingerprints that share a key with few others are compared with all of
    them. Where thousands of near copies share one, that would list all their
    pairs. Those are first linked only to the most frequent fingerprint of the
    key, and pairs are then compared only where a key still joins different
    components, which finds every link that matters for the components.
    """
    keys = stored(_keyed(prints), "simhash")
    crowds = stored(keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("members"), F.max(F.struct("n", "fingerprint"))["fingerprint"].alias("hub")).where(
        F.col("members") > crowd).select("key", "hub"), "simhash")
    apart = keys.join(crowds, "key", "left_anti")
    few = _sides(apart, "fingerprint").where(_close("a", "b")).select("a", "b")
    met = stored(keys.join(crowds, "key").select("key", "side", "fingerprint", "hub"), "simhash")
    first = stored(connected_components(few.unionByName(met.where(_close("fingerprint", "hub")).select(
        F.col("fingerprint").alias("a"), F.col("hub").alias("b")))), "simhash")
    part = F.coalesce("component", "fingerprint").alias("part")
    placed = stored(met.join(first, met["fingerprint"] == first["node"], "left").select(
        "key", "side", "fingerprint", part), "simhash")
    mixed = placed.groupBy("key").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo <> hi")
    pairs = _sides(placed.join(mixed.select("key"), "key"), "fingerprint", "part").where(
        _close("a", "b") & (F.col("part_a") != F.col("part_b")))
    bridges = stored(pairs.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")).distinct(), "simhash")
    if bridges.isEmpty():
        return first
    alone = bridges.select(F.explode(F.array("a", "b")).alias("a")).distinct()
    joined = connected_components(bridges).withColumnRenamed("component", "whole")
    known = first.unionByName(alone.join(first, F.col("a") == F.col("node"), "left_anti").select(
        F.col("a").alias("node"), F.col("a").alias("component")))
    return known.join(joined.withColumnRenamed("node", "part"), F.col("component") == F.col("part"), "left").select(
        "node", F.coalesce("whole", "component").alias("component"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row ``(doc_id, fingerprint, component_id)`` per document; the fingerprint has 16 lowercase hex digits.

    ``component_id`` is the least ``doc_id`` that links of at most four bits
    reach. A NULL or blank text has fingerprint zero and links like any other.
    Extra columns are ignored; an empty table gives no rows.
    """
    rows = stored(fingerprints(documents, shingle_words), "simhash")
    prints = stored(rows.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")),
                    "simhash")
    linked = link_fingerprints(prints)
    placed = prints.join(linked, prints["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("part"))
    least = placed.groupBy("part").agg(F.min("first").alias("component_id"))
    known = stored(placed.join(least, "part").select("fingerprint", "component_id"), "simhash")
    return rows.join(known, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(documents: DataFrame) -> DataFrame:
    """The documents, all columns, without those that link to one with a smaller ``doc_id``."""
    kept = near_duplicates(documents).where("doc_id = component_id").select("doc_id").distinct()
    return documents.join(kept, "doc_id", "left_semi").select(*documents.columns)
