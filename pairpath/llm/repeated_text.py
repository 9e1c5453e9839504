"""Removing long strings that occur more than once, with a sparse suffix array.

A string of ``LENGTH`` bytes is a repeat if it starts at two places of the
corpus. Sorting every suffix of the corpus would shuffle it many times over.
Instead each window of that length is assigned to one anchor inside it: its
short gram of least hash. The choice depends on the window's bytes alone, so
equal windows have the same anchor at the same offset. An anchor with the text
around it forms a context, and only contexts that share an anchor's gram but
differ need sorting: once by the text after the anchor, once by the text
before it, reversed. The common prefixes of both orders give the repeats.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairpath.functions.ranking import stored
from pairpath.llm.suffix_order import common_prefix, sort_strings
from pairpath.session import scratch_dir

LENGTH = 400
GRAM = 32
CHUNK = 1 << 20
# Contexts of one gram that a task sorts in memory; more are compared window by window as a Spark job.
GROUP_LIMIT = 20_000

BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
PLACE = np.uint64((1 << 24) - 1)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all strings of ``GRAM`` bytes, by doubling the length of shorter ones."""
    hashes, power, width = BYTE_VALUES[data], BASE, 1
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(power) + hashes[width:]
        power, width = power * power % (1 << 64), 2 * width
    hashes ^= hashes >> np.uint64(29)
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def anchors(data: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int, int]]:
    """``(gram hash, anchor, first, last)``: the windows that start in first..last have this anchor."""
    span = length - GRAM + 1
    for base in range(0, len(data) - length + 1, CHUNK):
        hashes = gram_hashes(np.frombuffer(data, np.uint8, min(CHUNK + length - 1, len(data) - base), base))
        least, width = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < span:
            least = np.minimum(least[:width - span], least[span - width:])
        place = (least & PLACE).astype(np.int64)
        first = np.concatenate(([0], np.nonzero(np.diff(place))[0] + 1))
        last = np.concatenate((first[1:] - 1, [len(place) - 1]))
        at = place[first]
        yield from zip(hashes[at].view(np.int64).tolist(), (at + base).tolist(), (first + base).tolist(),
                       (last + base).tolist())


def repeated_offsets(contexts: list[tuple[int, bytes]], length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """For each context ``(anchor's place in it, bytes)``, runs of offsets at which a window recurs in another one.

    The offset is the anchor's place in the window. Windows match at an offset
    when the texts agree on that many bytes before the anchor and on the rest
    after it, so equal neighbours in the two orders tell which ones match.
    """
    before = [text[:at][::-1] for at, text in contexts]
    behind = [text[at:] for at, text in contexts]
    if len(contexts) == 2:
        run = (length - common_prefix(*behind), common_prefix(*before))
        return [[run] if run[0] <= run[1] else []] * 2
    orders = []
    for side in (before, behind):
        order, shared = map(np.array, zip(*sort_strings(side)))
        orders.append((order, shared[1:]))
    (left, agree_left), (right, agree_right) = orders
    most = length - GRAM
    changes = np.unique(np.concatenate(([0], agree_left + 1, length - agree_right)))
    changes = changes[(changes >= 0) & (changes <= most)]
    group_left, group_right = np.zeros(len(contexts), np.int64), np.zeros(len(contexts), np.int64)
    out: list[list[tuple[int, int]]] = [[] for _ in contexts]
    for start, end in zip(changes.tolist(), [*(changes[1:] - 1).tolist(), most]):
        group_left[left[1:]] = np.cumsum(agree_left < start)
        group_right[right[1:]] = np.cumsum(agree_right < length - start)
        _, which, count = np.unique(group_left * len(contexts) + group_right, return_inverse=True, return_counts=True)
        for i in np.nonzero(count[which] > 1)[0].tolist():
            if out[i] and out[i][-1][1] == start - 1:
                out[i][-1] = (out[i][-1][0], end)
            else:
                out[i].append((start, end))
    return out


RUNS = "array<struct<lo:int,hi:int>>"


def _find_anchors(documents: DataFrame) -> DataFrame:
    """``(doc_id, text_id, gram, context, anchor, first, last)`` for all anchors of all texts."""
    schema = T.StructType([documents.schema["doc_id"], *T._parse_datatype_string(
        "text_id long, gram long, context binary, anchor long, first long, last long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, text_ids, texts = (batch.column(c) for c in ("doc_id", "text_id", "text"))
            for i, text in enumerate(texts):
                data = text.as_py()
                found = iter(anchors(data))
                while part := [a for _, a in zip(range(100_000), found)]:
                    gram, anchor, first, last = zip(*part)
                    context = [xxhash.xxh3_128_digest(data[s:e + LENGTH], a - s)
                               for a, s, e in zip(anchor, first, last)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[i].as_py()] * len(part), ids.type), pa.array([text_ids[i].as_py()] * len(part)),
                         pa.array(gram), pa.array(context, pa.binary()), pa.array(anchor), pa.array(first),
                         pa.array(last)], names=schema.names)

    return documents.where(F.length("text") >= LENGTH).mapInArrow(run, schema)


def _bucketed(texts: DataFrame) -> DataFrame:
    """``texts`` stored once, in buckets by ``doc_id`` and ``text_id``: joins on these read them without a shuffle."""
    spark, name = texts.sparkSession, f"repeats_{uuid.uuid4().hex}"
    (texts.write.option("compression", "zstd").option("path", scratch_dir(spark, "repeats"))
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id", "text_id").saveAsTable(name))
    found = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name; the files stay for ``found``
    return found


def _context_texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(gram, context, at, body)``: the bytes of one place of each wanted context."""
    places = wanted.groupBy("doc_id", "text_id").agg(
        F.collect_list(F.struct("gram", "context", "anchor", "first", "last")).alias("places"))
    place = F.explode("places").alias("p")
    return documents.join(places, ["doc_id", "text_id"]).select("text", place).select(
        "p.gram", "p.context", (F.col("p.anchor") - F.col("p.first")).cast("int").alias("at"),
        F.substring("text", (F.col("p.first") + 1).cast("int"),
                    (F.col("p.last") - F.col("p.first") + LENGTH).cast("int")).alias("body"))


def _sorted_runs(texts: DataFrame) -> DataFrame:
    """``(gram, context, runs)`` of the contexts with repeats, by sorting each gram's contexts in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in (
            "gram", "context", "at", "body"))))
        done = []
        for gram, group in groupby(rows, itemgetter(0)):
            group = list(group)
            found = repeated_offsets([(at, body) for _, _, at, body in group]) if len(group) > 1 else [[]]
            done += [(gram, c, [{"lo": lo, "hi": hi} for lo, hi in runs]) for (_, c, _, _), runs in zip(group, found) if runs]
            if len(done) >= 10_000:
                yield batch_of(done)
                done = []
        if done:
            yield batch_of(done)

    def batch_of(done):
        gram, context, runs = zip(*done)
        kind = pa.list_(pa.struct([("lo", pa.int32()), ("hi", pa.int32())]))
        return pa.RecordBatch.from_arrays([pa.array(gram), pa.array(context, pa.binary()), pa.array(runs, kind)],
                                          names=["gram", "context", "runs"])

    return (texts.repartition("gram").sortWithinPartitions("gram")
            .mapInArrow(run, f"gram long, context binary, runs {RUNS}"))


def _window_runs(texts: DataFrame) -> DataFrame:
    """The same for grams with very many contexts: every window is hashed and counted across tasks."""
    windows = texts.select("gram", "context", "at", "body", F.explode(F.sequence(
        F.lit(0), F.octet_length("body") - LENGTH)).alias("start")).select(
        "gram", "context", (F.col("at") - F.col("start")).alias("lo"),
        F.md5(F.substring("body", F.col("start") + 1, F.lit(LENGTH))).alias("window"))
    again = windows.groupBy("gram", "lo", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return windows.join(again, ["gram", "lo", "window"], "left_semi").groupBy("gram", "context").agg(
        F.collect_list(F.struct("lo", F.col("lo").alias("hi"))).alias("runs"))


def _cut(documents: DataFrame) -> DataFrame:
    """Texts without the bytes that ``spans (start, end)`` cover, with the number of removed runs."""
    schema = T.StructType([documents.schema["doc_id"], *T._parse_datatype_string(
        "n_bytes long, n_removed long, n_spans long, kept binary").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data, kept, end, n = text.as_py(), [], 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                    if start > end or n == 0:
                        kept.append(data[end:start])
                        n += 1
                    end = max(end, stop)
                kept = b"".join([*kept, data[end:]])
                rows.append((len(data), len(data) - len(kept), n, kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], names=schema.names)

    return documents.select("doc_id", "text", "spans").mapInArrow(run, schema)


def remove_repeats(documents: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """One row ``(doc_id, n_bytes, n_removed, n_spans, kept)`` per document; ``kept`` holds the remaining bytes.

    A byte goes when a string of ``LENGTH`` bytes that covers it also starts
    anywhere else, in the same text or another. Strings are judged on the
    input and never cross texts. A NULL text counts as empty, extra columns are
    ignored, rows that repeat a ``doc_id`` count as further places, and an
    empty table gives no rows.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    texts = texts.withColumn("text_id", F.xxhash64("text"))
    found = stored(_find_anchors(texts), "repeats")
    texts = _bucketed(texts)
    contexts = stored(found.groupBy("gram", "context").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_id", "anchor", "first", "last")).alias("place")),
        "repeats")
    # Contexts that differ but share a gram; one that occurs twice is a repeat as a whole.
    grams = contexts.groupBy("gram").agg(F.count(F.lit(1)).alias("size"), F.min("n").alias("least")).where(
        "size > 1 and least = 1")
    wanted = contexts.join(grams, "gram").select("gram", "context", "size", "place.*")
    bodies = _context_texts(texts, wanted.where(F.col("size") <= group_limit))
    runs = _sorted_runs(bodies)
    hot = wanted.where(F.col("size") > group_limit)
    if not hot.isEmpty():
        runs = runs.unionByName(_window_runs(_context_texts(texts, hot)))
    whole = contexts.where("n > 1").select("gram", "context", F.lit(None).cast(RUNS).alias("runs"))
    once = contexts.where("n = 1").select("gram", "context")
    runs = stored(whole.unionByName(runs.join(once, ["gram", "context"], "left_semi")), "repeats")
    span = lambda start, stop: F.struct(start.alias("start"), stop.alias("stop"))
    spans = found.join(runs, ["gram", "context"]).select("doc_id", "text_id", F.explode(F.when(
        F.col("runs").isNull(), F.array(span(F.col("first"), F.col("last") + LENGTH))).otherwise(F.transform(
            "runs", lambda r: span(F.col("anchor") - r["hi"], F.col("anchor") - r["lo"] + LENGTH)))).alias("span"))
    spans = spans.groupBy("doc_id", "text_id").agg(F.collect_set("span").alias("spans"))
    return _cut(texts.join(spans, ["doc_id", "text_id"], "left"))


def repeat_report(documents: DataFrame) -> DataFrame:
    """What :func:`remove_repeats` removes per document, whether that changed it, and a digest of the text that is left."""
    return remove_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        (F.col("n_removed") > 0).alias("changed"))
