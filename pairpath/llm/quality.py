"""Quality classifier by importance resampling with hashed n-gram models.

One model describes target text, documents judged good; the other describes
raw text, all documents. A document's weight is the log ratio of the two over
its distinct grams, and documents are sampled without replacement by
adding Gumbel noise to the weights and taking the largest. Counting a gram
once per document and large groups of near-copies once keeps a single odd
document from deciding what is normal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairpath.functions.ranking import stored
from pairpath.llm.grams import gram_buckets

BUCKET_BITS = 20
# The target model is fitted on at most this many judged documents; the raw-text model counts all documents.
FIT_DOCUMENTS = 50_000
# A group of near-copies that holds more than one in this many documents counts as one document.
COPY_GROUPS = 10_000
# Documents are counted in whole parts of this size, so that sums don't depend on their order.
WHOLE = 1 << 24
SMOOTHING = 1.0
# A gram counts once its good documents are this many standard deviations from the number expected.
SIGNIFICANCE = 5.0
CUTOFF = -1.0
TEMPERATURE = 0.1


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (t.as_py() or b"" for t in column.cast(pa.binary()))


def _first(grams: np.ndarray) -> bytes:
    """The least gram buckets of a text, which near-copies mostly share."""
    return grams[:4].tobytes()


def fit_weights(documents: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> np.ndarray:
    """Log ratio of target to raw text for every gram bucket, 0 where the two show no difference.

    A judgement is good with ``quality`` 1 and no ``toxic`` mark, and bad with
    ``quality`` 0 or ``toxic`` 1; others are ignored. Judged documents are drawn
    by a hash of their id. A gram tells the two apart if good documents hold it
    unusually often or rarely among the judged ones or among all, so that junk
    of a kind that nobody judged counts too.
    """
    spark = documents.sparkSession
    bad = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    judged = labels.where(bad | (F.col("quality") == 1)).groupBy("doc_id").agg(F.min((~bad).cast("int")).alias("good"))
    judged = judged.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = [_first(gram_buckets(t, BUCKET_BITS)) for t in _texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(firsts, pa.binary())], names=["first"])

    copies = stored(documents.select("text").mapInArrow(begin, "first binary").groupBy("first").agg(
        F.count(F.lit(1)).alias("n")), "quality")
    total = copies.agg(F.sum("n")).first()[0] or 0
    # Groups above this size number fewer than COPY_GROUPS, whatever the number of documents.
    large = copies.where((F.col("n") > 1) & (F.col("n") * COPY_GROUPS > total)).collect()
    portion = spark.sparkContext.broadcast({bytes(r["first"]): max(1, WHOLE // r["n"]) for r in large})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One more cell than buckets holds the documents themselves.
        held = np.zeros((3, (1 << BUCKET_BITS) + 1), np.int64)
        for batch in batches:
            for text, good in zip(_texts(batch.column("text")), batch.column("good").to_pylist()):
                grams = gram_buckets(text, BUCKET_BITS)
                part = portion.value.get(_first(grams), WHOLE)
                grams = np.append(grams, 1 << BUCKET_BITS)
                for row in held[:1 if good is None else 2 + good]:
                    row[grams] += part
        found = np.nonzero(held[0])[0]
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *(pa.array(row[found]) for row in held)],
                                         names=["gram", "n", "judged", "good"])

    # The judgements have a fixed bound, so they can be broadcast.
    counts = documents.select("doc_id", "text").join(F.broadcast(judged), "doc_id", "left").select("text", "good").mapInArrow(
        count, "gram int, n long, judged long, good long").groupBy("gram").agg(
        *[(F.sum(c) / F.lit(float(WHOLE))).alias(c) for c in ("n", "judged", "good")])
    counts = stored(counts, "quality")
    weights = np.zeros(1 << BUCKET_BITS)
    documents_held = counts.where(F.col("gram") == 1 << BUCKET_BITS).select("n", "judged", "good").first()
    n_all, n_judged, n_good = documents_held or (0, 0, 0)
    if not n_good or n_good == n_judged:
        return weights

    def surprising(held: str, share: float) -> Column:
        spread = F.col(held) * (share * (1 - share))
        return (F.col(held) > 0) & (F.pow(F.col("good") - share * F.col(held), 2) >= SIGNIFICANCE ** 2 * spread)

    # At most one row per bucket, whatever the number of documents.
    usual = n_good / n_judged
    rows = counts.where(F.col("gram") < 1 << BUCKET_BITS).where(
        surprising("judged", usual) | surprising("n", n_good / n_all)).toPandas()
    smoothing = SMOOTHING * usual
    # Judged documents are raw text too: the good ones expected from all are never fewer than from the judged.
    expected = np.maximum(rows["n"] * (n_good / n_all), rows["judged"] * usual)
    weights[rows["gram"]] = np.log((rows["good"] + smoothing) / (expected + smoothing))
    return weights


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, by counting ever finer bins; a count never returns more than a thousand rows."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / 1000
        part = F.floor((F.col(column) - low) / width)
        bins = rows.where(F.col(column).between(low, high)).groupBy(part.alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for b in sorted(bins, key=lambda b: -b["bin"]):
            if k <= b["n"]:
                low, high = b["low"], b["high"]
                break
            k -= b["n"]
    return low


def resample(documents: DataFrame, labels: DataFrame, seed: int = 5) -> DataFrame:
    """One row ``(doc_id, weight, score, kept)`` per document row.

    As many documents are sampled as have a weight above ``CUTOFF``; the low
    temperature lets the noise decide only between documents of about equal
    weight. A NULL or empty text weighs 0, rows that repeat a ``doc_id`` with
    the same text are decided alike, and without judgements of both kinds all
    documents stay. Extra columns are ignored.
    """
    spark = documents.sparkSession
    weights = spark.sparkContext.broadcast(fit_weights(documents, labels))
    schema = T.StructType([documents.schema["doc_id"], T.StructField("weight", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [float(weights.value[gram_buckets(t, BUCKET_BITS)].sum()) for t in _texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())],
                                             names=["doc_id", "weight"])

    weighed = documents.select("doc_id", "text").mapInArrow(run, schema)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    scored = stored(weighed.withColumn("score", F.col("weight") / TEMPERATURE - F.log(-F.log(uniform))), "quality")
    k = scored.where(F.col("weight") > CUTOFF).count()
    least = kth_largest(scored, "score", k) if k else math.inf
    return scored.withColumn("kept", F.col("score") >= least)


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The sampled documents with all their columns."""
    kept = resample(documents, labels).where("kept").select("doc_id").distinct()
    return documents.join(kept, "doc_id", "left_semi").select(*documents.columns)
