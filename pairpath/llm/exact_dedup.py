"""Exact de-duplication of texts with an extendible-hash index on shared files.

Texts are equal when they match after all white space is removed. The index
maps a 64-bit hash of that form to its texts. Its directory starts as one
bucket and doubles while a bucket holds more hashes than fit; only overfull
buckets are split. Each bucket is owned by one task, which chains the texts of
its hashes and tells colliding ones apart by their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpath.functions.ranking import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
BUCKET_CAPACITY = 1_000_000
# The directory never has more than 2**MAX_DEPTH entries, which bounds its broadcast.
MAX_DEPTH = 16
# Up to this many hashes of several texts (some 100 MB) are sent to every task, so that no other text is shuffled.
BROADCAST_HASHES = 2_000_000


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def directory(hashes: DataFrame, capacity: int = BUCKET_CAPACITY, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Directory ``(cell, depth, bucket)`` of an extendible-hash index over the column ``hash``.

    ``cell`` is the low ``max_depth`` bits of a hash; it belongs to the bucket
    of its low ``depth`` bits. That depth is the first at which the bucket fits
    ``capacity``, which is where repeated splitting of overfull buckets ends.
    A bucket that is still overfull at ``max_depth`` stays whole.
    """
    cells = hashes.groupBy(F.col("hash").bitwiseAND(F.lit((1 << max_depth) - 1)).alias("cell")).agg(
        F.count(F.lit(1)).alias("n"))
    splits = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth"))
    splits = splits.withColumn("bucket", F.expr("cell & (shiftleft(1L, depth) - 1)"))
    fits = splits.groupBy("depth", "bucket").agg(F.sum("n").alias("held")).where(
        (F.col("held") <= capacity) | (F.col("depth") == max_depth))
    return splits.join(fits, ["depth", "bucket"]).groupBy("cell").agg(
        F.min(F.struct("depth", "bucket")).alias("at")).select("cell", "at.depth", "at.bucket")


def find_copies(documents: DataFrame, capacity: int = BUCKET_CAPACITY, hashed: Column | None = None) -> DataFrame:
    """One row ``(doc_id, keep_id, group_size, kept, text_sha256)`` per document.

    Of equal texts the one with the most code points before normalising stays,
    then the one with the smallest ``doc_id``. A NULL text counts as empty and
    empty texts equal each other. Rows that repeat a ``doc_id`` are decided
    alike. Extra columns are ignored; an empty table gives no rows.

    Only texts whose hash occurs more than once are compared, and copies are
    combined before the shuffle, so a text that fills a third of the table
    costs one row per task. ``hashed`` replaces the hash of the column
    ``body`` (the normalised text), which tests use to force collisions.
    """
    body = documents.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("points"),
                            normalised(F.col("text")).alias("body"))
    hashed = F.xxhash64("body") if hashed is None else hashed
    rows = stored(body.select("doc_id", hashed.alias("hash"), F.sha2("body", 256).alias("text_sha256")), "exact_dedup")
    chains = stored(rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")), "exact_dedup")
    owners = directory(chains, capacity)
    cell = F.col("hash").bitwiseAND(F.lit((1 << MAX_DEPTH) - 1))
    shared = chains.where("n > 1").select("hash")
    if shared.count() <= BROADCAST_HASHES:
        shared = F.broadcast(shared)
    texts = body.withColumn("hash", hashed).join(shared, "hash", "left_semi").groupBy("hash", "body").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct((-F.col("points")).alias("shorter"), "doc_id")).alias("best"))
    index = (texts.withColumn("cell", cell).join(F.broadcast(owners), "cell")
             .select("bucket", "hash", F.sha2("body", 256).alias("text_sha256"), F.col("best.doc_id").alias("keep_id"),
                     F.col("n").alias("group_size")))
    index = stored(index.repartition("bucket").sortWithinPartitions("bucket", "hash"), "exact_dedup")
    found = rows.join(index.drop("bucket"), ["hash", "text_sha256"], "left")
    keep = F.coalesce("keep_id", "doc_id")
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias(
        "group_size"), (keep == F.col("doc_id")).alias("kept"), "text_sha256")
