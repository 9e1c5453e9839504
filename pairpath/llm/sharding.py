"""Sharding by proportional stratified interleaving: every shard gets the same mixture of sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpath.functions.ranking import number_within_groups, stored

SHARDS = 24
RECORD_BYTES = 8  # a stored document takes its text's bytes and a length field


def assign_shards(documents: DataFrame, shards: int = SHARDS, seed: int = 17,
                  keep: Sequence[str] = ()) -> DataFrame:
    """One row ``(doc_id, size, text_crc32, shard, slot)`` per document row.

    Rows are shuffled within their source by a seeded hash and ranked. Sorted
    by rank divided by the source's row count, the sources interleave in
    proportion, and equal cuts of that order are the shards: their row counts
    differ by one at most and ``slot`` counts from 0 without gaps. NULL
    sources form one source, a NULL text has no bytes, and rows that repeat a
    ``doc_id`` are placed one by one. Both rankings are range-partitioned, so
    a source with a third of all rows is spread over many tasks. ``keep`` names
    further columns to carry along.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        *keep, "doc_id", "source", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")).withColumn("mix", F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))
    ranked = number_within_groups(rows, ["source"], ["mix", "doc_id"], "rank")
    sources = rows.groupBy(F.col("source").alias("of")).agg(F.count(F.lit(1)).alias("rows"))
    share = ((F.col("rank") + 0.5) / F.col("rows")).alias("share")
    spread = ranked.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        *keep, "doc_id", "size", "text_crc32", "mix", share)
    placed = number_within_groups(spread, [], ["share", "mix", "doc_id"], "place")
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    shard = F.expr(f"place * {shards} div total")
    # Shard k begins at the least place p with p * shards >= k * total.
    begin = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.crossJoin(F.broadcast(total)).withColumn("shard", shard).select(
        *keep, "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("place") - begin).alias("slot"))


def shard_layout(documents: DataFrame) -> DataFrame:
    """The shards of all documents; ``law`` names what they keep equal."""
    return assign_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def with_shards(documents: DataFrame) -> DataFrame:
    """The document rows, all columns, with ``shard`` and ``slot``; repeated rows are placed one by one."""
    rows = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "sharding")
    placed = assign_shards(rows, keep=["_row"]).select("_row", "shard", "slot")
    columns = [rows[c] for c in documents.columns if c not in ("shard", "slot")]
    return rows.join(placed, "_row").select(*columns, placed["shard"], placed["slot"])
