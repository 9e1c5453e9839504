"""From raw documents to training shards: quality, near copies, benchmark leaks, source mix, shards.

Each stage takes ``(spark, docs, tables_dir)`` and returns documents; its
result is written as Parquet and read back as the next stage's input, so a lost
executor costs at most one stage. All stages but the last keep the columns of
the documents table; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairpath.functions.ranking import stored
from pairpath.llm import decontamination, mixing, quality, sharding, simhash_dedup, tables


def quality_filter(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the judged ones show to be poor or toxic."""
    return quality.keep_good(docs, tables.labels(spark, tables_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash_dedup.one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return decontamination.without_leaks(docs, tables.benchmark(spark, tables_dir))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source as often as its weight asks; a document taken twice appears twice."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents to shards that all match the mix."""
    return sharding.with_shards(docs)


STAGES = [("quality classifier", quality_filter), ("near-duplicates", near_dedup), ("decontamination", decontaminate),
          ("source mix", mix), ("sharding", shard)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = tables.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
