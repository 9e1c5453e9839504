"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents ``(doc_id, text, lang, source, n_chars)``."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judgements ``(doc_id, quality, toxic)`` of some documents."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark questions ``(item_id, text)``."""
    return spark.read.parquet(f"{tables_dir}/benchmark.parquet")


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors ``(vec_id, embedding, label)``."""
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages ``(page_id, url, html)``."""
    return spark.read.parquet(f"{tables_dir}/pages.parquet")
