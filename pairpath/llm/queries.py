"""Whole-table queries over the corpus: each reads its tables and applies one operation to all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairpath.llm import (decontamination, exact_dedup, license_scan, mixing, quality, repeated_text, sharding,
                          simhash_dedup, tables, target_sampling, token_counts, whitening)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_dedup.find_copies(tables.documents(spark, tables_dir))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, what is left once long strings that recur anywhere are removed."""
    return repeated_text.repeat_report(tables.documents(spark, tables_dir))


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its quality weight and whether it is sampled."""
    return quality.resample(tables.documents(spark, tables_dir), tables.labels(spark, tables_dir))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its token count."""
    return token_counts.count_tokens(tables.documents(spark, tables_dir))


def announced_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents announce."""
    return license_scan.scan_licenses(tables.documents(spark, tables_dir))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its fingerprint and group of near copies."""
    return simhash_dedup.near_duplicates(tables.documents(spark, tables_dir))


def sharded_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its shard and place there."""
    return sharding.shard_layout(tables.documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words the mix of sources takes."""
    return mixing.mix_sources(tables.documents(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark questions that documents hold."""
    return decontamination.find_leaks(tables.documents(spark, tables_dir), tables.benchmark(spark, tables_dir))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every usable vector, its whitened coordinates."""
    return whitening.whiten(tables.embeddings(spark, tables_dir))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much it resembles the benchmark and its rank in the sample drawn by that."""
    return target_sampling.draw_like_target(tables.documents(spark, tables_dir), tables.benchmark(spark, tables_dir))
