"""Positions within groups over several range partitions, and line numbers of files that are read in blocks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pairpath.functions.ranking import number_within_groups, running_total
from pairpath.sources.text_lines import lines_from_files


def test_every_row_keeps_its_position_with_a_wide_column_beside_the_keys(spark):
    n = 300_000
    df = spark.range(n).select((F.col("id") % 3 == 0).alias("hot"), (F.col("id") * 7919 % n).alias("k"),
                               F.repeat(F.lit("text "), 20).alias("note"))
    out = number_within_groups(df, ["hot"], ["k"])
    assert out.count() == n
    bad = (out.groupBy("hot").agg(F.count("*").alias("n"), F.min("pos").alias("lo"), F.max("pos").alias("hi"),
                                  F.countDistinct("pos").alias("d")).where("lo <> 0 or hi <> n - 1 or d <> n"))
    assert bad.count() == 0


def test_running_total_with_null_group_and_ties(spark):
    rows = [(None, 1, 5), (None, 2, 7), ("a", 1, 1), ("a", 2, 0), ("a", 3, 4)]
    out = running_total(spark.createDataFrame(rows, "g string, k int, w long"), ["g"], ["k"], "w")
    assert sorted((r.g or "", r.k, r.start) for r in out.collect()) == [
        ("", 1, 0), ("", 2, 5), ("a", 1, 0), ("a", 2, 1), ("a", 3, 1)]


def test_line_numbers_of_files_read_in_several_blocks(spark, tmp_dir):
    for name in ("a", "b"):
        with open(os.path.join(tmp_dir, name), "w", encoding="utf-8") as fh:
            fh.writelines(f"{name} line {i}\n" for i in range(1, 200_001))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500k")
    try:
        lines = lines_from_files(spark, tmp_dir)
        assert lines.count() == 400_000
        right = F.substring_index("value", " ", -1).cast("long") == F.col("line_no")
        assert lines.where(~right).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
