"""Positions and running totals within groups that stay balanced when one group holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairpath.session import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the checkpoint root and read it back.

    Row ids and partition boundaries are only fixed once the rows are on disk:
    a plan that uses such a frame twice may compute it twice, with other
    boundaries the second time.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _before(groups: Sequence[str], chunk: str, total: Column) -> Column:
    """Sum of ``total`` over a group's earlier chunks."""
    w = Window.partitionBy(*groups).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(total).over(w), F.lit(0))


def _in_order(df: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` range-partitioned by (groups, order) and stored with ``_part`` and the rising row id ``_rid``."""
    keys = [*groups, *order]
    return stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_rid", F.monotonically_increasing_id()), "ranks")


def _same_groups(groups: Sequence[str], left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the groups in which NULL equals NULL."""
    on = F.lit(True)
    for g in groups:
        on = on & left[g].eqNullSafe(right[f"_g_{g}"])
    return on


def number_chunks(rows: DataFrame, groups: Sequence[str], chunk: str, row_id: str, name: str = "pos") -> DataFrame:
    """Number stored rows within their group, 0-based, given chunks whose rows carry consecutive rising ids.

    A row's position is its offset in its chunk plus the rows of its group in
    earlier chunks; the per-chunk counts have at most one row per group and chunk.
    """
    counts = rows.groupBy(chunk, *groups).agg(F.count(F.lit(1)).alias("_n"), F.min(row_id).alias("_first"))
    counts = counts.withColumn("_offset", _before(groups, chunk, F.col("_n"))).select(
        F.col(chunk).alias("_chunk"), *[F.col(g).alias(f"_g_{g}") for g in groups], "_offset", "_first")
    joined = rows.join(counts, (rows[chunk] == counts["_chunk"]) & _same_groups(groups, rows, counts))
    return (joined.withColumn(name, F.col("_offset") + F.col(row_id) - F.col("_first"))
            .drop("_chunk", "_offset", "_first", *[f"_g_{g}" for g in groups]))


def number_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str = "pos") -> DataFrame:
    """Add ``name`` = 0-based position (long) of each row inside its group, by ``order``.

    A window partitioned by the group would sort a hot group inside one task.
    Instead the rows are range-partitioned on (groups, order), so a hot group
    spans many tasks, and stored once before they are counted and numbered.
    ``order`` must make rows of a group distinct for the numbering to repeat.
    """
    return number_chunks(_in_order(df, groups, order), groups, "_part", "_rid", name).drop("_part", "_rid")


def running_total(df: DataFrame, groups: Sequence[str], order: Sequence[str], amount: str,
                  name: str = "start") -> DataFrame:
    """Add ``name`` = sum of ``amount`` over the rows of the group that come before this one by ``order``.

    Works like :func:`number_within_groups`: sums inside one range partition,
    plus the totals of the group's earlier partitions.
    """
    rows = _in_order(df, groups, order)
    totals = rows.groupBy("_part", *groups).agg(F.sum(amount).alias("_n"))
    totals = totals.withColumn("_offset", _before(groups, "_part", F.col("_n"))).select(
        F.col("_part").alias("_chunk"), *[F.col(g).alias(f"_g_{g}") for g in groups], "_offset")
    inside = Window.partitionBy("_part", *groups).orderBy("_rid").rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn(name, F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    joined = summed.join(totals, (summed["_part"] == totals["_chunk"]) & _same_groups(groups, summed, totals))
    return (joined.withColumn(name, F.col(name) + F.col("_offset"))
            .drop("_part", "_rid", "_chunk", "_offset", *[f"_g_{g}" for g in groups]))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence, k: int, name: str = "rank") -> DataFrame:
    """Ranks 1..k per group by ``order`` (a row_number, so no gaps).

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a hot group ships at most k rows per map task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
