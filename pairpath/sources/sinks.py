"""Sorted text output and staged intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def write_sorted_text(df: DataFrame, path: str, order: list[Column | str]) -> None:
    """Write the ``value`` column as text part files whose concatenation in name order is sorted.

    ``orderBy`` range-partitions by the sort key, so each part file holds one
    key range and the sort runs in parallel; ``overwrite`` replaces exactly the
    folder being written and nothing beside it.
    """
    df.orderBy(*order).select("value").write.mode("overwrite").text(path)
