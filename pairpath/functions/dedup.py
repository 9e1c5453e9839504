"""Latest-version selection: one row per key decided by an ordering, as a map-side-combined aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Keep, per key, the values of the row that is greatest by ``order``.

    Written as ``max(struct(order..., values...))`` so Spark combines partial
    maxima before the shuffle; exact copies of a row collapse for free.  The
    grouping key includes the fine-grained key columns, so a hot value in one
    of them (a popular movie) spreads over many groups.
    """
    winner = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                            *[F.col(c) for c in values if c not in order])).alias("_w")
    picked = df.groupBy(*keys).agg(winner)
    ordered_names = {c: f"_o{i}" for i, c in enumerate(order)}
    return picked.select(*keys, *[F.col(f"_w.{ordered_names.get(c, c)}").alias(c) for c in values])
