"""Column expressions for word shingles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5


def words(text: Column) -> Column:
    """The words of a text, cut at white space; none for a NULL or blank text."""
    text = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, r"[\x20\x09-\x0D]+"))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once.

    Spark may copy a column's expression into each place that uses it, even
    into a function that runs for every array element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingle_hashes(word_list: Column, size: int = SHINGLE_WORDS) -> Column:
    """A hash for each run of ``size`` neighbouring words; none if there are fewer."""
    return bind(word_list, lambda w: F.when(F.size(w) >= size, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))).otherwise(F.array().cast("array<long>")))
