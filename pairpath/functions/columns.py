"""Reusable column expressions: integer-field checks, UTC calendar buckets and text rendering."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field holding a 32-bit integer: an optional sign and ASCII digits only.
# ``\z`` is the absolute end; Java's ``$`` would also accept a trailing '\r'.
INT_FIELD_PATTERN = r"^[+-]?[0-9]+\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def literal_split(text: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty and trailing fields, with no trimming."""
    return F.split(text, re.escape(delimiter), -1)


def is_int32_text(field: Column) -> Column:
    """True when the text is an optional sign plus ASCII digits whose value fits a signed 32-bit int."""
    return F.coalesce(field.rlike(INT_FIELD_PATTERN) & field.try_cast("int").isNotNull(), F.lit(False))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The start of the whole UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000.0
