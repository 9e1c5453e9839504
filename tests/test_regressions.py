"""Late rows in streams, many route sources, components, negative cycles, extreme ratings and days that grow; all rows invented."""

from __future__ import annotations

import datetime as dt
import os
import random
from pairpath.plans import file_queries

DAY = dt.datetime(2026, 3, 1, 12)
EDGES = "src string, dst string, weight int"


def _act(event_id, user, movie, days_ago=0.0, arrived=DAY, rating=5):
    return event_id, user, movie, rating, arrived - dt.timedelta(days=days_ago), arrived, "web", None


def test_malformed_lines_are_set_aside(spark, sf0001, tmp_dir):
    rows = file_queries.read_ratings(spark, sf0001, quarantine_dir=f"{tmp_dir}/bad")
    bad = spark.read.parquet(f"{tmp_dir}/bad")
    assert bad.columns == ["file", "line_no", "text"]
    assert rows.count() + bad.count() == spark.read.parquet(f"{sf0001}/rating_lines.parquet").count()
