"""Queries over the exported text lines (``rating_lines``, ``edge_lines``) and the whole text jobs.

The given line tables contain malformed lines, so the registered forms read
leniently (malformed lines quarantined and skipped); every function also takes
``strict=True``, which fails naming a malformed line instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairpath.operators import links as L
from pairpath.operators import rating_stats
from pairpath.plans import graph_queries as graph_sql
from pairpath.plans import rating_queries as rating_sql
from pairpath.plans import file_jobs
from pairpath.session import scratch_dir
from pairpath.sources import text_lines
from pairpath.sources.tables import read_table

_RATING_LINE_FIELDS = """
SELECT file, line_no, value, string_split(value, '::') AS f,
       len(string_split(value, '::')) >= 3 AND regexp_full_match(string_split(value, '::')[3], '[+-]?[0-9]+')
       AND TRY_CAST(string_split(value, '::')[3] AS INTEGER) IS NOT NULL AS ok
FROM rating_lines
"""

READ_RATINGS_SQL = f"""
SELECT file, line_no, f[1] AS user_id, f[2] AS movie_id, CAST(f[3] AS INTEGER) AS rating
FROM ({_RATING_LINE_FIELDS}) WHERE ok
"""

VALIDATE_RATING_FILES_SQL = f"""
SELECT file, count(*) AS n_lines, count(*) FILTER (WHERE NOT ok) AS n_malformed,
       min(line_no) FILTER (WHERE NOT ok) AS first_malformed
FROM ({_RATING_LINE_FIELDS}) GROUP BY file
"""

_LAST_LINE_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY file DESC, line_no DESC) AS rn
  FROM ({READ_RATINGS_SQL})) WHERE rn = 1
"""

CO_RATINGS_RESTART_SQL = f"""
WITH cur AS ({_LAST_LINE_RATINGS_SQL})
SELECT a.movie_id AS item1, b.movie_id AS item2,
       list({{'user_id': a.user_id, 'rating1': a.rating, 'rating2': b.rating}} ORDER BY a.user_id DESC) AS raters
FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2
"""

CO_RATINGS_FROM_FILES_SQL = f"""
WITH cur AS ({_LAST_LINE_RATINGS_SQL})
SELECT '(' || a.movie_id || ',' || b.movie_id || ')' || chr(9) || '[' ||
       string_agg('(' || a.user_id || ',' || a.rating || ',' || b.rating || ')', ',' ORDER BY a.user_id DESC) || ']'
       AS value
FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY a.movie_id, b.movie_id
"""


def read_ratings(spark: SparkSession, tables_dir: str, strict: bool = False,
                 quarantine_dir: str | None = None) -> DataFrame:
    """Typed rating rows of every valid line; malformed lines go to the quarantine table."""
    parsed = text_lines.read_rating_lines(read_table(spark, tables_dir, "rating_lines"), strict=strict)
    return text_lines.keep_quarantine(parsed, strict, quarantine_dir)


def validate_rating_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_lines.validate_files(read_table(spark, tables_dir, "rating_lines"), text_lines.RATING_DELIMITER)


def co_ratings_from_files(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    out_dir = scratch_dir(spark, "co_ratings_from_files")
    out = file_jobs.co_ratings_from_lines(read_table(spark, tables_dir, "rating_lines"), out_dir, strict=strict)
    return spark.read.text(out)


def shortest_paths_from_files(spark: SparkSession, tables_dir: str, source: str = "N0",
                              strict: bool = False) -> DataFrame:
    out_dir = scratch_dir(spark, "shortest_paths_from_files")
    out = file_jobs.shortest_paths_from_lines(read_table(spark, tables_dir, "edge_lines"), f"{out_dir}/paths",
                                              source=source, strict=strict)
    return spark.read.text(out)


def co_ratings_restart(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or scratch_dir(spark, "co_ratings_restart")
    return file_jobs.co_ratings_staged(read_table(spark, tables_dir, "rating_lines"), work_dir)


def shortest_paths_restart(spark: SparkSession, tables_dir: str, source: str = "N0",
                           state_dir: str | None = None) -> DataFrame:
    state_dir = state_dir or scratch_dir(spark, "shortest_paths_restart")
    edge_df = L.edges(L.current_links(read_table(spark, tables_dir, "links")))
    return file_jobs.shortest_paths_resumable(edge_df, source, state_dir)


SHORTEST_PATHS_RESTART_SQL = graph_sql.SHORTEST_PATHS_SQL

RECONCILE_RATINGS_SQL = f"""
SELECT user_id, movie_id,
       CASE WHEN f.rating IS NULL THEN 'file_only' WHEN t.rating IS NULL THEN 'feed_only' ELSE 'different' END AS status,
       f.rating AS feed_rating, t.rating AS file_rating
FROM ({rating_sql.CURRENT_RATINGS_SQL}) f FULL JOIN ({_LAST_LINE_RATINGS_SQL}) t USING (user_id, movie_id)
WHERE f.rating IS DISTINCT FROM t.rating
"""


def reconcile_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating feed held against the exported text files; malformed lines are skipped."""
    lines = text_lines.read_rating_lines(read_table(spark, tables_dir, "rating_lines"), strict=False).rows
    return rating_stats.reconcile_ratings(
        rating_sql.current_ratings(spark, tables_dir),
        text_lines.last_line_wins(lines, ("user_id", "movie_id"), "rating"))
