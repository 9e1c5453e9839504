"""Whole jobs from delimited text lines to sorted text output.

Co-ratings: read ``user::movie::rating`` lines, validate them, keep each
user's last rating per movie, and write every co-rated movie pair with its
raters as ``(item1,item2)<TAB>[(user,r1,r2),...]`` lines sorted by the pair.

Shortest paths: read ``src,dst,weight`` lines, validate them, keep the last of
parallel edges, and write ``node,distance,route`` lines sorted by distance
(unreached nodes as -1 with an empty route), ties by node.

Both can also run in restartable form: the co-rating job stages user profiles
as a typed table and reuses a complete stage after a stop; the shortest-path
job saves its search state after every round and resumes from the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairpath.operators import links as L
from pairpath.operators import paths as P
from pairpath.operators import ratings as R
from pairpath.sources import files, text_lines
from pairpath.sources.sinks import write_sorted_text

PROFILE_STAGE_MARKER = "_STAGE_COMPLETE"


def _ratings_from_lines(lines: DataFrame, strict: bool, quarantine_path: str | None) -> DataFrame:
    parsed = text_lines.read_rating_lines(lines, strict=strict, check_first=strict)
    if not strict and quarantine_path is not None:
        parsed.quarantine.write.mode("overwrite").parquet(quarantine_path)
    return text_lines.last_line_wins(parsed.rows, ("user_id", "movie_id"), "rating")


def co_ratings_from_lines(lines: DataFrame, out_dir: str, strict: bool = True) -> str:
    """Run the co-rating job over text lines and write ``<out_dir>/output``; returns that folder.

    Strict: the first malformed line (least file, then line_no) fails the job
    before anything is written.  Otherwise malformed lines go to
    ``<out_dir>/quarantine`` and are skipped.
    """
    latest = _ratings_from_lines(lines, strict, f"{out_dir}/quarantine")
    co = R.co_ratings(latest)
    out = f"{out_dir}/output"
    write_sorted_text(R.format_co_ratings(co), out, ["item1", "item2"])
    return out


def format_paths(paths: DataFrame) -> DataFrame:
    """Render ``node,distance,route`` with the route joined by '-' (empty when unreached)."""
    return paths.select(F.concat_ws(",", "node", F.col("distance").cast("string"),
                                    F.array_join("path", "-")).alias("value"), "node", "distance")


def shortest_paths_from_lines(lines: DataFrame, out_dir: str, source: str = "N0", strict: bool = True) -> str:
    """Run the shortest-path job over edge lines and write sorted text to ``out_dir``; returns it."""
    parsed = text_lines.read_edge_lines(lines, strict=strict, check_first=strict)
    if not strict:
        parsed.quarantine.write.mode("overwrite").parquet(f"{out_dir}_quarantine")
    edge_df = text_lines.last_line_wins(parsed.rows, ("src", "dst"), "weight")
    paths = P.shortest_paths(edge_df, source)
    write_sorted_text(format_paths(paths), out_dir, ["distance", "node"])
    return out_dir


def co_ratings_staged(lines: DataFrame, work_dir: str, stop_after_stage: bool = False) -> DataFrame:
    """Two-stage co-ratings with restart: stage one writes user profiles, stage two pairs them.

    The stage counts only when its completion marker exists (written after
    Spark committed the files), so a partly written stage is rewritten.  The
    result is materialised under ``work_dir`` and the stage is deleted after
    success.  ``stop_after_stage`` ends the run right after staging, as a stop
    would.
    """
    spark = lines.sparkSession
    stage = f"{work_dir}/profiles"
    marker = f"{work_dir}/{PROFILE_STAGE_MARKER}"
    if not files.exists(spark, marker):
        latest = _ratings_from_lines(lines, strict=False, quarantine_path=None)
        R.user_profiles(latest).write.mode("overwrite").parquet(stage)
        files.write_marker(spark, marker, stage)
    if stop_after_stage:
        return None
    profiles = spark.read.parquet(stage)
    current = profiles.select("user_id", F.explode("ratings").alias("movie_id", "rating"))
    result_dir = f"{work_dir}/result"
    R.co_ratings(current).write.mode("overwrite").parquet(result_dir)
    files.remove_own(spark, marker)
    files.remove_own(spark, stage)
    return spark.read.parquet(result_dir)


def shortest_paths_resumable(edge_df: DataFrame, source: str, state_dir: str,
                             stop_after_round: int | None = None) -> DataFrame:
    """Shortest paths whose search state is written after every round to ``state_dir``.

    Started again with the same ``state_dir``, the search resumes from the last
    complete round and returns exactly the rows of an uninterrupted run.
    ``stop_after_round`` raises after that round, as a stopped run would.
    """
    spark = edge_df.sparkSession
    edges_cached = edge_df.select("src", "dst", "weight").persist()

    def stop(k: int) -> None:
        if stop_after_round is not None and k >= stop_after_round:
            raise InterruptedError(f"stopped after round {k}")

    result = P.search_routes(edges_cached, P.sources_frame(spark, [source]), on_round=stop, folder=state_dir)
    reached = result.walks().select("node", "dist", "path")
    nodes = L.graph_vertices(edges_cached).where(F.col("node") != F.lit(source))
    return nodes.join(reached, "node", "left").select(
        "node", F.coalesce("dist", F.lit(-1).cast("long")).alias("distance"),
        F.coalesce("path", F.array().cast(P.PATH_TYPE)).alias("path"))
