"""The link graph: versioned link rows resolved into links in force, and simple graph views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairpath.functions.dedup import latest_per_key


def latest_link_versions(links: DataFrame) -> DataFrame:
    """Per (src, dst) the deciding version: greatest changed_at, then greatest link_id (removals kept)."""
    return latest_per_key(links, ["src", "dst"], ["changed_at", "link_id"], ["weight", "changed_at", "link_id"])


def current_links(links: DataFrame) -> DataFrame:
    """The links in force: the deciding version of each (src, dst) unless its weight is NULL (removed)."""
    return latest_link_versions(links).where(F.col("weight").isNotNull()).select(
        "src", "dst", "weight", "changed_at", "link_id")


def link_history(links: DataFrame) -> DataFrame:
    """Periods ``[valid_from, valid_to)`` in which a link exists with one weight; an open period has no end.

    Only the versions of one link share a window, after the versions with the
    same time were reduced to the deciding one.
    """
    versions = latest_per_key(links, ["src", "dst", "changed_at"], ["link_id"], ["weight"])
    in_time = Window.partitionBy("src", "dst").orderBy("changed_at")
    changes = versions.withColumn("earlier", F.lag("weight").over(in_time)).where(
        ~F.col("weight").eqNullSafe(F.col("earlier")))
    periods = changes.withColumn("valid_to", F.lead("changed_at").over(in_time))
    return periods.where(F.col("weight").isNotNull()).select(
        "src", "dst", F.col("changed_at").alias("valid_from"), "valid_to", "weight")


def route_requests_report(requests: DataFrame, edge_df: DataFrame) -> DataFrame:
    """Per route request, whether its source or target is no node of the graph; a NULL target asks for every node."""
    asked = requests.select(F.explode(F.array("source", "target")).alias("node")).distinct()
    known = graph_vertices(edge_df).join(asked, "node", "left_semi")
    named = requests.join(known.toDF("s"), F.col("source") == F.col("s"), "left").join(
        known.toDF("t"), F.col("target") == F.col("t"), "left")
    return named.select("request_id", "source", "target", F.col("s").isNull().alias("unknown_source"),
                        (F.col("target").isNotNull() & F.col("t").isNull()).alias("unknown_target"))


def edges(current: DataFrame) -> DataFrame:
    """The ``(src, dst, weight)`` view of current links used by the graph algorithms."""
    return current.select("src", "dst", "weight")


def graph_vertices(edge_df: DataFrame) -> DataFrame:
    """Every distinct name appearing as src or dst of an edge."""
    return edge_df.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def vertex_count(edge_df: DataFrame) -> DataFrame:
    """One row: the number of distinct nodes (0 for an empty graph)."""
    return graph_vertices(edge_df).agg(F.count(F.lit(1)).alias("n_nodes"))


def adjacency_lists(edge_df: DataFrame) -> DataFrame:
    """One row per node with out-edges: ``neighbors`` maps dst to weight."""
    return edge_df.groupBy("src").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("dst", "weight")))).alias("neighbors"))


def node_degrees(edge_df: DataFrame) -> DataFrame:
    """Per endpoint: out-degree, in-degree and total out-weight (64-bit)."""
    ends = edge_df.select(
        F.explode(F.array(
            F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i"),
                     F.col("weight").cast("long").alias("w")),
            F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i"), F.lit(0).cast("long").alias("w")),
        )).alias("e")).select("e.*")
    return ends.groupBy("node").agg(
        F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree"),
        F.sum("w").cast("long").alias("out_weight"))


QUALITY_CHECKS = ("current_links", "removed_links", "multi_version_links", "tied_versions", "self_loops",
                  "zero_weight", "negative_weight", "weight_over_1e9")


def edge_quality_report(links: DataFrame) -> DataFrame:
    """Counts of link pairs per oddity; always all eight checks.

    Rows are first counted per (src, dst, changed_at), then per (src, dst) the
    greatest stamp gives the deciding row and how many rows share it; one
    global aggregate then counts the pairs per check.
    """
    per_stamp = links.groupBy("src", "dst", "changed_at").agg(
        F.count(F.lit(1)).alias("n_at"), F.max(F.struct("link_id", "weight")).alias("w_at"))
    per_pair = per_stamp.groupBy("src", "dst").agg(
        F.sum("n_at").alias("n_rows"),
        F.max(F.struct("changed_at", "n_at", "w_at")).alias("top"),
    ).select("src", "dst", "n_rows", F.col("top.n_at").alias("n_top"), F.col("top.w_at").alias("w"))
    weight = F.col("w.weight")
    live = weight.isNotNull()
    counts = per_pair.agg(
        F.count(F.when(live, 1)).alias("current_links"),
        F.count(F.when(~live, 1)).alias("removed_links"),
        F.count(F.when(F.col("n_rows") > 1, 1)).alias("multi_version_links"),
        F.count(F.when(F.col("n_top") > 1, 1)).alias("tied_versions"),
        F.count(F.when(live & (F.col("src") == F.col("dst")), 1)).alias("self_loops"),
        F.count(F.when(live & (weight == 0), 1)).alias("zero_weight"),
        F.count(F.when(live & (weight < 0), 1)).alias("negative_weight"),
        F.count(F.when(live & (weight > 1_000_000_000), 1)).alias("weight_over_1e9"),
    )
    rows = [F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("n")) for c in QUALITY_CHECKS]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.check", "r.n")
