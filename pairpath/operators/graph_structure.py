"""How the links hold the graph together: critical nodes, cores, triangles and the cheapest connecting links.

Every round of these algorithms is stored before the next one starts, so
plans stay small and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairpath.functions.iteration import RoundTables
from pairpath.functions.ranking import stored
from pairpath.operators.links import graph_vertices
from pairpath.operators.paths import hop_limited_paths
from pairpath.session import scratch_dir

CORE_SCHEMA = T.StructType([
    T.StructField("node", T.StringType()), T.StructField("core", T.LongType()), T.StructField("changed", T.BooleanType()),
])


def neighbours(edge_df: DataFrame) -> DataFrame:
    """``(a, b)`` for every two different nodes with a link in either direction, both ways round."""
    return edge_df.select(F.explode(F.array(
        F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
        F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))).alias("e")).select("e.*").where("a <> b").distinct()


def critical_nodes(edge_df: DataFrame, source: str) -> DataFrame:
    """``(node, n_cut_off)``: nodes without which ``source`` no longer reaches that many other nodes.

    Only nodes on the one known route to a node can be critical for it. Such a
    pair is refuted by a link into the node from one whose own route lacks the
    critical node, and from there along further links. Each round follows only
    the pairs refuted in the last one; the pairs that remain are the answer.
    """
    links = edge_df.select(F.col("src").alias("a"), F.col("dst").alias("b")).where("a <> b").distinct()
    unit = links.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(1).alias("weight"))
    routes = stored(hop_limited_paths(unit, source, None).select("node", "path"), "critical_nodes")
    links = stored(links.join(routes.select(F.col("node").alias("a")), "a"), "critical_nodes")
    before = routes.where("size(path) > 2").select("node", F.explode(F.slice("path", 2, F.size("path") - 2)).alias("via"))
    pairs = stored(before, "critical_nodes")

    passed = pairs.unionByName(routes.select("node", F.col("node").alias("via")))  # a node is on its own way
    into = links.join(pairs, F.col("b") == F.col("node")).select("a", "node", "via")
    refuted = into.join(passed.toDF("a", "via"), ["a", "via"], "left_anti").select("node", "via").distinct()
    refuted = stored(refuted, "critical_nodes")
    while not refuted.isEmpty():
        pairs = stored(pairs.join(refuted, ["node", "via"], "left_anti"), "critical_nodes")
        onward = refuted.join(links, F.col("node") == F.col("a")).select(F.col("b").alias("node"), "via").distinct()
        refuted = stored(pairs.join(onward, ["node", "via"], "left_semi"), "critical_nodes")
    return pairs.groupBy(F.col("via").alias("node")).agg(F.count(F.lit(1)).alias("n_cut_off"))


def core_numbers(edge_df: DataFrame) -> DataFrame:
    """``(node, core)``: the greatest k for which the node is in a set whose nodes have k neighbours each within it.

    Every node starts with its number of neighbours. It then lowers its number
    to the greatest k for which k neighbours have at least k, until nothing
    changes. After the first round only nodes with a neighbour that has just
    fallen below them are looked at. Neighbours are counted per number before
    they are put in order, so a hub's neighbours never meet in one task. The
    links are dealt out once; the numbers go to them, never by way of the driver.
    """
    spark = edge_df.sparkSession
    near = neighbours(edge_df).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "a").persist()
    falling = Window.partitionBy("a").orderBy(F.desc("k"))
    rounds, k = RoundTables(spark, scratch_dir(spark, "core_numbers"), CORE_SCHEMA), 0
    state = rounds.save(0, near.groupBy(F.col("a").alias("node")).agg(
        F.count(F.lit(1)).alias("core"), F.lit(True).alias("changed")))
    while rounds.flagged_bytes(k) > 0:
        cores = lambda node, core: state.select(F.col("node").alias(node), F.col("core").alias(core)).hint("shuffle_hash")
        fallen = state.where("changed").select(F.col("node").alias("a"), F.col("core").alias("k")).hint("shuffle_hash")
        told = near.join(fallen, "a").groupBy("b").agg(F.min("k").alias("k")).join(cores("b", "own"), "b").where(
            "k < own").select(F.col("b").alias("a"), "own")
        counted = near.join(told.hint("shuffle_hash"), "a").join(cores("b", "other"), "b").groupBy(
            "a", "own", F.least("own", "other").alias("k")).agg(F.count(F.lit(1)).alias("n"))
        reached = counted.withColumn("at_least", F.sum("n").over(falling)).groupBy("a", "own").agg(
            F.max(F.least("k", "at_least")).alias("core")).where("core < own")
        lower = reached.select(F.col("a").alias("node"), F.col("core").alias("lower")).hint("shuffle_hash")
        k += 1
        state = rounds.save(k, state.join(lower, "node", "left").select(
            "node", F.coalesce("lower", "core").alias("core"), F.col("lower").isNotNull().alias("changed")))
        rounds.drop(k - 1)
    near.unpersist()
    return graph_vertices(edge_df).join(state.select("node", "core"), "node", "left").select(
        "node", F.coalesce("core", F.lit(0).cast("long")).alias("core"))


def triangle_counts(edge_df: DataFrame) -> DataFrame:
    """``(node, n_triangles)``: pairs of the node's neighbours that are neighbours themselves.

    Each pair of neighbours points from the one with fewer neighbours to the
    other. A node then points to few others, a hub too, and each triangle is
    found once, from its corner that points to both others.
    """
    near = stored(neighbours(edge_df), "triangle_counts")
    degree = near.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    ranked = near.join(degree.toDF("a", "n_a"), "a").join(degree.toDF("b", "n_b"), "b").select(
        F.struct(F.col("n_a").alias("n"), F.col("a").alias("name")).alias("a"),
        F.struct(F.col("n_b").alias("n"), F.col("b").alias("name")).alias("b")).where("a < b")
    arrows = stored(ranked, "triangle_counts")
    corners = arrows.join(arrows.select("a", F.col("b").alias("c")), "a").where("b < c")
    closed = corners.join(arrows.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"], "left_semi")
    counts = closed.select(F.explode(F.array("a.name", "b.name", "c.name")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("n_triangles"))
    return graph_vertices(edge_df).join(counts, "node", "left").select(
        "node", F.coalesce("n_triangles", F.lit(0).cast("long")).alias("n_triangles"))


def _tops(parents: DataFrame) -> DataFrame:
    """``(part, top)`` from ``(part, parent)`` without circles; each round looks twice as far up."""
    parents = stored(parents.select("part", F.col("parent").alias("top")), "spanning_forest")
    while True:
        above = parents.select(F.col("part").alias("top"), F.col("top").alias("next"))
        after = stored(parents.join(above, "top").select("part", "top", "next"), "spanning_forest")
        parents = after.select("part", F.col("next").alias("top"))
        if after.where("top <> next").isEmpty():
            return parents


def minimum_spanning_forest(edge_df: DataFrame) -> DataFrame:
    """``(node1, node2, weight)``: the cheapest links that connect all nodes that any links connect.

    In each round every connected part takes its least link to another part,
    by weight, then names, and parts that are so linked become one. The order
    leaves no ties, so the links taken never close a circle. At least half of
    the linked parts vanish in each round.
    """
    ends = edge_df.where("src <> dst").groupBy(F.least("src", "dst").alias("node1"), F.greatest("src", "dst").alias("node2"))
    left = ends.agg(F.min("weight").alias("weight")).select(
        F.struct("weight", "node1", "node2").alias("link"), F.col("node1").alias("p"), F.col("node2").alias("q"))
    left = stored(left, "spanning_forest")
    forest = left.select("link").limit(0)
    while not left.isEmpty():
        both = left.unionByName(left.select("link", F.col("q").alias("p"), F.col("p").alias("q")))
        least = both.groupBy(F.col("p").alias("part")).agg(F.min(F.struct("link", F.col("q").alias("parent"))).alias("m"))
        least = stored(least.select("part", "m.*"), "spanning_forest")
        forest = forest.unionByName(least.select("link").distinct())
        # Two parts that took the same link point at each other; the lesser of them becomes the top.
        back = least.select(F.col("part").alias("parent"), F.col("parent").alias("of_parent"))
        parents = least.join(back, "parent").select("part", F.when(
            (F.col("of_parent") == F.col("part")) & (F.col("part") < F.col("parent")), F.col("part")).otherwise(F.col("parent")).alias("parent"))
        tops = _tops(parents)
        left = left.join(tops.toDF("p", "p_top"), "p").join(tops.toDF("q", "q_top"), "q").where("p_top <> q_top")
        # Of several links between two parts only the least can be needed.
        left = left.groupBy(F.least("p_top", "q_top").alias("p"), F.greatest("p_top", "q_top").alias("q")).agg(F.min("link").alias("link"))
        left = stored(left.select("link", "p", "q"), "spanning_forest")
    return forest.select("link.node1", "link.node2", "link.weight")
