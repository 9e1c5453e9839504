"""Graph queries over the versioned ``links`` table, ``route_requests`` and the edge text lines.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  The SQL
constants state the same results for DuckDB over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairpath.operators import graph_algorithms as G
from pairpath.operators import graph_structure, route_upkeep
from pairpath.operators import links as L
from pairpath.operators import paths as P
from pairpath.session import scratch_dir
from pairpath.sources import text_lines
from pairpath.sources.tables import read_table

DEFAULT_SOURCE = "N0"


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "links")


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.edges(L.current_links(_links(spark, tables_dir)))


CURRENT_LINKS_SQL = """
SELECT src, dst, weight, changed_at, link_id FROM (
  SELECT *, row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, link_id DESC) AS rn FROM links)
WHERE rn = 1 AND weight IS NOT NULL
"""

GRAPH_VERTICES_SQL = f"""
WITH e AS ({CURRENT_LINKS_SQL}) SELECT src AS node FROM e UNION SELECT dst FROM e
"""

VERTEX_COUNT_SQL = f"SELECT count(*) AS n_nodes FROM ({GRAPH_VERTICES_SQL})"

ADJACENCY_LISTS_SQL = f"""
WITH e AS ({CURRENT_LINKS_SQL})
SELECT src, map_from_entries(list(struct_pack(k := dst, v := weight) ORDER BY dst)) AS neighbors FROM e GROUP BY src
"""

NODE_DEGREES_SQL = f"""
WITH e AS ({CURRENT_LINKS_SQL}),
ends AS (SELECT src AS node, 1 AS o, 0 AS i, CAST(weight AS BIGINT) AS w FROM e
         UNION ALL SELECT dst, 0, 1, 0 FROM e)
SELECT node, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree, sum(w)::BIGINT AS out_weight
FROM ends GROUP BY node
"""

EDGE_QUALITY_REPORT_SQL = """
WITH d AS (
  SELECT src, dst, weight, row_number() OVER w AS rn, count(*) OVER (PARTITION BY src, dst) AS n_rows,
         count(*) OVER (PARTITION BY src, dst, changed_at) AS n_at,
         max(changed_at) OVER (PARTITION BY src, dst) AS top, changed_at
  FROM links WINDOW w AS (PARTITION BY src, dst ORDER BY changed_at DESC, link_id DESC)),
p AS (SELECT * FROM d WHERE rn = 1)
SELECT 'current_links' AS "check", count(*) FILTER (WHERE weight IS NOT NULL) AS n FROM p
UNION ALL SELECT 'removed_links', count(*) FILTER (WHERE weight IS NULL) FROM p
UNION ALL SELECT 'multi_version_links', count(*) FILTER (WHERE n_rows > 1) FROM p
UNION ALL SELECT 'tied_versions', count(*) FILTER (WHERE n_at > 1) FROM p
UNION ALL SELECT 'self_loops', count(*) FILTER (WHERE weight IS NOT NULL AND src = dst) FROM p
UNION ALL SELECT 'zero_weight', count(*) FILTER (WHERE weight = 0) FROM p
UNION ALL SELECT 'negative_weight', count(*) FILTER (WHERE weight < 0) FROM p
UNION ALL SELECT 'weight_over_1e9', count(*) FILTER (WHERE weight > 1000000000) FROM p
"""

_SEARCH_SQL = """
WITH RECURSIVE e AS ({links}),
v AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
state(k, node, dist, hops, path, changed) AS (
  SELECT 0, node, CAST(0 AS BIGINT), 0, [node], true FROM v WHERE node = '{source}'
  UNION ALL
  SELECT k + 1, node, dist, hops, path, changed FROM (
    SELECT k, node, dist, hops, path, false AS changed FROM state
    UNION ALL
    SELECT k, e.dst, dist + e.weight, hops + 1, list_append(path, e.dst), true
    FROM state s JOIN e ON e.src = s.node WHERE s.changed)
  WHERE EXISTS (SELECT 1 FROM state WHERE changed) AND k < {cap}
  QUALIFY row_number() OVER (PARTITION BY node ORDER BY dist, hops, path, changed) = 1),
best AS (SELECT * FROM state WHERE k = (SELECT max(k) FROM state))
"""

SHORTEST_PATHS_SQL = _SEARCH_SQL.format(
    links=CURRENT_LINKS_SQL, source=DEFAULT_SOURCE, cap="(SELECT count(*) - 1 FROM v)") + """
SELECT v.node, coalesce(b.dist, -1) AS distance, coalesce(b.path, []::VARCHAR[]) AS path
FROM v LEFT JOIN best b USING (node) WHERE v.node <> 'N0'
"""

HOP_LIMITED_PATHS_SQL = _SEARCH_SQL.format(links=CURRENT_LINKS_SQL, source=DEFAULT_SOURCE, cap="3") + """
SELECT node, dist AS distance, hops, path FROM best
"""

BFS_LEVELS_SQL = f"""
WITH RECURSIVE e AS ({CURRENT_LINKS_SQL}),
v AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
r(node, level) AS (
  SELECT node, 0 FROM v WHERE node = 'N0'
  UNION
  SELECT e.dst, r.level + 1 FROM r JOIN e ON e.src = r.node WHERE r.level < (SELECT count(*) FROM v))
SELECT node, CAST(min(level) AS INTEGER) AS level FROM r GROUP BY node
"""

ROUTE_LINK_USAGE_SQL = _SEARCH_SQL.format(
    links=CURRENT_LINKS_SQL, source=DEFAULT_SOURCE, cap="(SELECT count(*) - 1 FROM v)") + """
SELECT src, dst, count(*) AS n_routes FROM (
  SELECT DISTINCT node, path[i] AS src, path[i + 1] AS dst FROM best, range(1, len(path)) AS t(i) WHERE node <> 'N0')
GROUP BY 1, 2
"""

_EDGE_LINE_FIELDS = """
SELECT file, line_no, value, string_split(value, ',') AS f,
       len(string_split(value, ',')) >= 3 AND regexp_full_match(string_split(value, ',')[3], '[+-]?[0-9]+')
       AND TRY_CAST(string_split(value, ',')[3] AS INTEGER) IS NOT NULL AS ok
FROM edge_lines
"""

READ_EDGES_SQL = f"""
SELECT file, line_no, f[1] AS src, f[2] AS dst, CAST(f[3] AS INTEGER) AS weight FROM ({_EDGE_LINE_FIELDS}) WHERE ok
"""

VALIDATE_EDGE_FILES_SQL = f"""
SELECT file, count(*) AS n_lines, count(*) FILTER (WHERE NOT ok) AS n_malformed,
       min(line_no) FILTER (WHERE NOT ok) AS first_malformed
FROM ({_EDGE_LINE_FIELDS}) GROUP BY file
"""

DEDUP_EDGES_SQL = f"""
SELECT src, dst, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY src, dst ORDER BY file DESC, line_no DESC) AS rn
  FROM ({READ_EDGES_SQL})) WHERE rn = 1
"""


def current_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.current_links(_links(spark, tables_dir))


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.graph_vertices(_edges(spark, tables_dir))


def vertex_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.vertex_count(_edges(spark, tables_dir))


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.adjacency_lists(_edges(spark, tables_dir))


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.node_degrees(_edges(spark, tables_dir))


def edge_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.edge_quality_report(_links(spark, tables_dir))


def shortest_paths(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    return P.shortest_paths(_edges(spark, tables_dir), source)


def hop_limited_paths(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE, k: int = 3) -> DataFrame:
    return P.hop_limited_paths(_edges(spark, tables_dir), source, k)


def bfs_levels(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    return P.bfs_levels(_edges(spark, tables_dir), source)


def multi_source_shortest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "route_requests")
    return P.multi_source_shortest_paths(_edges(spark, tables_dir), requests)


def point_to_point_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "route_requests")
    return P.point_to_point_routes(_edges(spark, tables_dir), requests)


def backup_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.backup_routes(_edges(spark, tables_dir), read_table(spark, tables_dir, "route_requests"))


def routes_at_request_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.routes_at_request_time(L.link_history(_links(spark, tables_dir)), read_table(spark, tables_dir, "route_requests"))


def route_link_usage(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    routes = P.shortest_paths(_edges(spark, tables_dir), source)
    return P.route_link_usage(routes.where("distance <> -1 OR size(path) > 0"))


def negative_cycle_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "route_requests")
    return P.negative_cycle_check(_edges(spark, tables_dir), requests)


def read_edges(spark: SparkSession, tables_dir: str, strict: bool = False,
               quarantine_dir: str | None = None) -> DataFrame:
    """Typed edge rows of every valid line.  The given edge files hold malformed lines, so the
    registered query reads leniently; ``strict=True`` fails on the first bad line instead."""
    parsed = text_lines.read_edge_lines(read_table(spark, tables_dir, "edge_lines"), strict=strict)
    return text_lines.keep_quarantine(parsed, strict, quarantine_dir)


def validate_edge_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_lines.validate_files(read_table(spark, tables_dir, "edge_lines"), text_lines.EDGE_DELIMITER)


def dedup_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = text_lines.read_edge_lines(read_table(spark, tables_dir, "edge_lines"), strict=False).rows
    return text_lines.last_line_wins(rows, ("src", "dst"), "weight")


WEAKLY_CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS ({CURRENT_LINKS_SQL}),
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
v AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
r(node, other) AS (
  SELECT node, node FROM v
  UNION
  SELECT r.node, u.b FROM r JOIN u ON u.a = r.other)
SELECT node, min(other) AS component FROM r GROUP BY node
"""

PAGERANK_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({CURRENT_LINKS_SQL})),
v AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
n AS (SELECT count(*)::DOUBLE AS n FROM v),
w AS (SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS share FROM e),
it(k, node, y) AS (
  SELECT 0, node, 1.0 / (SELECT n FROM n) FROM v
  UNION ALL
  SELECT s.k + 1, s.node, (1 - 0.85) / (SELECT n FROM n) + 0.85 * coalesce(c.c, 0)
  FROM it s LEFT JOIN (SELECT w.dst, sum(t.y * w.share) AS c FROM it t JOIN w ON w.src = t.node GROUP BY w.dst) c
    ON c.dst = s.node
  WHERE s.k < 300)
SELECT node, y / sum(y) OVER () AS rank FROM it WHERE k = 300
"""


def weakly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.weakly_connected_components(_edges(spark, tables_dir))


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.pagerank(_edges(spark, tables_dir), damping=0.85)


def approx_neighborhood_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.approx_neighborhood_size(_edges(spark, tables_dir))


_COMPONENTS_SQL = """
WITH RECURSIVE e AS ({edges}),
r(node, other) AS (
  SELECT src, src FROM e UNION SELECT dst, dst FROM e
  UNION
  SELECT r.node, e.dst FROM r JOIN e ON e.src = r.other)
SELECT there.node, min(there.other) AS component
FROM r there JOIN r back ON back.node = there.other AND back.other = there.node GROUP BY there.node
"""

STRONGLY_CONNECTED_COMPONENTS_SQL = _COMPONENTS_SQL.format(edges=CURRENT_LINKS_SQL)

STRONGLY_CONNECTED_COMPONENTS_FROM_FILES_SQL = _COMPONENTS_SQL.format(edges=READ_EDGES_SQL)

LINK_HISTORY_SQL = """
WITH v AS (SELECT * FROM links QUALIFY row_number() OVER (PARTITION BY src, dst, changed_at ORDER BY link_id DESC) = 1),
c AS (SELECT * FROM v QUALIFY weight IS DISTINCT FROM lag(weight) OVER (PARTITION BY src, dst ORDER BY changed_at)),
p AS (SELECT *, lead(changed_at) OVER (PARTITION BY src, dst ORDER BY changed_at) AS valid_to FROM c)
SELECT src, dst, changed_at AS valid_from, valid_to, weight FROM p WHERE weight IS NOT NULL
"""

ROUTE_REQUESTS_REPORT_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL})
SELECT request_id, source, target, NOT EXISTS (SELECT 1 FROM v WHERE node = source) AS unknown_source,
       target IS NOT NULL AND NOT EXISTS (SELECT 1 FROM v WHERE node = target) AS unknown_target
FROM route_requests
"""


def strongly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.strongly_connected_components(_edges(spark, tables_dir))


def strongly_connected_components_from_files(spark: SparkSession, tables_dir: str, strict: bool = False,
                                             quarantine_dir: str | None = None) -> DataFrame:
    """Components of the graph in the edge text files; malformed lines are set aside, or fail the job if ``strict``."""
    return G.strongly_connected_components(read_edges(spark, tables_dir, strict, quarantine_dir))


def link_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.link_history(_links(spark, tables_dir))


def route_requests_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.route_requests_report(read_table(spark, tables_dir, "route_requests"), _edges(spark, tables_dir))


def shortest_paths_incremental(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE,
                               store_dir: str | None = None) -> DataFrame:
    store_dir = store_dir or scratch_dir(spark, "shortest_paths_incremental")
    return route_upkeep.shortest_paths_incremental(_links(spark, tables_dir), source, store_dir)


TRIANGLE_COUNTS_SQL = f"""
WITH e AS ({CURRENT_LINKS_SQL}),
u AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
t AS (SELECT x.a AS node, count(*) // 2 AS n FROM u x JOIN u y ON y.a = x.b JOIN u z ON z.a = y.b AND z.b = x.a GROUP BY 1)
SELECT v.node, coalesce(t.n, 0)::BIGINT AS n_triangles FROM ({GRAPH_VERTICES_SQL}) v LEFT JOIN t USING (node)
"""


def critical_nodes(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    return graph_structure.critical_nodes(_edges(spark, tables_dir), source)


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_structure.core_numbers(_edges(spark, tables_dir))


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_structure.triangle_counts(_edges(spark, tables_dir))


def minimum_spanning_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_structure.minimum_spanning_forest(_edges(spark, tables_dir))
