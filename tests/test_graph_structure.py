"""Graph structure on small random graphs, hubs included, against plain Python."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from pairpath.operators import graph_structure as G


def _graph(spark, seed):
    """Random links with a hub, a chain, self-loops and links in both directions."""
    rng = random.Random(seed)
    edges = {(f"N{rng.randrange(16)}", f"N{rng.randrange(16)}"): rng.randint(-2, 5) for _ in range(28)}
    edges |= {("N0", f"N{i}"): rng.randint(0, 3) for i in range(0, 12, 3)} | {(f"N{i}", f"N{i + 1}"): 1 for i in range(16, 22)}
    edges |= {("N3", "N16"): 2, ("N30", "N30"): 1, ("N31", "N32"): 4}
    return edges, spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "src string, dst string, weight int")


def _reached(edges, source, without=None):
    seen, todo = {source}, [source]
    while todo:
        a = todo.pop()
        new = {b for x, b in edges if x == a and b != without} - seen
        seen |= new
        todo += new
    return seen


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_critical_nodes_match_deleting_each_node(spark, seed):
    edges, df = _graph(spark, seed)
    everything = _reached(edges, "N0")
    want = {v: len(everything - _reached(edges, "N0", v)) - 1 for v in everything - {"N0"}}
    assert {r.node: r.n_cut_off for r in G.critical_nodes(df, "N0").collect()} == {v: n for v, n in want.items() if n}


def test_unknown_source_has_no_critical_nodes(spark):
    assert G.critical_nodes(_graph(spark, 1)[1], "elsewhere").collect() == []


@pytest.mark.parametrize("seed", [4, 5])
def test_cores_triangles_and_forest(spark, seed):
    edges, df = _graph(spark, seed)
    nodes = {n for e in edges for n in e}
    near = {n: {b if a == n else a for a, b in edges if n in (a, b) and a != b} for n in nodes}

    cores, left = {}, {n: set(x) for n, x in near.items()}
    for k in range(len(nodes)):
        while low := [n for n in left if len(left[n]) <= k]:
            for n in low:
                cores[n] = k
                for m in left.pop(n):
                    if m in left:
                        left[m].discard(n)
    assert {r.node: r.core for r in G.core_numbers(df).collect()} == cores

    triangles = {n: sum(b in near[a] for a, b in combinations(near[n], 2)) for n in nodes}
    assert {r.node: r.n_triangles for r in G.triangle_counts(df).collect()} == triangles

    links, part, forest = {}, {n: n for n in nodes}, set()
    for (a, b), w in edges.items():
        if a != b:
            links[min(a, b), max(a, b)] = min(w, links.get((min(a, b), max(a, b)), w))
    for w, a, b in sorted((w, a, b) for (a, b), w in links.items()):
        if part[a] != part[b]:
            forest.add((a, b, w))
            part = {n: part[a] if p == part[b] else p for n, p in part.items()}
    got = [tuple(r) for r in G.minimum_spanning_forest(df).collect()]
    assert len(got) == len(set(got)) and set(got) == forest


def test_core_numbers_never_pass_through_the_driver(spark, monkeypatch):
    plans, save = [], G.RoundTables.save

    def noted(self, k, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return save(self, k, df)

    monkeypatch.setattr(G.RoundTables, "save", noted)
    chain = [(f"n{i}", f"n{i + 1}", 1) for i in range(5)]
    cores = G.core_numbers(spark.createDataFrame([*chain, ("n0", "n2", 1)], "src string, dst string, weight int"))
    assert {r.node: r.core for r in cores.collect()} == {f"n{i}": 2 if i < 3 else 1 for i in range(6)}
    assert len(plans) > 2 and not any("Broadcast" in p for p in plans)
