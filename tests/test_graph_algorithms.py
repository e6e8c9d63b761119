"""PageRank, components and hop distances against brute-force Python on the driver."""

from __future__ import annotations

from collections import deque

import numpy as np
import pytest

from crawlgraph.operators import ranking as rk
from crawlgraph.plans import jobs


def _pagerank_exact(edges, d=0.85):
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for u, _ in edges:
        out[idx[u]] += 1
    m = np.zeros((n, n))
    for u, v in edges:
        m[idx[v], idx[u]] += 1.0 / out[idx[u]]
    dangling = (out == 0).astype(float)
    # Solve r = (1-d)/N + d (M r + (dangling . r)/N) directly.
    a = np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n)
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return {node: r[i] for node, i in idx.items()}


def _check_ranks(got, want):
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-4 * v, k


def test_pagerank_small_graph_with_dangling_nodes(spark):
    # A made-up graph: a cycle, a dangling node and a node only linked to.
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("e", "a"), ("d", "f")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.rank for r in rk.pagerank(df).collect()}
    _check_ranks(got, _pagerank_exact(edges))


def test_passes_join_edges_and_ranks_where_they_lie(spark):
    # A made-up ring of links.
    edges = spark.createDataFrame([(f"n{i}", f"n{(i + 1) % 20}") for i in range(20)], "src string, dst string")
    links = rk._for_passes(edges)
    parts = rk._partitions(links)
    kept = rk._split_hubs(links, "src", parts, None)[2]
    values = rk.cut_lineage(links.select("src").repartition(parts, "src"))
    joined = rk._join_values(None, None, kept, values, "src")
    assert joined.count() == 20
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("kind", ["page", "domain", "host"])
def test_link_graph_ranks(spark, sf001, kind):
    lg = jobs._link_graph(spark, sf001).collect()
    cols = {"page": ("src", "dest"), "domain": ("src_domain", "dest_domain"), "host": ("src_host", "dest_host")}[kind]
    edges = sorted({(r[cols[0]], r[cols[1]]) for r in lg})
    fn = {"page": jobs.page_rank, "domain": jobs.domain_rank, "host": jobs.host_rank}[kind]
    got = {r[0]: r[1] for r in fn(spark, sf001).collect()}
    _check_ranks(got, _pagerank_exact(edges))


def test_domain_components_match_union_find(spark, odd):
    lg = jobs._link_graph(spark, odd).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in lg:
        a, b = find(r.src_domain), find(r.dest_domain)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.domain: (r.component, r.size) for r in jobs.domain_components(spark, odd).collect()}
    assert got == want


def test_chain_components_converge(spark):
    # A long made-up chain checks that passes continue until nothing changes.
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in rk.connected_components(df).collect()}
    assert set(got.values()) == {"n000"} and len(got) == 41


def test_hop_distances_match_bfs(spark, odd):
    lg = jobs._link_graph(spark, odd).collect()
    adj = {}
    for r in lg:
        adj.setdefault(r.src, []).append(r.dest)
    seeds = {r.src for r in lg if r.src_domain == "valtoria.test"}
    dist = {s: 0 for s in seeds}
    queue = deque(seeds)
    while queue:
        u = queue.popleft()
        for v in adj.get(u, []):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = {r.url: r.hops for r in jobs.link_distance_from_seed(spark, odd).collect()}
    assert got == dist


def test_long_falling_chain_converges_in_few_passes(spark, monkeypatch):
    # Made-up chain of 1,600 links whose names fall towards the end that is not the least one.
    from crawlgraph.operators import components
    passes, one = [], components._stars
    monkeypatch.setattr(components, "_stars", lambda edges: passes.append(1) or one(edges))
    nodes = ["n00000", *(f"n{i:05d}" for i in range(1600, 0, -1))]
    df = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a string, b string")
    got = rk.connected_components(df).collect()
    assert len(got) == 1601 and {r.component for r in got} == {"n00000"} and len(passes) <= 16


def test_components_of_star_and_chain(spark):
    edges = [("hub", f"s{i:02d}") for i in range(30)] + [(f"c{i}", f"c{i + 1}") for i in range(12)]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in rk.connected_components(df).collect()}
    assert all(got[f"s{i:02d}"] == "hub" for i in range(30)) and got["hub"] == "hub"
    assert all(got[f"c{i}"] == "c0" for i in range(13))


def test_hub_split_gives_the_same_results(spark, odd):
    lg = jobs._link_graph(spark, odd)
    edges = sorted({(r.src, r.dest) for r in lg.collect()})
    got = {r.node: r.rank for r in rk.pagerank(lg, "src", "dest", hot_rows=3).collect()}
    _check_ranks(got, _pagerank_exact(edges))


def test_hop_distances_with_hub_split(spark, odd):
    lg = jobs._link_graph(spark, odd)
    seeds = lg.where("src_domain = 'valtoria.test'").select("src")
    plain = {r.node: r.hops for r in rk.hop_distances(lg, seeds, "src", "dest").collect()}
    split = {r.node: r.hops for r in rk.hop_distances(lg, seeds, "src", "dest", hot_rows=3).collect()}
    assert plain == split and plain


def test_host_components_match_union_find(spark, odd):
    lg = jobs._link_graph(spark, odd).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in lg:
        a, b = find(r.src_host), find(r.dest_host)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.host: (r.component, r.size) for r in jobs.host_components(spark, odd).collect()}
    assert got == want
