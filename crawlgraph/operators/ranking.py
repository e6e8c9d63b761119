"""Iterative graph jobs over the link graph: PageRank, connected components and
hop distance from a seed site.

Each pass is a join of the (hash-partitioned, checkpointed) edge table with
the current node values and an aggregation on the destination; lineage is
cut with ``checkpoint()`` in the shared checkpoint folder every pass, so a
lost executor only recomputes the last pass and plans stay small. Edges and node
values keep their partitioning across passes, so only partial sums are
shuffled. Convergence checks are single-row aggregates.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.operators.components import connected_components
from crawlgraph.operators.joins import HOT_ROWS, MAX_HOT_KEYS, join_unique
from crawlgraph.session import cut_lineage, row_bound, session_with, stored

DAMPING = 0.85

#: Edges that one task of a pass sorts in memory.
TASK_EDGES = 250_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _for_passes(edges: DataFrame) -> DataFrame:
    """``edges``, stored and read in a session whose checkpoints remember how their rows are partitioned.

    With adaptive execution they do not, and every pass would shuffle all edges
    again. As nothing merges small partitions then, their number follows that of the edges.
    """
    spark = edges.sparkSession
    session = session_with(spark, {"spark.sql.adaptive.enabled": "false"})
    out = stored(edges, session=session)
    tasks = max(spark.sparkContext.defaultParallelism, -(-out.count() // TASK_EDGES))
    session.conf.set("spark.sql.shuffle.partitions", str(tasks))
    return out


def _split_hubs(edges: DataFrame, key: str, parts: int, hot_rows: int | None):
    """Split edges by whether ``key`` is a hub (at least ``hot_rows`` edges).

    Degrees do not change between passes, so hubs are found once. Hub edges
    stay spread over all tasks and are joined to a broadcast of the hubs'
    values each pass; all other edges are hash-partitioned by ``key`` once, so
    their join with node values needs no shuffle of the edges. Returns
    ``(hubs, hub_edges, other_edges)``; ``hubs`` is None when there are none.
    """
    hubs = None
    if hot_rows is not None:
        counted = edges.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= hot_rows)
        if row_bound(counted, MAX_HOT_KEYS) not in (None, 0):
            hubs = F.broadcast(cut_lineage(counted.select(key)))
    if hubs is None:
        return None, None, cut_lineage(edges.repartition(parts, key))
    return (hubs, cut_lineage(edges.join(hubs, key, "left_semi")),
            cut_lineage(edges.join(hubs, key, "left_anti").repartition(parts, key)))


def _join_values(hubs, hub_edges, other_edges, values: DataFrame, key: str) -> DataFrame:
    """Edges joined with per-node values on ``key`` (hub values by broadcast).

    Both sides are partitioned by node already. A broadcast in each pass would add
    up to many times the graph's size at the driver.
    """
    joined = other_edges.join(values.hint("merge"), key)
    if hubs is None:
        return joined
    hub_values = F.broadcast(values.join(hubs, key, "left_semi"))
    return joined.unionByName(hub_edges.join(hub_values, key))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = DAMPING,
             rel_error: float = 1e-5, hot_rows: int | None = HOT_ROWS) -> DataFrame:
    """PageRank ``(node, rank)`` of a graph given as distinct ``(src, dst)`` edges of weight 1.

    Solves ``r(v) = (1 - d)/N + d * (sum over u->v of r(u)/out(u) + dangling/N)``
    where ``dangling`` is the rank held by nodes without out-edges; ranks sum
    to 1. The iteration contracts by ``d`` in L1, so after a pass that changed
    the ranks by ``delta`` (L1) every rank is within ``d/(1-d) * delta`` of the
    solution; passes stop once that is below ``rel_error`` times the smallest
    possible rank ``(1-d)/N``, which bounds every rank's relative error.
    """
    # The input is computed once and stored; everything below reads it.
    named = stored(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())
    # The passes know nodes by number, as names such as urls are many times longer than ranks.
    names = stored(named.select(F.col("src").alias("name")).union(named.select("dst")).distinct()
                   .select("name", F.monotonically_increasing_id().alias("node")))
    n = names.count()
    if n == 0:
        return names.select(F.col("name").alias("node"), F.lit(0.0).alias("rank"))
    numbered = join_unique(join_unique(named, names.toDF("src", "from"), "src"), names.toDF("dst", "to"), "dst")
    e = _for_passes(numbered.select(F.col("from").alias("src"), F.col("to").alias("dst")))
    parts = _partitions(e)
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("out")).hint("merge")
    hubs, hub_edges, weighted = _split_hubs(
        e.join(out_deg, "src").select("src", "dst", (1.0 / F.col("out")).alias("w")), "src", parts, hot_rows)
    base = (1.0 - damping) / n
    ranks = cut_lineage(
        stored(names.select("node"), session=e.sparkSession)
        .join(out_deg.select(F.col("src").alias("node"), F.lit(True).alias("has_out")).hint("merge"), "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank"))
        .repartition(parts, "node"))
    # Rank held by nodes without out-edges, spread evenly; it is computed in the
    # same small aggregate that measures each pass's change.
    dangling = ranks.agg(F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))).first()[0]
    while True:
        contrib = (_join_values(hubs, hub_edges, weighted, ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        new_rank = F.lit(base) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling / n))
        updated = cut_lineage(
            ranks.join(contrib.withColumnRenamed("dst", "node").hint("merge"), "node", "left")
            .select("node", "has_out", new_rank.alias("rank"),
                    F.abs(new_rank - F.col("rank")).alias("delta")))
        ranks = updated.select("node", "has_out", "rank")
        stats = updated.agg(F.sum("delta"),
                            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))).first()
        change, dangling = stats[0] or 0.0, stats[1]
        if damping / (1.0 - damping) * change <= rel_error * (1.0 - damping) / n:
            break
    ranks = stored(ranks.select("node", "rank"), session=edges.sparkSession)
    return ranks.join(names, "node").select(F.col("name").alias("node"), "rank")


def hop_distances(edges: DataFrame, seeds: DataFrame, src: str = "src", dst: str = "dst",
                  hot_rows: int | None = HOT_ROWS) -> DataFrame:
    """``(node, hops)``: fewest edges from any seed (hops 0) to each reachable node.

    Breadth-first: each pass expands the frontier along edges and drops nodes
    already reached; it stops when the frontier is empty. Each level is
    checkpointed, and the result is the union of the levels.
    """
    # The input is computed once and stored; everything below reads it.
    links = _for_passes(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct())
    hubs, hub_edges, e = _split_hubs(links, "src", _partitions(links), hot_rows)
    frontier = stored(seeds.select(F.col(seeds.columns[0]).alias("node")).distinct()
                      .select("node", F.lit(0).alias("hops")), session=links.sparkSession)
    levels = [frontier]
    for h in itertools.count(1):
        reached = levels[0].select("node")
        for lvl in levels[1:]:
            reached = reached.union(lvl.select("node"))
        nxt = cut_lineage(_join_values(hubs, hub_edges, e, frontier.select(F.col("node").alias("src")), "src")
                          .select(F.col("dst").alias("node")).distinct()
                          .join(reached, "node", "left_anti")
                          .select("node", F.lit(h).alias("hops")))
        if nxt.limit(1).count() == 0:
            break
        levels.append(nxt)
        frontier = nxt
    out = levels[0]
    for lvl in levels[1:]:
        out = out.union(lvl)
    return stored(out.select("node", F.col("hops").cast("int").alias("hops")), session=edges.sparkSession)


# -- link-graph views -------------------------------------------------------------

def page_rank(link_graph: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of every page of the inter-domain link graph."""
    return pagerank(link_graph, "src", "dest", damping).select(F.col("node").alias("url"), "rank")


def domain_rank(link_graph: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank over distinct domain-to-domain links."""
    return pagerank(link_graph, "src_domain", "dest_domain", damping).select(F.col("node").alias("domain"), "rank")


def host_rank(link_graph: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank over distinct host-to-host links."""
    return pagerank(link_graph, "src_host", "dest_host", damping).select(F.col("node").alias("host"), "rank")


def domain_components(link_graph: DataFrame) -> DataFrame:
    """Connected groups of domains: the least domain of the group and its size."""
    comp = connected_components(link_graph, "src_domain", "dest_domain")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("domain"), "component", "size")


def host_components(link_graph: DataFrame) -> DataFrame:
    """Connected groups of hosts: the least host of the group and its size."""
    comp = connected_components(link_graph, "src_host", "dest_host")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("host"), "component", "size")


def link_distance_from_seed(link_graph: DataFrame, seed_domain: str = "valtoria.test") -> DataFrame:
    """Fewest link hops from the seed domain's linking pages to every reachable page."""
    seeds = link_graph.where(F.col("src_domain") == seed_domain).select(F.col("src").alias("node"))
    return hop_distances(link_graph, seeds, "src", "dest").select(F.col("node").alias("url"), "hops")
