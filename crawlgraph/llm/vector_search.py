"""Exact top-k inner-product search with score bounds (MaxScore).

A vector's components are its terms, and a shard of vectors keeps one posting
list per component. For a query, the best that a list can add to a score is
bounded by its greatest and least values. While a query has a k-th best score,
the lists with the smallest bounds that together cannot lift a new vector past
it are non-essential: only the other, essential lists are traversed. A vector's
non-essential components are probed only if its partial score plus the
remaining bound still reaches the k-th best. Each shard gives its best k, and
the shards' results are merged.

Defined results: vectors that are null or hold null or non-finite components
take no part; shorter vectors count as padded with zeros; equal scores go to
the smaller id; queries with fewer than k candidates return them all; repeated
rows count once, and where an id has several vectors, its best score counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlgraph.llm.corpus import read_table
from crawlgraph.session import ship_package

#: Vectors in a shard, and queries that meet it at a time.
SHARD_ROWS, QUERY_ROWS = 8192, 512


def shard_top_k(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` vectors of one shard for each query: positions of queries, of vectors, and scores.

    ``vectors`` must be in ascending order of ``ids``. All numbers are integers
    held as doubles, exact up to 2**53.
    """
    n = len(ids)
    postings = np.ascontiguousarray(vectors.T)                       # one list per component
    most = np.maximum(queries * postings.max(axis=1), queries * postings.min(axis=1))
    found = ([], [], [])
    # The first vectors are scored in full; they give each query its first k-th best score.
    seen = min(n, max(4 * k, 256))
    scores = queries @ postings[:, :seen]
    scores[query_ids[:, None] == ids[None, :seen]] = -np.inf
    bar = np.partition(scores, seen - k, axis=1)[:, seen - k] if seen > k else np.full(len(queries), -np.inf)
    order = np.argsort(most, axis=1)
    rising = np.cumsum(np.take_along_axis(most, order, axis=1), axis=1)
    # A list is non-essential while the bounds up to it add up to less than the bar.
    skipped = np.zeros_like(most, bool)
    np.put_along_axis(skipped, order, np.logical_and.accumulate(rising < bar[:, None], axis=1), axis=1)
    rest = np.where(skipped, most, 0).sum(axis=1)
    partial = np.where(skipped, 0, queries) @ postings               # traverse the essential lists
    partial[query_ids[:, None] == ids[None, :]] = -np.inf
    for q in range(len(queries)):
        near = np.flatnonzero(partial[q] + rest[q] >= bar[q]) if np.isfinite(bar[q]) \
            else np.flatnonzero(np.isfinite(partial[q]))
        terms = np.flatnonzero(skipped[q])
        score = partial[q, near] + queries[q, terms] @ postings[np.ix_(terms, near)]   # probe the others
        best = np.lexsort((near, -score))[:k]
        found[0].append(np.full(len(best), q))
        found[1].append(near[best])
        found[2].append(score[best])
    return tuple(np.concatenate(x) if x else np.empty(0, int) for x in found)


def _packed(vectors: DataFrame, shards: int, name: str) -> DataFrame:
    """Rows of ``(id, terms)`` dealt into ``shards`` numbered groups by a hash of the id."""
    return vectors.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))


def top_k(vectors: DataFrame, is_query, k: int, id_column: str = "vec_id", vector_column: str = "embedding",
          scale: int = 64) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors of greatest inner product for every query.

    Components become ``floor(scale * x)``. ``is_query`` is a condition on
    ``id``. Queries meet every shard of candidates in blocks, so the work is
    spread over (shards x query blocks) tasks of fixed size.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"),
                          F.transform(vector_column, lambda x: x.cast("double")).alias("x")).where(
        F.col("id").isNotNull() & F.col("x").isNotNull()
        & F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).select(
        "id", F.transform("x", lambda x: F.floor(x * scale).cast("double")).alias("terms")).distinct()
    n = rows.count()
    asked = rows.where(is_query)
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-asked.count() // QUERY_ROWS))
    cell = (F.col("shard") * F.lit(blocks) + F.col("block")).cast("long").alias("cell")
    # Every (shard, block) pair is one cell; both sides are sent to the cells they take part in.
    candidates = _packed(rows, shards, "shard").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = _packed(asked, blocks, "block").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def matrix(terms: pd.Series, width: int) -> np.ndarray:
        out = np.zeros((len(terms), width))
        for row, x in zip(out, terms):
            row[:len(x)] = x
        return out

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(shard):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        shard = shard.sort_values("id", kind="stable")
        width = max(map(len, [*asked["terms"], *shard["terms"], [0]]))
        query_ids, ids = asked["id"].to_numpy(), shard["id"].to_numpy()
        q, v, score = shard_top_k(matrix(asked["terms"], width), query_ids, matrix(shard["terms"], width), ids, k)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[v], "score": score.astype("int64")})

    found = queries.select(cell, "id", "terms").groupBy("cell").cogroup(
        candidates.select(cell, "id", "terms").groupBy("cell")).applyInPandas(
        search, "query_id long, vec_id long, score long").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).cast("int"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 20, every: int = 20) -> DataFrame:
    """For each embedding whose id is divisible by ``every``, the ``k`` others of greatest inner product."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("id") % every == 0, k)
