"""Ranked search in the full-text index.

Only the postings of the queried terms are read: the filter on ``term`` reaches
the Parquet scan, where postings sorted by term let it skip most row groups.
Each task keeps its own best documents of a query before they are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.functions.text import tokens
from crawlgraph.operators.index import POSTINGS_CTES

#: How soon repeated occurrences of a term stop counting, and how much long documents are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def document_lengths(postings: DataFrame) -> DataFrame:
    """``(url, digest, length)``: term occurrences of every document in one field's postings."""
    return postings.groupBy("url", "digest").agg(F.sum("tf").alias("length"))


def search(postings: DataFrame, lengths: DataFrame, queries: list[str], k: int = 100) -> DataFrame:
    """The best ``k`` documents of each query: ``query, rank, url, digest, score``.

    ``postings`` are those of one field, ``lengths`` the result of
    :func:`document_lengths` for them. A document matches if it has any term of
    the query; rare terms count more, and its boost multiplies the score. Equal
    scores, to six decimals, go by url and digest. A query without terms finds nothing.
    """
    spark = postings.sparkSession
    asked = spark.createDataFrame([(query,) for query in dict.fromkeys(queries)], "query string").select(
        "query", F.explode(F.array_distinct(tokens("query"))).alias("term"))
    terms = [row.term for row in asked.select("term").distinct().collect()]
    hits = postings.where(F.col("term").isin(terms)).select("term", "url", "digest", "tf", "boost")
    size = lengths.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")).first()
    held = hits.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weights = asked.join(held, "term").select("query", "term", F.log(1 + (size.n - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("weight"))
    often = F.col("tf") * (SATURATION + 1) / (F.col("tf") + SATURATION * (
        1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(size.mean)))
    # At most one row for each term of a query, so both sides stay small; the parts are added in order of the terms.
    parts = (hits.join(lengths, ["url", "digest"]).withColumn("often", often).join(F.broadcast(weights), "term")
             .groupBy("query", "url", "digest", "boost").agg(F.array_sort(F.collect_list(F.struct("term", (F.col("weight") * F.col("often")).alias("part")))).alias("parts")))
    scored = parts.withColumn("score", F.round(F.col("boost") * F.expr("aggregate(parts, 0D, (sum, p) -> sum + p.part)"), 6))
    ranked = scored.withColumn("rank", F.expr("row_number() over (partition by query order by score desc, url, digest)"))
    return ranked.where(F.col("rank") <= k).select("query", "rank", "url", "digest", "score")


#: The queries that the search job answers.
QUERIES = ("Valtoria news", "page not found")

SEARCH_DOCUMENTS_SQL = POSTINGS_CTES + f""",
c AS (SELECT * FROM postings WHERE field = 'content'),
lengths AS (SELECT url, digest, sum(tf) AS length FROM c GROUP BY url, digest),
size AS (SELECT count(*) AS n, avg(length) AS mean FROM lengths),
held AS (SELECT term, count(*) AS df FROM c GROUP BY term),
asked AS (SELECT DISTINCT query, unnest(string_split(lower(query), ' ')) AS term FROM (VALUES {", ".join(f"('{q}')" for q in QUERIES)}) q(query)),
scored AS (
  SELECT query, url, digest, round(any_value(boost) * sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
  FROM asked JOIN c USING (term) JOIN held USING (term) JOIN lengths USING (url, digest), size GROUP BY query, url, digest)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, url, digest) AS INTEGER) AS rank, url, digest, score
FROM scored QUALIFY rank <= 100
"""
