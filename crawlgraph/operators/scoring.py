"""Inlink counts on captures and the ranking boost derived from them.

The boost is ``1 + max(log10(page), 0) / page_weight + max(log10(domain), 0) /
domain_weight`` with missing counts read as 1, so a capture gets a boost row
only when one of its counts is at least 2 (the table stays sparse).

At scale the page-count join is a shuffle join on ``url`` (the counts grow with
the crawl and are never forced into a broadcast); the domain-count table is
far smaller and AQE broadcasts it when its runtime size allows. Large sites
make ``domain`` a hot key on the capture side, which AQE's skew-join handling
splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.operators.graph import HOST_SQL_PATTERN, LINK_GRAPH_CTES
from crawlgraph.operators.joins import join_unique

PAGE_WEIGHT = 2.0
DOMAIN_WEIGHT = 10.0


def capture_inlink_counts(captures: DataFrame, page_counts: DataFrame, domain_counts: DataFrame) -> DataFrame:
    """Attach page and domain inlink counts (null when none) to every parsed capture."""
    pages = page_counts.select("url", F.col("num").alias("page_inlink_count"))
    domains = domain_counts.select("domain", F.col("num").alias("domain_inlink_count"))
    return (captures.select("url", "digest", "domain")
            .join(pages, "url", "left")
            .join(domains, "domain", "left")
            .select("url", "digest", "domain", "page_inlink_count", "domain_inlink_count"))


def capture_inlink_counts_from_edges(captures: DataFrame, edges: DataFrame) -> DataFrame:
    """Capture counts straight from the link graph, reading the edges once.

    Page and domain counts come from one aggregation over the edges. Each
    capture is looked up twice in it (by url as a page, by domain) through a
    single join on ``(kind, name)``, then regrouped per capture, so the link
    graph is never computed twice.
    """
    from crawlgraph.operators.graph import inlink_counts_one_pass

    counts = inlink_counts_one_pass(edges)
    keys = (captures.select("url", "digest", "domain", F.explode(F.array(
        F.struct(F.lit("page").alias("kind"), F.col("url").alias("name")),
        F.struct(F.lit("domain").alias("kind"), F.col("domain").alias("name")))).alias("k"))
        .select("url", "digest", "domain", "k.kind", "k.name"))
    # Large sites make the domain a hot key here.
    joined = join_unique(keys, counts, ["kind", "name"], "left")
    return (joined.groupBy("url", "digest", "domain")
            .agg(F.max(F.when(F.col("kind") == "page", F.col("num"))).alias("page_inlink_count"),
                 F.max(F.when(F.col("kind") == "domain", F.col("num"))).alias("domain_inlink_count"))
            .select("url", "digest", "domain", "page_inlink_count", "domain_inlink_count"))


def boost_value(page_count, domain_count, page_weight: float = PAGE_WEIGHT,
                domain_weight: float = DOMAIN_WEIGHT):
    """Column expression of the boost for two count columns."""
    page = F.coalesce(page_count, F.lit(1)).cast("double")
    domain = F.coalesce(domain_count, F.lit(1)).cast("double")
    return (F.lit(1.0) + F.greatest(F.log10(page), F.lit(0.0)) / page_weight
            + F.greatest(F.log10(domain), F.lit(0.0)) / domain_weight)


def capture_boost(counts: DataFrame, page_weight: float = PAGE_WEIGHT,
                  domain_weight: float = DOMAIN_WEIGHT) -> DataFrame:
    """Boost per capture; rows with a neutral boost (exactly 1) are omitted."""
    boosted = counts.select("url", "digest", boost_value(F.col("page_inlink_count"), F.col("domain_inlink_count"),
                                                         page_weight, domain_weight).alias("boost"))
    return boosted.where(F.col("boost") > 1.0)


def boost_histogram(boosts: DataFrame, width: float = 0.1) -> DataFrame:
    """Number of boosts per bin ``floor(boost / width) * width``."""
    scale = round(1.0 / width)
    bucket = F.floor(F.col("boost") * scale) / scale
    return boosts.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("captures"))


# SQL statements (DuckDB) of what the queries return, built on the link-graph CTEs of graph.py.

def _counts_sql(graph_ctes: str, parsed_sql_body: str) -> str:
    return graph_ctes + f""",
pc AS ({parsed_sql_body}),
pages AS (SELECT dest AS url, count(*) AS num FROM edges GROUP BY dest),
doms AS (SELECT dest_domain AS domain, count(DISTINCT src_domain) AS num FROM edges GROUP BY dest_domain),
cic AS (
  SELECT pc.url, pc.digest, pc.domain, p.num AS page_inlink_count, d.num AS domain_inlink_count
  FROM pc LEFT JOIN pages p ON p.url = pc.url LEFT JOIN doms d ON d.domain = pc.domain),
boost AS (
  SELECT url, digest,
         1 + greatest(log10(coalesce(page_inlink_count, 1)), 0) / 2
           + greatest(log10(coalesce(domain_inlink_count, 1)), 0) / 10 AS boost
  FROM cic)
"""


def counts_sql(graph_ctes: str, host_pattern: str) -> str:
    """CTEs ``pc`` (parsed captures), ``cic`` (capture counts) and ``boost``
    (unfiltered) after the link-graph CTEs; parsed-capture domains reuse
    ``host_eff`` extended with the captures' own hosts."""
    body = f"""
  SELECT x.url, x.digest, x.host, he.eff AS domain FROM (
    SELECT url, digest, lower(regexp_extract(url, '{host_pattern}', 1)) AS host
    FROM (SELECT DISTINCT url, digest FROM captures WHERE errorMessage IS NULL AND url IS NOT NULL)) x
  JOIN host_eff he ON he.host = x.host
  WHERE x.host <> ''"""
    return _counts_sql(graph_ctes, body)


#: CTEs through ``boost`` (unfiltered boosts of all parsed captures).
SCORING_CTES = counts_sql(LINK_GRAPH_CTES, HOST_SQL_PATTERN)

CAPTURE_INLINK_COUNTS_SQL = SCORING_CTES + "SELECT * FROM cic"

CAPTURE_BOOST_SQL = SCORING_CTES + "SELECT url, digest, boost FROM boost WHERE boost > 1"

BOOST_HISTOGRAM_SQL = SCORING_CTES + """
SELECT floor(boost * 10) / 10 AS bucket, count(*) AS captures FROM boost WHERE boost > 1 GROUP BY 1
"""
