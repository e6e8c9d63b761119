"""Approximate aggregates: cheaper than exact counts and quantiles at scale.

``approx_count_distinct`` (HyperLogLog++) merges fixed-size sketches map-side,
so a hot key never gathers its distinct values in one task; the relative
standard deviation is set to 1%, well inside a 10% error budget.
``percentile_approx`` keeps a bounded quantile summary per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.functions.suffixes import RuleIndex
from crawlgraph.functions.urls import media_type, non_empty
from crawlgraph.operators.reports import captures_with_domain

#: Relative standard deviation of the distinct-count sketches.
RSD = 0.01

#: Accuracy of the quantile summaries (rank error about 1/accuracy).
QUANTILE_ACCURACY = 10_000


def approx_domain_inlink_counts(edges: DataFrame, rsd: float = RSD) -> DataFrame:
    """Estimated distinct linking domains per destination domain."""
    return (edges.groupBy(F.col("dest_domain").alias("domain"))
            .agg(F.approx_count_distinct("src_domain", rsd).cast("double").alias("num")))


def approx_distinct_urls_by_domain(captures: DataFrame, rules: RuleIndex, rsd: float = RSD) -> DataFrame:
    """Estimated distinct captured urls per domain (captures whose url has a host)."""
    return (captures_with_domain(captures.select("url"), rules).groupBy("domain")
            .agg(F.approx_count_distinct("url", rsd).cast("double").alias("urls")))


def capture_length_quantiles(captures: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per media type: documents and approximate 50th, 90th and 99th percentile text length."""
    docs = captures.where(non_empty("content")).select(
        media_type("type").alias("media_type"), F.length("content").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (docs.groupBy("media_type").agg(F.count(F.lit(1)).alias("documents"), q.alias("q"))
            .select("media_type", "documents", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")))
