"""Each query against a SQL statement of what it returns, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from crawlgraph.operators import dedup as dd
from crawlgraph.operators import reports as rp
from crawlgraph.plans import jobs


def test_shard_summary_counts_each_document_and_posting_once(spark, sf001):
    rows = jobs.index_shard_summary(spark, sf001, shards=2000).collect()
    postings = jobs.build_index(spark, sf001)
    assert sorted(r.shard for r in rows) == list(range(2000))
    assert sum(r.postings for r in rows) == postings.count()
    assert sum(r.documents for r in rows) == postings.select("url", "digest").distinct().count()
    assert any(r.documents == r.postings == r.terms == 0 for r in rows)


def test_document_changes_turn_the_old_documents_into_the_new(spark, sf001):
    changes = jobs.document_changes(spark, sf001).cache()
    before, after = jobs.documents_frame(spark, sf001), jobs.add_parsed_batch(spark, sf001, shards=16)
    kept = before.join(changes.select("url", "digest"), ["url", "digest"], "left_anti")
    result = kept.unionByName(changes.where("change = 'upsert'").drop("change"))
    assert changes.count() > 0 and changes.where("change = 'delete'").count() == 0
    assert result.exceptAll(after).count() == 0 and after.exceptAll(result).count() == 0


def test_hot_digests_are_split(spark, odd):
    """With small limits, Spark splits the busiest digests of these tables, and the result stays the same."""
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        caps = jobs.captures(spark, odd)
        merged = dd.dedup_captures(dd.capture_dates(caps), dd.latest_documents(caps))
        assert_same(merged, odd, dd.DEDUP_CAPTURES_SQL)
        merged.collect()
        assert "skew=true" in merged._jdf.queryExecution().executedPlan().toString()
        assert_same(dd.resolve_revisits(caps, dd.latest_documents(caps)), odd, dd.RESOLVE_REVISITS_SQL)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_hot_url_history_gives_the_same_changes(spark, odd):
    """With a tiny hot threshold, busy urls are ordered by the global sort."""
    from crawlgraph.operators import reports
    assert_same(reports.url_change_history(jobs.captures(spark, odd), hot_rows=2), odd, rp.URL_CHANGE_HISTORY_SQL)
    assert_same(reports.url_change_history(jobs.captures(spark, odd), hot_rows=1), odd, rp.URL_CHANGE_HISTORY_SQL)
