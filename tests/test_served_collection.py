"""Searching, playing back, deploying and taking down parts of a built collection."""

from __future__ import annotations

import random
from collections import Counter

from compare import assert_same
from crawlgraph import schemas
from crawlgraph.operators import playback as pb
from crawlgraph.operators import search as se
from crawlgraph.plans import build as bd
from crawlgraph.plans import jobs
from crawlgraph.plans.stages import StageStore
from crawlgraph.sources import tables


def test_search_matches_sql(spark, sf001, odd):
    assert assert_same(jobs.search_documents(spark, sf001), sf001, se.SEARCH_DOCUMENTS_SQL, 5) > 50
    assert_same(jobs.search_documents(spark, odd), odd, se.SEARCH_DOCUMENTS_SQL, 5)


def test_search_of_small_postings(spark):
    # Made-up postings: two equal documents, and one with a boost.
    rows = [("a", "u2", "d", 1, 1.0), ("a", "u1", "d", 1, 1.0), ("a", "u3", "d", 1, 2.0), ("b", "u4", "d", 5, 1.0)]
    postings = spark.createDataFrame(rows, "term string, url string, digest string, tf long, boost double")
    got = se.search(postings, se.document_lengths(postings), ["A a!", "...", "c", "b a"], 2).collect()
    assert [(r.query, r.rank, r.url) for r in sorted(got)] == [("A a!", 1, "u3"), ("A a!", 2, "u1"), ("b a", 1, "u4"), ("b a", 2, "u3")]


def test_search_reads_only_the_terms(spark, sf001):
    jobs.search_documents(spark, sf001)
    postings = jobs.stage_store(spark, sf001).read("content_index")
    plan = se.search(postings, se.document_lengths(postings), ["page"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "EqualTo(term,page)" in plan.replace("In(term, [page])", "EqualTo(term,page)")


def test_playback_takes_the_nearest_source(spark):
    rng, rows = random.Random(3), []
    for i in range(900):
        date = rng.choice([None] + [f"2010010{day}{hour:02d}0000" for day in (1, 2, 5) for hour in (1, 2, 3)])
        rows.append((rng.choice(["c1", "c2"]), rng.choice(["x", "y", "z", "hot", "hot", "hot", None]), rng.choice("abc"), i, date,
                     rng.choice(["revisit", "revisit", "response", "resource"]), f"u{i}"))
    rows = [row for row in rows if not (row[1] == "z" and row[5] != "revisit")]
    captures = spark.createDataFrame(rows, "collection string, digest string, file_name string, offset long, date string, record_type string, url string")
    want = []
    for collection, digest, file, offset, date, kind, url in rows:
        sources = [(row[4] or "", row[2], row[3]) for row in rows if row[:2] == (collection, digest) and digest and row[5] != "revisit"]
        earlier = [source for source in sources if source[0] <= (date or "")]
        near = max(earlier)[0] if earlier else min(sources)[0] if sources else None
        source = min((source[1:] for source in sources if source[0] == near), default=(None, None))
        want.append((collection, url, date, digest, file, offset, *((file, offset) if kind != "revisit" else source)))
    assert Counter(map(tuple, pb.playback_index(captures).collect())) == Counter(want)


def test_playback_covers_every_capture(spark, sf001):
    rows = jobs.playback_index(spark, sf001)
    assert rows.count() == jobs.parse_archives(spark, sf001).where("errorMessage is null").count()


def test_a_removed_domain_leaves_a_fresh_build_of_the_rest(spark, sf001, scratch_dir):
    lines, caps = tables.read_suffix_lines(spark, sf001), tables.read_captures(spark, sf001)
    store = StageStore(spark, scratch_dir + "/c")
    store.write("parsed", caps)
    before = bd.build_from_parsed(spark, spark.read.schema(schemas.CAPTURE).parquet(store.current("parsed").path), lines, store, "hcw", 8)
    changes = bd.remove_domain(spark, store, lines, "valtoria.test", "hcw", 8)
    assert changes.where("change = 'delete'").count() > 0 and changes.where("change = 'upsert'").count() > 0
    domains = jobs.url_domain(spark, sf001).where("effective_domain = 'valtoria.test'").select("host")
    gone = jobs.url_host(spark, sf001).join(domains, "host").select("url")
    caps.join(gone, "url", "left_anti").select(caps.columns).write.parquet(scratch_dir + "/rest")
    fresh = StageStore(spark, scratch_dir + "/fresh")
    after = bd.build_from_parsed(spark, spark.read.schema(schemas.CAPTURE).parquet(scratch_dir + "/rest"), lines, fresh, "hcw", 8)
    result = before.join(changes.select("url", "digest"), ["url", "digest"], "left_anti").select(before.columns).unionByName(
        changes.where("change = 'upsert'").select(before.columns))
    assert result.exceptAll(after).count() == after.exceptAll(result).count() == 0
    index, expected = bd.read_index(store), bd.read_index(fresh)
    assert index.exceptAll(expected).count() == expected.exceptAll(index).count() == 0
    assert changes.where("change = 'upsert'").join(gone, "url").count() == 0
    assert bd.remove_domain(spark, store, lines, "valtoria.test", "hcw", 8).count() == 0
