"""Streams fed file by file, stopped and restarted, end with the batch results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from compare import assert_same
from crawlgraph import schemas
from crawlgraph.operators import dedup as dd
from crawlgraph.operators import graph as g
from crawlgraph.plans import jobs
from crawlgraph.plans.stages import StageStore
from crawlgraph.sources import tables
from crawlgraph.streaming import sinks
from crawlgraph.streaming import streams as st


def _split(base, name, folder, parts):
    """Copy a table as ``parts`` files (the last rows first: late rows arrive later)."""
    table = pq.read_table(tables.table_path(base, name))
    n = table.num_rows
    cuts = [n * i // parts for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, table.slice(cuts[i], cuts[i + 1] - cuts[i])))
    return paths


def test_inlink_count_streams_survive_restarts(spark, odd, scratch_dir):
    incoming = os.path.join(scratch_dir, "in")
    os.makedirs(incoming)
    parts = _split(odd, "captures", incoming, 4)
    store = StageStore(spark, os.path.join(scratch_dir, "stages"))
    rules = jobs.rules(spark, odd)

    def run():
        caps = sinks.stream_table(spark, incoming, schemas.CAPTURE, "part-*.parquet", max_files_per_trigger=1)
        pages = sinks.run_upserts(st.page_inlink_count_stream(caps, rules), ["url"], store, "pages",
                                  os.path.join(scratch_dir, "ck_pages"))
        caps = sinks.stream_table(spark, incoming, schemas.CAPTURE, "part-*.parquet", max_files_per_trigger=1)
        domains = sinks.run_upserts(st.domain_inlink_count_stream(caps, rules), ["domain"], store, "domains",
                                    os.path.join(scratch_dir, "ck_domains"))
        caps = sinks.stream_table(spark, incoming, schemas.CAPTURE, "part-*.parquet", max_files_per_trigger=1)
        dates = sinks.run_upserts(st.capture_dates_stream(caps), ["url", "digest"], store, "dates",
                                  os.path.join(scratch_dir, "ck_dates"), merge_after=2)
        return pages, domains, dates

    for path, table in parts[:2]:
        pq.write_table(table, path)
    run()
    for path, table in parts[2:]:
        pq.write_table(table, path)
    # A re-delivered copy of a file already taken in: its edges must not count twice.
    pq.write_table(parts[0][1], os.path.join(incoming, "part-900.parquet"))
    pages, domains, dates = run()
    assert_same(pages, odd, g.PAGE_INLINK_COUNTS_SQL)
    assert_same(domains, odd, g.DOMAIN_INLINK_COUNTS_SQL)
    assert_same(dates, odd, dd.CAPTURE_DATES_SQL)


def test_a_small_batch_writes_only_the_keys_it_changes(spark, scratch_dir):
    incoming, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "stages")
    store = StageStore(spark, root)

    def deliver(rows):
        spark.createDataFrame(rows, "url string, digest string, date string").coalesce(1).write.mode("append").parquet(incoming)
        caps = sinks.stream_table(spark, incoming, schemas.CAPTURE)
        return {(r.url, r.digest): r.dates for r in sinks.run_upserts(
            st.capture_dates_stream(caps), ["url", "digest"], store, "dates", os.path.join(scratch_dir, "ck"), merge_after=3).collect()}

    def written():
        return [spark.read.parquet(path).count() for _, path in sorted(sinks.committed_batches(spark, root + "/dates_changes").items())]

    want = {(f"u{i}", "d"): ["1"] for i in range(100)} | {(None, None): ["1"]}
    assert deliver([(*key, "1") for key in want]) == want
    want |= {("u7", "d"): ["1", "2"], ("new", None): ["2"]}
    assert deliver([("u7", "d", "2"), ("u7", "d", "2"), ("new", None, "2")]) == want
    assert written() == [101, 2] and store.current("dates") is None
    want[None, None] = ["0", "1"]
    assert deliver([(None, None, "0")]) == want                  # the third batch is merged with the others
    assert written() == [101, 2, 1] and store.read("dates").count() == 102
    want["u8", "d"] = ["1", "3"]
    assert deliver([("u8", "d", "3")]) == want
    assert written() == [101, 2, 1, 1]


def test_daily_counts_and_archive_intake_streams(spark, odd):
    assert_same(jobs.stream_daily_capture_counts(spark, odd), odd, st.DAILY_CAPTURE_COUNTS_SQL)
    from crawlgraph.sources import archives as ar
    assert_same(jobs.stream_archive_intake(spark, odd), odd, ar.INGEST_NEW_ARCHIVES_SQL)


def test_parse_incremental_equals_batch_parse(spark, odd):
    inc = jobs.parse_incremental(spark, odd)
    again = jobs.parse_incremental(spark, odd)           # a restart with nothing new
    batch = jobs.parse_archives(spark, odd)
    assert inc.count() == again.count() == batch.count()
    assert inc.exceptAll(batch).count() == 0 and batch.exceptAll(inc).count() == 0


def test_stream_jobs_read_table_folders(spark, odd, scratch_dir):
    import shutil
    base = os.path.join(scratch_dir, "tables")
    folder = os.path.join(base, "captures.parquet")
    os.makedirs(folder)
    shutil.copy(tables.table_path(odd, "public_suffixes"), os.path.join(base, "public_suffixes.parquet"))
    parts = _split(odd, "captures", folder, 2)
    pq.write_table(parts[0][1], parts[0][0])
    jobs.stream_page_inlink_counts(spark, base)
    pq.write_table(parts[1][1], parts[1][0])
    assert_same(jobs.stream_page_inlink_counts(spark, base), odd, g.PAGE_INLINK_COUNTS_SQL)
