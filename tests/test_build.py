"""Staged builds: reruns skip finished stages, locks refuse a second build,
batches merge as if the build ran once."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from crawlgraph.plans import build as bd
from crawlgraph.plans.stages import BuildLockedError, StageStore
from crawlgraph.sources import tables


def test_second_concurrent_build_is_refused(spark, sf001, scratch_dir):
    store = StageStore(spark, os.path.join(scratch_dir, "c"))
    lock = store.acquire_lock()
    try:
        with pytest.raises(BuildLockedError):
            bd.build_from_parsed(spark, tables.read_captures(spark, sf001), tables.read_suffix_lines(spark, sf001),
                                 store, "harbor-city-web", shards=8)
    finally:
        store.release_lock(lock)


def test_the_lock_of_a_dead_build_is_taken_over(spark, scratch_dir):
    root = os.path.join(scratch_dir, "c")
    dead = StageStore(spark, root)
    dead.acquire_lock()                               # renewed only every 90 seconds
    time.sleep(2)
    store = StageStore(spark, root, lock_seconds=1)
    lock = store.acquire_lock()
    time.sleep(2)
    with pytest.raises(BuildLockedError):             # renewed ten times a second
        store.acquire_lock()
    store.release_lock(lock)
    store.release_lock(store.acquire_lock())


def test_null_columns_count_as_changes(spark):
    old = spark.createDataFrame([("u", "d", None, "a")], "url string, digest string, title string, keywords string")
    new = spark.createDataFrame([("u", "d", "a", None)], old.schema)
    assert [r.change for r in bd.document_changes(old, new).collect()] == ["upsert"]


def test_collection_names_of_digits_stay_as_they_are(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, "work")
    os.makedirs(os.path.join(root, "parsed"))         # as a stopped first write leaves it
    files = tables.read_archive_listing(spark, sf001).withColumn(
        "path", F.regexp_replace("path", "/collections/[^/]+/", "/collections/001/"))
    docs = bd.build_collection(spark, files.dropDuplicates(["path"]), tables.read_suffix_lines(spark, sf001), root, 4)
    assert {r.collection for r in docs.select("collection").distinct().collect()} == {"001"}


def test_collection_build_parses_once_and_honours_noindex(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, "work")
    files = tables.read_archive_listing(spark, sf001)
    lines = tables.read_suffix_lines(spark, sf001)
    first = bd.build_collection(spark, files, lines, root, shards=4)
    parsed = spark.read.parquet(os.path.join(root, "parsed"))
    n_parsed, n_docs = parsed.count(), first.count()
    assert n_parsed > 0 and n_docs > 0
    assert parsed.select("collection", "file_name").distinct().count() == \
        parsed.select("file_name").distinct().count()
    again = bd.build_collection(spark, files, lines, root, shards=4)
    assert spark.read.parquet(os.path.join(root, "parsed")).count() == n_parsed   # parsed once
    assert again.count() == n_docs
    for name in [r.collection for r in parsed.select("collection").distinct().collect()]:
        os.makedirs(os.path.join(root, "collections", name), exist_ok=True)
        open(os.path.join(root, "collections", name, "noindex"), "w").close()
    assert bd.build_collection(spark, files, lines, root, shards=4).count() == 0
