"""Versioned stages and exactly-once batch appends under replays and failures."""

from __future__ import annotations

import os

import pytest

from crawlgraph.plans.stages import StageStore
from crawlgraph.streaming import sinks


def test_replayed_batch_is_written_once(spark, scratch_dir):
    root = os.path.join(scratch_dir, "rows")
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    sinks.append_batch(batch, 0, root)
    sinks.append_batch(batch, 0, root)                 # replay after a crash
    sinks.append_batch(batch.where("id = 1"), 1, root)
    rows = sorted(tuple(r) for r in sinks.read_batches(spark, root, batch.schema).collect())
    assert rows == [(1, "a"), (1, "a"), (2, "b")]


def test_uncommitted_attempt_is_ignored(spark, scratch_dir):
    root = os.path.join(scratch_dir, "rows")
    os.makedirs(os.path.join(root, "batch=000000000005-deadbeef0000"))   # a write cut short: no _SUCCESS
    batch = spark.createDataFrame([(7, "x")], "id int, v string")
    sinks.append_batch(batch, 5, root)
    assert [tuple(r) for r in sinks.read_batches(spark, root, batch.schema).collect()] == [(7, "x")]


def test_versions_written_within_a_second_keep_their_order(spark, scratch_dir):
    store = StageStore(spark, os.path.join(scratch_dir, "c"))
    for i in range(12):
        store.publish("t", f"{i * 7 % 12:02d}", f"path-{i}", {})
        assert store.current("t").path == f"path-{i}"


def test_late_file_with_an_old_date_is_read(spark, scratch_dir):
    # Made-up rows; the second file arrives after the first run, dated 30 days back.
    folder, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")

    def taken_in():
        stream = sinks.stream_table(spark, folder, spark.range(1).schema).writeStream.format("parquet")
        stream.option("checkpointLocation", state).trigger(availableNow=True).start(scratch_dir + "/out").awaitTermination()
        return sorted(r.id for r in spark.read.parquet(scratch_dir + "/out").collect())

    spark.range(1).coalesce(1).write.parquet(folder)
    assert taken_in() == [0]
    spark.range(5, 6).coalesce(1).write.mode("append").parquet(folder)
    for name in os.listdir(folder):
        if os.path.getmtime(os.path.join(folder, name)) == max(os.path.getmtime(os.path.join(folder, n)) for n in os.listdir(folder)):
            os.utime(os.path.join(folder, name), (0, 0)) if name.startswith("part") else None
    assert taken_in() == [0, 5]


def test_stage_versions_replace_only_after_a_complete_write(spark, scratch_dir):
    store = StageStore(spark, os.path.join(scratch_dir, "c"))
    store.write("t", spark.createDataFrame([(1,)], "x int"), inputs={"v": 1})
    assert store.is_current("t", {"v": 1}) and not store.is_current("t", {"v": 2})
    bad = spark.createDataFrame([(1,)], "x int").selectExpr("raise_error('stop') AS x")
    with pytest.raises(Exception):
        store.write("t", bad, inputs={"v": 2})          # fails mid-write
    assert [r.x for r in store.read("t").collect()] == [1]
    store.write("t", spark.createDataFrame([(2,)], "x int"), inputs={"v": 2})
    assert [r.x for r in store.read("t").collect()] == [2]
