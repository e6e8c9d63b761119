"""The command line lists jobs and writes a job's result."""

from __future__ import annotations

import os

from crawlgraph.__main__ import job_names, main


def test_cli_lists_and_runs(spark, sf001, scratch_dir, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "link_graph" in listed and "page_rank" in listed and listed == job_names()
    out = os.path.join(scratch_dir, "hosts")
    assert main(["url_host", sf001, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/captures.parquet") \
        .where("url IS NOT NULL").select("url").distinct().count()
