"""Command line: run one job over a folder of tables and store its result.

    python -m crawlgraph JOB TABLES_FOLDER OUTPUT [--master local[*]] [--format parquet]
    python -m crawlgraph --list

``TABLES_FOLDER`` holds ``<name>.parquet`` tables (captures, public_suffixes,
archive_files, parsed_json). The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from crawlgraph.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name in jobs.__all__ if callable(getattr(jobs, name))
                  and not name.endswith("_frame") and name not in (
                      "rules", "captures", "stage_store", "workspace", "parsed_root", "boost_frame"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m crawlgraph", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables or not args.output:
        parser.error("give a job name (see --list), a tables folder and an output folder")
    from crawlgraph.session import build_session
    spark = build_session(args.master or "local[*]", f"crawlgraph-{args.job}") if args.master else \
        build_session(app_name=f"crawlgraph-{args.job}")
    getattr(jobs, args.job)(spark, args.tables).write.format(args.format).mode("errorifexists").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
