"""Readers for a collection's Parquet tables.

Each table lives at ``<base>/<name>.parquet`` (a file or a folder of files).
Readers give the fixed schemas of :mod:`crawlgraph.schemas` so nothing is
inferred and Catalyst can prune columns down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlgraph import schemas

_SCHEMAS = {
    "captures": schemas.CAPTURE,
    "archive_files": schemas.ARCHIVE_FILE,
    "public_suffixes": schemas.SUFFIX_LINES,
    "parsed_json": schemas.PARSED_JSON,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its fixed schema when one is known."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_captures(spark: SparkSession, base: str) -> DataFrame:
    """Parsed captures: one row per archived fetch (repeats allowed)."""
    return read_table(spark, base, "captures")


def read_suffix_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the public-suffix rule file as ``(line_no, line)``."""
    return read_table(spark, base, "public_suffixes")


def read_archive_listing(spark: SparkSession, base: str) -> DataFrame:
    """Delivered archive files as ``(path, modificationTime, length, content)``."""
    return read_table(spark, base, "archive_files")


def read_parsed_json_table(spark: SparkSession, base: str) -> DataFrame:
    """Legacy ``(key, value)`` parsed records."""
    return read_table(spark, base, "parsed_json")
