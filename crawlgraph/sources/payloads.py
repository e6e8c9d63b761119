"""Checking archived payloads against the digests that were recorded when they were captured."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.session import ship_package
from crawlgraph.sources.archives import BATCH_ROWS, PATH_PATTERN

_FIELDS = {"path": pa.string(), "offset": pa.int64(), "url": pa.string(), "recorded": pa.string(), "computed": pa.string(), "cut": pa.bool_()}


def _checked(files):
    """Arrow batches of the captures and cut-off records of some ``(path, pieces of the file)``."""
    from crawlgraph.functions.archive_format import read_records

    rows = []
    for path, pieces in files:
        for rec in read_records(path.rsplit("/", 1)[-1], pieces, lambda rec: 0):
            cut = not rec.complete or rec.error is not None
            if cut or rec.record_type in ("response", "resource"):
                digests = (None, None) if cut else (rec.header_digest, rec.computed_digest)
                rows.append(dict(zip(_FIELDS, (path, rec.offset, rec.url, *digests, cut))))
            if len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(_FIELDS))
                rows = []
    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(_FIELDS))


def verify_payloads(files: DataFrame) -> DataFrame:
    """``collection, file_name, offset, url, recorded, computed, status`` of every capture in ``(path, content)`` files.

    The SHA-1 of the whole payload is computed, without chunked transfer coding if
    that is valid. ``status`` is ``match`` or ``mismatch``; ``unrecorded`` without a
    recorded digest; ``unchecked`` if that is of another kind; and ``cut`` for
    records that are damaged or end early, of any type. Revisits hold no payload.
    """
    ship_package(files.sparkSession)

    def check(batches):
        from crawlgraph.functions.archive_format import pieces_of

        return _checked((path, pieces_of(content.as_py() or b"")) for batch in batches
                        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")))

    rows = files.select("path", "content").mapInArrow(
        check, "path string, offset long, url string, recorded string, computed string, cut boolean")
    status = (F.when(F.col("cut"), "cut").when(F.col("recorded").isNull(), "unrecorded").when(~F.col("recorded").startswith("sha1:"), "unchecked")
              .when(F.col("recorded") == F.col("computed"), "match").otherwise("mismatch"))
    return rows.select(F.regexp_extract("path", PATH_PATTERN, 1).alias("collection"), F.regexp_extract("path", PATH_PATTERN, 3).alias("file_name"),
                       "offset", "url", "recorded", "computed", status.alias("status"))
