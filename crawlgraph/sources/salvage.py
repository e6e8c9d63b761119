"""Recovering the intact records of damaged archives, with an account of every lost byte.

Archives are read twice, each time as a stream inside one task: once to find where
complete records begin and end, and the damaged ones again, to copy all but the
lost stretches into repaired archives.
"""

from __future__ import annotations

import re
import uuid
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlgraph.session import stored, work_dir
from crawlgraph.sources import archives as ar

#: Damaged archives that are repaired by one Spark job.
FILES_PER_JOB = 1000

LOST = "no intact record"


def account(records: DataFrame, listing: DataFrame) -> DataFrame:
    """``path, offset, bytes, url, errorMessage`` of every complete record and every lost stretch.

    By offset, the rows of a file follow each other without gap from 0 to its
    length. A lost stretch has no url and an error message.
    """
    intact = records.where("complete").select("path", "offset", "end", "url")
    before = F.coalesce(F.lag("end").over(Window.partitionBy("path").orderBy("offset")), F.lit(0))
    gaps = intact.select("path", before.alias("start"), F.col("offset").alias("stop"))
    ends = intact.groupBy("path").agg(F.max("end").alias("end"))
    tails = listing.select("path", "length").join(ends, "path", "left").select(
        "path", F.coalesce("end", F.lit(0)).alias("start"), F.col("length").alias("stop"))
    lost = gaps.unionByName(tails).where("start < stop").select(
        "path", F.col("start").alias("offset"), (F.col("stop") - F.col("start")).alias("bytes"), F.lit(None).cast("string").alias("url"),
        F.lit(LOST).alias("errorMessage"))
    return intact.select("path", "offset", (F.col("end") - F.col("offset")).alias("bytes"), "url",
                         F.lit(None).cast("string").alias("errorMessage")).unionByName(lost)


def _kept(pieces, lost: list[tuple[int, int]]):
    """The bytes outside the lost stretches, which are in order."""
    offset = 0
    for piece in pieces:
        start, end = offset, offset + len(piece)
        for low, high in lost:
            if high > start and low < end:
                yield piece[start - offset:max(low, start) - offset]
                start = min(high, end)
        yield piece[start - offset:]
        offset = end


def write_repaired(spark: SparkSession, files: list[str], lost: dict[str, list[tuple[int, int]]], target: str) -> int:
    """Copy archives to ``target/<collection>/<file name>`` without their lost stretches; return the number of copies.

    Tasks write to ``target`` themselves, so it has to be on storage that PyArrow
    can open on every worker. A copy appears under its name once it is whole.
    """
    held = spark.sparkContext.broadcast(lost)
    root = re.sub("^file:/+", "/", target)

    def copy(batches):
        from pyarrow.fs import FileSystem

        for path, pieces in ar.streams(batches):
            collection, _, name = path.split("/")[-3:]
            fs, folder = FileSystem.from_uri(root)
            fs.create_dir(f"{folder}/{collection}", recursive=True)
            partial = f"{folder}/{collection}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(partial, compression=None) as out:
                for data in _kept(pieces, held.value[path]):
                    out.write(data)
            fs.move(partial, f"{folder}/{collection}/{name}")
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return len(ar.file_pieces(spark, files).mapInArrow(copy, "path string").collect())


def salvage_archives(spark: SparkSession, folder: str, repaired: str) -> DataFrame:
    """Account for all bytes of the archives that intake accepts from ``folder``, and repair the damaged ones.

    Returns ``collection, file_name, offset, bytes, url, errorMessage``, see
    :func:`account`; repaired copies are written under ``repaired``.
    """
    listing = ar.folder_listing(spark, folder)
    accepted = stored(listing.join(ar.ingest_new_archives(listing).select("path"), "path").select("path", "length", "file"), "salvage")
    files = [row.file for row in accepted.select("file").collect()]
    places = f"{work_dir(spark)}/salvage/{uuid.uuid4().hex}"
    if not files:
        return accepted.selectExpr("'' collection", "'' file_name", "length offset", "length bytes", "path url", "path errorMessage")
    ar.streamed_record_rows(spark, files, extract=False).select("path", "offset", "end", "url", "complete").write.parquet(places)
    rows = stored(account(spark.read.parquet(places), accepted), "salvage")
    lost = rows.where("errorMessage is not null")
    damaged = [(row.path, row.file) for row in lost.select("path").distinct().join(accepted, "path").select("path", "file").collect()]
    for some in batched(damaged, FILES_PER_JOB):
        stretches = {path: [] for path, _ in some}
        for row in lost.where(F.col("path").isin(list(stretches))).orderBy("path", "offset").toLocalIterator():
            stretches[row.path].append((row.offset, row.offset + row.bytes))
        write_repaired(spark, [file for _, file in some], stretches, repaired)
    return rows.select(F.regexp_extract("path", ar.PATH_PATTERN, 1).alias("collection"), F.regexp_extract("path", ar.PATH_PATTERN, 3).alias("file_name"),
                       "offset", "bytes", "url", "errorMessage")
