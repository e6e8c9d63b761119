"""Shared pieces of the corpus operators: reading tables and batching Python work."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlgraph.session import cut_lineage, ship_package, work_dir

#: Text taken into one Python step at a time; bounds a worker's memory.
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet`` files or folders."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``(doc_id long, text string)`` with null texts as empty ones; other columns are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``limit`` bytes in each piece.

    A longer single value forms a piece of its own; no row is dropped or cut.
    """
    for batch in batches:
        start, size = 0, 0
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for i, n in enumerate(lengths):
            if size and size + n > limit:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < len(lengths):
            yield batch.slice(start)


def map_arrow(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package available to the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


#: Bits of the filter that :func:`maybe_among` sends to the workers, whatever the number of ids.
FILTER_BITS = 1 << 22


def maybe_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with a column ``maybe``: false only if ``doc_id`` is surely not among ``ids``.

    The ids become a bitmap of fixed size, so it can be broadcast. It spares
    most documents a shuffle; with very many ids it lets all pass, and the exact
    join that follows still gives the same result.
    """
    place = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.lit(0))), F.lit(FILTER_BITS))
    slot, bit = F.floor(place / 64).cast("int"), F.pmod(place, F.lit(64)).cast("int")
    one = F.expr("shiftleft(1L, _bit)")
    bitmap = cut_lineage(ids.select(slot.alias("_slot"), bit.alias("_bit")).groupBy("_slot").agg(F.bit_or(one).alias("_bits")))
    return docs.withColumns({"_slot": slot, "_bit": bit}).join(F.broadcast(bitmap), "_slot", "left").withColumn(
        "maybe", F.coalesce(F.col("_bits").bitwiseAND(one) != 0, F.lit(False))).drop("_slot", "_bit", "_bits")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``(doc_id long, id long, text string, row struct)``: every row of ``docs`` under a ``doc_id`` of its own.

    Ids can be missing or repeated, so they do not tell rows apart. The new ones
    are stored with the rows, as they could differ when computed again. ``id`` is
    the former id and ``row`` holds the columns of ``docs``.
    """
    path = f"{work_dir(docs.sparkSession)}/keyed-rows/{uuid.uuid4().hex}"
    docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct(*docs.columns).alias("row")).write.parquet(path, compression="zstd")
    return docs.sparkSession.read.parquet(path).select(
        "doc_id", F.col("row.doc_id").cast("long").alias("id"), F.col("row.text").cast("string").alias("text"), "row")


def without_rows(keyed: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents of :func:`keyed_rows`, in their former columns, whose new ``doc_id`` is not among ``gone``.

    Only documents that may be among them are shuffled.
    """
    gone = cut_lineage(gone.select("doc_id").distinct())
    marked = maybe_among(keyed.select("doc_id", "row"), gone)
    some = marked.where("maybe").join(gone, "doc_id", "left_anti")
    return marked.where("not maybe").select("row.*").unionByName(some.select("row.*"))


def sharing_anchors(docs: DataFrame, anchors_of: Callable[[list[str]], list[np.ndarray]]) -> DataFrame:
    """``doc_id`` of the documents with an anchor that occurs anywhere else, see :func:`shared_anchors`."""
    return cut_lineage(shared_anchors(docs, anchors_of).select("doc_id").distinct())


def shared_anchors(docs: DataFrame, anchors_of: Callable[[list[str]], list[np.ndarray]]) -> DataFrame:
    """``(doc_id, anchor)`` of the anchors that occur anywhere else, in the same document or another.

    ``anchors_of`` gives each text's anchors as 64-bit hashes: picked by content
    alone, so that two copies of a long enough passage hold the same one.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.unique(x, return_counts=True) for x in anchors_of(batch.column("text").to_pylist())]
            ids = np.repeat(np.asarray(batch.column("doc_id")), [len(x) for x, _ in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([x for x, _ in found]).view(np.int64)), pa.array(ids),
                 pa.array(np.concatenate([n for _, n in found]) > 1)], names=["anchor", "doc_id", "again"])

    rows = map_arrow(docs, pick, "anchor long, doc_id long, again boolean")
    shared = cut_lineage(rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again"),
                                                    F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                         .where("n > 1 or again"))
    few = shared.where("n <= 2").select(F.explode(F.array("a", "b")).alias("doc_id"), "anchor")
    many = rows.join(shared.where("n > 2").select("anchor"), "anchor").select("doc_id", "anchor")
    return few.unionByName(many)


def least_of_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values, or of all if they are fewer."""
    if not len(hashes):
        return hashes
    least, length = hashes, 1
    while 2 * length <= size and len(least) > length:
        least, length = np.minimum(least[:-length], least[length:]), 2 * length
    rest = min(size, len(hashes)) - length
    if rest > 0:
        least = np.minimum(least[:-rest], least[rest:])
    return least


def lowest_in_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """All occurrences of the values that are the least of any ``size`` consecutive ones, in order."""
    if not len(hashes):
        return hashes
    least = least_of_windows(hashes, size)
    return hashes[np.isin(hashes, least[np.concatenate([[True], least[1:] != least[:-1]])])]
