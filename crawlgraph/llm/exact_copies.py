"""Exact copies of documents, white space aside, found with DataFrame functions alone.

Copies are combined in three steps, so that a text with very many copies never
meets in one task: each map task first reduces the equal texts it holds to one
row, the rows of a digest are then merged in salted groups, and the winners of
the salts are combined at last. Every step groups by the whole text, not by its
digest alone. Documents then get their group's winner by digest; the few digests
that stand for several texts, if any, are looked up by text.

Defined results: a null text is an empty one; empty texts are copies of each
other. Of equal texts, the one with the most characters before white space was
deleted stays, then the one with the smallest id; a missing id comes last. Rows
repeated with the same id share one decision.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.llm.corpus import id_and_text, keyed_rows, read_table, without_rows
from crawlgraph.session import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Ids take up this many places in a preference, below the number of characters.
_IDS = 10**20
_LAST_ID = 2**63 - 1


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _decimal(value: Column | int, digits: int) -> Column:
    return (value if isinstance(value, Column) else F.lit(str(value))).cast(f"decimal({digits},0)")


def _preference(doc_id: Column, text: Column) -> Column:
    """One number that is greatest for the document to keep.

    A number can be updated in place, so Spark combines rows in a hash table and need not sort whole texts.
    """
    place = F.coalesce(_decimal(_LAST_ID, 19) - _decimal(doc_id, 19) + 1, _decimal(0, 20))
    return _decimal(F.char_length(text), 10) * _decimal(_IDS, 21) + place


def _preferred_id(preference: Column) -> Column:
    place = preference % _decimal(_IDS, 21)
    return F.when(place > 0, (_decimal(_LAST_ID, 19) - place + 1).cast("long"))


def _grouped(rows: DataFrame, salts: int) -> DataFrame:
    """``(doc_id, keep_id, group_size, digest)`` of ``rows`` whose digest stands for one text, and for others by text."""
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int"))
    merged = salted.groupBy("digest", "salt", "text").agg(F.count(F.lit(1)).alias("n"), F.max("preference").alias("best"))
    # All texts of a digest meet in one task, where counting them needs no further shuffle.
    winners = stored(merged.repartition("digest").groupBy("digest", "text").agg(F.sum("n").alias("n"), F.max("best").alias("best"))
                     .groupBy("digest").agg(F.count(F.lit(1)).alias("texts"), F.first("n").alias("group_size"), F.first("best").alias("best")),
                     "exact-copies")
    known = winners.where("texts = 1").select("digest", _preferred_id(F.col("best")).alias("keep_id"), "group_size")
    found = rows.select("doc_id", "digest", "sha256").join(known, "digest").drop("digest")
    clashes = winners.where("texts > 1").select("digest")
    if clashes.isEmpty():
        return found
    return found.unionByName(_grouped(rows.join(clashes, "digest", "left_semi").withColumn("digest", F.col("text")), salts))


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int | None = None) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``salts`` is the number of groups that the rows of one digest are dealt to;
    it grows with the cluster unless it is given.
    """
    salts = salts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = id_and_text(docs).select("doc_id", F.translate("text", WHITE_SPACE, "").alias("text"),
                                     _preference(F.col("doc_id"), F.col("text")).alias("preference"))
    rows = texts.select("*", digest(F.col("text")).alias("digest"), sha256(F.col("text")).alias("sha256"))
    return _grouped(rows, salts).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                                        F.col("sha256").alias("text_sha256"))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of copies, in their own columns.

    The longest original stays, then the first row; rows are told apart even if their ids are equal or missing.
    """
    keyed = keyed_rows(docs)
    return without_rows(keyed, exact_copies(keyed).where("not kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of copies of every row of ``documents``."""
    return exact_copies(read_table(spark, folder, "documents"))
