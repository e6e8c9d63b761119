"""Streaming versions of the collection jobs, kept current as data arrives.

Every stream keeps exactly what it must remember in checkpointed state:
seen edges or domain pairs (``dropDuplicates``), per-key aggregates
(``groupBy``, of which each batch gives out the changed keys) or a ledger of taken-in archive names. No
watermark is set where late rows must still count (capture dates, day
totals): state then grows with the number of distinct keys, which is the size
of the result itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlgraph import schemas
from crawlgraph.functions.suffixes import RuleIndex
from crawlgraph.functions.urls import is_date14, non_empty
from crawlgraph.operators import graph as g
from crawlgraph.sources import archives as ar
from crawlgraph.sources import records as rec
from crawlgraph.streaming.sinks import append_batch, committed_batches


# -- transformations (work on streaming and static frames alike) -------------------

def page_inlink_count_stream(captures: DataFrame, rules: RuleIndex) -> DataFrame:
    """Page inlink counts; each edge is kept once in state however often it arrives."""
    return g.page_inlink_counts(g.link_graph(captures, rules))


def domain_inlink_count_stream(captures: DataFrame, rules: RuleIndex) -> DataFrame:
    """Domain inlink counts; each (linked, linking) domain pair is kept once in state."""
    pairs = g.link_rows(captures, rules).select("dest_domain", "src_domain").dropDuplicates()
    return pairs.groupBy(F.col("dest_domain").alias("domain")).agg(F.count(F.lit(1)).alias("num"))


def capture_dates_stream(captures: DataFrame) -> DataFrame:
    """Per (url, digest), the set of capture dates (state holds each date once)."""
    return (captures.where(non_empty("date")).groupBy("url", "digest")
            .agg(F.collect_set("date").alias("dates"))
            .select("url", "digest", F.array_sort("dates").alias("dates")))


def daily_capture_count_stream(captures: DataFrame) -> DataFrame:
    """Rows per capture day (yyyyMMdd), late rows included."""
    return (captures.where(is_date14("date")).groupBy(F.substring("date", 1, 8).alias("day"))
            .agg(F.count(F.lit(1)).alias("captures")))


def daily_url_count_stream(captures: DataFrame) -> DataFrame:
    """Distinct non-null urls per capture day; each (day, url) is kept once in state."""
    pairs = (captures.where(is_date14("date") & F.col("url").isNotNull())
             .select(F.substring("date", 1, 8).alias("day"), "url").dropDuplicates())
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("urls"))


def archive_intake_stream(files: DataFrame) -> DataFrame:
    """Accepted archive per (collection, file name): the ``warcs`` copy if one
    arrived, else the incoming one; later deliveries of a name add nothing."""
    arch = (ar.file_listing(files)
            .where(F.col("file_name").endswith(".gz") & (F.col("collection") != "")
                   & F.col("folder").isin(ar.KNOWN_FOLDER, ar.INCOMING_FOLDER)))
    best = (arch.groupBy("collection", "file_name")
            .agg(F.min(F.struct((F.col("folder") != ar.KNOWN_FOLDER).alias("incoming"), "path", "length"))
                 .alias("b")))
    return best.select("collection", "file_name",
                       F.when(F.col("b.incoming"), F.lit("new")).otherwise(F.lit("known")).alias("status"),
                       F.col("b.path").alias("path"), F.col("b.length").alias("length"))


# -- micro-batch writers ------------------------------------------------------------

def parsed_json_batch_writer(typed_root: str, quarantine_root: str):
    """foreachBatch function: typed rows and quarantined values of one batch, exactly once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(rec.read_parsed_json(batch), batch_id, typed_root)
        append_batch(rec.malformed_records(batch), batch_id, quarantine_root)
    return write


def archive_batch_writer(data_root: str, ledger_root: str, **options):
    """foreachBatch function that parses the archives of one batch of delivered files.

    Names already in the ledger from earlier batches are skipped; within a
    batch the ``warcs`` copy wins. Rows and ledger are written per batch id,
    so a replayed batch completes whichever part is missing with the same rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        accepted = ar.ingest_new_archives(batch)
        earlier = [p for b, p in committed_batches(spark, ledger_root).items() if b < int(batch_id)]
        if earlier:
            taken = spark.read.parquet(*earlier).select("collection", "file_name")
            accepted = accepted.join(taken, ["collection", "file_name"], "left_anti")
        accepted = accepted.select("collection", "file_name", "path").cache()
        try:
            chosen = batch.select("path", "content").join(accepted.select("path"), "path", "left_semi")
            rows = ar.parsed_rows_with_source(ar.archive_record_rows(chosen, **options))
            append_batch(rows, batch_id, data_root)
            append_batch(accepted.select("collection", "file_name"), batch_id, ledger_root)
        finally:
            accepted.unpersist()
    return write


#: Parsed rows with the archive they come from.
PARSED_WITH_SOURCE = T.StructType(schemas.CAPTURE.fields + [
    T.StructField("collection", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("offset", T.LongType())])

#: Typed legacy JSON rows.
PARSED_JSON_TYPED = T.StructType([T.StructField("key", T.StringType())] + schemas.CAPTURE.fields)

QUARANTINE = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


DAILY_CAPTURE_COUNTS_SQL = r"""
SELECT substr(date, 1, 8) AS day, count(*) AS captures, count(DISTINCT url) AS urls
FROM captures WHERE regexp_full_match(coalesce(date, ''), '[0-9]{14}') GROUP BY 1
"""


__all__ = ["page_inlink_count_stream", "domain_inlink_count_stream", "capture_dates_stream",
           "daily_capture_count_stream", "daily_url_count_stream", "archive_intake_stream",
           "parsed_json_batch_writer", "archive_batch_writer", "PARSED_WITH_SOURCE", "PARSED_JSON_TYPED",
           "QUARANTINE", "DAILY_CAPTURE_COUNTS_SQL"]
