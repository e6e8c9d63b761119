"""URL-agnostic content dedup and the reports around it.

Every ``(url, digest)`` pair with a usable date keeps its own row; its
metadata and text come from the newest document carrying the same digest,
even when that document has another url. Revisits add dates but never win.

Skew: one digest (a site-wide "not found" page, mirrors) can hold a large share
of all rows. The newest-document pick is a ``row_number() == 1`` window, which
Spark turns into a ``WindowGroupLimit`` that keeps one row per digest in each
map task *before* the shuffle, so a hot digest ships at most one row per task.
The join that hands a digest's document to its urls splits the keys: digests
with very many urls (checked, and few by construction) get their one document
by broadcast, the rest use a shuffle join on ``digest`` (which AQE's skew
handling can still split). Text is truncated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlgraph.functions.text import truncate_chars
from crawlgraph.functions.urls import media_type, non_empty
from crawlgraph.operators.joins import join_unique
from crawlgraph.schemas import DOCUMENT_META

MAX_CHARS = 100_000


def capture_dates(captures: DataFrame) -> DataFrame:
    """Sorted distinct capture dates per ``(url, digest)``; nulls group as values.

    Dates that are null or empty are left out; malformed ones are kept as they are.
    """
    dated = captures.where(non_empty("date")).select("url", "digest", "date").distinct()
    return (dated.groupBy("url", "digest")
            .agg(F.array_sort(F.collect_list("date")).alias("dates")))


def documents(captures: DataFrame, max_chars: int = MAX_CHARS) -> DataFrame:
    """Captures that carry a document: non-null digest and non-empty content,
    with ``content`` and ``boiled`` cut to ``max_chars`` code points."""
    return (captures.where(F.col("digest").isNotNull() & non_empty("content"))
            .select("digest", "url", "title", "keywords", "description", "length", "code",
                    truncate_chars("content", max_chars).alias("content"),
                    truncate_chars("boiled", max_chars).alias("boiled"), "type", "date"))


def latest_documents(captures: DataFrame, max_chars: int = MAX_CHARS) -> DataFrame:
    """The newest document of each digest.

    Greatest date string wins (null below every string, ``''`` below any
    non-empty date); ties go to the smallest url, then the smallest metadata
    values in column order, nulls first, so reruns agree.
    """
    order = [F.col("date").desc_nulls_last(), F.col("url").asc_nulls_first()] + \
            [F.col(c).asc_nulls_first() for c in DOCUMENT_META]
    w = Window.partitionBy("digest").orderBy(*order)
    return (documents(captures, max_chars)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def dedup_captures(dates: DataFrame, latest: DataFrame) -> DataFrame:
    """Each dated ``(url, digest)`` pair with its digest's newest document.

    Null digests, digests without a document and pairs without a usable date
    drop; an undated document can still give content to other urls.
    """
    meta = latest.select("digest", *DOCUMENT_META)
    return (join_unique(dates.where(F.col("digest").isNotNull()), meta, "digest")
            .select("url", "digest", *DOCUMENT_META, F.col("dates").alias("date")))


def resolve_revisits(captures: DataFrame, latest: DataFrame) -> DataFrame:
    """For each textless capture with a digest, the document that supplies its content."""
    revisits = (captures.where(F.col("digest").isNotNull() & ~non_empty("content"))
                .select("url", "digest", "date").distinct())
    originals = latest.select("digest", F.col("url").alias("original_url"),
                              F.col("date").alias("original_date"))
    return join_unique(revisits, originals, "digest", "left").select(
        "url", "digest", "date", "original_url", "original_date")


def shared_digest_report(captures: DataFrame) -> DataFrame:
    """Digests seen under at least two distinct urls, with capture and document counts."""
    return (captures.where(F.col("digest").isNotNull())
            .groupBy("digest")
            .agg(F.count_distinct("url").alias("urls"), F.count(F.lit(1)).alias("captures"),
                 F.count(F.when(non_empty("content"), F.lit(1))).alias("documents"))
            .where(F.col("urls") >= 2))


def dedup_savings(captures: DataFrame) -> DataFrame:
    """Per media type: stored documents, distinct digests and the difference."""
    docs = captures.where(F.col("digest").isNotNull() & non_empty("content"))
    return (docs.groupBy(media_type("type").alias("media_type"))
            .agg(F.count(F.lit(1)).alias("documents"), F.count_distinct("digest").alias("digests"))
            .withColumn("saved", F.col("documents") - F.col("digests")))


# SQL statements (DuckDB) of what the queries return, over the ``captures`` view; the tests compare with them.

CAPTURE_DATES_SQL = """
SELECT url, digest, list_sort(list_distinct(list(date))) AS dates
FROM captures WHERE date IS NOT NULL AND date <> '' GROUP BY url, digest
"""

LATEST_DOCUMENTS_CTE = """
latest AS (
  SELECT digest, url, title, keywords, description, length, code, content, boiled, type, date FROM (
    SELECT *, row_number() OVER (PARTITION BY digest ORDER BY date DESC NULLS LAST, url ASC NULLS FIRST,
             title ASC NULLS FIRST, keywords ASC NULLS FIRST, description ASC NULLS FIRST,
             length ASC NULLS FIRST, code ASC NULLS FIRST, content ASC NULLS FIRST,
             boiled ASC NULLS FIRST, type ASC NULLS FIRST) AS rn
    FROM (SELECT digest, url, title, keywords, description, length, code,
                 substring(content, 1, 100000) AS content, substring(boiled, 1, 100000) AS boiled, type, date
          FROM captures WHERE digest IS NOT NULL AND content IS NOT NULL AND content <> ''))
  WHERE rn = 1)
"""

LATEST_DOCUMENTS_SQL = "WITH " + LATEST_DOCUMENTS_CTE + "SELECT * FROM latest"

DEDUP_CTE_BODY = LATEST_DOCUMENTS_CTE + """,
dates AS (""" + CAPTURE_DATES_SQL + """),
dedup AS (
  SELECT d.url, d.digest, l.title, l.keywords, l.description, l.length, l.code, l.content, l.boiled,
         l.type, d.dates AS date
  FROM dates d JOIN latest l ON l.digest = d.digest)
"""

DEDUP_CTES = "WITH " + DEDUP_CTE_BODY

DEDUP_CAPTURES_SQL = DEDUP_CTES + "SELECT * FROM dedup"

RESOLVE_REVISITS_SQL = "WITH " + LATEST_DOCUMENTS_CTE + """
SELECT r.url, r.digest, r.date, l.url AS original_url, l.date AS original_date
FROM (SELECT DISTINCT url, digest, date FROM captures
      WHERE digest IS NOT NULL AND (content IS NULL OR content = '')) r
LEFT JOIN latest l ON l.digest = r.digest
"""

SHARED_DIGEST_REPORT_SQL = """
SELECT digest, count(DISTINCT url) AS urls, count(*) AS captures,
       count(*) FILTER (WHERE content IS NOT NULL AND content <> '') AS documents
FROM captures WHERE digest IS NOT NULL GROUP BY digest HAVING count(DISTINCT url) >= 2
"""

_MEDIA_TYPE_SQL = "lower(trim(split_part(type, ';', 1)))"

DEDUP_SAVINGS_SQL = f"""
SELECT {_MEDIA_TYPE_SQL} AS media_type, count(*) AS documents, count(DISTINCT digest) AS digests,
       count(*) - count(DISTINCT digest) AS saved
FROM captures WHERE digest IS NOT NULL AND content IS NOT NULL AND content <> ''
GROUP BY 1
"""
