"""Where the content of each archived capture lies, so that it can be played back.

A revisit holds no content of its own. It is served by the newest earlier capture
with the same digest, or by the oldest later one. A digest can have very many
captures (a site-wide error page), so they are not ordered in one task: captures
are compared within a day, and days with each other by their last source alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DIGEST = ["collection", "digest"]


def playback_index(captures: DataFrame) -> DataFrame:
    """``collection, url, date, digest, file_name, offset, source_file, source_offset`` of every capture.

    ``captures`` are complete records with ``record_type``. A revisit takes the
    source with the greatest date not after its own, else that with the least
    date; of equal dates, the least file name and offset. A missing date comes
    before all others. Without a source, or without a digest, both columns are null.
    """
    rows = captures.withColumns({"revisit": F.col("record_type") == "revisit", "at": F.coalesce("date", F.lit(""))}).withColumn(
        "day", F.substring("at", 1, 8))
    here = F.struct("file_name", "offset")
    sources = rows.where("not revisit and digest is not null").groupBy(*_DIGEST, "day", "at").agg(F.min(here).alias("source"))
    days = sources.groupBy(*_DIGEST, "day").agg(F.max_by("source", "at").alias("last"), F.min_by("source", "at").alias("first"))
    asked = rows.where("revisit and digest is not null")
    # One row for each day on which a digest was captured, with the last source of the days before it.
    by_day = Window.partitionBy(*_DIGEST).orderBy("day")
    known = days.unionByName(asked.select(*_DIGEST, "day").distinct(), allowMissingColumns=True).groupBy(*_DIGEST, "day").agg(
        F.max("last").alias("last"), F.max("first").alias("first"))
    known = known.select(*_DIGEST, "day", F.last("last", True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                         F.first("first", True).over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("first"))
    # Within the day, sources come before revisits of the same date.
    within = Window.partitionBy(*_DIGEST, "day").orderBy("at", "revisit").rowsBetween(Window.unboundedPreceding, 0)
    found = (asked.unionByName(sources.withColumn("revisit", F.lit(False)), allowMissingColumns=True)
             .withColumn("same_day", F.last("source", True).over(within)).where("revisit")
             .join(known, [*_DIGEST, "day"]).withColumn("source", F.coalesce("same_day", "before", "first")))
    own = rows.where("not revisit").withColumn("source", here)
    alone = rows.where("revisit and digest is null")
    return own.unionByName(found.select(*own.columns)).unionByName(alone, allowMissingColumns=True).select(
        "collection", "url", "date", "digest", "file_name", "offset",
        F.col("source.file_name").alias("source_file"), F.col("source.offset").alias("source_offset"))
