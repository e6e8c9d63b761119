"""Delivered archive files: intake decisions and parsing into capture rows.

Intake is pure DataFrame work on the file listing (never reading file bytes):
a collection's ``warcs`` folder holds archives already taken in, ``incoming``
holds new deliveries, and a delivery whose file name is already known is
discarded (the first delivery wins).

Parsing is the one place Python runs per record: ``mapInArrow`` hands each
task whole files (a gzip member per record cannot be split without reading
it), and the task yields bounded Arrow batches of records. Everything after
that (filters, projections, explode of outlinks) is Spark again.
"""

from __future__ import annotations

import re
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlgraph import schemas
from crawlgraph.session import broadcast_if_small, session_with, ship_package

#: ``hdfs://host/collections/<collection>/<folder>/<file name>``
PATH_PATTERN = r"^.*/collections/([^/]+)/([^/]+)/([^/]+)$"

KNOWN_FOLDER = "warcs"
INCOMING_FOLDER = "incoming"

#: Accepted-file lists up to this size are broadcast when selecting file bytes.
MAX_BROADCAST_FILES = 5_000_000

#: A parsing task yields an Arrow batch every this many rows, or sooner when
#: the text it holds reaches ``BATCH_TEXT_BYTES``.
BATCH_ROWS = 256
BATCH_TEXT_BYTES = 64 << 20

#: How the error of a record starts that is complete but whose text cannot be read.
NO_TEXT = "text cannot be extracted"

S, L = T.StringType(), T.LongType()

RECORD = T.StructType([
    T.StructField("path", S), T.StructField("file_name", S), T.StructField("offset", L), T.StructField("end", L),
    T.StructField("record_type", S),
    T.StructField("url", S), T.StructField("date", S), T.StructField("header_digest", S),
    T.StructField("digest", S), T.StructField("length", L), T.StructField("code", S),
    T.StructField("type", S), T.StructField("complete", T.BooleanType()), T.StructField("errorMessage", S),
    T.StructField("payload_bytes", L), T.StructField("kept_bytes", L),
    T.StructField("title", S), T.StructField("keywords", S), T.StructField("description", S),
    T.StructField("content", S), T.StructField("boiled", S),
    T.StructField("outlinks", T.ArrayType(schemas.OUTLINK)),
])


# ---------------------------------------------------------------------------
# Reading archive folders
# ---------------------------------------------------------------------------

def read_archive_dir(spark, folder: str, name_glob: str = "*.gz") -> DataFrame:
    """Archive files under ``folder`` (recursively) as ``(path, modificationTime, length, content)``.

    ``binaryFile`` loads each file whole (Spark caps a file at 2 GiB); select
    ``path`` only when the bytes are read elsewhere.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", name_glob)
            .option("recursiveFileLookup", "true").load(folder)
            .select("path", "modificationTime", "length", "content"))


def folder_listing(spark, folder: str) -> DataFrame:
    """Files at ``<collection>/<folder>/<file name>`` under a base folder, as intake takes them, and their place in ``file``.

    Nothing of the files is read.
    """
    own = F.regexp_extract("path", "[^/]+/[^/]+/[^/]+$", 0)
    return read_archive_dir(spark, folder, "*").select(
        F.concat(F.lit("/collections/"), own).alias("path"), "modificationTime", "length", F.col("path").alias("file"))


def file_pieces(spark, files: list[str]) -> DataFrame:
    """``(path, piece)``: the bytes of archive files of any size, cut where a gzip member may start.

    Each file is read by one task from start to end. Spark's text reader takes the
    first bytes of a member as the end of a line, and is told to leave the
    compression alone. The result belongs to a session that sends few pieces to
    Python at a time, and has to be written or collected from there.
    """
    from crawlgraph.functions.archive_format import MEMBER_START

    own = session_with(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"})
    codec = spark.sparkContext._jvm.org.apache.hadoop.io.compress.PassthroughCodec
    # Brackets, stars and the like in file names are no patterns here.
    paths = [re.sub(r"([\\\[\]{}*?])", r"\\\1", file) for file in files]
    return (own.read.format("text").option("lineSep", MEMBER_START.decode("latin-1")).option("encoding", "ISO-8859-1")
            .option("io.compression.codecs", codec.CLASSNAME).option(codec.OPT_EXTENSION, ".gz").load(paths)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("piece")))


def streams(batches):
    """The files in batches of :func:`file_pieces`, as their path in the collections and an iterator of their bytes."""
    from crawlgraph.functions.archive_format import MEMBER_START

    rows = (row for batch in batches for row in zip(batch.column("path").to_pylist(), batch.column("piece")))
    for path, own in groupby(rows, lambda row: row[0]):
        yield (f"/collections/{'/'.join(unquote(path).split('/')[-3:])}",
               ((MEMBER_START if i else b"") + piece.as_py() for i, (_, piece) in enumerate(own)))


def streamed_record_rows(spark, files: list[str], extract: bool = True, text_max_bytes: int | None = 10_000_000,
                         html_max_bytes: int | None = None) -> DataFrame:
    """Every record of some archive files of any size, like :func:`archive_record_rows`, in the session of :func:`file_pieces`."""

    def run(batches):
        return _record_rows(streams(batches), extract, text_max_bytes, html_max_bytes)

    return file_pieces(spark, files).mapInArrow(run, RECORD)


def archive_file_stream(spark, folder: str, name_glob: str = "*.gz", max_files_per_trigger: int | None = None):
    """Newly delivered archive files under ``folder`` as a stream.

    Files are recognised by their full path, as collections may use the same file
    names; consumers drop re-deliveries by collection and name. Old modification
    times never hide a file (``maxFileAge`` is effectively unlimited).
    """
    reader = (spark.readStream.format("binaryFile").schema(schemas.ARCHIVE_FILE)
              .option("pathGlobFilter", name_glob)
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select("path", "modificationTime", "length", "content")


# ---------------------------------------------------------------------------
# Intake
# ---------------------------------------------------------------------------

def file_listing(files: DataFrame) -> DataFrame:
    """The listing's paths split into collection, folder and file name (no bytes)."""
    return files.select(
        "path", "length", "modificationTime",
        F.regexp_extract("path", PATH_PATTERN, 1).alias("collection"),
        F.regexp_extract("path", PATH_PATTERN, 2).alias("folder"),
        F.regexp_extract("path", PATH_PATTERN, 3).alias("file_name"))


def _archives(listing: DataFrame) -> DataFrame:
    return listing.where(F.col("file_name").endswith(".gz") & (F.col("collection") != ""))


def ingest_new_archives(files: DataFrame) -> DataFrame:
    """One row per ``(collection, file_name)`` archive: ``known`` (already in
    ``warcs``) or ``new`` (only in ``incoming``), with that copy's path and length.

    Names are compared exactly; modification times filter nothing.
    """
    arch = _archives(file_listing(files))
    known = arch.where(F.col("folder") == KNOWN_FOLDER)
    incoming = arch.where(F.col("folder") == INCOMING_FOLDER)
    new = incoming.join(known.select("collection", "file_name"), ["collection", "file_name"], "left_anti")
    cols = ["collection", "file_name", "status", "path", "length"]
    return (known.withColumn("status", F.lit("known")).select(*cols)
            .unionByName(new.withColumn("status", F.lit("new")).select(*cols)))


def discarded_redeliveries(files: DataFrame) -> DataFrame:
    """Incoming archives whose name is already known for their collection."""
    arch = _archives(file_listing(files))
    known = arch.where(F.col("folder") == KNOWN_FOLDER).select("collection", "file_name")
    return (arch.where(F.col("folder") == INCOMING_FOLDER)
            .join(known, ["collection", "file_name"], "left_semi")
            .select("collection", "file_name", "path", "length", "modificationTime"))


def archive_inventory(files: DataFrame) -> DataFrame:
    """Per collection: archives, new ones, discarded re-deliveries, non-archive files, bytes."""
    listing = file_listing(files).where(F.col("collection") != "")
    accepted = (ingest_new_archives(files).groupBy("collection")
                .agg(F.count(F.lit(1)).alias("archives"),
                     F.count(F.when(F.col("status") == "new", F.lit(1))).alias("new_archives"),
                     F.sum("length").alias("bytes")))
    redelivered = discarded_redeliveries(files).groupBy("collection").agg(F.count(F.lit(1)).alias("redelivered"))
    other = (listing.where(~F.col("file_name").endswith(".gz")).groupBy("collection")
             .agg(F.count(F.lit(1)).alias("other_files")))
    collections = listing.select("collection").distinct()
    return (collections.join(accepted, "collection", "left").join(redelivered, "collection", "left")
            .join(other, "collection", "left")
            .select("collection",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("archives", "new_archives", "redelivered", "other_files", "bytes")]))


def accepted_files(files: DataFrame) -> DataFrame:
    """``(path, content)`` of the archives intake accepts (known and new).

    The accepted paths are a small per-file list; they are broadcast (after a
    size check) so the file bytes are never shuffled.
    """
    paths = broadcast_if_small(ingest_new_archives(files).select("path"), MAX_BROADCAST_FILES)
    return files.select("path", "content").join(paths, "path", "left_semi")


# ---------------------------------------------------------------------------
# Parsing
# ---------------------------------------------------------------------------

def _texts(rec, extract: bool, text_max_bytes, html_max_bytes) -> dict:
    """Kept size and texts of a plain-text or HTML record; nothing for revisits and other types."""
    from crawlgraph.functions import archive_format as af
    from crawlgraph.functions.html import extract_page

    mtype = (rec.type or "").strip().lower()
    if rec.record_type == "revisit" or not mtype.startswith(("text/plain", "text/html")):
        return {}
    plain = mtype.startswith("text/plain")
    cap = text_max_bytes if plain else html_max_bytes
    found = {"kept_bytes": rec.payload_bytes if cap is None else min(rec.payload_bytes, cap)}
    if not extract:
        return found
    text = af.decode_capped(rec.payload, af.charset_of(rec.type), cap)
    if plain:
        return found | {"content": text}
    page = extract_page(text, rec.url)
    return found | {"title": page.title, "keywords": page.keywords, "description": page.description,
                    "content": page.content, "boiled": page.boiled,
                    "outlinks": [{"url": u, "text": t} for u, t in page.outlinks]}


def _record_rows(files, extract: bool, text_max_bytes, html_max_bytes):
    """Arrow batches of all records of some ``(path, pieces of the file)``."""
    from crawlgraph.functions import archive_format as af

    def kept(rec) -> int | None:
        mtype = (rec.type or "").strip().lower()
        cap = text_max_bytes if mtype.startswith("text/plain") else html_max_bytes if mtype.startswith("text/html") else 0
        return None if cap is None else cap + 1           # one more tells that the text is cut

    out, held = [], 0
    for path, pieces in files:
        for rec in af.read_records(path.rsplit("/", 1)[-1], pieces, kept):
            row = {"path": path, "file_name": rec.file_name, "offset": rec.offset, "end": rec.end, "record_type": rec.record_type,
                   "url": rec.url, "date": rec.date, "header_digest": rec.header_digest,
                   "digest": None, "length": rec.length, "code": rec.code, "type": rec.type,
                   "complete": rec.complete, "errorMessage": rec.error,
                   "payload_bytes": None, "kept_bytes": None, "title": None, "keywords": None,
                   "description": None, "content": None, "boiled": None, "outlinks": None}
            if rec.complete and rec.record_type in ("response", "revisit", "resource"):
                row["digest"] = rec.digest
                row["payload_bytes"] = rec.payload_bytes
                try:
                    row.update(_texts(rec, extract, text_max_bytes, html_max_bytes))
                except Exception as exc:             # no page may end the job
                    row["errorMessage"] = f"{NO_TEXT}: {exc!r}"
            out.append(row)
            held += len(row["content"] or "") + len(row["boiled"] or "")
            if len(out) >= BATCH_ROWS or held >= BATCH_TEXT_BYTES:
                yield pa.RecordBatch.from_pylist(out, schema=_ARROW_RECORD)
                out, held = [], 0
    if out:
        yield pa.RecordBatch.from_pylist(out, schema=_ARROW_RECORD)


def _arrow_schema() -> pa.Schema:
    link = pa.struct([("url", pa.string()), ("text", pa.string())])
    fields = []
    for f in RECORD.fields:
        if isinstance(f.dataType, T.StringType):
            fields.append((f.name, pa.string()))
        elif isinstance(f.dataType, T.LongType):
            fields.append((f.name, pa.int64()))
        elif isinstance(f.dataType, T.BooleanType):
            fields.append((f.name, pa.bool_()))
        else:
            fields.append((f.name, pa.list_(link)))
    return pa.schema(fields)


_ARROW_RECORD = _arrow_schema()


def archive_record_rows(files: DataFrame, extract: bool = True,
                        text_max_bytes: int | None = 10_000_000,
                        html_max_bytes: int | None = None) -> DataFrame:
    """Every record of the given ``(path, content)`` files, complete or not.

    With ``extract`` the HTML and plain-text payloads are turned into title,
    metadata, text, main text and outlinks. ``text_max_bytes`` caps text/plain
    payloads (10,000,000 bytes by default); the HTML cap is off by default.
    """
    ship_package(files.sparkSession)

    def run(batches):
        from crawlgraph.functions.archive_format import pieces_of
        whole = ((path, pieces_of(content.as_py() or b"")) for batch in batches
                 for path, content in zip(batch.column("path").to_pylist(), batch.column("content")))
        return _record_rows(whole, extract, text_max_bytes, html_max_bytes)
    return files.select("path", "content").mapInArrow(run, RECORD)


def archive_records(records: DataFrame) -> DataFrame:
    """Complete records with their header fields."""
    return (records.where("complete")
            .select("file_name", "offset", "record_type", "url", "date",
                    F.col("header_digest").alias("digest"), "length", "code", "type"))


def parse_errors(records: DataFrame) -> DataFrame:
    """Records with a damaged or cut gzip member, or a short block, as error rows.

    A record whose block is whole although its gzip member ends early is here
    and among the complete records.
    """
    return (records.where(~F.col("complete") | F.col("errorMessage").isNotNull())
            .select("file_name", "offset", "url",
                    F.coalesce(F.col("errorMessage"), F.lit("incomplete record")).alias("errorMessage")))


def _html_responses(records: DataFrame) -> DataFrame:
    return records.where(F.col("complete") & (F.col("record_type") == "response")
                         & F.lower(F.col("type")).startswith("text/html"))


def extract_text(records: DataFrame) -> DataFrame:
    return _html_responses(records).select("file_name", "offset", "url", "title", "keywords",
                                           "description", "content")


def extract_outlinks(records: DataFrame) -> DataFrame:
    return (_html_responses(records)
            .select("file_name", "offset", F.posexplode("outlinks").alias("pos", "l"))
            .select("file_name", "offset", F.col("pos").cast("int").alias("pos"),
                    F.col("l.url").alias("url"), F.col("l.text").alias("text")))


def extract_main_text(records: DataFrame) -> DataFrame:
    return _html_responses(records).select("file_name", "offset", "boiled")


def limit_payload(records: DataFrame) -> DataFrame:
    """Plain-text response and resource records with full and kept payload sizes."""
    return (records.where(F.col("complete") & F.col("record_type").isin("response", "resource")
                          & F.lower(F.col("type")).startswith("text/plain"))
            .select("file_name", "offset", "url", "payload_bytes", "kept_bytes"))


def parsed_captures_of(records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Capture rows (the parsed table's schema) of response, revisit and resource
    records; incomplete records become rows with ``errorMessage``. ``extra``
    columns of ``records`` are carried after the capture fields."""
    fetches = records.where(F.col("record_type").isin("response", "revisit", "resource")
                            | (F.col("record_type").isNull() & ~F.col("complete")))
    return fetches.select(
        "url", "digest", "title", "keywords", "description",
        F.col("length").cast("string").alias("length"), "code",
        F.when(F.col("record_type") != "revisit", F.col("content")).alias("content"),
        F.when(F.col("record_type") != "revisit", F.col("boiled")).alias("boiled"),
        "type", "date",
        F.coalesce("errorMessage", F.when(~F.col("complete"), F.lit("incomplete record"))).alias("errorMessage"),
        "outlinks", *extra)


def parse_archives(files: DataFrame, **options) -> DataFrame:
    """Parse the archives intake accepts into capture rows."""
    return parsed_captures_of(archive_record_rows(accepted_files(files), **options))


def parsed_rows_with_source(records: DataFrame) -> DataFrame:
    """Capture rows plus the ``collection``, ``file_name`` and ``offset`` they come from."""
    src = records.withColumn("collection", F.regexp_extract("path", PATH_PATTERN, 1))
    return parsed_captures_of(src, ("collection", "file_name", "offset"))


def captures_and_cut_records(records: DataFrame) -> DataFrame:
    """Capture rows with their source; of a record of any type that is cut off, only its url and the error."""
    complete = records.where("complete").withColumn("errorMessage", F.when(F.col("errorMessage").startswith(NO_TEXT), F.col("errorMessage")))
    cut = records.where("not complete").select(
        "path", "file_name", "offset", "url", F.coalesce("errorMessage", F.lit("incomplete record")).alias("errorMessage"))
    rows = parsed_rows_with_source(complete)
    cut = cut.withColumn("collection", F.regexp_extract("path", PATH_PATTERN, 1))
    return rows.unionByName(cut.drop("path"), allowMissingColumns=True)


# SQL statements (DuckDB) of what the queries return, over the ``archive_files`` view.

_LISTING_CTES = r"""
WITH l AS (
  SELECT path, length,
         regexp_extract(path, '^.*/collections/([^/]+)/([^/]+)/([^/]+)$', 1) AS collection,
         regexp_extract(path, '^.*/collections/([^/]+)/([^/]+)/([^/]+)$', 2) AS folder,
         regexp_extract(path, '^.*/collections/([^/]+)/([^/]+)/([^/]+)$', 3) AS file_name
  FROM archive_files),
a AS (SELECT * FROM l WHERE ends_with(file_name, '.gz') AND collection <> ''),
k AS (SELECT * FROM a WHERE folder = 'warcs'),
i AS (SELECT * FROM a WHERE folder = 'incoming'),
n AS (SELECT * FROM i WHERE NOT EXISTS (
        SELECT 1 FROM k WHERE k.collection = i.collection AND k.file_name = i.file_name)),
accepted AS (
  SELECT collection, file_name, 'known' AS status, path, length FROM k
  UNION ALL SELECT collection, file_name, 'new', path, length FROM n)
"""

INGEST_NEW_ARCHIVES_SQL = _LISTING_CTES + "SELECT * FROM accepted"

ARCHIVE_INVENTORY_SQL = _LISTING_CTES + """
SELECT c.collection,
       (SELECT count(*) FROM accepted x WHERE x.collection = c.collection) AS archives,
       (SELECT count(*) FROM accepted x WHERE x.collection = c.collection AND x.status = 'new') AS new_archives,
       (SELECT count(*) FROM i WHERE i.collection = c.collection AND EXISTS (
          SELECT 1 FROM k WHERE k.collection = i.collection AND k.file_name = i.file_name)) AS redelivered,
       (SELECT count(*) FROM l WHERE l.collection = c.collection AND NOT ends_with(l.file_name, '.gz'))
         AS other_files,
       (SELECT coalesce(sum(length), 0) FROM accepted x WHERE x.collection = c.collection) AS bytes
FROM (SELECT DISTINCT collection FROM l WHERE collection <> '') c
"""

DISCARDED_REDELIVERIES_SQL = _LISTING_CTES + """
SELECT i.collection, i.file_name, i.path, i.length, a.modificationTime
FROM i JOIN archive_files a ON a.path = i.path
WHERE EXISTS (SELECT 1 FROM k WHERE k.collection = i.collection AND k.file_name = i.file_name)
"""
