"""Runnable jobs: one function per query, each taking ``(spark, base)``.

``base`` is the folder holding the collection's tables (``captures``,
``public_suffixes``, ``archive_files``, ``parsed_json`` as ``<name>.parquet``).
Jobs that produce a stage of the collection build write it to the stage store
under the session's work folder and return what was written; the others
return a lazy DataFrame.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.functions.suffixes import RuleIndex, resolve_rules
from crawlgraph.operators import dedup as dd
from crawlgraph.operators import graph as g
from crawlgraph.operators import history as hi
from crawlgraph.operators import index as ix
from crawlgraph.operators import playback as pb
from crawlgraph.operators import ranking as rk
from crawlgraph.operators import reports as rp
from crawlgraph.operators import scoring as sc
from crawlgraph.operators import search as se
from crawlgraph.operators import similarity as sm
from crawlgraph.operators import sketches as sk
from crawlgraph.plans.stages import StageStore, input_fingerprint
from crawlgraph.session import new_run_id, work_dir
from crawlgraph.plans import build as bd
from crawlgraph.plans import ingest
from crawlgraph.sources import archives as ar
from crawlgraph.sources import payloads as pl
from crawlgraph.sources import records as rec
from crawlgraph.sources import tables
from crawlgraph.streaming import sinks
from crawlgraph.streaming import streams as st
from crawlgraph import schemas

#: Collection name the jobs tag documents with and keep stages under.
COLLECTION = "harbor-city-web"


@lru_cache(maxsize=32)
def _rules_cached(spark: SparkSession, base: str, private: bool, files: tuple) -> RuleIndex:
    return resolve_rules(tables.read_suffix_lines(spark, base), private=private)


def rules(spark: SparkSession, base: str, private: bool = False) -> RuleIndex:
    """Prepared ICANN (optionally also private) suffix rules of ``base``.

    Prepared once per session and rule file: the cache key includes the
    files' names, sizes and modification times, so a replaced file is read again.
    """
    lines = tables.read_suffix_lines(spark, base)
    files = tuple(tuple(f) for f in input_fingerprint(lines))
    return _rules_cached(spark, base.rstrip("/"), private, files)


def captures(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_captures(spark, base)


def workspace(spark: SparkSession, base: str) -> str:
    """Work folder of the jobs run over the tables in ``base`` (one per input folder)."""
    tag = hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/inputs/{tag}"


def stage_store(spark: SparkSession, base: str, collection: str = COLLECTION) -> StageStore:
    return StageStore(spark, f"{workspace(spark, base)}/collections/{collection}")


def _write(spark: SparkSession, base: str, name: str, df: DataFrame, **kw) -> DataFrame:
    store = stage_store(spark, base)
    store.write(name, df, **kw)
    return store.read(name)


# -- lazy building blocks ------------------------------------------------------

def _link_graph(spark, base):
    return g.link_graph(captures(spark, base), rules(spark, base))


def _parsed_captures(spark, base):
    return g.parsed_captures(captures(spark, base), rules(spark, base))


def _capture_counts(spark, base):
    return sc.capture_inlink_counts_from_edges(_parsed_captures(spark, base), _link_graph(spark, base))


def _boost(spark, base):
    return sc.capture_boost(_capture_counts(spark, base))


def _latest(spark, base):
    return dd.latest_documents(captures(spark, base))


def _dedup(spark, base):
    caps = captures(spark, base)
    return dd.dedup_captures(dd.capture_dates(caps), dd.latest_documents(caps))


def _documents(spark, base, collection=COLLECTION):
    return ix.merge_documents(_dedup(spark, base), _boost(spark, base), collection)


def boost_frame(spark: SparkSession, base: str) -> DataFrame:
    """Ranking boosts of ``base``'s captures, as a lazy frame (nothing is written)."""
    return _boost(spark, base)


# Lazy frames of the build stages (nothing written), for inspection and plans.
parsed_captures_frame = _parsed_captures
link_graph_frame = _link_graph
capture_boost_frame = _boost
dedup_frame = _dedup
documents_frame = _documents


# -- hosts, graph and counts ----------------------------------------------------

def url_host(spark: SparkSession, base: str) -> DataFrame:
    return g.url_hosts(captures(spark, base))


def url_domain(spark: SparkSession, base: str) -> DataFrame:
    return g.url_domains(captures(spark, base), rules(spark, base))


def parsed_captures(spark: SparkSession, base: str) -> DataFrame:
    return _write(spark, base, "parsed_captures", _parsed_captures(spark, base))


def link_graph(spark: SparkSession, base: str) -> DataFrame:
    return _write(spark, base, "link_graph", _link_graph(spark, base))


def page_inlink_counts(spark: SparkSession, base: str) -> DataFrame:
    return g.page_inlink_counts(_link_graph(spark, base))


def domain_inlink_counts(spark: SparkSession, base: str) -> DataFrame:
    return g.domain_inlink_counts(_link_graph(spark, base))


def inlink_counts(spark: SparkSession, base: str) -> DataFrame:
    """Page and domain counts from one read of the link graph, written by one job
    as two folders (``kind=page``, ``kind=domain``) of one stage."""
    return _write(spark, base, "inlink_counts", g.inlink_counts_one_pass(_link_graph(spark, base)),
                  partition_by=["kind"]).select("kind", "name", "num")


def capture_inlink_counts(spark: SparkSession, base: str) -> DataFrame:
    return _write(spark, base, "capture_inlink_counts", _capture_counts(spark, base))


def capture_boost(spark: SparkSession, base: str) -> DataFrame:
    return _write(spark, base, "capture_boost", _boost(spark, base))


def boost_histogram(spark: SparkSession, base: str) -> DataFrame:
    return sc.boost_histogram(_boost(spark, base))


def top_linked_pages(spark: SparkSession, base: str) -> DataFrame:
    return g.top_linked_pages(g.page_inlink_counts(_link_graph(spark, base)))


def top_linked_domains(spark: SparkSession, base: str) -> DataFrame:
    return g.top_linked_domains(g.domain_inlink_counts(_link_graph(spark, base)))


def domain_link_pairs(spark: SparkSession, base: str) -> DataFrame:
    return g.domain_link_pairs(_link_graph(spark, base))


def reciprocal_domain_links(spark: SparkSession, base: str) -> DataFrame:
    return g.reciprocal_domain_links(g.domain_link_pairs(_link_graph(spark, base)))


def page_outlink_counts(spark: SparkSession, base: str) -> DataFrame:
    return g.page_outlink_counts(_link_graph(spark, base))


def uncrawled_link_targets(spark: SparkSession, base: str) -> DataFrame:
    return g.uncrawled_link_targets(g.page_inlink_counts(_link_graph(spark, base)), captures(spark, base))


def host_link_graph(spark: SparkSession, base: str) -> DataFrame:
    return g.host_link_graph(_link_graph(spark, base))


def host_inlink_counts(spark: SparkSession, base: str) -> DataFrame:
    return g.host_inlink_counts(_link_graph(spark, base))


def anchor_text_by_target(spark: SparkSession, base: str) -> DataFrame:
    return g.anchor_text_by_target(captures(spark, base), rules(spark, base))


# -- dedup and index -------------------------------------------------------------

def capture_dates(spark: SparkSession, base: str) -> DataFrame:
    return dd.capture_dates(captures(spark, base))


def latest_documents(spark: SparkSession, base: str) -> DataFrame:
    return _latest(spark, base)


def dedup_captures(spark: SparkSession, base: str) -> DataFrame:
    return _write(spark, base, "dedup", _dedup(spark, base))


def resolve_revisits(spark: SparkSession, base: str) -> DataFrame:
    return dd.resolve_revisits(captures(spark, base), _latest(spark, base))


def shared_digest_report(spark: SparkSession, base: str) -> DataFrame:
    return dd.shared_digest_report(captures(spark, base))


def dedup_savings(spark: SparkSession, base: str) -> DataFrame:
    return dd.dedup_savings(captures(spark, base))


def boosts_without_documents(spark: SparkSession, base: str) -> DataFrame:
    return ix.boosts_without_documents(_boost(spark, base), _dedup(spark, base))


def merge_documents(spark: SparkSession, base: str) -> DataFrame:
    return _write(spark, base, "documents", _documents(spark, base))


def build_index(spark: SparkSession, base: str) -> DataFrame:
    return ix.build_index(_documents(spark, base))


def write_index_shards(spark: SparkSession, base: str, shards: int = ix.SHARDS) -> DataFrame:
    postings = ix.sharded_index(_documents(spark, base), shards=shards)
    return _write(spark, base, "index", postings, partition_by=["shard"], sort_within=["shard", "term"]).select(
        "shard", "term", "field", "url", "digest", "tf", "positions", "boost")


def index_shard_summary(spark: SparkSession, base: str, shards: int = ix.SHARDS) -> DataFrame:
    """How evenly the written index is spread over its shards."""
    return ix.index_shard_summary(write_index_shards(spark, base, shards), shards)


def deploy_index(spark: SparkSession, base: str, shards: int = ix.SHARDS, parts: int = 10) -> DataFrame:
    """Merge the shards of the index into the few parts that search servers load, each sorted by term."""
    merged = ix.merge_shards(write_index_shards(spark, base, shards), parts)
    columns = merged.columns
    return _write(spark, base, "deployed_index", merged, partition_by=["part"]).select(*columns)


def search_documents(spark: SparkSession, base: str, queries: tuple[str, ...] = se.QUERIES, k: int = 100) -> DataFrame:
    """The best documents of each query, searched in an index of the content that is sorted by term."""
    index = ix.build_index(_documents(spark, base), fields=("content",), partitions=ix.SHARDS)
    postings = _write(spark, base, "content_index", index, sort_within=["term"])
    return se.search(postings, _write(spark, base, "content_lengths", se.document_lengths(postings)), list(queries), k)


def document_frequencies(spark: SparkSession, base: str) -> DataFrame:
    return ix.document_frequencies(ix.build_index(_documents(spark, base)))


def document_keys(spark: SparkSession, base: str) -> DataFrame:
    return ix.document_keys(captures(spark, base))


# -- reports ---------------------------------------------------------------------

def domain_crawl_summary(spark: SparkSession, base: str) -> DataFrame:
    return rp.domain_crawl_summary(captures(spark, base), rules(spark, base))


def monthly_capture_counts(spark: SparkSession, base: str) -> DataFrame:
    return rp.monthly_capture_counts(captures(spark, base))


def first_seen_urls(spark: SparkSession, base: str) -> DataFrame:
    return rp.first_seen_urls(captures(spark, base))


def url_change_history(spark: SparkSession, base: str) -> DataFrame:
    return rp.url_change_history(captures(spark, base))


def media_type_summary(spark: SparkSession, base: str) -> DataFrame:
    return rp.media_type_summary(captures(spark, base))


def status_code_summary(spark: SparkSession, base: str) -> DataFrame:
    return rp.status_code_summary(captures(spark, base))


def parse_error_summary(spark: SparkSession, base: str) -> DataFrame:
    return rp.parse_error_summary(captures(spark, base))


def soft_error_pages(spark: SparkSession, base: str) -> DataFrame:
    return rp.soft_error_pages(captures(spark, base))


def dead_link_targets(spark: SparkSession, base: str) -> DataFrame:
    return rp.dead_link_targets(g.page_inlink_counts(_link_graph(spark, base)), captures(spark, base))


def validate_captures(spark: SparkSession, base: str) -> DataFrame:
    caps = captures(spark, base)
    stage_store(spark, base).write("quarantine_captures", rp.quarantined_captures(caps))
    return rp.validate_captures(caps)


# -- the collection over time --------------------------------------------------------

def link_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """When each link between domains was first and last seen, and when it was found gone."""
    return hi.link_lifetimes(captures(spark, base), rules(spark, base))


def phrase_trends(spark: SparkSession, base: str, phrases: tuple[str, ...] = hi.PHRASES) -> DataFrame:
    """How many documents of each month hold given phrases."""
    return hi.phrase_trends(dd.capture_dates(captures(spark, base)), _latest(spark, base), list(phrases))


def build_snapshot(spark: SparkSession, base: str, as_of: str = hi.AS_OF, shards: int = 100) -> DataFrame:
    """Documents and index of the collection as it stood at ``as_of``, kept apart from the current ones."""
    store = stage_store(spark, base, f"{COLLECTION}-{as_of}")
    store.write("documents", hi.snapshot_documents(captures(spark, base), rules(spark, base), as_of, COLLECTION))
    documents = store.read("documents")
    store.write("index", ix.sharded_index(documents, shards, partitions=ix.sorting_tasks(documents, shards)), partition_by=["shard"], sort_within=["shard", "term"])
    return documents


# -- graph algorithms, sketches and similarity ----------------------------------------

def page_rank(spark: SparkSession, base: str) -> DataFrame:
    return rk.page_rank(_link_graph(spark, base))


def domain_rank(spark: SparkSession, base: str) -> DataFrame:
    return rk.domain_rank(_link_graph(spark, base))


def host_rank(spark: SparkSession, base: str) -> DataFrame:
    return rk.host_rank(_link_graph(spark, base))


def domain_components(spark: SparkSession, base: str) -> DataFrame:
    return rk.domain_components(_link_graph(spark, base))


def host_components(spark: SparkSession, base: str) -> DataFrame:
    return rk.host_components(_link_graph(spark, base))


def link_distance_from_seed(spark: SparkSession, base: str, seed_domain: str = "valtoria.test") -> DataFrame:
    return rk.link_distance_from_seed(_link_graph(spark, base), seed_domain)


def approx_domain_inlink_counts(spark: SparkSession, base: str) -> DataFrame:
    return sk.approx_domain_inlink_counts(_link_graph(spark, base))


def approx_distinct_urls_by_domain(spark: SparkSession, base: str) -> DataFrame:
    return sk.approx_distinct_urls_by_domain(captures(spark, base), rules(spark, base))


def capture_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return sk.capture_length_quantiles(captures(spark, base))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    return sm.near_duplicate_documents(_latest(spark, base))


# -- archives ----------------------------------------------------------------------

def _files(spark, base):
    return tables.read_archive_listing(spark, base)


def _records(spark, base, extract=True):
    files = _files(spark, base)
    return ar.archive_record_rows(ar.accepted_files(files), extract=extract)


def ingest_new_archives(spark: SparkSession, base: str) -> DataFrame:
    files = _files(spark, base)
    stage_store(spark, base).write("discarded_redeliveries", ar.discarded_redeliveries(files))
    return ar.ingest_new_archives(files)


def discarded_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """Incoming archives discarded because their name is already known (intake's side output)."""
    return ar.discarded_redeliveries(_files(spark, base))


def quarantined_captures(spark: SparkSession, base: str) -> DataFrame:
    """Captures a build cannot use (no url, no host or no digest) with the rules they break."""
    return rp.quarantined_captures(captures(spark, base))


def archive_inventory(spark: SparkSession, base: str) -> DataFrame:
    return ar.archive_inventory(_files(spark, base))


def archive_records(spark: SparkSession, base: str) -> DataFrame:
    return ar.archive_records(_records(spark, base, extract=False))


def parse_errors(spark: SparkSession, base: str) -> DataFrame:
    return ar.parse_errors(_records(spark, base, extract=False))


def extract_text(spark: SparkSession, base: str) -> DataFrame:
    return ar.extract_text(_records(spark, base))


def extract_outlinks(spark: SparkSession, base: str) -> DataFrame:
    return ar.extract_outlinks(_records(spark, base))


def extract_main_text(spark: SparkSession, base: str) -> DataFrame:
    return ar.extract_main_text(_records(spark, base))


def limit_payload(spark: SparkSession, base: str) -> DataFrame:
    return ar.limit_payload(_records(spark, base, extract=False))


def playback_index(spark: SparkSession, base: str) -> DataFrame:
    """Where the content of each capture lies in the accepted archives, revisits included."""
    records = _records(spark, base, extract=False).where("complete and record_type in ('response', 'revisit', 'resource')")
    return pb.playback_index(records.withColumn("collection", F.regexp_extract("path", ar.PATH_PATTERN, 1)))


def verify_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Every archived payload checked against its recorded digest."""
    return pl.verify_payloads(ar.accepted_files(_files(spark, base)))


def parsed_root(spark: SparkSession, base: str) -> str:
    return f"{workspace(spark, base)}/parsed"


def parse_archives(spark: SparkSession, base: str) -> DataFrame:
    """Take accepted archives into the parsed table (once each) and return its capture rows."""
    root = parsed_root(spark, base)
    ingest.append_archives(spark, _files(spark, base), root)
    return ingest.parsed_captures_table(spark, root)


# -- legacy JSON records and exports ---------------------------------------------------

def read_parsed_json(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.read_parsed_json_table(spark, base)
    store = stage_store(spark, base)
    store.write("quarantine_parsed_json", rec.malformed_records(raw))
    return _write(spark, base, "parsed_json_typed", rec.read_parsed_json(raw))


def export_dedup_json(spark: SparkSession, base: str) -> DataFrame:
    out = rec.export_dedup_json(_dedup(spark, base))
    version, path = stage_store(spark, base).new_path("export_dedup_json")
    rec.write_sequence_json(out, path)
    stage_store(spark, base).publish("export_dedup_json", version, path, {})
    return rec.read_sequence_json(spark, path).select(
        F.when(F.col("key") != "", F.col("key")).alias("key"), "value")


def export_link_graph_json(spark: SparkSession, base: str) -> DataFrame:
    out = rec.export_link_graph_json(_link_graph(spark, base))
    version, path = stage_store(spark, base).new_path("export_link_graph_json")
    rec.write_json_lines(out, path)
    stage_store(spark, base).publish("export_link_graph_json", version, path, {})
    return spark.read.text(path).select(F.col("value"))


# -- whole builds ------------------------------------------------------------------------

def build_from_parsed(spark: SparkSession, base: str, shards: int = ix.SHARDS) -> DataFrame:
    """Every stage from parsed captures to documents and the sharded index."""
    store = StageStore(spark, f"{workspace(spark, base)}/builds/{COLLECTION}")
    return bd.build_from_parsed(spark, captures(spark, base), tables.read_suffix_lines(spark, base), store,
                                COLLECTION, shards)


def build_collection(spark: SparkSession, base: str, shards: int = ix.SHARDS) -> DataFrame:
    """Take in delivered archives, parse them and build every collection."""
    return bd.build_collection(spark, tables.read_archive_listing(spark, base),
                               tables.read_suffix_lines(spark, base), f"{workspace(spark, base)}/archive_build",
                               shards)


def add_parsed_batch(spark: SparkSession, base: str, shards: int = ix.SHARDS) -> DataFrame:
    """Merge the valid legacy JSON records into the collection built from ``captures``.

    The collection's parsed table starts as the captures table, built once;
    the batch is then appended and documents and index are brought up to date.
    """
    root = f"{workspace(spark, base)}/batch_build"
    store = StageStore(spark, f"{root}/{COLLECTION}")
    lines = tables.read_suffix_lines(spark, base)
    if store.current("parsed") is None:
        store.write("parsed", captures(spark, base))
    parsed = store.current("parsed").path
    if store.current("index") is None:
        bd.build_from_parsed(spark, spark.read.schema(schemas.CAPTURE).parquet(parsed), lines, store,
                             COLLECTION, shards)
    batch = rec.valid_records(tables.read_parsed_json_table(spark, base))
    return bd.add_parsed_batch(spark, store, parsed, batch, lines, COLLECTION, shards)


def remove_domain(spark: SparkSession, base: str, domain: str = "valtoria.test", shards: int = 100) -> DataFrame:
    """What taking a whole domain out of the collection built from ``captures`` changes in its documents."""
    store = StageStore(spark, f"{workspace(spark, base)}/removals/{new_run_id()}/{COLLECTION}")
    lines = tables.read_suffix_lines(spark, base)
    store.write("parsed", captures(spark, base))
    bd.build_from_parsed(spark, spark.read.schema(schemas.CAPTURE).parquet(store.current("parsed").path), lines, store, COLLECTION, shards)
    return bd.remove_domain(spark, store, lines, domain, COLLECTION, shards)


def document_changes(spark: SparkSession, base: str) -> DataFrame:
    """Documents that merging the valid legacy JSON records upserts or deletes, for other indexes."""
    caps, lines = captures(spark, base), rules(spark, base)
    merged = caps.select(*schemas.CAPTURE_FIELDS).unionByName(
        rec.valid_records(tables.read_parsed_json_table(spark, base)))
    counts = sc.capture_inlink_counts_from_edges(g.parsed_captures(merged, lines), g.link_graph(merged, lines))
    after = ix.merge_documents(dd.dedup_captures(dd.capture_dates(merged), dd.latest_documents(merged)),
                               sc.capture_boost(counts), COLLECTION)
    store = StageStore(spark, f"{workspace(spark, base)}/changes/{COLLECTION}")
    store.write("before", _documents(spark, base))
    store.write("after", after)
    return bd.document_changes(store.read("before"), store.read("after"))


# -- streams ---------------------------------------------------------------------------

def _stream_dir(spark: SparkSession, base: str, name: str) -> str:
    return f"{workspace(spark, base)}/streams/{name}"


def _capture_stream(spark, base):
    return sinks.stream_named_table(spark, base, "captures", schemas.CAPTURE)


def _kept_current(spark, base, name, df, *keys):
    return sinks.run_upserts(df, list(keys), stage_store(spark, base), f"{name}_current",
                             _stream_dir(spark, base, name) + "/upserts")


def stream_page_inlink_counts(spark: SparkSession, base: str) -> DataFrame:
    df = st.page_inlink_count_stream(_capture_stream(spark, base), rules(spark, base))
    return _kept_current(spark, base, "stream_page_inlink_counts", df, "url")


def stream_domain_inlink_counts(spark: SparkSession, base: str) -> DataFrame:
    df = st.domain_inlink_count_stream(_capture_stream(spark, base), rules(spark, base))
    return _kept_current(spark, base, "stream_domain_inlink_counts", df, "domain")


def stream_capture_dates(spark: SparkSession, base: str) -> DataFrame:
    return _kept_current(spark, base, "stream_capture_dates", st.capture_dates_stream(_capture_stream(spark, base)), "url", "digest")


def stream_daily_capture_counts(spark: SparkSession, base: str) -> DataFrame:
    caps = _kept_current(spark, base, "stream_daily_captures", st.daily_capture_count_stream(_capture_stream(spark, base)), "day")
    urls = _kept_current(spark, base, "stream_daily_urls", st.daily_url_count_stream(_capture_stream(spark, base)), "day")
    return (caps.join(urls, "day", "left")
            .select("day", "captures", F.coalesce("urls", F.lit(0)).cast("long").alias("urls")))


def stream_archive_intake(spark: SparkSession, base: str) -> DataFrame:
    files = sinks.stream_named_table(spark, base, "archive_files", schemas.ARCHIVE_FILE)
    return _kept_current(spark, base, "stream_archive_intake", st.archive_intake_stream(files), "collection", "file_name")


def stream_parsed_json(spark: SparkSession, base: str) -> DataFrame:
    root = _stream_dir(spark, base, "stream_parsed_json")
    raw = sinks.stream_named_table(spark, base, "parsed_json", schemas.PARSED_JSON)
    sinks.run_append_batches(raw, root + "/typed", root + "/checkpoint",
                             transform=st.parsed_json_batch_writer(root + "/typed", root + "/quarantine"))
    return sinks.read_batches(spark, root + "/typed", st.PARSED_JSON_TYPED)


def parse_incremental(spark: SparkSession, base: str) -> DataFrame:
    root = _stream_dir(spark, base, "parse_incremental")
    files = sinks.stream_named_table(spark, base, "archive_files", schemas.ARCHIVE_FILE)
    sinks.run_append_batches(files, root + "/parsed", root + "/checkpoint",
                             transform=st.archive_batch_writer(root + "/parsed", root + "/ledger"))
    return sinks.read_batches(spark, root + "/parsed", st.PARSED_WITH_SOURCE).select(*schemas.CAPTURE_FIELDS)


__all__ = [name for name in dir() if not name.startswith("_") and name not in (
    "annotations", "lru_cache", "DataFrame", "SparkSession", "F", "RuleIndex", "resolve_rules",
    "StageStore", "work_dir", "new_run_id", "pb", "se", "hi", "pl", "tables", "dd", "g", "ix", "rp", "sc", "rk", "sk", "sm", "ar", "rec",
    "ingest", "sinks", "st", "schemas", "hashlib", "bd", "input_fingerprint")]
