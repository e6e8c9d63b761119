"""The collection build: parsed captures to boosted documents and a sharded index.

Stages and their inputs::

    parsed ─┬─ parsed_captures ─────────────────────┐
            ├─ link_graph ─ inlink_counts (page, domain) ┴─ capture_inlink_counts ─ capture_boost ─┐
            └─ dedup ───────────────────────────────────────────────────────────────────────────┴─ documents ─ index

Every stage is written to the collection's :class:`~crawlgraph.plans.stages.StageStore`
with the versions (or file fingerprints) of its inputs. A rerun skips stages
whose inputs are unchanged, and after a stop it completes the missing ones
with identical results. Later stages read the written tables, so no stage is
computed twice and each job's lineage starts at a stored table. A lock file
refuses a second concurrent build of the same collection.

One new parsed record can change any count, boost or dedup winner, so only
parsing is incremental; :func:`add_parsed_batch` recomputes documents, then
publishes the document changes and rewrites only the index shards they touch.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlgraph import schemas
from crawlgraph.functions.suffixes import resolve_rules, with_domain
from crawlgraph.functions.urls import url_host
from crawlgraph.operators import dedup as dd
from crawlgraph.operators import graph as g
from crawlgraph.operators import index as ix
from crawlgraph.operators import scoring as sc
from crawlgraph.plans import ingest
from crawlgraph.plans.stages import StageStore, input_fingerprint, list_names, path_exists

#: Stage names, in build order.
STAGES = ("parsed_captures", "link_graph", "inlink_counts", "capture_inlink_counts", "capture_boost",
          "dedup", "documents", "index")


@dataclass
class BuildReport:
    written: list
    skipped: list


def _version(store: StageStore, name: str) -> str:
    cur = store.current(name)
    return cur.version if cur else ""


def _stage(store: StageStore, report: BuildReport, name: str, inputs: dict, compute, **write_kw) -> None:
    if store.is_current(name, inputs):
        report.skipped.append(name)
        return
    store.write(name, compute(), inputs=inputs, **write_kw)
    report.written.append(name)


def read_index(store: StageStore) -> DataFrame:
    """The current index: the union of its segments, each without the shards a
    later segment replaced."""
    cur = store.current("index")
    if cur is None:
        raise FileNotFoundError("index has not been written")
    segments = cur.inputs.get("segments") or [{"path": cur.path, "exclude": []}]
    spark = store.spark
    out = None
    for seg in segments:
        part = spark.read.schema(_INDEX_READ).parquet(seg["path"])
        if seg["exclude"]:
            part = part.where(~F.col("shard").isin(seg["exclude"]))
        out = part if out is None else out.unionByName(part)
    return out.select("shard", "term", "field", "url", "digest", "tf", "positions", "boost")


_INDEX_READ = T.StructType(schemas.POSTING.fields + [T.StructField("shard", T.IntegerType())])


def build_from_parsed(spark: SparkSession, captures: DataFrame, suffix_lines: DataFrame, store: StageStore,
                      collection: str, shards: int = ix.SHARDS, private_suffixes: bool = False) -> DataFrame:
    """Build every stage of a collection from its parsed captures; return its documents.

    ``captures`` must be a frame read from files (its file fingerprint decides
    whether stages are current).
    """
    lock = store.acquire_lock()
    try:
        run_stages(spark, captures, suffix_lines, store, collection, shards, private_suffixes)
        return store.read("documents")
    finally:
        store.release_lock(lock)


def run_stages(spark: SparkSession, captures: DataFrame, suffix_lines: DataFrame, store: StageStore,
               collection: str, shards: int, private_suffixes: bool = False,
               build_index: bool = True) -> BuildReport:
    """Write every stage whose inputs changed; return which were written and skipped."""
    report = BuildReport([], [])
    parsed_fp = {"parsed": input_fingerprint(captures)}
    rules_fp = {"rules": input_fingerprint(suffix_lines), "private": private_suffixes}
    rules_cache = {}

    def rules():
        if "r" not in rules_cache:
            rules_cache["r"] = resolve_rules(suffix_lines, private=private_suffixes)
        return rules_cache["r"]

    _stage(store, report, "parsed_captures", {**parsed_fp, **rules_fp},
           lambda: g.parsed_captures(captures, rules()))
    _stage(store, report, "link_graph", {**parsed_fp, **rules_fp},
           lambda: g.link_graph(captures, rules()))
    # Page and domain counts from one read of the link graph, one job, two folders.
    _stage(store, report, "inlink_counts", {"link_graph": _version(store, "link_graph")},
           lambda: g.inlink_counts_one_pass(store.read("link_graph")), partition_by=["kind"])

    def counts():
        ic = store.read("inlink_counts")
        pages = ic.where(F.col("kind") == "page").select(F.col("name").alias("url"), "num")
        domains = ic.where(F.col("kind") == "domain").select(F.col("name").alias("domain"), "num")
        return sc.capture_inlink_counts(store.read("parsed_captures"), pages, domains)

    _stage(store, report, "capture_inlink_counts",
           {"parsed_captures": _version(store, "parsed_captures"), "inlink_counts": _version(store, "inlink_counts")},
           counts)
    _stage(store, report, "capture_boost", {"capture_inlink_counts": _version(store, "capture_inlink_counts")},
           lambda: sc.capture_boost(store.read("capture_inlink_counts")))
    _stage(store, report, "dedup", parsed_fp,
           lambda: dd.dedup_captures(dd.capture_dates(captures), dd.latest_documents(captures)))
    _stage(store, report, "documents",
           {"dedup": _version(store, "dedup"), "capture_boost": _version(store, "capture_boost"),
            "collection": collection},
           lambda: ix.merge_documents(store.read("dedup"), store.read("capture_boost"), collection))
    if not build_index:
        return report
    index_inputs = {"documents": _version(store, "documents"), "shards": shards}
    if store.is_current("index", index_inputs) or _index_matches(store, index_inputs):
        report.skipped.append("index")
    else:
        version, path = store.new_path("index")
        docs = store.read("documents")
        (ix.sharded_index(docs, shards=shards, partitions=ix.sorting_tasks(docs, shards))
         .sortWithinPartitions("shard", "term").write.partitionBy("shard").parquet(path))
        store.publish("index", version, path, {**index_inputs, "segments": [{"path": path, "exclude": []}]})
        report.written.append("index")
    return report


def _index_matches(store: StageStore, inputs: dict) -> bool:
    cur = store.current("index")
    return cur is not None and all(cur.inputs.get(k) == v for k, v in inputs.items())


def build_collection(spark: SparkSession, archive_files: DataFrame, suffix_lines: DataFrame, root: str,
                     shards: int = ix.SHARDS, index: bool = True) -> DataFrame:
    """Whole build: take in delivered archives, parse them once each, then build
    every collection found. A collection whose folder holds a ``noindex``
    marker (or ``index=False``) stops after parsing. Returns the documents of
    the collections built."""
    parsed_root = f"{root}/parsed"
    ingest.append_archives(spark, archive_files, parsed_root)
    out = None
    # One folder for each collection, named by Spark with escapes like those of urls.
    for folder in list_names(spark, parsed_root):
        if not folder.startswith("collection="):
            continue
        name = unquote(folder.removeprefix("collection="))
        croot = f"{root}/collections/{name}"
        if not index or path_exists(spark, f"{croot}/noindex"):
            continue
        caps = spark.read.schema(schemas.CAPTURE).parquet(f"{parsed_root}/{folder}")
        docs = build_from_parsed(spark, caps, suffix_lines, StageStore(spark, croot), name, shards)
        out = docs if out is None else out.unionByName(docs)
    return out if out is not None else spark.createDataFrame([], schemas.DOCUMENT)


def add_parsed_batch(spark: SparkSession, store: StageStore, parsed_root: str, batch: DataFrame,
                     suffix_lines: DataFrame, collection: str, shards: int = ix.SHARDS) -> DataFrame:
    """Append a batch of parsed records to the collection and bring documents and index up to date.

    The batch is appended to the parsed table, the stages are rebuilt from the
    whole table (any count or dedup winner may change), and the documents
    that changed or vanished are published as ``document_changes``; the index
    gets a new segment holding only the shards those documents fall in, the
    older segments keep serving every other shard.
    """
    lock = store.acquire_lock()
    try:
        batch.select(*schemas.CAPTURE_FIELDS).write.mode("append").parquet(parsed_root)
        captures = spark.read.schema(schemas.CAPTURE).parquet(parsed_root)
        _bring_up_to_date(spark, store, captures, suffix_lines, collection, shards)
        return store.read("documents")
    finally:
        store.release_lock(lock)


def remove_domain(spark: SparkSession, store: StageStore, suffix_lines: DataFrame, domain: str, collection: str,
                  shards: int = ix.SHARDS) -> DataFrame:
    """Take all captures of a domain out of a built collection; return the changes of its documents.

    The store's ``parsed`` table gets a version without them. Links from the
    removed pages no longer count, and text that other urls shared with them
    comes from the newest document left. The older versions stay in storage until
    a retention policy removes them.
    """
    lock = store.acquire_lock()
    try:
        rules = resolve_rules(suffix_lines)
        left = with_domain(store.read("parsed").withColumn("_host", url_host("url")), "_host", "_domain", rules).where(
            F.col("_host").isNull() | (F.col("_host") == "") | (F.col("_domain") != domain))
        store.write("parsed", left.select(*schemas.CAPTURE_FIELDS))
        _bring_up_to_date(spark, store, spark.read.schema(schemas.CAPTURE).parquet(store.current("parsed").path), suffix_lines,
                          collection, shards)
        return store.read("document_changes")
    finally:
        store.release_lock(lock)


def _bring_up_to_date(spark: SparkSession, store: StageStore, captures: DataFrame, suffix_lines: DataFrame, collection: str,
                      shards: int) -> None:
    """Rebuild the documents from ``captures``, write what changed, and index the shards that this touches."""
    # Changes count from the documents the index holds: a stopped merge may have written newer ones.
    old_index = store.current("index")
    old_docs = store.read_version("documents", old_index.inputs["documents"]) if old_index else None
    run_stages(spark, captures, suffix_lines, store, collection, shards, build_index=False)
    new_docs = store.read("documents")
    store.write("document_changes", document_changes(old_docs, new_docs), inputs={"documents": _version(store, "documents")})
    _update_index(store, old_index, store.read("document_changes"), new_docs, shards)


def document_changes(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Rows of ``new`` that are added or changed (``upsert``) and keys of ``old``
    that are gone (``delete``), by ``(url, digest)``."""
    cols = [c for c in new.columns]
    if old is None:
        return new.select(F.lit("upsert").alias("change"), *cols)
    # The hash skips nulls, so each column goes in with a mark that tells whether it is null.
    content = F.xxhash64(*[part for c in cols for part in (F.col(c).isNull(), F.col(c))])
    h_new = new.select("url", "digest", content.alias("h_new"))
    h_old = old.select("url", "digest", content.alias("h_old"))
    diff = h_new.join(h_old, ["url", "digest"], "full_outer")
    upserts = (diff.where(F.col("h_old").isNull() | (F.col("h_new") != F.col("h_old")))
               .where(F.col("h_new").isNotNull()).select("url", "digest")
               .join(new, ["url", "digest"]).select(F.lit("upsert").alias("change"), *cols))
    deletes = (diff.where(F.col("h_new").isNull()).select("url", "digest")
               .select(F.lit("delete").alias("change"), "url", "digest",
                       *[F.lit(None).cast(new.schema[c].dataType).alias(c) for c in cols if c not in ("url", "digest")]))
    return upserts.unionByName(deletes)


def _update_index(store: StageStore, old_index, changes: DataFrame, docs: DataFrame, shards: int) -> None:
    inputs = {"documents": _version(store, "documents"), "shards": shards}
    version, path = store.new_path("index")
    if old_index is None or old_index.inputs.get("shards") != shards:
        (ix.sharded_index(docs, shards=shards, partitions=ix.sorting_tasks(docs, shards)).sortWithinPartitions("shard", "term")
         .write.partitionBy("shard").parquet(path))
        store.publish("index", version, path, {**inputs, "segments": [{"path": path, "exclude": []}]})
        return
    # Shards touched by a change; at most ``shards`` values, so they fit the driver.
    touched = sorted(r[0] for r in changes.select(ix.shard_of(F.col("url"), F.col("digest"), shards))
                     .distinct().collect())
    postings = None
    if touched:
        postings = ix.sharded_index(docs, shards=shards, partitions=ix.sorting_tasks(docs, shards)).where(F.col("shard").isin(touched))
    if postings is not None:
        postings.sortWithinPartitions("shard", "term").write.partitionBy("shard").parquet(path)
    old_segments = old_index.inputs.get("segments") or [{"path": old_index.path, "exclude": []}]
    segments = ([{"path": path, "exclude": []}] if postings is not None else []) + [
        {"path": s["path"], "exclude": sorted(set(s["exclude"]) | set(touched))} for s in old_segments]
    store.publish("index", version, path if postings is not None else old_index.path, {**inputs, "segments": segments})
