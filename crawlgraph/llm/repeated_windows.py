"""Removal of word sequences that occurred earlier in the corpus.

Every run of ``size`` consecutive words of a document is a window with a
Rabin-Karp hash. A window whose words also start earlier (in a document with a
smaller id, or earlier in the same one) is repeated; overlapping repeated
windows merge into maximal intervals, and their words are removed.

Every window has an anchor, the least hash of the short word runs in it, which its
copies have too. Only windows whose anchor occurs in another place are counted. Within a slice of documents a hash is
sent once, with its first place: a sequence that a third of all documents hold
makes one row per slice.

Defined results: a null or wordless text has no words; texts shorter than a
window are kept whole; documents that share an id count as the same place, so
neither loses words to the other; documents without an id are kept whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlgraph.llm.corpus import (id_and_text, least_of_windows, lowest_in_windows, map_arrow, maybe_among, read_table,
                                   shared_anchors, slices)
from crawlgraph.llm.words import hash_words, mixed, split_words, window_hashes
from crawlgraph.session import cut_lineage

#: Words of an anchor; every window holds one.
ANCHOR_WORDS = 8


def _per_text(values: np.ndarray, counts: np.ndarray, size: int) -> list[np.ndarray]:
    """Cut the window hashes of joined texts into those that lie within each text."""
    ends = np.cumsum(counts)
    return [values[end - n:max(end - n, end - size + 1)] for end, n in zip(ends.tolist(), counts.tolist())]


def _anchors(hashes: np.ndarray, counts: np.ndarray, size: int, pick) -> list[np.ndarray]:
    """What ``pick`` takes of each text's short runs of words, given the most that fit in a window."""
    runs = _per_text(mixed(window_hashes(hashes, ANCHOR_WORDS)), counts, ANCHOR_WORDS)
    return [pick(run, size - ANCHOR_WORDS + 1) if n >= size else run[:0] for run, n in zip(runs, counts)]


def repeated_starts(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, starts array<int>)``: where windows start that also start earlier."""
    def anchors_of(texts: list[str]) -> list[np.ndarray]:
        words, counts = split_words(texts, lower=False)
        return _anchors(hash_words(words), counts, size, lowest_in_windows)

    shared = cut_lineage(shared_anchors(docs, anchors_of).groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    some = maybe_among(docs, shared).where("maybe").select("doc_id", "text").join(shared, "doc_id")

    def count(batches):
        for batch in slices(batches):
            batch = batch.take(pa.array(np.argsort(np.asarray(batch.column("doc_id")), kind="stable")))
            words, counts = split_words(batch.column("text").to_pylist(), lower=False)
            words = hash_words(words)
            own = _per_text(mixed(window_hashes(words, size)), counts, size)
            known = np.unique(np.asarray(batch.column("anchors").flatten())).view(np.uint64)
            maybe = np.isin(np.concatenate(_anchors(words, counts, size, least_of_windows)), known)
            hashes = np.concatenate(own)[maybe]
            starts = np.concatenate([np.arange(len(x)) for x in own])[maybe]
            ids = np.repeat(np.asarray(batch.column("doc_id")), [*map(len, own)])[maybe]
            _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            # Rows are in order of (id, start) unless documents share an id; a place equal to the first is no repeat.
            again = (ids != ids[first][which]) | (starts != starts[first][which])
            keep = np.zeros(len(hashes), bool)
            keep[first] = True
            keep |= again
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(again, ids * 31 + starts, hashes.view(np.int64))[keep]), pa.array(again[keep]),
                 pa.array(ids[keep]), pa.array(starts[keep].astype(np.int32))], names=["hash", "again", "doc_id", "start"])

    rows = map_arrow(some, count, "hash long, again boolean, doc_id long, start int")
    place = F.rank().over(Window.partitionBy("again", "hash").orderBy("doc_id", "start"))
    return rows.withColumn("place", place).where("again or place > 1").groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"))


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in an interval of ``size`` from any of ``starts``."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, length), -1)
    return np.cumsum(steps[:-1]) > 0


def remove_repeated_windows(docs: DataFrame, size: int = 20) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: every document's words without the repeated ones, joined by a space."""
    docs = id_and_text(docs)
    starts = cut_lineage(repeated_starts(docs.where("doc_id is not null"), size))
    marked = maybe_among(docs, starts.select("doc_id"))

    def remove(batches):
        for batch in slices(batches):
            rows = []
            for text, at in zip(batch.column("text").to_pylist(), batch.column("starts")):
                words = text.encode("utf-8", "replace").split()
                at = np.asarray(at.values) if at.is_valid else np.empty(0, np.int64)
                gone = covered(at[at <= len(words) - size], size, len(words)) if len(at) else None
                kept = [w for w, x in zip(words, gone.tolist()) if not x] if gone is not None else words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
            n, removed, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    found = marked.where("maybe").select("doc_id", "text").join(starts, "doc_id", "left")
    whole = marked.where("not maybe").select("doc_id", "text", F.lit(None).cast("array<int>").alias("starts"))
    return map_arrow(found.unionByName(whole), remove, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without 20-word sequences that occurred earlier, with a digest of what is kept."""
    return remove_repeated_windows(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
