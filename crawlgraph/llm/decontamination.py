"""Benchmark passages in training documents, found with a positional inverted index.

The index holds one posting list per word: the places where it occurs. It is
split by document into shards of bounded size, so a common word never gathers in
one task, and it is stored as a table that later benchmarks can reuse. Phrases
are looked up in every shard: the list of a phrase's rarest word gives the
possible starts, and the lists of its other words, shifted by their offsets and
taken from the next rarest on, remove those that do not hold. With a slack, each
word may lie that many places off its offset (a proximity match).

Phrases reach the shards in blocks of bounded size, one pass over the index for
each block.

Defined results: a null or wordless document has no words and no hits; an item
without words or without an id takes no part; repeated rows give repeated
results; without documents the result is empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.llm.corpus import id_and_text, keyed_rows, map_arrow, read_table, slices, without_rows
from crawlgraph.session import work_dir

#: Words in a phrase; an item with fewer is one phrase.
PHRASE_WORDS = 10
#: Phrases that are sent to the workers at a time.
PHRASE_BLOCK = 200_000
#: Possible phrase starts that are held at a time.
STARTS = 2_000_000

#: Lower-cases A-Z; what is neither digit, letter nor beyond ASCII becomes a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))

POSTINGS = ("part int, shard int, doc_ids array<long>, doc_starts binary, doc_words binary, words binary, "
            "word_starts binary, places binary")


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words as UTF-8: runs of digits, letters a-z and characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


def build_postings(docs: DataFrame) -> DataFrame:
    """The positional index of ``docs (doc_id, text)``: one row per shard of documents."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches)):
            split = [words_of(text) for text in batch.column("text").to_pylist()]
            counts = np.fromiter(map(len, split), np.int64, len(split))
            # One free place between documents keeps phrases from running across.
            starts = np.concatenate([[0], np.cumsum(counts + 1)[:-1]])
            codes, vocabulary = pd.factorize(np.array([w for words in split for w in words], object))
            places = np.arange(len(codes)) + np.repeat(np.arange(len(counts)), counts)
            order = np.argsort(codes, kind="stable")
            yield pa.RecordBatch.from_pylist([{
                "part": TaskContext.get().partitionId(), "shard": number, "doc_ids": batch.column("doc_id").to_pylist(),
                "doc_starts": starts.astype("<i4").tobytes(), "doc_words": counts.astype("<i4").tobytes(),
                "words": b" ".join(vocabulary),
                "word_starts": np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(vocabulary)))]).astype("<i4").tobytes(),
                "places": places[order].astype("<i4").tobytes()}], schema=_ARROW)

    return map_arrow(id_and_text(docs), index, POSTINGS)


_ARROW = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64()))]
                   + [(name, pa.binary()) for name in ("doc_starts", "doc_words", "words", "word_starts", "places")])


def find_phrases(shard: dict, phrases: list[list[bytes]], slack: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(phrase numbers, starts, documents)`` of all matches of ``phrases`` in one shard of the index.

    All words of a match lie in one document, whatever the ``slack``.
    """
    vocabulary = {word: i for i, word in enumerate(shard["words"].split())}
    word_starts = np.frombuffer(shard["word_starts"], "<i4").astype(np.int64)
    places = np.frombuffer(shard["places"], "<i4").astype(np.int64)
    known = [(i, codes) for i, phrase in enumerate(phrases)
             if None not in (codes := [vocabulary.get(word) for word in phrase])]
    if not known:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    doc_starts = np.frombuffer(shard["doc_starts"], "<i4").astype(np.int64)
    doc_ends = doc_starts + np.frombuffer(shard["doc_words"], "<i4")
    counts = np.diff(word_starts)
    width = max(len(codes) for _, codes in known)
    # Each phrase's words, the rarest first; -1 fills short phrases.
    codes, offsets = np.full((len(known), width), -1), np.zeros((len(known), width), np.int64)
    for row, (_, of) in enumerate(known):
        order = np.argsort(counts[of], kind="stable")
        codes[row, :len(of)], offsets[row, :len(of)] = np.array(of)[order], order
    span = int(places.max()) + 2 * (slack + width) + 2
    keys = np.repeat(np.arange(len(counts)), counts) * span + places    # ascending: by word, then place
    sizes = counts[codes[:, 0]]
    found = ([], [], [])
    for rows in np.split(np.arange(len(known)), np.flatnonzero(np.diff(np.cumsum(sizes) // STARTS)) + 1):
        n = sizes[rows]
        row = np.repeat(rows, n)
        at = np.repeat(word_starts[codes[rows, 0]] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        start = places[at] - offsets[row, 0]
        doc = np.searchsorted(doc_starts, places[at], "right") - 1
        for j in range(1, width):
            code = codes[row, j]
            low = np.maximum(start + offsets[row, j] - slack, doc_starts[doc])
            high = np.minimum(start + offsets[row, j] + slack, doc_ends[doc] - 1)
            next_at = np.minimum(np.searchsorted(keys, code * span + low), len(keys) - 1)
            holds = (code < 0) | (keys[next_at] >= code * span + low) & (
                keys[next_at] <= code * span + high)
            row, start, doc = row[holds], start[holds], doc[holds]
        found[0].append(np.array([i for i, _ in known])[row])
        found[1].append(start)
        found[2].append(doc)
    return np.concatenate(found[0]), np.concatenate(found[1]), np.concatenate(found[2])


def benchmark_phrases(items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """``(phrase binary, items array<string>)``: the distinct word windows of all items and who has them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            phrases, ids = [], []
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
                words = words_of(text)
                own = {b" ".join(words[i:i + phrase_words]) for i in range(max(1, len(words) - phrase_words + 1))} - {b""}
                phrases += own
                ids += [item] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.binary()), pa.array(ids, pa.string())],
                                             names=["phrase", "item_id"])

    rows = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return map_arrow(rows.where("item_id is not null"), cut, "phrase binary, item_id string").groupBy("phrase").agg(
        F.collect_set("item_id").alias("items"))


def contamination(postings: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Per indexed document ``doc_id, n_words, hit_places, items``: words inside any phrase match, and the items matched."""
    stored = phrases.withColumn("block", F.pmod(F.xxhash64("phrase"), F.lit(-(-phrases.count() // PHRASE_BLOCK) or 1)))
    blocks = [row.block for row in stored.select("block").distinct().collect()] or [None]
    context, found = postings.sparkSession.sparkContext, None
    for block in blocks:
        rows = stored.where(F.col("block") == block).collect() if block is not None else []
        sent = context.broadcast([(row.phrase.split(), row.items) for row in rows])

        def match(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            phrases = [words for words, _ in sent.value]
            for batch in batches:
                for shard in batch.to_pylist():
                    yield _hits(shard, phrases, [items for _, items in sent.value], slack)

        part = map_arrow(postings, match, "part int, shard int, doc int, doc_id long, n_words long, "
                                          "hit_places array<int>, items array<string>")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("part", "shard", "doc", "doc_id", "n_words").agg(
        F.array_distinct(F.flatten(F.collect_list("hit_places"))).alias("hit_places"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).drop("part", "shard", "doc")


def _hits(shard: dict, phrases: list[list[bytes]], items: list[list[str]], slack: int) -> pa.RecordBatch:
    doc_starts = np.frombuffer(shard["doc_starts"], "<i4").astype(np.int64)
    doc_words = np.frombuffer(shard["doc_words"], "<i4").astype(np.int64)
    which, starts, docs = find_phrases(shard, phrases, slack)
    lengths = np.array([len(phrase) for phrase in phrases], np.int64)[which]
    places: list[set] = [set() for _ in doc_starts]
    named: list[set] = [set() for _ in doc_starts]
    for phrase, start, length, doc in zip(which, starts - doc_starts[docs], lengths, docs):
        places[doc].update(range(max(start, 0), min(start + length, doc_words[doc])))
        named[doc].update(items[phrase])
    n = len(doc_starts)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(n, shard["part"], np.int32)), pa.array(np.full(n, shard["shard"], np.int32)),
         pa.array(np.arange(n, dtype=np.int32)), pa.array(shard["doc_ids"], pa.int64()), pa.array(doc_words),
         pa.array([*map(list, places)], pa.list_(pa.int32())),
         pa.array([*map(list, named)], pa.list_(pa.string()))],
        names=["part", "shard", "doc", "doc_id", "n_words", "hit_places", "items"])


def stored_postings(docs: DataFrame) -> DataFrame:
    """Build the index of ``docs``, store it in the work folder and return the stored table."""
    spark = docs.sparkSession
    path = f"{work_dir(spark)}/postings/{uuid.uuid4().hex}"
    build_postings(docs).write.parquet(path)
    return spark.read.parquet(path)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words lie in passages of ``benchmark`` items, and a digest of those items' ids."""
    found = contamination(stored_postings(read_table(spark, folder, "documents")),
                          benchmark_phrases(read_table(spark, folder, "benchmark")))
    return found.select("doc_id", "n_words", F.size("hit_places").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hit_places") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of an item."""
    keyed = keyed_rows(docs)
    return without_rows(keyed, contamination(stored_postings(keyed), benchmark_phrases(items)).where(F.size("hit_places") > 0))
