"""Phrases whose words stand together far more often than by chance.

A phrase is worth counting only if it is frequent, but most word sequences are
not. Two rounds find the frequent ones in bounded memory, first words and pairs,
then longer phrases made of frequent pairs. In each, the hashes of all sequences
are dealt to partitions by value, and each partition keeps a Misra-Gries summary
of its share: counters that are merged, and lowered together when they become too
many. No count is lowered by as much as the bar for frequent phrases, so all of
these survive. A last pass over the texts counts the survivors exactly, by their
words. It meets them in a filter of fixed size, which may let rare sequences
pass, but never misses a frequent one.

Defined results: a null text is an empty one; documents without a language count
as ``und``; ids play no part, so repeated rows count again. A and Z to z are
lower-cased. Languages without a frequent phrase have no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.llm.corpus import map_arrow, read_table, slices
from crawlgraph.llm.words import mixed
from crawlgraph.session import stored

#: Text whose sequences share one summary; the number of summaries grows with the texts.
PART_BYTES = 32 << 20
#: Counters of a summary, as a multiple of its sequences divided by the bar.
ROOM = 8
#: Bits of the filter of frequent sequences that is broadcast, whatever their number.
FILTER_BITS = 1 << 27
#: Text that is counted at a time before its counts are sent.
SLICE_BYTES = 8 << 20

#: Lower-cases A to Z and turns each mark or line break that ends a piece into a full stop.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Summary:
    """Misra-Gries counters that can be merged; no count is too low by ``bar`` or more."""

    def __init__(self, bar: int):
        self.bar, self.seen, self.lowered = bar, 0, 0
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._waiting, self._n_waiting = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge other counters, many small ones at a time."""
        self._waiting.append((keys, counts))
        self._n_waiting += len(keys)
        if self._n_waiting > len(self.keys) + (1 << 16):
            self._merge()

    def _merge(self) -> None:
        keys, counts = zip((self.keys, self.counts), *self._waiting)
        self.seen += sum(int(n.sum()) for n in counts[1:])
        self.keys, own = np.unique(np.concatenate(keys), return_inverse=True)
        self.counts = np.bincount(own, np.concatenate(counts), len(self.keys)).astype(np.int64)
        self._waiting, self._n_waiting = [], 0
        room = ROOM * self.seen // self.bar + 1
        if len(self.keys) > 2 * room:
            least = int(np.partition(self.counts, -room - 1)[-room - 1])
            if self.lowered + least < self.bar:           # else it has to hold more for now
                self.lowered += least
                self.counts -= least
                left = self.counts > 0
                self.keys, self.counts = self.keys[left], self.counts[left]

    def frequent(self) -> np.ndarray:
        """All keys that may have reached the bar."""
        self._merge()
        return self.keys[self.counts + self.lowered >= self.bar]


class Pieces:
    """The words of some texts in a row, as codes, with breaks where no phrase can go on."""

    def __init__(self, batch: pa.RecordBatch):
        split = [[*text.encode("utf-8", "replace").translate(_FOLD).replace(b".", b" . ").split(), b"."]
                 for text in batch.column("text").to_pylist()]
        self.words = [word for words in split for word in words]
        self.codes, known = pd.factorize(np.array(self.words, object)) if self.words else (np.empty(0, int), np.empty(0, object))
        self.langs, self.lang_names = pd.factorize(np.array(batch.column("lang").to_pylist(), object))
        self.langs = np.repeat(self.langs, [len(words) for words in split])
        breaks = np.flatnonzero(np.array([word == b"." for word in known], bool)[self.codes]) if len(known) else np.empty(0, int)
        #: The number of words from each place to the next break.
        self.run = np.repeat(breaks, np.diff(breaks, prepend=-1)) - np.arange(len(self.codes))
        self.n_codes = len(known)
        self._hashes = pd.util.hash_array(known, categorize=False)[self.codes] if len(known) else np.empty(0, np.uint64)
        names = pd.util.hash_array(np.asarray(self.lang_names, object), categorize=False) if len(self.lang_names) else np.empty(0, np.uint64)
        self._first = mixed(self._hashes + names[self.langs] * _BASE)

    def hashes(self, longest: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each length up to ``longest``, a hash of the sequence from every place, its language included."""
        values = self._first
        yield 1, values
        for size in range(2, longest + 1):
            values = mixed(values[:-1] * _BASE + self._hashes[size - 1:]) if len(values) else values
            yield size, values


def _bits(keys) -> list:
    """The two bits of a sequence in the filter."""
    return [keys & np.uint64(FILTER_BITS - 1), keys >> np.uint64(32) & np.uint64(FILTER_BITS - 1)]


def _known(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each key."""
    first, second = (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) for bit in _bits(keys))
    return first & second == 1


def _filter(frequent: DataFrame) -> np.ndarray:
    """The filter of all ``key`` values: 16 MB, however many there are."""
    mask = F.lit(FILTER_BITS - 1)
    bits = frequent.select(F.explode(F.array(F.col("key").bitwiseAND(mask), F.expr("shiftrightunsigned(key, 32)").bitwiseAND(mask))).alias("bit"))
    words = bits.select(F.expr("cast(shiftright(bit, 6) as int)").alias("word"), F.expr("shiftleft(1L, cast(bit & 63 as int))").alias("bits"))
    rows = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.uint64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def _frequent(texts: DataFrame, bar: int, sizes: range, parts: int, pairs=None) -> DataFrame:
    """``key``: hashes of all sequences of the given sizes that may have reached the bar, made of frequent ``pairs`` if given."""

    def sequences(pieces: Pieces) -> np.ndarray:
        found, whole = [np.empty(0, np.uint64)], None
        for size, keys in pieces.hashes(sizes[-1]):
            run = pieces.run[:len(keys)]
            if pairs is not None and size == 2:
                whole = (run >= 2) & _known(pairs.value, keys)
                both = whole
            elif whole is not None:
                whole = whole[:len(keys)] & both[size - 2:size - 2 + len(keys)]
            if size in sizes:
                found.append(keys[run >= size if whole is None else whole])
        return np.concatenate(found)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            keys, counts = np.unique(sequences(Pieces(batch)), return_counts=True)
            part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            own, starts = np.unique(part, return_index=True)
            ends = [*starts[1:], len(keys)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int32()), pa.array([keys[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                 pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in zip(starts, ends)], pa.binary())],
                names=["part", "keys", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for part, keys, counts in zip(*(column.to_pylist() for column in batch.columns)):
                summaries.setdefault(part, Summary(bar)).add(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint32).astype(np.int64))
        for summary in summaries.values():
            yield pa.RecordBatch.from_arrays([pa.array(summary.frequent().view(np.int64))], names=["key"])

    shares = map_arrow(texts, count, "part int, keys binary, counts binary")
    return stored(map_arrow(shares.repartition(parts, "part"), merge, "key long"), "frequent-sequences")


def _exact_counts(texts: DataFrame, bar: int, longest: int, frequent) -> DataFrame:
    """``(lang, size, phrase, n)`` of all phrases that reach the bar; the row of size 0 has the words of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            pieces = Pieces(batch)
            words = np.bincount(pieces.langs[pieces.run > 0], minlength=len(pieces.lang_names))
            rows = [(np.arange(len(words)), 0, [b""] * len(words), words)]
            group, there = pieces.langs, pieces.run > 0
            for size, keys in pieces.hashes(longest):
                # Equal numbers stand for equal words, so no hash decides what is counted together.
                there = there[:len(keys)] & _known(frequent.value, keys) & (pieces.run[:len(keys)] >= size)
                at = np.flatnonzero(there)
                _, first, own, n = np.unique(group[at].astype(np.int64) * pieces.n_codes + pieces.codes[at + size - 1],
                                             return_index=True, return_inverse=True, return_counts=True)
                group = np.zeros(len(keys), np.int64)
                group[at] = own
                first = at[first]
                rows.append((pieces.langs[first], size, [b" ".join(pieces.words[i:i + size]) for i in first], n))
            for langs, size, phrases, n in rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.asarray(pieces.lang_names, object)[langs], pa.string()), pa.array(np.full(len(n), size, np.int32)),
                     pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(n.astype(np.int64))], names=["lang", "size", "phrase", "n"])

    counts = map_arrow(texts, count, "lang string, size int, phrase string, n long")
    return counts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= bar) | (F.col("size") == 0))


def count_phrases(docs: DataFrame, bar: int = 100, longest: int = 5) -> DataFrame:
    """``(lang, size, phrase, n)``: every phrase of up to ``longest`` words that occurs at least ``bar`` times in a language.

    A row of size 0 holds the number of all words of the language.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    short = _frequent(texts, bar, range(1, 3), parts)
    pairs = context.broadcast(_filter(short))
    long = _frequent(texts, bar, range(3, longest + 1), parts, pairs) if longest > 2 else short.limit(0)
    every = context.broadcast(_filter(short.unionByName(long)))
    return stored(_exact_counts(texts, bar, longest, every), "phrases")


def score_phrases(counts: DataFrame, share: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of ``a`` occurrences is cut in two at each word; its score is 1000
    times ``a * n`` over the occurrences ``l`` and ``r`` of the two parts, at the
    cut where that is least. Phrases that mostly occur in a longer one, in at
    least ``share`` percent of their occurrences, are left out.
    """
    phrases, words = counts.where("size > 0").select("lang", "size", "phrase", F.col("n").alias("a")), F.split("phrase", " ")
    totals = stored(counts.where("size = 0").select("lang", "n"), "phrases")
    several = phrases.where("size > 1")
    parts = F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> array_join(slice(words, i, s), ' '))))")
    longer = several.where("size > 2").withColumn("words", words).select("lang", F.explode(parts).alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    own = several.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    cuts = own.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("first"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, char_length(first) + 2)"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    scored = cuts.join(totals, "lang").withColumn("score", F.expr(
        "cast(1000 as decimal(4,0)) * cast(a as decimal(16,0)) * cast(n as decimal(16,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    least = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return least.selectExpr("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.expr(
        "row_number() over (partition by lang order by score desc, a desc, phrase)")).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language of ``documents``."""
    return score_phrases(count_phrases(read_table(spark, folder, "documents")))
