"""Language-model scores from log-frequency Bloom filters.

The model is a smoothed bigram model over all words. Bigram counts are quantised to steps of a geometric series, and a bigram of step q is
put into a Bloom filter q times, as (bigram, 1) to (bigram, q). Its count is
read back by asking for (bigram, 1), (bigram, 2) and so on until the first miss.
Bigrams are dealt by their hash into segments of bounded size, each with a
filter of its own; their number grows with the text. Each run of documents sends
its distinct bigrams to their segments once, which learn from them and answer
with the steps that their filters hold. So the work grows with the text, however
many segments there are.

Word counts cover all training documents. Frequent ones are broadcast up to a
fixed number; the rarer words of a document are looked up with a join.

Defined results: texts are lower-cased (A-Z) and split at ASCII white space; an
end mark is counted as one more token, so a null or empty text has one token;
repeated rows give repeated results; documents without an id are training data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.llm.corpus import id_and_text, keyed_rows, map_arrow, read_table, slices
from crawlgraph.llm.words import hash_words, mixed, split_words
from crawlgraph.session import stored

#: Words whose exact counts are broadcast.
COUNTED = 400_000
#: Text for each segment of the bigrams, and rows (as a power of two) whose bigrams are asked for together.
SEGMENT, RUN_BITS = 8 << 20, 8
#: Keys that a filter is asked for at a time.
ASKED = 1 << 18
#: Each step of a quantised count is this many times the one before.
STEP = 1.5
#: Bits of the filter for each entry, and places that an entry sets.
BITS, PLACES = 12, 6
#: Weight of the word frequencies in the smoothed bigram probabilities.
SMOOTHING = 50.0
ADDED = 0.1


class LogFrequencyFilter:
    """Approximate counts of 64-bit keys: never too low by more than a step, seldom too high."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        steps = 1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(STEP) + 1e-9).astype(np.int64)
        self.size = np.uint64(max(64, int(steps.sum()) * BITS))
        self.bits = np.zeros(int(self.size) // 8 + 1, np.uint8)
        for step in range(1, int(steps.max(initial=0)) + 1):
            for place in self._places(keys[steps >= step], step):
                np.bitwise_or.at(self.bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))

    def _places(self, keys: np.ndarray, step: int):
        first = mixed(keys.astype(np.uint64) * np.uint64(2654435761) + np.uint64(step))
        second = mixed(first) | np.uint64(1)
        for i in range(PLACES):
            yield (first + np.uint64(i) * second) % self.size

    def steps(self, keys: np.ndarray) -> np.ndarray:
        """Each key's last step that the filter holds; 0 for unknown keys."""
        steps, asked = np.zeros(len(keys), np.int64), np.arange(len(keys))
        while len(asked):
            held = np.ones(len(asked), bool)
            for place in self._places(keys[asked], int(steps[asked[0]]) + 1):
                held &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            asked = asked[held]
            steps[asked] += 1
        return steps

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The middle of each key's last step; 0 for unknown keys."""
        return middle(self.steps(keys))


def middle(steps: np.ndarray) -> np.ndarray:
    """The count that a step stands for."""
    return np.where(steps > 0, STEP ** (steps - 1.0) * (1 + (STEP - 1) / 2 * (steps > 1)), 0.0)


def _tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens in a row, each text closed with the end mark, and the number in each text."""
    words, counts = split_words(texts, lower=True)
    hashes = np.insert(hash_words(words), np.cumsum(counts), END)
    return hashes, counts + 1


END = hash_words([b"\n"])[0]          # no word holds white space


def _find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of ``values`` in an ascending ``table``; -1 where absent."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it; a text's first word follows an end mark."""
    return mixed(np.concatenate([[END], tokens[:-1]]) * np.uint64(3) + tokens)


def score_texts(docs: DataFrame, training) -> DataFrame:
    """Per document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    ``training`` is a condition on ``doc_id``. ``base_score`` is the log10
    probability by word frequencies alone, ``score`` the model's.
    """
    # Stored under keys of their own: the answers of the segments go back to the same rows.
    docs = keyed_rows(id_and_text(docs).withColumn("held_out", ~F.coalesce(training, F.lit(True)))).select(
        F.shiftright("doc_id", RUN_BITS).alias("run"), F.col("doc_id").alias("row"), F.col("id").alias("doc_id"), "text", "row.held_out")

    def count(batches):
        for batch in slices(batches, limit=12 << 20):
            values, n = np.unique(_tokens(batch.column("text").to_pylist())[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], names=["key", "n"])

    counts = stored(map_arrow(docs.where("not held_out").select("text"), count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # Words that occur more often than the bar are few enough to be broadcast. Only these reach Spark's driver.
    alike = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("n", ascending=False)
    bar = int(alike["n"][alike["words"].cumsum() > COUNTED].max()) if alike["words"].sum() > COUNTED else 0
    frequent = counts.where(F.col("n") > bar).toArrow().combine_chunks()
    keys = frequent["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    sent = docs.sparkSession.sparkContext.broadcast((keys[order], frequent["n"].to_numpy()[order]))
    scale = float(total + ADDED * (distinct + 1))

    def chances(tokens):
        """Each token's count and probability by frequency, and whether the table lacks it."""
        table, table_n = sent.value
        at = _find(table, tokens)
        n = np.where(at >= 0, table_n[at] if len(table) else 0, 0)
        return n, (n + ADDED) / scale, (at < 0) & (bar > 0)

    def lists(doc, size, values):
        ends = np.cumsum(np.bincount(doc, minlength=size))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)

    segments = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SEGMENT + 1

    def ask(batches):
        """The distinct bigrams of each run for each segment, ascending, with their numbers in training documents."""
        for batch in slices(batches):
            runs = np.asarray(batch.column("run"))
            starts = np.flatnonzero(np.diff(runs, prepend=runs[:1] - 1))
            for start, end in zip(starts, [*starts[1:], len(runs)]):
                part = batch.slice(start, end - start)
                tokens, sizes = _tokens(part.column("text").to_pylist())
                pairs, own = np.unique(_pairs(tokens), return_inverse=True)
                learnt = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), sizes)
                n = np.bincount(own, learnt, len(pairs)).astype(np.uint32)
                segment = ((pairs >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int32)
                found, cuts = np.unique(segment, return_index=True)
                cuts = [*cuts, len(pairs)]
                # Within a segment, the lower half of a hash tells bigrams apart far better than the filter does.
                keys = pairs.astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.full(len(found), runs[start])), pa.array(np.full(len(found), part.column("row")[0].as_py())),
                     *(pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in (keys, n))],
                    names=["segment", "run", "first", "keys", "n"])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        keys, n = np.frombuffer(b"".join(rows["keys"]), np.uint32), np.frombuffer(b"".join(rows["n"]), np.uint32)
        known, own = np.unique(keys[n > 0], return_inverse=True)
        held = LogFrequencyFilter(known, np.bincount(own, n[n > 0], len(known)).astype(np.int64))
        steps = np.concatenate([held.steps(keys[low:low + ASKED]).astype(np.uint8) for low in range(0, len(keys), ASKED)])
        ends = np.cumsum(rows["keys"].map(len).to_numpy() // 4)
        return rows[["run", "first", "segment"]].assign(steps=[steps[a:b].tobytes() for a, b in zip([0, *ends], ends)])

    answers = map_arrow(docs.select("run", "row", "held_out", "text"), ask, "segment int, run long, first long, keys binary, n binary").groupBy(
        "segment").applyInPandas(answer, "run long, first long, segment int, steps binary")

    # A bigram's probability is (count + SMOOTHING * chance) / (count of its first word + SMOOTHING). Its logarithm is
    # a sum of three: the chance, a discount for the first word, and a gain that only known bigrams have. The first
    # words of a text's bigrams are its tokens in another order, so chance and discount need no bigrams.
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers, texts = answers.sort_by([("first", "ascending"), ("segment", "ascending")]), texts.sort_by("row")
        firsts, own = np.unique(answers["first"].to_numpy(), return_inverse=True)
        cuts, steps = np.searchsorted(texts["row"].to_numpy(), [*firsts, np.iinfo(np.int64).max]), answers["steps"].to_pylist()
        scored = []
        for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
            part = texts.slice(start, end - start)
            tokens, sizes = _tokens(part["text"].to_pylist())
            doc = np.repeat(np.arange(len(sizes)), sizes)
            low, high = np.searchsorted(own, [i, i + 1])
            times = middle(np.frombuffer(b"".join(steps[low:high]), np.uint8))[np.unique(_pairs(tokens), return_inverse=True)[1]]
            n, chance, rare = chances(tokens)
            base = np.where(rare, 0, np.log10(chance))
            better = base - np.log10(1 + n / SMOOTHING) + np.where(rare, 0, np.log10(1 + times / (SMOOTHING * chance)))
            sums = [np.bincount(doc, x, len(sizes)) for x in (base, better, n > 0)]
            # Rare words are looked up once each, and once more for each known bigram that ends with them.
            again = np.flatnonzero(rare & (times > 0))
            at = np.concatenate([np.flatnonzero(rare), again])
            times = np.concatenate([np.zeros(len(at) - len(again)), times[again]])
            order = np.argsort(doc[at], kind="stable")
            pairs = pa.StructArray.from_arrays([pa.array(tokens[at][order].view(np.int64)), pa.array(times[order])], names=["key", "times"])
            scored.append(pa.table(
                [*part.select(["row", "doc_id", "held_out"]).columns, pa.array(sizes), pa.array(sums[2].astype(np.int64)),
                 pa.array(sums[0]), pa.array(sums[1]), lists(doc[at], len(sizes), pairs)],
                names=["row", "doc_id", "held_out", "n_tokens", "known", "base", "better", "rare"]))
        return pa.concat_tables(scored)

    scored = stored(docs.groupBy("run").cogroup(answers.groupBy("run")).applyInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, better double, "
               "rare array<struct<key:long,times:double>>"), "scores")

    # Words that the table lacks: once for each token (times is 0), and once for each known bigram that ends with them.
    rare = scored.select("row", F.explode("rare").alias("r")).select("row", "r.*")
    n, token = F.coalesce("n", F.lit(0)), F.col("times") == 0
    chance = (n + ADDED) / F.lit(scale)
    looked_up = rare.join(counts.where(F.col("n") <= bar), "key", "left").select(
        "row", F.when(token, F.log10(chance)).otherwise(0.0).alias("base"),
        F.when(token, F.log10(chance) - F.log10(1 + n / SMOOTHING)).otherwise(F.log10(1 + F.col("times") / (SMOOTHING * chance))).alias("better"),
        (token & (n > 0)).cast("long").alias("known"))
    added = looked_up.groupBy("row").agg(*(F.sum(x).alias(f"more_{x}") for x in ("base", "better", "known")))

    def both(name: str):
        return F.col(name) + F.coalesce(f"more_{name}", F.lit(0))

    return scored.drop("rare").join(added, "row", "left").select(
        "doc_id", "held_out", "n_tokens", both("known").alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        both("base").alias("base_score"), both("better").alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``; a tenth of them, by a checksum of the id, is held out of the training."""
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    return score_texts(read_table(spark, folder, "documents"), training)
