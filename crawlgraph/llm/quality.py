"""Document quality by co-training two classifiers on two views of a document.

One view is the text: which words occur. The other is what is known about the
page without reading it: language, source, length and layout (line lengths,
shares of capitals, digits and symbols, repeated lines). Both are logistic
regressions. Over some rounds, each labels the unlabelled documents that it is
very sure of, and the other learns from them. Each view's scores are then
calibrated, and combined, on labelled documents that neither has learnt from.

A good document has quality 1 and is not toxic. The classifiers are fitted on at
most about ``LABELLED`` labelled documents, picked by a hash of their id. All
unlabelled documents take part in every round: those that a view is sure of are
counted by feature, and the counts go into the other view's fit.

Defined results: null texts count as empty and null attributes as a value of
their own; without labels of both kinds there is nothing to learn, so scores are
null and every document is kept.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlgraph.llm.corpus import map_arrow, maybe_among, read_table, slices
from crawlgraph.llm.decontamination import words_of
from crawlgraph.session import stored, work_dir

#: Most labelled documents, about, that the classifiers are fitted on.
LABELLED = 10_000
#: Rounds of exchange, and how sure a view must be to label a document for the other.
ROUNDS, SURE = 3, 0.98
TEXT_BUCKETS, PAGE_BUCKETS = 1 << 18, 1 << 12
VIEWS = (("words", TEXT_BUCKETS), ("page", PAGE_BUCKETS))
#: Standard errors by which a feature's frequency must differ between good and bad documents to count.
DIFFERS = 4.5


# -- views -------------------------------------------------------------------------

def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(document numbers, buckets)`` of the distinct words of each text."""
    split = [words_of(text) for text in texts]
    codes, words = pd.factorize(np.array([w for own in split for w in own], object))
    buckets = pd.util.hash_array(words, categorize=False) % np.uint64(TEXT_BUCKETS) if len(words) else np.empty(0, np.uint64)
    pairs = np.unique(np.repeat(np.arange(len(split)), [*map(len, split)]) * TEXT_BUCKETS + buckets.astype(np.int64)[codes])
    return pairs // TEXT_BUCKETS, pairs % TEXT_BUCKETS


def page_features(texts: list[str | None], langs: list, sources: list) -> tuple[np.ndarray, np.ndarray]:
    """``(document numbers, buckets)`` of each document's attributes and layout, in steps."""
    names = []
    for text, lang, source in zip(texts, langs, sources):
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        kinds = np.bincount(_KIND[data], minlength=5) / max(1, len(data))
        lines = (text or "").split("\n")
        shares = [*kinds, len(set(lines)) / len(lines)]
        names.append([f"lang {lang}", f"source {source}", f"size {len(data).bit_length()}",
                      f"line {(len(data) // len(lines)).bit_length()}",
                      *(f"{i} {min(9, int(40 * share))}" for i, share in enumerate(shares))])
    flat = pd.util.hash_array(np.array([x for own in names for x in own], object), categorize=False)
    return np.repeat(np.arange(len(names)), [*map(len, names)]), (flat % np.uint64(PAGE_BUCKETS)).astype(np.int64)


#: Kinds of bytes: 0 others, 1 capitals, 2 digits, 3 symbols, 4 white space.
_KIND = np.array([1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 4 if b in (9, 10, 11, 12, 13, 32) else
                  3 if b < 128 and not 97 <= b <= 122 and b not in b",.'" else 0 for b in range(256)])


# -- classifiers -------------------------------------------------------------------

def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sums(rows: np.ndarray, buckets: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, weights[buckets], n) + weights[-1]


def fit(rows: np.ndarray, buckets: np.ndarray, labels: np.ndarray, others: np.ndarray, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression on sparse 0/1 features; the last one is the intercept.

    ``labels`` are 0, 1 or NaN (takes no part). ``others`` counts further bad
    (first row) and good documents by feature, and in its last column in all.
    Only features whose frequency differs between good and bad by more than
    chance get a weight. It has two parts: one learnt for the feature alone, and
    the logarithm of its frequency ratio times a common factor, so that features
    which only ``others`` hold count as well.
    """
    n_buckets, known = others.shape[1] - 1, np.isfinite(labels)
    target = np.where(known, labels, 0.0)
    good, bad = max(1.0, target.sum() + others[1, -1]), max(1.0, (known & (target == 0)).sum() + others[0, -1])
    in_good = np.bincount(buckets, (known & (target == 1))[rows], n_buckets) + others[1, :-1]
    in_bad = np.bincount(buckets, (known & (target == 0))[rows], n_buckets) + others[0, :-1]
    share = (in_good + in_bad + 1) / (good + bad + 2)
    differs = np.abs(in_good / good - in_bad / bad) > DIFFERS * np.sqrt(share * (1 - share) * (1 / good + 1 / bad))
    ratio = np.where(differs, np.log((in_good + 1) / (good + 2)) - np.log((in_bad + 1) / (bad + 2)), 0.0)
    keep = known[rows] & differs[buckets]
    rows, buckets = rows[keep], buckets[keep]
    lean = np.bincount(rows, ratio[buckets], len(labels))
    middle, spread = lean[known].mean(), lean[known].std() + 1e-9
    lean = np.where(known, (lean - middle) / spread, 0.0)
    weights, mean, square = np.zeros(n_buckets + 2), np.zeros(n_buckets + 2), np.zeros(n_buckets + 2)
    for step in range(1, steps + 1):
        score = _sums(rows, buckets, weights[:-1], len(labels)) + weights[-1] * lean
        error = np.where(known, _sigmoid(score) - target, 0.0)
        slope = np.concatenate([np.bincount(buckets, error[rows], n_buckets), [error.sum(), error @ lean]]) / known.sum() + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return weights[:-1] + weights[-1] / spread * np.append(ratio, -middle)


def fit_views(views: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, others: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of each view's classifier, and those that combine their scores.

    ``views`` hold each ``(document numbers, buckets)``, ``others`` what the other
    view is sure of. Every fifth document is held back for the calibration.
    """
    held = np.arange(0, len(labels), 5)
    learnt = labels.copy()
    learnt[held] = np.nan
    weights = [fit(*view, learnt, own) for view, own in zip(views, others)]
    scores = [_sums(*view, own, len(labels)) for view, own in zip(views, weights)]
    inputs = np.stack([*(np.clip(score[held], -8, 8) for score in scores), np.ones(len(held))], axis=1)
    mix = np.array([0.5, 0.5, 0.0])
    for _ in range(30):                                        # Newton's method
        chance = _sigmoid(inputs @ mix)
        slope = inputs.T @ (chance - labels[held]) + 0.1 * mix
        mix = mix - np.linalg.solve((inputs.T * (chance * (1 - chance))) @ inputs + 0.1 * np.eye(3), slope)
    return weights, mix


def count_sure(views: list[tuple[np.ndarray, np.ndarray]], n: int, weights: list[np.ndarray]) -> list[np.ndarray]:
    """For each view, the documents that the other one is sure of, counted as :func:`fit` takes them."""
    counts = []
    for (at, buckets), own, (other, other_weights) in zip(views, weights, [*zip(views, weights)][::-1]):
        chance = _sigmoid(_sums(*other, other_weights, n))
        counts.append(np.stack([np.append(np.bincount(buckets[sure[at]], minlength=len(own) - 1), sure.sum())
                                for sure in (chance <= 1 - SURE, chance >= SURE)]))
    return counts


# -- Spark -------------------------------------------------------------------------

def _sample(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the rows, or all if they are fewer, picked by a hash of ``doc_id``."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, text_score, page_score, score, keep)``: the chance that each document is good."""
    return _scored_rows(docs, labels).drop("row")


def _scored_rows(docs: DataFrame, labels: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """The scores of each document, with its columns ``carried`` as the struct ``row``."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"),
                       (F.struct(*carried) if carried else F.lit(0)).alias("row"))
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double")
    labelled = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min(good).alias("label"))
    def features(batches):
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            lists = []
            for at, buckets in (text_features(texts), page_features(texts, batch.column("lang").to_pylist(),
                                                                    batch.column("source").to_pylist())):
                lists.append([x.astype("<i4").tobytes() for x in np.split(buckets, np.searchsorted(at, np.arange(1, len(texts))))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.binary()) for x in lists)],
                                             names=["doc_id", "words", "page"])

    def views_of(columns) -> list[tuple[np.ndarray, np.ndarray]]:
        return [(np.repeat(np.arange(len(own), dtype=np.int32), [len(x) // 4 for x in own]), np.frombuffer(b"".join(own), "<i4"))
                for own in columns]

    # The features are stored, as every round reads them. They stay where they are: the sample of labelled documents is
    # small enough to be sent to them, and a bitmap tells most documents without a label.
    spark, path = docs.sparkSession, f"{work_dir(docs.sparkSession)}/features/{uuid.uuid4().hex}"
    map_arrow(rows.drop("row"), features, "doc_id long, words binary, page binary").write.option("compression", "zstd").parquet(path)
    known = spark.read.parquet(path)
    sample = known.join(F.broadcast(_sample(labelled, LABELLED)), "doc_id")
    marked = maybe_among(known, labelled).withColumn("maybe", F.col("maybe") & F.col("doc_id").isNotNull())
    mistaken = stored(marked.where("maybe").select("doc_id").distinct().join(labelled, "doc_id", "left_anti"), "unlabelled")
    unlabelled = marked.where("not maybe").unionByName(marked.where("maybe").join(mistaken, "doc_id", "left_semi")).select("words", "page")
    shapes = [(2, n + 1) for _, n in VIEWS]
    counts, model = [np.zeros(shape) for shape in shapes], None
    for turn in range(ROUNDS + 1):
        others = spark.sparkContext.broadcast(counts)

        def train(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["doc_id", "words", "page"])      # the same documents are held back in each round
            target = rows["label"].to_numpy(float)
            if len(np.unique(target[::5])) < 2:
                return pd.DataFrame({"model": []}).astype(object)
            weights, mix = fit_views(views_of([rows["words"], rows["page"]]), target, others.value)
            return pd.DataFrame({"model": [np.concatenate([*weights, mix]).tobytes()]})

        # The sample is bounded, so one task can learn from it; only the weights reach the driver.
        learnt = sample.groupBy().applyInPandas(train, "model binary").collect()
        if not learnt:
            break
        text, page, mix = np.split(np.frombuffer(learnt[0].model), [TEXT_BUCKETS + 1, TEXT_BUCKETS + PAGE_BUCKETS + 2])
        model = (text, page), mix
        if turn == ROUNDS:
            break
        current = spark.sparkContext.broadcast(model[0])

        def count(batches):
            total = np.zeros(sum(map(np.prod, shapes)), np.int64)
            for batch in slices(batches, "words"):
                found = count_sure(views_of([batch.column(k).to_pylist() for k, _ in VIEWS]), batch.num_rows, current.value)
                total += np.concatenate([x.ravel() for x in found])
            places = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], names=["place", "n"])

        sums = map_arrow(unlabelled, count, "place long, n long").groupBy("place").agg(
            F.sum("n").alias("n")).toPandas()
        flat = np.bincount(sums["place"].to_numpy(np.int64), sums["n"].to_numpy(float), sum(map(np.prod, shapes)))
        counts = [x.reshape(shape) for x, shape in zip(np.split(flat, [np.prod(shapes[0])]), shapes)]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in slices(batches):
            n, texts = batch.num_rows, batch.column("text").to_pylist()
            if sent.value is None:
                nothing = pa.nulls(n, pa.float64())
                columns = [nothing, nothing, nothing, pa.array(np.ones(n, bool))]
            else:
                weights, mix = sent.value
                both = [_sums(*view, own, n) for view, own in zip(
                    (text_features(texts), page_features(texts, batch.column("lang").to_pylist(),
                                                         batch.column("source").to_pylist())), weights)]
                chance = _sigmoid(np.clip(np.stack(both, axis=1), -8, 8) @ mix[:2] + mix[2])
                columns = [pa.array(_sigmoid(x)) for x in both] + [pa.array(chance), pa.array(chance >= 0.5)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, batch.column("row")],
                                             names=["doc_id", "text_score", "page_score", "score", "keep", "row"])

    return map_arrow(rows, score, StructType.fromDDL(
        "doc_id long, text_score double, page_score double, score double, keep boolean").add(rows.schema["row"]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all ``documents``, learnt from ``labels``."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifiers reject."""
    return _scored_rows(docs, labels, tuple(docs.columns)).where("keep").select("row.*")
