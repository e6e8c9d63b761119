"""What each quality filter removes in every order in which the filters can be applied.

A document is removed at the first filter that it fails. Documents that fail the
same filters are removed at the same steps, so Spark counts them by their set of
failures; five filters know only 32 sets. All orders that begin alike are
neighbours in lexicographic order: their Lehmer codes share the first digits. A
set of failures is thus removed at a step in whole intervals of orders. Its
counts are added where an interval starts and taken off where it ends, and
running sums over the 120 orders give the removals of every step.

The filters: A fewer than 200 words; B fewer than half of the words are
distinct; C more than 3 % of the characters are capitals A to Z; D a character
of ``#$%&*|``; E the same text as an earlier document, in any part.

Defined results: a null text is an empty one and a null language an empty part.
Of equal texts the one with the smallest id is the first, a missing id coming
last; of rows repeated with one id, one is the first. A document is good or
toxic if any of its labels says so. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.llm.corpus import map_arrow, read_table, slices
from crawlgraph.session import ship_package, stored

FILTERS = "ABCDE"
#: The failure of the filter for repeated texts, which no document shows on its own.
REPEATED = 1 << FILTERS.index("E")

MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 3
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"

_COUNTS = ["documents", "good", "toxic"]
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def failures(text: str) -> int:
    """The filters A to D that a text fails, as bits in the order of ``FILTERS``."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * capitals > MAX_CAPITALS_PERCENT * len(text), len(data.translate(None, SYMBOLS)) < len(data))
    return sum(fails << i for i, fails in enumerate(failed))


def _marked(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, failed, digest)`` of every document."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array([failures(text) for text in texts], pa.int32()),
                 pa.array([hashlib.sha256(text.encode("utf-8", "replace")).digest() for text in texts], pa.binary())],
                names=["doc_id", "part", "failed", "digest"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return map_arrow(rows, mark, "doc_id long, part string, failed int, digest binary")


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, documents, good, toxic)``: documents by their set of failed filters."""
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    rows = stored(_marked(docs).join(known, "doc_id", "left").na.fill(0, ["good", "toxic"]), "filter-audit")
    # All documents count as repeated ones, then the first of each text is moved to those that are not.
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "failed", "good", "toxic")).alias("first"))
    first = first.select("first.part", "first.failed", "first.good", "first.toxic")

    def counted(some: DataFrame, failed, sign: int) -> DataFrame:
        return some.select("part", failed.alias("failed"), F.lit(sign).alias("documents"), (sign * F.col("good")).alias("good"),
                           (sign * F.col("toxic")).alias("toxic"))

    repeated = F.col("failed") + REPEATED
    moved = counted(rows, repeated, 1).unionByName(counted(first, repeated, -1)).unionByName(counted(first, F.col("failed"), 1))
    return moved.groupBy("part", "failed").agg(*(F.sum(c).cast("long").alias(c) for c in _COUNTS))


def _removed(counts: np.ndarray, filters: int) -> np.ndarray:
    """``[step, order, :]``: sums of the rows of ``counts`` (one for each set of failures) that are removed there."""
    sets, orders = np.arange(1 << filters), factorial(filters)
    changes = np.zeros((filters, orders + 1, counts.shape[1]), np.int64)
    for step in range(filters):
        for begin in permutations(range(filters), step + 1):
            # A digit of the Lehmer code is the number of smaller filters that are still unused.
            digits = (sum(other < own for other in set(range(filters)) - set(begin[:i])) for i, own in enumerate(begin))
            start = sum(digit * factorial(filters - 1 - i) for i, digit in enumerate(digits))
            passed = sum(1 << own for own in begin[:-1])
            gone = counts[(sets & passed == 0) & (sets >> begin[-1] & 1 == 1)].sum(0)
            changes[step, start] += gone
            changes[step, start + factorial(filters - 1 - step)] -= gone
    return changes.cumsum(1)[:, :-1]


def audit(part: str, counts: np.ndarray, names: str = FILTERS) -> pd.DataFrame:
    """One row for every order and step, from the documents, good and toxic ones of each set of failures."""
    orders, sets = np.array(list(permutations(range(len(names))))), np.arange(len(counts))
    removed = _removed(counts, len(names))
    fails = np.array([counts[sets >> i & 1 == 1, 0].sum() for i in range(len(names))])
    alone = counts[1 << np.arange(len(names)), 0]
    shares = np.bincount(orders.T.ravel(), removed[:, :, 0].ravel(), len(names)).astype(np.int64)
    left = counts[:, 0].sum() - removed[:, :, 0].cumsum(0)
    return pd.concat([pd.DataFrame({
        "part": part, "filter_order": ["".join(names[i] for i in order) for order in orders], "step": step + 1,
        "kept": left[step], "removed": removed[step, :, 0], "redundant": fails[own] - removed[step, :, 0], "unique_fails": alone[own],
        "good_lost": removed[step, :, 1], "toxic_lost": removed[step, :, 2], "shapley": shares[own]})
        for step, own in enumerate(orders.T)])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at each step of each order, by the language of the documents.

    ``kept`` documents are left after a step and ``removed`` ones go in it;
    ``redundant`` ones fail the step's filter but went earlier; ``unique_fails``
    fail no other filter. ``good_lost`` and ``toxic_lost`` are the labelled ones
    among the removed. ``shapley`` adds up what the filter removes over all orders.
    """

    def of_part(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << len(FILTERS), len(_COUNTS)), np.int64)
        counts[rows["failed"]] = rows[_COUNTS]
        return audit(rows["part"].iloc[0], counts)

    ship_package(docs.sparkSession)
    return count_failures(docs, labels).groupBy("part").applyInPandas(of_part, AUDIT)      # at most 32 rows each


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all ``documents`` with their ``labels``."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
