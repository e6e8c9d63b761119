"""Exact copies, collocations and the filter audit against brute-force versions.

All texts are made up for the tests; they include null, empty, repeated and very
long ones, rows without an id, and columns whose names resemble the operators' own.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlgraph.llm import collocations, exact_copies, filter_audit

rng = random.Random(11)
SCHEMA = "doc_id long, text string, lang string, digest string, n int, part string, size int"


def _docs(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, "y", 2) for row in rows], SCHEMA).repartition(3)


# -- exact copies ----------------------------------------------------------------------

def _copies(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted((doc_id, min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
                  for text, group in groups.items() for _, doc_id in group)


@pytest.fixture(scope="module")
def copies():
    texts = ["a b c", "ab c", "abc\n\n", "abd", None, "", " \t\x0b\f\r\n", "a\x1cb", "a\xa0b", "ab", "é" * 5, "é " * 5, "long " * 40_000, "long" * 40_000]
    texts += ["hot text"] * 40 + ["hot  text"] * 3
    return [(i * 7 - 90, text, None) for i, text in enumerate(texts)]


def test_copies_are_found_by_their_whole_text(spark, copies):
    docs = _docs(spark, copies)
    assert sorted(map(tuple, exact_copies.exact_copies(docs).collect())) == _copies(copies)
    # A digest of one digit stands for many texts.
    poor = exact_copies.exact_copies(docs, lambda text: F.substring(F.sha2(text, 256), 1, 1), salts=5)
    assert sorted(map(tuple, poor.collect())) == _copies(copies)
    assert exact_copies.exact_copies(docs.where("false")).count() == 0


def test_the_least_and_greatest_ids_are_told_apart(spark):
    rows = [(2**63 - 1, "x"), (-2**63, "x"), (None, "x"), (None, "y"), (2**63 - 1, "z"), (None, "z")]
    got = exact_copies.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).drop("text_sha256").collect()
    assert Counter(map(tuple, got)) == Counter([(2**63 - 1, -2**63, 3, False), (-2**63, -2**63, 3, True), (None, -2**63, 3, False),
                                                (None, None, 1, True), (2**63 - 1, 2**63 - 1, 2, True), (None, 2**63 - 1, 2, False)])


def test_one_row_of_each_group_is_left(spark, copies):
    rows = copies + copies[:3] + [(None, "abd", None), (None, "new", None)]
    left = exact_copies.without_exact_copies(_docs(spark, rows))
    assert left.columns == [field.split()[0] for field in SCHEMA.split(", ")]
    assert len(left.collect()) == len({re.sub("[ \t-\r]", "", text or "") for _, text, _ in rows})
    assert left.where("text = 'abc\n\n'").count() + left.where("text = 'a b c'").count() == 1


def test_copies_need_no_python(spark, copies):
    docs = exact_copies.exact_copies(spark.createDataFrame(copies[:3], "doc_id long, text string, lang string").select("doc_id", "text"))
    assert "Python" not in docs._jdf.queryExecution().executedPlan().toString()


# -- collocations ------------------------------------------------------------------------

def _phrases(rows, bar, share, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = [word for word in re.split("[ \t]+", piece) if word]
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, of in counts.items():
        frequent = {phrase: a for phrase, a in of.items() if a >= bar}
        inside = Counter()
        for phrase, a in frequent.items():
            for i in range(len(phrase)):
                for j in range(i + 2, len(phrase) + 1):
                    if j - i < len(phrase):
                        inside[phrase[i:j]] = max(inside[phrase[i:j]], a)
        ranked = []
        for phrase, a in frequent.items():
            if len(phrase) > 1 and not (inside[phrase] and 100 * inside[phrase] >= share * a):
                score, k = min((1000 * a * total[lang] // (of[phrase[:k]] * of[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), of[phrase[:k]], of[phrase[k:]]))
        found += [(lang, i + 1, phrase.decode(), -a, l, r, total[lang], -score) for i, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def prose():
    words = [*"abcdefgh", "É", "été", "x.y", "New", "york", "new", "\x1c", "don't"]
    ends = [" ", " ", " ", " ", "\t", "  ", ", ", ".", "\n", "\x0b", "! "]
    texts = ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 90))) for _ in range(120)]
    texts += ["One two three four five six"] * 15 + [None, "", ". , !", "same " * 3000, "cut. off"]
    return [(i % 50 or None, text, rng.choice(["en", "en", "de", None, ""])) for i, text in enumerate(texts)]


@pytest.mark.parametrize("bar, share, top", [(6, 100, 2000), (4, 60, 25)])
def test_collocations(spark, prose, monkeypatch, bar, share, top):
    monkeypatch.setattr(collocations, "PART_BYTES", 4000)
    monkeypatch.setattr(collocations, "SLICE_BYTES", 3000)
    got = collocations.score_phrases(collocations.count_phrases(_docs(spark, prose), bar), share, top)
    want = _phrases(prose, bar, share, top)
    assert len(want) > 40 and sorted(map(tuple, got.collect())) == want


def test_collocations_of_an_empty_table(spark, prose):
    assert collocations.score_phrases(collocations.count_phrases(_docs(spark, prose).where("false"))).count() == 0


def test_scores_pass_64_bits(spark):
    a, n, l, r = 3 * 10**12, 7 * 10**14 + 1, 4 * 10**12 + 3, 5 * 10**12 + 1
    rows = [("en", 0, "", n), ("en", 1, "b", l), ("en", 1, "c", r), ("en", 2, "b c", a)]
    got = collocations.score_phrases(spark.createDataFrame(rows, "lang string, size int, phrase string, n long")).collect()
    assert [tuple(row) for row in got] == [("en", 1, "b c", a, l, r, n, 1000 * a * n // (l * r))]


def test_summaries_keep_every_frequent_key():
    numbers, true = np.random.default_rng(4), Counter()
    summary = collocations.Summary(50)
    for _ in range(60):
        keys, counts = np.unique(np.concatenate([numbers.integers(0, 2**63, 60_000), numbers.integers(0, 3000, 4000)]).astype(np.uint64), return_counts=True)
        true.update({int(key): int(n) for key, n in zip(keys, counts) if key < 3000})
        summary.add(keys, counts)
    kept = set(summary.frequent().tolist())
    assert {key for key, n in true.items() if n >= 50} <= kept and 0 < summary.lowered < 50
    assert len(summary.keys) < 64_000 * 60 / 2 and len(kept) < 10_000


# -- filter audit --------------------------------------------------------------------------

def _audited(rows, labels):
    failed, seen = [], set()
    for doc_id, text, lang in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        text = text or ""
        words = [word for word in re.split("[ \t-\r]+", text) if word]
        fails = {name for name, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search("[#$%&*|]", text), text in seen)) if bad}
        seen.add(text)
        failed.append((lang or "", fails, labels.get(doc_id, (0, 0))))
    want = []
    for part in {lang for lang, _, _ in failed}:
        own, steps, shares = [row for row in failed if row[0] == part], [], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order):
                gone = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                shares[name] += len(gone)
                steps.append((name, (part, "".join(order), step + 1, len(left), len(gone), sum(name in row[1] for row in own) - len(gone),
                                     sum(row[1] == {name} for row in own), sum(row[2][0] for row in gone), sum(row[2][1] for row in gone))))
        want += [(*row, shares[name]) for name, row in steps]
    return sorted(want)


def test_filter_audit(spark):
    words = [f"w{i}" for i in range(600)]
    texts = [" ".join(rng.choices(words[:rng.choice([40, 600])], k=rng.choice([50, 199, 200, 320]))) for _ in range(90)]
    texts = [text + rng.choice(["", "", " ABCDEFGH" * 9, " #", " $1|"]) for text in texts]
    texts += texts[:30] + texts[:5] + [None, "", "É\x1c", "long text " * 30_000]
    rows = [(i if i != 7 else None, text, rng.choice(["en", "de", None, ""])) for i, text in enumerate(texts)]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, len(texts), 2)}
    table = spark.createDataFrame([(i, *row, "z") for i, row in labels.items()] + [(None, 1, 1, "z"), (0, *labels[0], "z"), (1, None, None, "z")],
                                  "doc_id long, quality int, toxic int, part string")
    got = filter_audit.audit_filters(_docs(spark, rows), table)
    assert sorted(map(tuple, got.collect())) == _audited(rows, labels)
    assert filter_audit.audit_filters(_docs(spark, rows).where("false"), table).count() == 0
    assert filter_audit.audit_filters(_docs(spark, rows), table.where("false")).count() == 1800


def test_one_of_several_rows_with_the_same_id_is_the_first(spark):
    counts = filter_audit.count_failures(_docs(spark, [(1, "same", "en")] * 3), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert {(row.failed & filter_audit.REPEATED > 0, row.documents) for row in counts.collect() if row.documents} == {(False, 1), (True, 2)}
