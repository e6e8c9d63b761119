"""Corpus operators against brute-force versions and exact round trips.

All texts are made up for the tests; they include null, empty, repeated and very
long ones, documents without an id, and columns whose names resemble the
operators' own.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlgraph.llm import (byte_pairs, decontamination, language_model, main_text, quality,
                            repeated_windows, token_files, vector_search)

rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 9))) for _ in range(400)]


def _text(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base, passage = [_text(rng.randint(30, 160)) for _ in range(30)], _text(90)
    near = [" ".join(w if i != 40 else "changed" for i, w in enumerate(t.split())) for t in base[:8]]
    shared = [f"{_text(20)}\n{passage} {_text(25)}" for _ in range(6)]
    return [*base, *near, *shared, *base[8:12], None, "", "one two", "one two", "x " * 300, _text(9000), "  \t\n "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en", "s", len(text or ""), 1, 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "n_tokens int, maybe int").repartition(3)


def _empty(docs):
    return docs.where("false")


def test_repeated_windows(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), " ".join(w for w, x in zip(words, gone) if not x))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_windows.remove_repeated_windows(docs).collect()}
    assert got == want
    assert repeated_windows.remove_repeated_windows(_empty(docs)).count() == 0


def _without_repeats(texts):
    data = {i: (text or "").encode() for i, text in enumerate(texts)}
    count = Counter(x[k:k + 80] for x in data.values() for k in range(len(x) - 79))
    want = {}
    for i, x in data.items():
        gone = bytearray(len(x))
        for k in range(len(x) - 79):
            if count[x[k:k + 80]] > 1:
                gone[k:k + 80] = b"\1" * 80
        want[i] = (len(x), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(x, gone) if not g))
    return want


def test_decontamination(spark, docs, texts):
    items = spark.createDataFrame([("a", " ".join(texts[3].split()[5:17])), ("b", "one TWO"), ("c", None), ("d", "never seen words"),
                                   (None, texts[4]), ("a", "")], "item_id string, text string")
    found = decontamination.contamination(decontamination.build_postings(docs), decontamination.benchmark_phrases(items))
    got = {r.doc_id: (len(r.hit_places), r.items) for r in found.collect() if r.items}
    assert got[3] == (12, ["a"]) and got[len(texts) - 5] == (2, ["b"]) and got[len(texts) - 4] == (2, ["b"])
    assert set(got) <= {3, 33, len(texts) - 5, len(texts) - 4}
    assert decontamination.drop_contaminated(docs, items).count() == len(texts) - len(got)
    loose = decontamination.contamination(decontamination.build_postings(docs), decontamination.benchmark_phrases(
        spark.createDataFrame([("p", " ".join(texts[6].split()[3:9:2]))], "item_id string, text string")), slack=3)
    assert 6 in {r.doc_id for r in loose.collect() if r.items}


def test_matches_with_slack_stay_within_a_document(spark):
    docs = spark.createDataFrame([(1, "x y alpha beta"), (2, "gamma delta z"), (3, "alpha so beta gamma delta"), (4, None)],
                                 "doc_id long, text string").coalesce(1)
    items = decontamination.benchmark_phrases(spark.createDataFrame([("i", "Alpha beta gamma delta")], "item_id string, text string"))
    for slack, want in ((0, {}), (1, {3: ["i"]}), (5, {3: ["i"]})):
        found = decontamination.contamination(decontamination.build_postings(docs), items, slack).collect()
        assert len(found) == 4 and {row.doc_id: row["items"] for row in found if row["items"]} == want


def test_byte_pairs_round_trip(docs, texts):
    import tiktoken
    data = byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("t", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.Vocabulary(data).ranks, special_tokens={})
    for row in byte_pairs.decode_ids(byte_pairs.encode_texts(docs, data), data).collect():
        text = texts[row.doc_id] or ""
        assert list(row.ids) == known.encode_ordinary(text) and bytes(row.decoded).decode() == text


def test_token_blocks_round_trip():
    numbers = np.random.default_rng(2)
    for ids in (np.arange(999), [7], numbers.integers(0, 2**32, 3000), [0] * 700 + [2**32 - 1, 3], []):
        ids = np.array(ids, np.uint32)
        segment = token_files.pack_ids(ids) | {"n_ids": len(ids)}
        assert (token_files.unpack_ids(segment) == ids).all()
        assert (token_files.unpack_ids(segment, len(ids) // 3, len(ids) // 2) == ids[len(ids) // 3:len(ids) // 2]).all()


def test_token_file(spark, docs, texts, scratch_dir):
    import zlib

    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    with open(path, encoding="utf-8") as file:
        token_files.write_token_file(docs, scratch_dir + "/ids", file.read(), 1)
    assert sorted(map(tuple, token_files.read_token_file(spark, scratch_dir + "/ids").collect())) == want


def test_words_end_where_the_tokenizer_ends_them():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        words = token_files.WordTokenizer(file.read())
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    texts = [f"One{c}two.{c} {c}{c}3{c}" for c in spaces] + ["".join(spaces), "a\x1cb c\x1dd.\x1ee \x1f"]
    known = Tokenizer.from_file(path)
    assert [np.frombuffer(x, "<u4").tolist() for x in words.encode(texts)] == [
        known.encode(text, add_special_tokens=False).ids for text in texts]


def test_language_model(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "COUNTED", 60)
    split = [[*(text or "").lower().split(), "\n"] for text in texts]
    count = Counter(w for i, words in enumerate(split) if i % 5 for w in words)
    total = sum(count.values())
    for row in language_model.score_texts(docs, F.col("doc_id") % 5 != 0).collect():
        words = split[row.doc_id]
        base = sum(np.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(base) and np.isfinite(row.score)
    kept = language_model.LogFrequencyFilter(np.arange(500), np.arange(500) + 1)
    assert (np.abs(kept.counts(np.arange(500)) / (np.arange(500) + 1) - 1) < 0.6).mean() > 0.98
    assert (kept.counts(np.arange(1000, 3000)) > 0).mean() < 0.02


def test_language_model_knows_the_bigrams_of_rare_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COUNTED", 2000)
    monkeypatch.setattr(language_model, "SEGMENT", 3000, raising=False)
    monkeypatch.setattr(language_model, "PROBED", 3, raising=False)
    texts = [" ".join(f"a{k} b{k}" for k in range(i % 60 * 50, i % 60 * 50 + 50)) for i in range(240)]
    count, pairs = Counter(), Counter()
    for text in texts[60:]:
        words = ["\n", *text.split(), "\n"]
        count.update(words[1:])
        pairs.update(zip(words, words[1:]))
    scale = sum(count.values()) + 0.1 * (len(count) + 1)
    for row in language_model.score_texts(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), F.col("doc_id") >= 60).collect():
        words = ["\n", *texts[row.doc_id].split(), "\n"]
        exact = sum(np.log10((pairs[v, w] + 50 * (count[w] + 0.1) / scale) / (count[v] + 50)) for v, w in zip(words, words[1:]))
        assert row.score / row.n_tokens == pytest.approx(exact / row.n_tokens, abs=0.15) and row.score > row.base_score


def test_language_model_reads_texts_as_often_for_many_segments(docs, monkeypatch):
    calls, map_arrow = [], language_model.map_arrow
    monkeypatch.setattr(language_model, "map_arrow", lambda *args: calls.append(1) or map_arrow(*args))
    monkeypatch.setattr(language_model, "PROBED", 1, raising=False)
    language_model.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    few = len(calls)
    monkeypatch.setattr(language_model, "SEGMENT", 2000)
    language_model.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    assert len(calls) == 2 * few


def test_quality_on_held_out_documents(spark):
    rows = [(i, _text(60) + (" awfulword" if i % 4 == 0 else "") + (" !!|" * 20 if i % 7 == 0 else ""), "en", "s") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 7 != 0), int(i % 4 == 0)) for i in range(700)], "doc_id long, quality int, toxic int")
    got = quality.score_quality(docs, labels).where("doc_id >= 700").collect()
    assert np.mean([r.keep == (r.doc_id % 7 != 0 and r.doc_id % 4 != 0) for r in got]) > 0.95
    assert quality.keep_good(docs, labels.where("false")).count() == len(rows)
    nameless = docs.where("doc_id >= 700").withColumn("doc_id", F.lit(None).cast("long"))
    kept = quality.keep_good(docs.unionByName(nameless), labels).where("doc_id is null")
    assert kept.columns == docs.columns and kept.where("text like '%awfulword%'").count() < 10 < kept.count()


def test_features_of_unlabelled_documents_count():
    labels = np.array([0.0, 1.0] * 200)
    rows, buckets = np.arange(400), labels.astype(int)
    others = np.zeros((2, 5))
    others[0], others[1] = [500, 0, 400, 0, 500], [0, 500, 0, 400, 500]      # features 2 and 3 are in no labelled document
    weights = quality.fit(rows, buckets, labels, others)
    assert weights[2] < -0.5 and weights[3] > 0.5
    sure = quality.count_sure([(rows, buckets), (rows, buckets + 2)], 400, [weights, np.zeros(5)])
    assert sure[0].sum() == 0 and sure[1][:, -1].tolist() == [200, 200] and sure[1][0, 2] == sure[1][1, 3] == 200


def test_vector_search(spark):
    numbers = np.random.default_rng(3)
    vectors = numbers.normal(0, 0.2, (300, 16))
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] + [(300, None), (301, [None] * 16), (302, [float("nan")] * 16)]
    rows += [(303, vectors[5].tolist()), rows[7]]
    known = {i: np.floor(64 * np.array(x)) for i, x in rows if x and x[0] is not None and x[0] == x[0]}
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 20 == 0, 5).collect()
    want = [(q, rank + 1, i, int(-s)) for q in known if q % 20 == 0
            for rank, (s, i) in enumerate(sorted((-float(known[q] @ x), i) for i, x in known.items() if i != q)[:5])]
    assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<nav>Menu</nav><article><h1>Title</h1><p>First,  second<br>line.<p>Next &lt;one&gt;</article><footer>End</footer>", "Title\nFirst, second line.\nNext <one>"),
    ("<form><div class='has-sidebar'><p>A long, long sentence of the story.</p></div></form><div id=comments><p>Me too</p></div>", "A long, long sentence of the story."),
    ("<div><ul><li><a href=x>Other page</a></ul>Hello <b>you</b> there<div><p>A long, long sentence of the story.</p></div></div><div>End</div>",
     "Hello you there\nA long, long sentence of the story.\nEnd"),
    ("<nav>Menu</nav><div class='has-sidebar'><div>One text, without paragraphs.</div><div>It goes on, and on.</div></div>",
     "One text, without paragraphs.\nIt goes on, and on."),
    ("<article><p>It begins, at last.</p><section class='related-work'>Others did it, too.</section><div id='notice-period'>Three months.</div>"
     "<p class='share-price'>It rose, a bit.</p><div class='related-posts'>Read this.</div><div class='share-story'>Tell others</div>"
     "<div class='promo-deck'><a href=x>Buy this.</a></div></article>",
     "It begins, at last.\nOthers did it, too.\nThree months.\nIt rose, a bit."),
    ("<main><h1>Headline</h1><p>The lead, in short.</p><article><p>A long, long sentence of the story.</p></article>"
     "<nav><a href=x>Next story</a></nav></main><div>Elsewhere.</div>",
     "Headline\nThe lead, in short.\nA long, long sentence of the story."),
    ("<main><h1>Headline</h1><article><p>A long, long sentence of the story.</p><p>And one more, to end it.</p></article>"
     "<div><a href=x>Next story</a></div></main>", "Headline\nA long, long sentence of the story.\nAnd one more, to end it."),
    ("<body class='no-comments'><div><p>A long, long sentence.</p></div><div class='post-comments'><p>First, again.</p></div>", "A long, long sentence."),
])
def test_main_text(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("around", ["main", "div"])
def test_short_parts_belong_to_the_main_text(around):
    long, short = "word, " * 5 + "w" * 570, "An end, " + "e" * 190
    page = f"<{around}><section><p>{long}</p><p>{long}</p></section><section><p>{short}</p></section></{around}>"
    assert main_text.main_text(page) == "\n".join((long, long, short))


def test_extracts_every_page(spark):
    pages = spark.createDataFrame([(1, "u", "<p>Hi</p>", "x"), (1, "u", "<p>Hi</p>", "x"), (2, None, None, "y")],
                                  "page_id long, url string, html string, text string")
    assert sorted(map(tuple, main_text.extract_main_text(pages).fillna("").collect())) == [(1, "u", "Hi", 2), (1, "u", "Hi", 2), (2, "", "", 0)]
