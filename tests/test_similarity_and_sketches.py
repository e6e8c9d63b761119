"""Near-duplicate pairs against all-pairs Jaccard, and sketch error bounds."""

from __future__ import annotations

import math
import re
from itertools import combinations
from crawlgraph.plans import jobs

_TOKEN = re.compile(r"[^\W_]+")


def _shingles(text):
    toks = [t.lower() for t in _TOKEN.findall(text or "")]
    if not toks:
        return set()
    if len(toks) < 5:
        return {" ".join(toks)}
    return {" ".join(toks[i:i + 5]) for i in range(len(toks) - 4)}


def _brute(docs, threshold=0.9):
    sets = {k: _shingles(v) for k, v in docs}
    out = {}
    for a, b in combinations(sorted(k for k in sets if sets[k]), 2):
        inter = len(sets[a] & sets[b])
        j = inter / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_near_duplicate_documents_match_all_pairs(spark, odd):
    latest = jobs._latest(spark, odd).select("digest", "content").collect()
    want = _brute([(r.digest, r.content) for r in latest])
    got = {(r.digest_a, r.digest_b): r.similarity for r in jobs.near_duplicate_documents(spark, odd).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_approximate_counts_within_ten_percent(spark, odd):
    exact = {r.domain: r.num for r in jobs.domain_inlink_counts(spark, odd).collect()}
    approx = {r.domain: r.num for r in jobs.approx_domain_inlink_counts(spark, odd).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.1 * v for k, v in exact.items())
    exact_urls = {r.domain: r.urls for r in jobs.domain_crawl_summary(spark, odd).collect()}
    approx_urls = {r.domain: r.urls for r in jobs.approx_distinct_urls_by_domain(spark, odd).collect()}
    assert set(exact_urls) == set(approx_urls)
    assert all(abs(approx_urls[k] - v) <= 0.1 * v for k, v in exact_urls.items())


def test_length_quantiles_within_rank_bounds(spark, odd):
    caps = jobs.captures(spark, odd).collect()
    lengths = {}
    for r in caps:
        if r.content:
            mt = r.type.split(";")[0].strip().lower() if r.type is not None else None
            lengths.setdefault(mt, []).append(len(r.content))
    for row in jobs.capture_length_quantiles(spark, odd).collect():
        xs = sorted(lengths[row.media_type])
        n = len(xs)
        assert row.documents == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = xs[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = xs[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= v <= hi
