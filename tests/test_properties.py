"""Laws the results must obey, checked on the test tables and generated URLs."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlgraph.functions.urls import HOST_PATTERN, url_host
from crawlgraph.operators import dedup as dd
from crawlgraph.operators import graph as g
from crawlgraph.plans import jobs

_PY_HOST = re.compile(HOST_PATTERN)

_url_parts = st.tuples(
    st.sampled_from(["http", "HTTPS", "ftp", "x+y", "1bad", ""]),
    st.sampled_from(["://", ":", "//", ":///"]),
    st.sampled_from(["", "user@", "u:p@", "a@b@"]),
    st.text(alphabet="abcXYZ.-_ é[]:09", max_size=12),
    st.sampled_from(["", ":80", ":x"]),
    st.text(alphabet="/?#=&a b", max_size=8),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_url_parts, min_size=50, max_size=200))
def test_host_matches_python_regex(spark, parts):
    urls = ["".join(p) for p in parts]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r.host for r in df.select("url", url_host("url").alias("host")).collect()}
    for u in urls:
        m = _PY_HOST.match(u)
        assert got[u] == ((m.group(1) or "").lower() if m else ""), u


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_repeated_and_reordered_rows_change_nothing(spark, odd):
    caps = jobs.captures(spark, odd)
    noisy = caps.unionByName(caps.sample(fraction=0.3, seed=7)).orderBy(F.rand(3))
    rules = jobs.rules(spark, odd)
    assert _rows(g.link_graph(noisy, rules)) == _rows(g.link_graph(caps, rules))
    assert _rows(g.parsed_captures(noisy, rules)) == _rows(g.parsed_captures(caps, rules))
    assert _rows(dd.dedup_captures(dd.capture_dates(noisy), dd.latest_documents(noisy))) == \
        _rows(dd.dedup_captures(dd.capture_dates(caps), dd.latest_documents(caps)))


def test_graph_laws(spark, odd):
    edges = jobs.link_graph_frame(spark, odd).cache()
    assert edges.where(F.col("src_domain") == F.col("dest_domain")).count() == 0
    assert edges.where(F.col("src_host") == F.col("dest_host")).count() == 0
    n = edges.count()
    assert edges.select("src", "dest").distinct().count() == n
    pages = g.page_inlink_counts(edges)
    assert pages.agg(F.sum("num")).first()[0] == n
    domains = g.domain_inlink_counts(edges).collect()
    linking = edges.select("src_domain").distinct().count()
    assert all(1 <= r.num <= linking for r in domains)


def test_keys_are_unique(spark, odd):
    pc = jobs.parsed_captures_frame(spark, odd)
    assert pc.count() == pc.select("url", "digest").distinct().count()
    assert pc.where(F.col("host") == "").count() == 0
    dedup = jobs.dedup_frame(spark, odd)
    assert dedup.count() == dedup.select("url", "digest").distinct().count()
    per_digest = dedup.groupBy("digest").agg(F.count_distinct(F.struct("title", "content", "type")).alias("m"))
    assert per_digest.where(F.col("m") > 1).count() == 0


def _py_domain(host, rules, exceptions):
    """Plain implementation of the suffix algorithm, for comparison."""
    if re.fullmatch(r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}", host) or host.startswith("["):
        return ""
    labels = host.split(".")
    best, exc = 0, 0
    for k in range(1, len(labels) + 1):
        tail = labels[-k:]
        if ".".join(tail) in exceptions:
            exc = max(exc, k)
        if ".".join(tail) in rules or (".".join(["*"] + tail[1:]) in rules):
            best = max(best, k)
    n = exc - 1 if exc else best
    if n < 1 or len(labels) <= n:
        return ""
    return ".".join(labels[-(n + 1):])


_label = st.sampled_from(["a", "b", "co", "zz", "www", "x1", "10", ""])


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(_label, min_size=1, max_size=3), min_size=1, max_size=8),
       st.lists(st.lists(_label, min_size=1, max_size=5), min_size=1, max_size=60),
       st.lists(st.booleans(), min_size=8, max_size=8),
       st.lists(st.booleans(), min_size=8, max_size=8))
def test_domains_match_plain_algorithm(spark, rule_labels, host_labels, wild, exc):
    from crawlgraph.functions.suffixes import resolve_rules, with_domain
    rules, exceptions, lines = set(), set(), ["// ===BEGIN ICANN DOMAINS==="]
    for i, labels in enumerate(rule_labels):
        labels = [x for x in labels if x] or ["zz"]
        if wild[i] and len(labels) >= 1:
            text = ".".join(["*"] + labels)
            rules.add(text)
        elif exc[i] and len(labels) >= 2:
            text = "!" + ".".join(labels)
            exceptions.add(".".join(labels))
        else:
            text = ".".join(labels)
            rules.add(text)
        lines.append(text)
    lines.append("// ===END ICANN DOMAINS===")
    hosts = sorted({".".join(h) for h in host_labels} | {"10.0.0.1", "[fd00::1]"})
    line_df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(lines)], "line_no long, line string")
    host_df = spark.createDataFrame([(h,) for h in hosts], "host string")
    got = {r.host: r.d for r in with_domain(host_df, "host", "d", resolve_rules(line_df), effective=False).collect()}
    for h in hosts:
        assert got[h] == _py_domain(h, rules, exceptions), (h, lines)
