"""A 14-record crawl with hand-worked results for every build stage.

The records are made up for the test: invented sites, digests and dates,
including a revisit, a failed capture, an undated and an undigested page, a
hostless url and links of every kind the graph must drop.
"""

from __future__ import annotations

import pytest

from crawlgraph import schemas
from crawlgraph.functions.suffixes import resolve_rules
from crawlgraph.operators import graph as g
from crawlgraph.operators import scoring as sc


def L(*urls):
    """Outlinks without anchor text."""
    return [{"url": u, "text": None} for u in urls]


RECORDS = [
    dict(url="http://www.alpha.com/", digest="A", date="20100101000000", title="Alpha old", content="alpha home",
         outlinks=[{"url": "http://www.beta.org/p", "text": "one"}, {"url": "http://www.beta.org/p", "text": "two"},
                   *L("mailto:x@beta.org", "/rel", "http:///nohost", "http://www.alpha.com/about",
                      "http://blog.alpha.com/", "HTTPS://www.gamma.co.uk/")]),
    dict(url="http://www.alpha.com/", digest="A", date="20110101000000"),
    dict(url="http://www.alpha.com/", digest="A", date="20110101000000"),
    dict(url="http://mirror.delta.net/a", digest="A", date="20100601000000", title="Alpha new", content="alpha home",
         outlinks=L("http://www.beta.org/p")),
    dict(url="http://blog.alpha.com/", digest="G", date="20100301000000", title="Blog", content="alpha blog",
         outlinks=L("http://www.beta.org/p")),
    dict(url="http://www.beta.org/p", digest="B1", date="20100202000000", title="Beta 1", content="beta one",
         outlinks=L("http://www.alpha.com/")),
    dict(url="http://www.beta.org/p", digest="B2", date="20110202000000", title="Beta 2", content="beta two",
         outlinks=L("http://www.alpha.com/")),
    dict(url="http://www.beta.org/q", digest="Q", date="20100203000000", title="Q", content="beta q", outlinks=[]),
    dict(url="http://www.beta.org/orphan", digest="O", date="20120101000000"),
    dict(url="http://192.168.1.1/x", digest="I", date="20100401000000", title="IP", content="ip page",
         outlinks=L("http://www.beta.org/p")),
    dict(url="http://bad.epsilon.com/", digest="E", date="20100501000000", title="Bad", content="partial text",
         errorMessage="boom", outlinks=L("http://www.beta.org/p")),
    dict(url="not-a-url", digest="D", date="20100701000000", title="No host", content="no host",
         outlinks=L("http://www.beta.org/p")),
    dict(url="http://zeta.com/nodate", digest="N", date="", title="No date", content="no date"),
    dict(url="http://zeta.com/nodigest", date="20100801000000", title="No digest", content="no digest"),
]

RULES = ["// ===BEGIN ICANN DOMAINS===", "com", "org", "net", "uk", "co.uk", "// ===END ICANN DOMAINS==="]


@pytest.fixture(scope="module")
def crawl(spark):
    rows = [tuple(r.get(f) for f in schemas.CAPTURE_FIELDS) for r in RECORDS]
    caps = spark.createDataFrame(rows, schemas.CAPTURE)
    lines = spark.createDataFrame(list(enumerate(RULES, 1)), "line_no long, line string")
    return caps, resolve_rules(lines)


def test_link_graph_and_counts(crawl):
    caps, rules = crawl
    edges = g.link_graph(caps, rules)
    assert sorted((r.src, r.dest) for r in edges.collect()) == sorted([
        ("http://www.alpha.com/", "http://www.beta.org/p"), ("http://www.alpha.com/", "HTTPS://www.gamma.co.uk/"),
        ("http://blog.alpha.com/", "http://www.beta.org/p"), ("http://mirror.delta.net/a", "http://www.beta.org/p"),
        ("http://192.168.1.1/x", "http://www.beta.org/p"), ("http://www.beta.org/p", "http://www.alpha.com/")])
    assert {r.url: r.num for r in g.page_inlink_counts(edges).collect()} == {
        "http://www.beta.org/p": 4, "http://www.alpha.com/": 1, "HTTPS://www.gamma.co.uk/": 1}
    assert {r.domain: r.num for r in g.domain_inlink_counts(edges).collect()} == {
        "beta.org": 3, "alpha.com": 1, "gamma.co.uk": 1}


def test_capture_counts_and_boosts(crawl):
    caps, rules = crawl
    pc = g.parsed_captures(caps, rules)
    counts = sc.capture_inlink_counts_from_edges(pc, g.link_graph(caps, rules))
    got = {(r.url, r.digest): (r.domain, r.page_inlink_count, r.domain_inlink_count) for r in counts.collect()}
    assert got == {
        ("http://www.beta.org/p", "B1"): ("beta.org", 4, 3), ("http://www.beta.org/p", "B2"): ("beta.org", 4, 3),
        ("http://www.beta.org/q", "Q"): ("beta.org", None, 3), ("http://www.beta.org/orphan", "O"): ("beta.org", None, 3),
        ("http://www.alpha.com/", "A"): ("alpha.com", 1, 1), ("http://blog.alpha.com/", "G"): ("alpha.com", None, 1),
        ("http://mirror.delta.net/a", "A"): ("delta.net", None, None),
        ("http://192.168.1.1/x", "I"): ("192.168.1.1", None, None),
        ("http://zeta.com/nodate", "N"): ("zeta.com", None, None),
        ("http://zeta.com/nodigest", None): ("zeta.com", None, None)}
    boosts = {(r.url, r.digest): round(r.boost, 6) for r in sc.capture_boost(counts).collect()}
    assert boosts == {("http://www.beta.org/p", "B1"): 1.348742, ("http://www.beta.org/p", "B2"): 1.348742,
                      ("http://www.beta.org/q", "Q"): 1.047712, ("http://www.beta.org/orphan", "O"): 1.047712}
