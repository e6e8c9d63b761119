"""Host extraction and registrable domains under suffix rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from crawlgraph.functions.suffixes import resolve_rules, with_domain
from crawlgraph.functions.urls import is_http_url, url_host

# A small rule file made up for the test: wildcard, exception, Unicode,
# padding and a private section.
RULES = [
    "// comment", "// ===BEGIN ICANN DOMAINS===", "com", "uk", "co.uk", "*.ck", "!www.ck",
    "  org  ", "проба", "", "// ===END ICANN DOMAINS===", "// ===BEGIN PRIVATE DOMAINS===",
    "blogspot.com", "// ===END PRIVATE DOMAINS===",
]


def _domains(spark, hosts, private=False):
    lines = spark.createDataFrame([(i + 1, line) for i, line in enumerate(RULES)], "line_no long, line string")
    rules = resolve_rules(lines, private=private)
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    return {r.host: r.domain for r in with_domain(df, "host", "domain", rules, effective=False).collect()}


def test_host_extraction(spark):
    urls = ["HTTP://User:pw@WWW.Example.COM:8080/a?b#c", "http://[FD00::1]:80/x", "not a url", "dns:example.com",
            "https://göresk.test/p", "http://a b.test/", "ftp://files.test", "http:///nohost"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r.host for r in df.select("url", url_host("url").alias("host")).collect()}
    assert got["HTTP://User:pw@WWW.Example.COM:8080/a?b#c"] == "www.example.com"
    assert got["http://[FD00::1]:80/x"] == "[fd00::1]"
    assert got["not a url"] == "" and got["dns:example.com"] == ""
    assert got["https://göresk.test/p"] == "göresk.test"
    assert got["http://a b.test/"] == "a b.test"
    assert got["ftp://files.test"] == "files.test"
    assert got["http:///nohost"] == ""
    for host in got.values():
        assert not any(ch in host for ch in "/?#@") and host == host.lower()


def test_http_check_is_whole_string_and_case_insensitive(spark):
    urls = ["HTTPS://x.test/", "http://x.test/\n", "mailto:a@b", "javascript:void(0)", "xhttp://x", "http://x\ny"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r.ok for r in df.select("url", is_http_url("url").alias("ok")).collect()}
    assert got == {"HTTPS://x.test/": True, "http://x.test/\n": False, "mailto:a@b": False,
                   "javascript:void(0)": False, "xhttp://x": False, "http://x\ny": False}


def test_domains_follow_rules(spark):
    got = _domains(spark, ["www.example.com", "example.com", "com", "a.b.example.co.uk", "co.uk",
                           "a.b.ck", "b.ck", "www.ck", "x.www.ck", "host.unknownsuffix", "10.1.2.3",
                           "[fd00::1]", "a.org", "пример.проба", "x.blogspot.com"])
    assert got["www.example.com"] == "example.com"
    assert got["example.com"] == "example.com"
    assert got["com"] == ""                       # a bare suffix
    assert got["a.b.example.co.uk"] == "example.co.uk"
    assert got["co.uk"] == ""
    assert got["a.b.ck"] == "a.b.ck"              # *.ck makes b.ck a suffix
    assert got["b.ck"] == ""
    assert got["www.ck"] == "www.ck"              # exception !www.ck
    assert got["x.www.ck"] == "www.ck"
    assert got["host.unknownsuffix"] == ""
    assert got["10.1.2.3"] == "" and got["[fd00::1]"] == ""
    assert got["a.org"] == "a.org"                # padded rule
    assert got["пример.проба"] == "пример.проба"
    assert got["x.blogspot.com"] == "blogspot.com"  # private rules are off by default


def test_private_section_is_optional(spark):
    assert _domains(spark, ["x.blogspot.com"], private=True)["x.blogspot.com"] == "x.blogspot.com"


def test_effective_domain_falls_back_to_host(spark):
    lines = spark.createDataFrame([(i + 1, line) for i, line in enumerate(RULES)], "line_no long, line string")
    rules = resolve_rules(lines)
    df = spark.createDataFrame([("10.1.2.3",), ("a.example.com",)], "host string")
    got = {r.host: r.d for r in with_domain(df, "host", "d", rules).select("host", F.col("d")).collect()}
    assert got == {"10.1.2.3": "10.1.2.3", "a.example.com": "example.com"}


def test_a_star_matches_one_label_wherever_it_stands(spark):
    lines = ["===BEGIN ICANN DOMAINS===", "test", "city.*.test", "*.lan", "!own.lan", "===END ICANN DOMAINS==="]
    rules = resolve_rules(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"))
    hosts = {"a.b.city.x.test": "b.city.x.test", "city.x.test": "", "a.x.test": "x.test", "a.b.c.lan": "b.c.lan",
             "a.own.lan": "own.lan", "lan": "", "a.zz": ""}
    found = with_domain(spark.createDataFrame([(h,) for h in hosts], "host string"), "host", "domain", rules, effective=False)
    assert {r.host: r.domain for r in found.collect()} == hosts
