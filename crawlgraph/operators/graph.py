"""Link graph and inlink counts.

Plan shape at scale: outlinks are de-duplicated per capture (``array_distinct``)
before they are exploded, per-row filters run before the one shuffle that
makes edges distinct, and domains are resolved against the broadcast suffix
rules in place, so no edge is shuffled by host or domain (popular targets and
large sites would be hot keys). Counting aggregations are two-level
(``groupBy`` on the finer key, then on the coarser one) so each shuffle moves
partially aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlgraph.functions.suffixes import RuleIndex, with_domain
from crawlgraph.functions.text import WS_CLASS, strip_ws
from crawlgraph.functions.urls import is_http_url, url_host


# ---------------------------------------------------------------------------
# Hosts and domains of captured URLs
# ---------------------------------------------------------------------------

def url_hosts(captures: DataFrame) -> DataFrame:
    """One row per distinct non-null captured url with its host (``''`` if none)."""
    return (captures.where(F.col("url").isNotNull()).select("url").distinct()
            .withColumn("host", url_host("url")))


def url_domains(captures: DataFrame, rules: RuleIndex) -> DataFrame:
    """One row per distinct non-empty capture host with ``domain`` (``''`` when
    there is no registrable domain) and ``effective_domain`` (falls back to the host)."""
    hosts = (captures.where(F.col("url").isNotNull()).select(url_host("url").alias("host"))
             .where(F.col("host") != "").distinct())
    out = with_domain(hosts, "host", "domain", rules, effective=False)
    return out.withColumn("effective_domain",
                          F.when(F.col("domain") == "", F.col("host")).otherwise(F.col("domain")))


def parsed_captures(captures: DataFrame, rules: RuleIndex) -> DataFrame:
    """Distinct error-free ``(url, digest)`` captures having a host, with host and domain.

    An empty-string ``errorMessage`` counts as failed. A null digest is a value
    of its own; a null url drops. URL functions run after the distinct.
    """
    pairs = (captures.where(F.col("errorMessage").isNull() & F.col("url").isNotNull())
             .select("url", "digest").distinct()
             .withColumn("host", url_host("url")).where(F.col("host") != ""))
    return with_domain(pairs, "host", "domain", rules).select("url", "digest", "host", "domain")


# ---------------------------------------------------------------------------
# Link graph
# ---------------------------------------------------------------------------

def _link_sources(captures: DataFrame, rules: RuleIndex, with_text: bool = False, carried: tuple[str, ...] = ()) -> DataFrame:
    """Outlinks of error-free captures with a host, one row per distinct link of
    a capture, after the per-row rules (http(s) destination with a host,
    different hosts). ``dest_domain`` is not resolved yet. Columns ``carried`` of
    the captures come first."""
    srcs = (captures.where(F.col("errorMessage").isNull() & F.col("url").isNotNull())
            .select(*carried, F.col("url").alias("src"),
                    (F.col("outlinks") if with_text else F.col("outlinks.url")).alias("links"))
            .withColumn("src_host", url_host("src")).where(F.col("src_host") != ""))
    srcs = with_domain(srcs, "src_host", "src_domain", rules)
    if with_text:
        exploded = (srcs.select("src", "src_host", "src_domain", F.explode("links").alias("l"))
                    .select("src", "src_host", "src_domain", F.col("l.url").alias("dest"),
                            strip_ws(F.col("l.text")).alias("text")))
    else:
        exploded = srcs.select(*carried, "src", "src_host", "src_domain",
                               F.explode(F.array_distinct("links")).alias("dest"))
    return (exploded.where(F.col("dest").isNotNull() & is_http_url("dest"))
            .withColumn("dest_host", url_host("dest"))
            .where((F.col("dest_host") != "") & (F.col("src_host") != F.col("dest_host"))))


def link_graph(captures: DataFrame, rules: RuleIndex) -> DataFrame:
    """Distinct inter-domain http(s) links ``(src, dest)`` with both ends' hosts and domains.

    Links from all captures and versions of a page merge; anchor text is
    ignored; URLs are compared verbatim and only the destination's scheme is
    checked.
    """
    # Hosts and the source domain are functions of (src, dest), so a plain
    # distinct over them is the distinct over (src, dest).
    edges = _link_sources(captures, rules).distinct()
    edges = with_domain(edges, "dest_host", "dest_domain", rules)
    return (edges.where(F.col("src_domain") != F.col("dest_domain"))
            .select("src", "src_host", "src_domain", "dest", "dest_host", "dest_domain"))


def link_rows(captures: DataFrame, rules: RuleIndex, carried: tuple[str, ...] = ()) -> DataFrame:
    """Inter-domain link rows before the global distinct (one per distinct link of
    a capture), with columns ``carried`` of the captures; streaming jobs keep
    their own dedup state on top of it."""
    rows = with_domain(_link_sources(captures, rules, carried=carried), "dest_host", "dest_domain", rules)
    return rows.where(F.col("src_domain") != F.col("dest_domain"))


def page_inlink_counts(edges: DataFrame) -> DataFrame:
    """Per destination url, the number of distinct linking pages.

    The edges are distinct ``(src, dest)`` pairs, so a plain count per ``dest``
    counts distinct sources.
    """
    return edges.groupBy(F.col("dest").alias("url")).agg(F.count(F.lit(1)).alias("num"))


def domain_inlink_counts(edges: DataFrame) -> DataFrame:
    """Per destination domain, the exact number of distinct linking domains."""
    pairs = edges.select("dest_domain", "src_domain").distinct()
    return pairs.groupBy(F.col("dest_domain").alias("domain")).agg(F.count(F.lit(1)).alias("num"))


def inlink_counts(edges: DataFrame) -> DataFrame:
    """Page and domain counts as one table ``(kind, name, num)``."""
    pages = page_inlink_counts(edges).select(F.lit("page").alias("kind"), F.col("url").alias("name"), "num")
    domains = domain_inlink_counts(edges).select(F.lit("domain").alias("kind"),
                                                 F.col("domain").alias("name"), "num")
    return pages.unionByName(domains)


def inlink_counts_one_pass(edges: DataFrame) -> DataFrame:
    """Page and domain counts ``(kind, name, num)`` from a single scan of the edges.

    Each edge becomes a page row (its ``dest``) and a domain row (``dest_domain``
    with its ``src_domain``); one aggregation counts page rows (edges are
    distinct, so that counts linking pages) and distinct linking domains.
    """
    rows = edges.select(F.explode(F.array(
        F.struct(F.lit("page").alias("kind"), F.col("dest").alias("name"),
                 F.lit(None).cast("string").alias("linker")),
        F.struct(F.lit("domain").alias("kind"), F.col("dest_domain").alias("name"),
                 F.col("src_domain").alias("linker")))).alias("r")).select("r.*")
    counted = rows.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("n"),
                                               F.count_distinct("linker").alias("d"))
    return counted.select("kind", "name",
                          F.when(F.col("kind") == "page", F.col("n")).otherwise(F.col("d")).alias("num"))


# ---------------------------------------------------------------------------
# Reports over the link graph
# ---------------------------------------------------------------------------

def top_k(df: DataFrame, key: str, k: int = 100) -> DataFrame:
    """The ``k`` rows with the largest ``num`` (ties by ``key`` ascending), ranked 1..k.

    ``orderBy().limit()`` plans a distributed top-k; the rank is then numbered
    over at most ``k`` rows.
    """
    top = df.orderBy(F.col("num").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("num").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "num")


def top_linked_pages(page_counts: DataFrame, k: int = 100) -> DataFrame:
    return top_k(page_counts, "url", k)


def top_linked_domains(domain_counts: DataFrame, k: int = 100) -> DataFrame:
    return top_k(domain_counts, "domain", k)


def domain_link_pairs(edges: DataFrame) -> DataFrame:
    """Per ``(src_domain, dest_domain)``: links, distinct linking pages and distinct targets."""
    return (edges.groupBy("src_domain", "dest_domain")
            .agg(F.count(F.lit(1)).alias("links"), F.count_distinct("src").alias("pages"),
                 F.count_distinct("dest").alias("targets")))


def reciprocal_domain_links(pairs: DataFrame) -> DataFrame:
    """Unordered domain pairs ``a < b`` linking in both directions, with both link counts."""
    ab = pairs.select(F.col("src_domain").alias("domain_a"), F.col("dest_domain").alias("domain_b"),
                      F.col("links").alias("links_ab")).where(F.col("domain_a") < F.col("domain_b"))
    ba = pairs.select(F.col("dest_domain").alias("domain_a"), F.col("src_domain").alias("domain_b"),
                      F.col("links").alias("links_ba")).where(F.col("domain_a") < F.col("domain_b"))
    return ab.join(ba, ["domain_a", "domain_b"]).select("domain_a", "domain_b", "links_ab", "links_ba")


def page_outlink_counts(edges: DataFrame) -> DataFrame:
    """Per linking page: distinct linked pages and distinct linked domains."""
    per_domain = edges.groupBy("src", "dest_domain").agg(F.count(F.lit(1)).alias("n"))
    return (per_domain.groupBy(F.col("src").alias("url"))
            .agg(F.sum("n").alias("links"), F.count(F.lit(1)).alias("domains")))


def uncrawled_link_targets(page_counts: DataFrame, captures: DataFrame) -> DataFrame:
    """Linked pages whose url equals no captured url (any capture counts)."""
    captured = captures.where(F.col("url").isNotNull()).select("url").distinct()
    return page_counts.join(captured, "url", "left_anti").select("url", "num")


def host_link_graph(edges: DataFrame) -> DataFrame:
    """Per ``(src_host, dest_host)``: link count and distinct linking pages."""
    per_src = edges.groupBy("src_host", "dest_host", "src").agg(F.count(F.lit(1)).alias("n"))
    return (per_src.groupBy("src_host", "dest_host")
            .agg(F.sum("n").alias("links"), F.count(F.lit(1)).alias("pages")))


def host_inlink_counts(edges: DataFrame) -> DataFrame:
    """Per destination host: distinct linking hosts and distinct linking pages."""
    per_src = edges.select("dest_host", "src_host", "src").distinct()
    per_host = per_src.groupBy("dest_host", "src_host").agg(F.count(F.lit(1)).alias("n"))
    return (per_host.groupBy(F.col("dest_host").alias("host"))
            .agg(F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("pages")))


def anchor_text_by_target(captures: DataFrame, rules: RuleIndex) -> DataFrame:
    """Per link-graph destination: sorted distinct trimmed anchor texts and the
    number of distinct linking pages.

    Texts and linking pages are made distinct per destination first, so a
    very popular page never gathers more than its distinct texts in one task.
    """
    rows = with_domain(_link_sources(captures, rules, with_text=True), "dest_host", "dest_domain", rules)
    rows = rows.where(F.col("src_domain") != F.col("dest_domain"))
    texts = (rows.where(F.col("text").isNotNull() & (F.col("text") != "")).select("dest", "text").distinct()
             .groupBy("dest").agg(F.array_sort(F.collect_list("text")).alias("texts")))
    sources = rows.select("dest", "src").distinct().groupBy("dest").agg(F.count(F.lit(1)).alias("sources"))
    return (sources.join(texts, "dest", "left")
            .select("dest", F.coalesce(F.col("texts"), F.array().cast("array<string>")).alias("texts"),
                    "sources"))


# ---------------------------------------------------------------------------
# SQL statements (DuckDB) of what each query returns; the tests compare with them.
# Tables are registered as views: captures, public_suffixes.
# ---------------------------------------------------------------------------

HOST_SQL_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"

#: CTEs: ``rules`` (ICANN section), ``host_domain(host, domain)`` over the
#: hosts of a ``hosts(host)`` CTE the caller defines first.
DOMAIN_SQL_CTES = r"""
bounds AS (
  SELECT min(line_no) FILTER (WHERE contains(line, '===BEGIN ICANN DOMAINS===')) AS ib,
         min(line_no) FILTER (WHERE contains(line, '===END ICANN DOMAINS===')) AS ie
  FROM public_suffixes),
rules AS (
  SELECT regexp_replace(trim(line), '^!', '') AS rkey,
         bool_or(NOT starts_with(trim(line), '!')) AS is_rule,
         bool_or(starts_with(trim(line), '!')) AS is_exc
  FROM public_suffixes, bounds
  WHERE line_no > ib AND line_no < ie AND trim(line) <> '' AND NOT starts_with(trim(line), '//')
  GROUP BY 1),
labelled AS (SELECT host, string_split(host, '.') AS labels FROM hosts),
cand AS (
  SELECT host, labels, k,
         array_to_string(labels[len(labels) - k + 1:], '.') AS exact,
         CASE WHEN k = 1 THEN '*' ELSE '*.' || array_to_string(labels[len(labels) - k + 2:], '.') END AS wild
  FROM labelled, range(1, 128) t(k) WHERE k <= len(labels)),
matched AS (
  SELECT c.host, max(c.k) FILTER (WHERE r1.is_exc) AS exc_len,
         max(c.k) FILTER (WHERE r1.is_rule OR r2.is_rule) AS rule_len
  FROM cand c LEFT JOIN rules r1 ON r1.rkey = c.exact
              LEFT JOIN rules r2 ON r2.rkey = c.wild AND r2.is_rule
  GROUP BY c.host),
host_domain AS (
  SELECT l.host,
         CASE WHEN regexp_full_match(l.host, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                   OR starts_with(l.host, '[') THEN ''
              WHEN coalesce(m.exc_len - 1, m.rule_len) IS NULL OR coalesce(m.exc_len - 1, m.rule_len) < 1
                   OR len(l.labels) <= coalesce(m.exc_len - 1, m.rule_len) THEN ''
              ELSE array_to_string(l.labels[len(l.labels) - coalesce(m.exc_len - 1, m.rule_len):], '.') END AS domain
  FROM labelled l LEFT JOIN matched m ON m.host = l.host),
host_eff AS (SELECT host, domain, CASE WHEN domain = '' THEN host ELSE domain END AS eff FROM host_domain)
"""

URL_HOST_SQL = f"""
SELECT url, lower(regexp_extract(url, '{HOST_SQL_PATTERN}', 1)) AS host
FROM (SELECT DISTINCT url FROM captures WHERE url IS NOT NULL)
"""

URL_DOMAIN_SQL = f"""
WITH hosts AS (
  SELECT DISTINCT lower(regexp_extract(url, '{HOST_SQL_PATTERN}', 1)) AS host
  FROM captures WHERE url IS NOT NULL AND lower(regexp_extract(url, '{HOST_SQL_PATTERN}', 1)) <> ''),
{DOMAIN_SQL_CTES}
SELECT host, domain, eff AS effective_domain FROM host_eff
"""

_HTTP_SQL = r"regexp_full_match(dest, '(?i)https?://[^\n\r\x{85}\x{2028}\x{2029}]*')"

#: ``edges`` CTE: the link graph, after the host and domain CTEs.
LINK_GRAPH_CTES = f"""
WITH src AS (
  SELECT url AS src, lower(regexp_extract(url, '{HOST_SQL_PATTERN}', 1)) AS src_host, outlinks
  FROM captures WHERE errorMessage IS NULL AND url IS NOT NULL),
raw AS (
  SELECT DISTINCT s.src, s.src_host, o.url AS dest
  FROM src s, unnest(s.outlinks) AS u(o) WHERE s.src_host <> ''),
links AS (
  SELECT src, src_host, dest, lower(regexp_extract(dest, '{HOST_SQL_PATTERN}', 1)) AS dest_host
  FROM raw WHERE dest IS NOT NULL AND {_HTTP_SQL}),
hosts AS (SELECT dest_host AS host FROM links UNION
  SELECT lower(regexp_extract(url, '{HOST_SQL_PATTERN}', 1)) FROM captures WHERE url IS NOT NULL),
{DOMAIN_SQL_CTES},
edges AS (
  SELECT l.src, l.src_host, hs.eff AS src_domain, l.dest, l.dest_host, hd.eff AS dest_domain
  FROM links l JOIN host_eff hs ON hs.host = l.src_host JOIN host_eff hd ON hd.host = l.dest_host
  WHERE l.dest_host <> '' AND l.src_host <> l.dest_host AND hs.eff <> hd.eff)
"""

PARSED_CAPTURES_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT url, digest FROM captures WHERE errorMessage IS NULL AND url IS NOT NULL),
ph AS (SELECT url, digest, lower(regexp_extract(url, '{HOST_SQL_PATTERN}', 1)) AS host FROM pairs),
hosts AS (SELECT DISTINCT host FROM ph WHERE host <> ''),
{DOMAIN_SQL_CTES}
SELECT ph.url, ph.digest, ph.host, h.eff AS domain FROM ph JOIN host_eff h ON h.host = ph.host
"""

LINK_GRAPH_SQL = LINK_GRAPH_CTES + "SELECT * FROM edges"

PAGE_INLINK_COUNTS_SQL = LINK_GRAPH_CTES + "SELECT dest AS url, count(*) AS num FROM edges GROUP BY dest"

DOMAIN_INLINK_COUNTS_SQL = LINK_GRAPH_CTES + (
    "SELECT dest_domain AS domain, count(DISTINCT src_domain) AS num FROM edges GROUP BY dest_domain")

INLINK_COUNTS_SQL = LINK_GRAPH_CTES + """
SELECT 'page' AS kind, dest AS name, count(*) AS num FROM edges GROUP BY dest
UNION ALL
SELECT 'domain', dest_domain, count(DISTINCT src_domain) FROM edges GROUP BY dest_domain
"""

TOP_LINKED_PAGES_SQL = LINK_GRAPH_CTES + """
SELECT CAST(row_number() OVER (ORDER BY num DESC, url) AS INTEGER) AS rank, url, num
FROM (SELECT dest AS url, count(*) AS num FROM edges GROUP BY dest)
ORDER BY num DESC, url LIMIT 100
"""

TOP_LINKED_DOMAINS_SQL = LINK_GRAPH_CTES + """
SELECT CAST(row_number() OVER (ORDER BY num DESC, domain) AS INTEGER) AS rank, domain, num
FROM (SELECT dest_domain AS domain, count(DISTINCT src_domain) AS num FROM edges GROUP BY dest_domain)
ORDER BY num DESC, domain LIMIT 100
"""

DOMAIN_LINK_PAIRS_SQL = LINK_GRAPH_CTES + """
SELECT src_domain, dest_domain, count(*) AS links, count(DISTINCT src) AS pages,
       count(DISTINCT dest) AS targets
FROM edges GROUP BY src_domain, dest_domain
"""

RECIPROCAL_DOMAIN_LINKS_SQL = LINK_GRAPH_CTES + """,
pairs AS (SELECT src_domain, dest_domain, count(*) AS links FROM edges GROUP BY 1, 2)
SELECT a.src_domain AS domain_a, a.dest_domain AS domain_b, a.links AS links_ab, b.links AS links_ba
FROM pairs a JOIN pairs b ON a.src_domain = b.dest_domain AND a.dest_domain = b.src_domain
WHERE a.src_domain < a.dest_domain
"""

PAGE_OUTLINK_COUNTS_SQL = LINK_GRAPH_CTES + """
SELECT src AS url, count(DISTINCT dest) AS links, count(DISTINCT dest_domain) AS domains
FROM edges GROUP BY src
"""

UNCRAWLED_LINK_TARGETS_SQL = LINK_GRAPH_CTES + """
SELECT dest AS url, count(*) AS num FROM edges
WHERE dest NOT IN (SELECT url FROM captures WHERE url IS NOT NULL)
GROUP BY dest
"""

HOST_LINK_GRAPH_SQL = LINK_GRAPH_CTES + """
SELECT src_host, dest_host, count(*) AS links, count(DISTINCT src) AS pages
FROM edges GROUP BY src_host, dest_host
"""

HOST_INLINK_COUNTS_SQL = LINK_GRAPH_CTES + """
SELECT dest_host AS host, count(DISTINCT src_host) AS hosts, count(DISTINCT src) AS pages
FROM edges GROUP BY dest_host
"""

ANCHOR_TEXT_BY_TARGET_SQL = f"""
WITH src AS (
  SELECT url AS src, lower(regexp_extract(url, '{HOST_SQL_PATTERN}', 1)) AS src_host, outlinks
  FROM captures WHERE errorMessage IS NULL AND url IS NOT NULL),
raw AS (
  SELECT s.src, s.src_host, o.url AS dest,
         regexp_replace(o.text, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g') AS text
  FROM src s, unnest(s.outlinks) AS u(o) WHERE s.src_host <> ''),
links AS (
  SELECT src, src_host, dest, text, lower(regexp_extract(dest, '{HOST_SQL_PATTERN}', 1)) AS dest_host
  FROM raw WHERE dest IS NOT NULL AND {_HTTP_SQL}),
hosts AS (SELECT dest_host AS host FROM links UNION
  SELECT lower(regexp_extract(url, '{HOST_SQL_PATTERN}', 1)) FROM captures WHERE url IS NOT NULL),
{DOMAIN_SQL_CTES},
rows AS (
  SELECT l.src, l.dest, l.text
  FROM links l JOIN host_eff hs ON hs.host = l.src_host JOIN host_eff hd ON hd.host = l.dest_host
  WHERE l.dest_host <> '' AND l.src_host <> l.dest_host AND hs.eff <> hd.eff)
SELECT dest,
       coalesce(list_sort(list_distinct(list(text) FILTER (WHERE text IS NOT NULL AND text <> ''))),
                []::VARCHAR[]) AS texts,
       count(DISTINCT src) AS sources
FROM rows GROUP BY dest
"""
