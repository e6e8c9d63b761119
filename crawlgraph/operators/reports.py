"""Collection reports over parsed captures: volumes, time, types and data quality.

All are single-pass aggregations; exact distinct counts are written as
two-level aggregations (distinct on the finer key first) so every shuffle moves
partially aggregated rows and hot keys (a large site, a busy month) are
reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlgraph.functions.suffixes import RuleIndex, with_domain
from crawlgraph.functions.text import WS_CLASS, strip_ws
from crawlgraph.functions.urls import END, is_date14, media_type, non_empty, url_host
from crawlgraph.operators.graph import DOMAIN_SQL_CTES, HOST_SQL_PATTERN, PAGE_INLINK_COUNTS_SQL
from crawlgraph.operators.joins import HOT_ROWS, MAX_HOT_KEYS
from crawlgraph.session import cut_lineage, row_bound

#: Shape rules of ``validate_captures``, in report order.
VALIDATION_RULES = ("url_null", "url_no_host", "digest_null", "date_missing", "date_malformed",
                    "length_not_number", "code_not_status", "failed", "repeated")

#: Rules whose rows cannot be used by a build and go to quarantine.
QUARANTINE_RULES = ("url_null", "url_no_host", "digest_null")


def captures_with_domain(captures: DataFrame, rules: RuleIndex) -> DataFrame:
    """Captures whose url has a host, with its effective domain as ``domain``."""
    with_host = captures.withColumn("_host", url_host("url")).where(F.col("_host") != "")
    return with_domain(with_host, "_host", "domain", rules).drop("_host")


def domain_crawl_summary(captures: DataFrame, rules: RuleIndex) -> DataFrame:
    """Per domain: captures, distinct urls and digests, failures, revisits and date range."""
    rows = captures_with_domain(captures, rules)
    good_date = F.when(is_date14("date"), F.col("date"))
    return (rows.groupBy("domain")
            .agg(F.count(F.lit(1)).alias("captures"),
                 F.count_distinct("url").alias("urls"),
                 F.count_distinct("digest").alias("digests"),
                 F.count(F.when(F.col("errorMessage").isNotNull(), F.lit(1))).alias("failed"),
                 F.count(F.when(~non_empty("content"), F.lit(1))).alias("revisits"),
                 F.min(good_date).alias("first_date"),
                 F.max(good_date).alias("last_date")))


def monthly_capture_counts(captures: DataFrame) -> DataFrame:
    """Per capture month (yyyyMM): captures, distinct urls and digests, documents."""
    rows = captures.where(is_date14("date")).withColumn("month", F.substring("date", 1, 6))
    return (rows.groupBy("month")
            .agg(F.count(F.lit(1)).alias("captures"),
                 F.count_distinct("url").alias("urls"),
                 F.count_distinct("digest").alias("digests"),
                 F.count(F.when(non_empty("content"), F.lit(1))).alias("documents")))


def first_seen_urls(captures: DataFrame) -> DataFrame:
    """Per month, how many urls had their first capture in it."""
    firsts = (captures.where(F.col("url").isNotNull() & is_date14("date"))
              .groupBy("url").agg(F.min("date").alias("first")))
    return (firsts.groupBy(F.substring("first", 1, 6).alias("month"))
            .agg(F.count(F.lit(1)).alias("new_urls")))


def _changes_by_window(versions: DataFrame) -> DataFrame:
    """Digest changes per url with ``lag`` over a window partitioned by url."""
    w = Window.partitionBy("url").orderBy("date", "digest")
    return (versions.withColumn("prev", F.lag("digest").over(w))
            .groupBy("url")
            .agg(F.count(F.when(F.col("prev").isNotNull() & (F.col("prev") != F.col("digest")), F.lit(1)))
                 .alias("changes")))


def _changes_by_sorted_index(versions: DataFrame) -> DataFrame:
    """Digest changes per url without gathering a url in one task.

    A range partitioning on ``(url, date, digest)`` spreads even a single url
    over many tasks. The sorted rows are stored once (so every job sees the
    same partitions), numbered globally from per-partition counts (one row per
    partition reaches the driver), and each row is paired with the next by an
    equi-join on that number, whose keys are all distinct.
    """
    spark = versions.sparkSession
    ordered = (versions.repartitionByRange("url", "date", "digest")
               .withColumn("pid", F.spark_partition_id()))
    w = Window.partitionBy("pid").orderBy("url", "date", "digest")
    local = cut_lineage(ordered.withColumn("i", F.row_number().over(w)))
    sizes = sorted((r.pid, r.n) for r in local.groupBy("pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for pid, n in sizes:
        offsets.append((pid, total))
        total += n
    offset_df = F.broadcast(spark.createDataFrame(offsets, "pid int, offset long"))
    rows = local.join(offset_df, "pid").select("url", "digest", (F.col("offset") + F.col("i")).alias("g"))
    nxt = rows.select(F.col("url").alias("url2"), F.col("digest").alias("digest2"), (F.col("g") - 1).alias("g"))
    pairs = rows.join(nxt, "g").where((F.col("url") == F.col("url2")) & (F.col("digest") != F.col("digest2")))
    return pairs.groupBy("url").agg(F.count(F.lit(1)).alias("changes"))


def url_change_history(captures: DataFrame, hot_rows: int | None = HOT_ROWS) -> DataFrame:
    """Per url: distinct capture dates, content versions, date range and the
    number of digest changes between consecutive captures.

    Changes are counted over the url's distinct ``(date, digest)`` rows with a
    digest, in date order (digest order within a date). Most urls use a window
    partitioned by url; urls with at least ``hot_rows`` such rows (checked, and
    few by construction) are counted by a global sort instead, so one url never
    has to be ordered by a single task.
    """
    rows = captures.where(F.col("url").isNotNull() & is_date14("date")).select("url", "date", "digest")
    versions = rows.where(F.col("digest").isNotNull()).distinct()
    changes = None
    if hot_rows is not None:
        hot = (versions.groupBy("url").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= hot_rows)
               .select("url"))
        if row_bound(hot, MAX_HOT_KEYS) not in (None, 0):
            hot = F.broadcast(hot)
            changes = (_changes_by_window(versions.join(hot, "url", "left_anti"))
                       .unionByName(_changes_by_sorted_index(versions.join(hot, "url", "left_semi"))))
    if changes is None:
        changes = _changes_by_window(versions)
    summary = (rows.groupBy("url")
               .agg(F.count_distinct("date").alias("captures"), F.count_distinct("digest").alias("versions"),
                    F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    return (summary.join(changes, "url", "left")
            .select("url", "captures", "versions", "first_date", "last_date",
                    F.coalesce(F.col("changes"), F.lit(0)).cast("long").alias("changes")))


def media_type_summary(captures: DataFrame) -> DataFrame:
    """Per normalised media type: captures, documents, bytes and unusable lengths."""
    trimmed = strip_ws("length")
    good = F.coalesce(trimmed.rlike(r"^[0-9]+" + END), F.lit(False))
    length = F.when(good, trimmed.cast("decimal(38,0)"))
    return (captures.groupBy(media_type("type").alias("media_type"))
            .agg(F.count(F.lit(1)).alias("captures"),
                 F.count(F.when(non_empty("content"), F.lit(1))).alias("documents"),
                 F.coalesce(F.sum(length), F.lit(0)).cast("long").alias("bytes"),
                 F.count(F.when(~good, F.lit(1))).alias("bad_length")))


def status_code_summary(captures: DataFrame) -> DataFrame:
    """Per HTTP status code (verbatim, null its own group): captures and distinct urls."""
    return (captures.groupBy("code")
            .agg(F.count(F.lit(1)).alias("captures"), F.count_distinct("url").alias("urls")))


def parse_error_summary(captures: DataFrame) -> DataFrame:
    """Per exact error message: failed captures, distinct urls and rows still carrying text."""
    return (captures.where(F.col("errorMessage").isNotNull())
            .groupBy("errorMessage")
            .agg(F.count(F.lit(1)).alias("captures"), F.count_distinct("url").alias("urls"),
                 F.count(F.when(non_empty("content"), F.lit(1))).alias("with_content")))


def _rule_flags(captures: DataFrame) -> DataFrame:
    url, date, length, code = (F.col(c) for c in ("url", "date", "length", "code"))
    flags = {
        "url_null": url.isNull(),
        "url_no_host": url.isNotNull() & (url_host(url) == ""),
        "digest_null": F.col("digest").isNull(),
        "date_missing": ~non_empty(date),
        "date_malformed": non_empty(date) & ~is_date14(date),
        "length_not_number": length.isNotNull() & ~length.rlike(r"^[0-9]+" + END),
        "code_not_status": code.isNotNull() & ~code.rlike(r"^[0-9]{3}" + END),
        "failed": F.col("errorMessage").isNotNull(),
    }
    return captures.select("*", *[F.coalesce(c, F.lit(False)).alias(f"_r_{n}") for n, c in flags.items()])


def validate_captures(captures: DataFrame) -> DataFrame:
    """Rows matching each shape rule (all nine rules, zero included).

    ``repeated`` is rows minus distinct rows, from one ``groupBy`` on a row
    hash that also feeds the other counts.
    """
    # Identical rows are grouped by a SHA-256 of the whole row (not by the
    # row's text itself, which would shuffle every page); n is the
    # multiplicity, and every rule is a function of the row, so rule counts
    # are sums of n.
    row_hash = F.sha2(F.to_json(F.struct(*captures.columns)), 256)
    grouped = (_rule_flags(captures).withColumn("_h", row_hash)
               .groupBy("_h", *[f"_r_{r}" for r in VALIDATION_RULES[:-1]])
               .agg(F.count(F.lit(1)).alias("_n")))
    totals = grouped.agg(*[F.sum(F.when(F.col(f"_r_{r}"), F.col("_n")).otherwise(0)).alias(r)
                           for r in VALIDATION_RULES[:-1]],
                         (F.sum("_n") - F.count(F.lit(1))).alias("repeated"))
    stacked = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("rows"))
                                  for r in VALIDATION_RULES]))
    return totals.select(stacked.alias("s")).select("s.rule", F.coalesce("s.rows", F.lit(0)).alias("rows"))


def quarantined_captures(captures: DataFrame) -> DataFrame:
    """Rows a build cannot use (no url, no host, no digest), with the rules they break."""
    flagged = _rule_flags(captures)
    names = F.filter(F.array(*[F.when(F.col(f"_r_{r}"), F.lit(r)) for r in QUARANTINE_RULES]),
                     lambda x: x.isNotNull())
    return (flagged.withColumn("rules", names).where(F.size("rules") > 0)
            .select(*captures.columns, "rules"))


def soft_error_pages(captures: DataFrame) -> DataFrame:
    """Pages served as found (code 200) whose content was also served as not found (code 404).

    Per url and digest: on how many dates it was found, and under how many urls
    the same content came with code 404.
    """
    rows = captures.where(F.col("url").isNotNull() & F.col("digest").isNotNull())
    errors = rows.where(F.col("code") == "404").groupBy("digest").agg(F.count_distinct("url").alias("error_urls"))
    found = rows.where(F.col("code") == "200").groupBy("url", "digest").agg(F.count_distinct("date").alias("found"))
    return found.join(errors, "digest").select("url", "digest", "found", "error_urls")


def dead_link_targets(page_counts: DataFrame, captures: DataFrame) -> DataFrame:
    """Linked pages whose newest capture is an HTTP error, with the date when they were last found.

    Captures of one moment that disagree leave the page alive. Each url's captures are
    reduced before the shuffle, so a page captured very often costs no more than others.
    """
    error, found = F.col("code").rlike("^[45][0-9]{2}" + END), F.col("code").rlike("^2[0-9]{2}" + END)
    moments = (captures.where(F.col("url").isNotNull() & is_date14("date")).groupBy("url", "date")
               .agg(F.max("code").alias("code"), F.min(F.coalesce(error, F.lit(False))).alias("dead"),
                    F.max(F.when(found, F.col("date"))).alias("last_found")))
    pages = (moments.groupBy("url")
             .agg(F.max(F.struct("date", "code", "dead")).alias("newest"), F.max("last_found").alias("last_found"))
             .where("newest.dead").select("url", "newest.date", "newest.code", "last_found"))
    return pages.join(page_counts, "url").select("url", "date", "code", "last_found", "num")


# SQL statements (DuckDB) of what the queries return, over the ``captures`` and ``public_suffixes`` views.

_D14 = r"regexp_full_match(coalesce(date, ''), '[0-9]{14}')"

MONTHLY_CAPTURE_COUNTS_SQL = f"""
SELECT substr(date, 1, 6) AS month, count(*) AS captures, count(DISTINCT url) AS urls,
       count(DISTINCT digest) AS digests,
       count(*) FILTER (WHERE content IS NOT NULL AND content <> '') AS documents
FROM captures WHERE {_D14} GROUP BY 1
"""

FIRST_SEEN_URLS_SQL = f"""
SELECT substr(first, 1, 6) AS month, count(*) AS new_urls
FROM (SELECT url, min(date) AS first FROM captures WHERE url IS NOT NULL AND {_D14} GROUP BY url)
GROUP BY 1
"""

URL_CHANGE_HISTORY_SQL = f"""
WITH r AS (SELECT url, date, digest FROM captures WHERE url IS NOT NULL AND {_D14}),
v AS (SELECT DISTINCT url, date, digest FROM r WHERE digest IS NOT NULL),
c AS (SELECT url, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> digest) AS changes
      FROM (SELECT url, digest, lag(digest) OVER (PARTITION BY url ORDER BY date, digest) AS prev FROM v)
      GROUP BY url)
SELECT r.url, count(DISTINCT r.date) AS captures, count(DISTINCT r.digest) AS versions,
       min(r.date) AS first_date, max(r.date) AS last_date, coalesce(any_value(c.changes), 0) AS changes
FROM r LEFT JOIN c ON c.url = r.url GROUP BY r.url
"""

_TRIMMED_LENGTH_SQL = f"regexp_replace(length, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"

MEDIA_TYPE_SUMMARY_SQL = f"""
SELECT lower(trim(split_part(type, ';', 1))) AS media_type, count(*) AS captures,
       count(*) FILTER (WHERE content IS NOT NULL AND content <> '') AS documents,
       coalesce(sum(TRY_CAST({_TRIMMED_LENGTH_SQL} AS HUGEINT))
                FILTER (WHERE regexp_full_match({_TRIMMED_LENGTH_SQL}, '[0-9]+')), 0) AS bytes,
       count(*) FILTER (WHERE length IS NULL OR NOT regexp_full_match({_TRIMMED_LENGTH_SQL}, '[0-9]+'))
         AS bad_length
FROM captures GROUP BY 1
"""

STATUS_CODE_SUMMARY_SQL = """
SELECT code, count(*) AS captures, count(DISTINCT url) AS urls FROM captures GROUP BY code
"""

PARSE_ERROR_SUMMARY_SQL = """
SELECT errorMessage, count(*) AS captures, count(DISTINCT url) AS urls,
       count(*) FILTER (WHERE content IS NOT NULL AND content <> '') AS with_content
FROM captures WHERE errorMessage IS NOT NULL GROUP BY errorMessage
"""

VALIDATE_CAPTURES_SQL = r"""
WITH h AS (
  SELECT *, lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)', 1)) AS host
  FROM captures),
t AS (
  SELECT count(*) FILTER (WHERE url IS NULL) AS url_null,
         count(*) FILTER (WHERE url IS NOT NULL AND host = '') AS url_no_host,
         count(*) FILTER (WHERE digest IS NULL) AS digest_null,
         count(*) FILTER (WHERE date IS NULL OR date = '') AS date_missing,
         count(*) FILTER (WHERE date <> '' AND NOT regexp_full_match(date, '[0-9]{14}')) AS date_malformed,
         count(*) FILTER (WHERE length IS NOT NULL AND NOT regexp_full_match(length, '[0-9]+')) AS length_not_number,
         count(*) FILTER (WHERE code IS NOT NULL AND NOT regexp_full_match(code, '[0-9]{3}')) AS code_not_status,
         count(*) FILTER (WHERE errorMessage IS NOT NULL) AS failed,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM captures)) AS repeated
  FROM h)
SELECT rule, rows FROM t UNPIVOT (rows FOR rule IN (url_null, url_no_host, digest_null, date_missing,
  date_malformed, length_not_number, code_not_status, failed, repeated))
"""

SOFT_ERROR_PAGES_SQL = """
SELECT c.url, c.digest, count(DISTINCT c.date) AS found,
       (SELECT count(DISTINCT e.url) FROM captures e WHERE e.digest = c.digest AND e.code = '404') AS error_urls
FROM captures c
WHERE c.url IS NOT NULL AND c.code = '200'
  AND c.digest IN (SELECT digest FROM captures WHERE url IS NOT NULL AND digest IS NOT NULL AND code = '404')
GROUP BY c.url, c.digest
"""

DEAD_LINK_TARGETS_SQL = f"""
WITH inlinks AS ({PAGE_INLINK_COUNTS_SQL}),
dated AS (SELECT url, date, code FROM captures WHERE {_D14}),
newest AS (SELECT url, max(date) AS date FROM dated GROUP BY url)
SELECT n.url, n.date, max(d.code) AS code, any_value(f.last_found) AS last_found, any_value(i.num) AS num
FROM newest n JOIN dated d ON d.url = n.url AND d.date = n.date JOIN inlinks i ON i.url = n.url
LEFT JOIN (SELECT url, max(date) AS last_found FROM dated WHERE regexp_full_match(code, '2[0-9][0-9]') GROUP BY url) f
  ON f.url = n.url
GROUP BY n.url, n.date
HAVING bool_and(coalesce(regexp_full_match(d.code, '[45][0-9][0-9]'), false))
"""

DOMAIN_CRAWL_SUMMARY_SQL = f"""
WITH hc AS (SELECT *, lower(regexp_extract(url, '{HOST_SQL_PATTERN}', 1)) AS host FROM captures),
hosts AS (SELECT DISTINCT host FROM hc WHERE host <> ''),
{DOMAIN_SQL_CTES}
SELECT h.eff AS domain, count(*) AS captures, count(DISTINCT url) AS urls, count(DISTINCT digest) AS digests,
       count(*) FILTER (WHERE errorMessage IS NOT NULL) AS failed,
       count(*) FILTER (WHERE content IS NULL OR content = '') AS revisits,
       min(date) FILTER (WHERE {_D14}) AS first_date, max(date) FILTER (WHERE {_D14}) AS last_date
FROM hc JOIN host_eff h ON h.host = hc.host WHERE hc.host <> '' GROUP BY 1
"""
