"""The collection over time: how long links lived, how phrases spread, and the web of a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlgraph.functions.suffixes import RuleIndex
from crawlgraph.functions.text import TOKEN_PATTERN, tokens
from crawlgraph.functions.urls import is_date14, url_host
from crawlgraph.operators import dedup as dd
from crawlgraph.operators import graph as g
from crawlgraph.operators import index as ix
from crawlgraph.operators import scoring as sc
from crawlgraph.operators.joins import join_unique

_VERSION = ["src", "version"]


def link_lifetimes(captures: DataFrame, rules: RuleIndex) -> DataFrame:
    """``src, dest, first_date, last_date, gone_date`` of every link between domains.

    A page is observed by each capture with a full date. Captures of the same url
    and digest have the same links, so a revisit shows those of its original; a
    capture without a digest has its own. Where no such capture has an outlink
    list, the links are unknown and nothing is observed. ``gone_date`` is the first
    observation of the page after the last one with the link, if there is any.
    """
    # Without a digest, equal lists of links are one version.
    version = F.coalesce(F.concat(F.lit("digest "), "digest"), F.concat(F.lit("links "), F.sha2(F.to_json("outlinks.url"), 256)))
    rows = captures.where(F.col("errorMessage").isNull() & (url_host("url") != "")).withColumn("version", version).where("version is not null")
    date = F.when(is_date14("date"), F.col("date"))
    seen = rows.select(F.col("url").alias("src"), "version", date.alias("date"), F.col("outlinks").isNotNull().alias("known"))
    versions = seen.groupBy(*_VERSION).agg(F.max("known").alias("known"), F.min("date").alias("first"), F.max("date").alias("last")).where(
        "known and first is not null").drop("known")
    links = g.link_rows(rows, rules, ("version",)).select(*_VERSION, "dest").distinct()
    lives = join_unique(links, versions, _VERSION).groupBy("src", "dest").agg(F.min("first").alias("first_date"), F.max("last").alias("date"))
    # A page can be captured very often: dates are put in order within a day, and then the days.
    dates = join_unique(seen.where("date is not null").select(*_VERSION, "date").distinct(), versions.select(*_VERSION), _VERSION).select(
        "src", "date", F.substring("date", 1, 8).alias("day")).distinct()
    days = dates.groupBy("src", "day").agg(F.min("date").alias("first")).select(
        "src", "day", F.lead("first").over(Window.partitionBy("src").orderBy("day")).alias("next_day"))
    following = dates.withColumn("next", F.lead("date").over(Window.partitionBy("src", "day").orderBy("date"))).join(days, ["src", "day"]).select(
        "src", "date", F.coalesce("next", "next_day").alias("gone_date"))
    return join_unique(lives, following, ["src", "date"]).select("src", "dest", "first_date", F.col("date").alias("last_date"), "gone_date")


def phrase_trends(dates: DataFrame, latest: DataFrame, phrases: list[str]) -> DataFrame:
    """``phrase, month, found, total``: the documents of each month that hold a phrase, and all of that month.

    ``dates`` and ``latest`` are the capture dates and newest documents of
    :mod:`crawlgraph.operators.dedup`. A document counts once in each month in
    which it was captured. Its terms and those of the phrase are compared, so case
    and punctuation don't matter; no document holds a phrase without terms.
    """
    phrases = list(dict.fromkeys(phrases))
    spaced = lambda text: F.concat(F.lit(" "), F.array_join(tokens(text), " "), F.lit(" "))
    # Texts are searched once for each digest; only the answers are joined.
    held = latest.select("digest", spaced("content").alias("terms")).select("digest", F.array(*(
        (F.size(tokens(F.lit(phrase))) > 0) & F.col("terms").contains(spaced(F.lit(phrase))) for phrase in phrases)).alias("held"))
    months = F.array_distinct(F.transform(F.filter("dates", is_date14), lambda date: F.substring(date, 1, 6)))
    documents = join_unique(dates.where("url is not null and digest is not null"), held, "digest").select(F.explode(months).alias("month"), "held")
    counts = documents.groupBy("month").agg(F.count(F.lit(1)).alias("total"), F.array(*(
        F.count(F.when(F.col("held")[i], 1)) for i in range(len(phrases)))).alias("counts"))
    each = F.arrays_zip(F.array(*map(F.lit, phrases)).alias("phrase"), F.col("counts").alias("found"))
    return counts.select("month", "total", F.explode(each).alias("row")).select("row.phrase", "month", "row.found", "total")


def snapshot_documents(captures: DataFrame, rules: RuleIndex, as_of: str, collection: str) -> DataFrame:
    """Index-ready documents of the collection as it stood at ``as_of`` (14 digits), one for each url.

    Every url shows its newest version up to then, of equal dates that with the
    greatest digest; a url whose version has no text is absent. Boosts follow the
    links of the shown versions alone. Captures without a full date, a url or a
    digest do not count.
    """
    counting = captures.where(is_date14("date") & (F.col("date") <= as_of)).where("url is not null and digest is not null")
    shown = counting.groupBy("url").agg(F.max(F.struct("date", "digest")).alias("newest")).select("url", "newest.digest")
    current = join_unique(counting, shown, ["url", "digest"])
    boosts = sc.capture_boost(sc.capture_inlink_counts_from_edges(g.parsed_captures(current, rules), g.link_graph(current, rules)))
    dates = join_unique(dd.capture_dates(counting), shown, ["url", "digest"])
    return ix.merge_documents(dd.dedup_captures(dates, dd.latest_documents(counting)), boosts, collection)


#: Phrases whose spread the trend job follows, and the moment that the snapshot job shows.
PHRASES = ("page not found", "About Valtoria", "хов сол")
AS_OF = "20110630235959"

# SQL statements (DuckDB) of what the queries return.

_DATE_SQL = "regexp_full_match(coalesce(date, ''), '[0-9]{14}')"

LINK_LIFETIMES_SQL = g.LINK_GRAPH_CTES + f""",
c AS (
  SELECT url AS src, coalesce('digest ' || digest, 'row ' || row_number() OVER ()) AS version, date, outlinks
  FROM captures WHERE errorMessage IS NULL AND regexp_extract(url, '{g.HOST_SQL_PATTERN}', 1) <> ''),
known AS (SELECT DISTINCT src, version FROM c WHERE outlinks IS NOT NULL),
seen AS (SELECT DISTINCT src, version, date FROM c JOIN known USING (src, version) WHERE {_DATE_SQL}),
has AS (SELECT DISTINCT src, version, o.url AS dest FROM c, unnest(c.outlinks) AS u(o)),
lives AS (
  SELECT src, dest, min(date) AS first_date, max(date) AS last_date
  FROM edges JOIN has USING (src, dest) JOIN seen USING (src, version) GROUP BY src, dest)
SELECT *, (SELECT min(date) FROM seen WHERE seen.src = lives.src AND seen.date > lives.last_date) AS gone_date FROM lives
"""


def _terms_sql(column: str) -> str:
    return f"' ' || array_to_string(list_transform(regexp_extract_all({column}, '{TOKEN_PATTERN}'), lambda x: lower(x)), ' ') || ' '"


PHRASE_TRENDS_SQL = dd.DEDUP_CTES + f""",
d AS (SELECT {_terms_sql('content')} AS terms, date AS dates FROM dedup WHERE url IS NOT NULL),
m AS (
  SELECT terms, unnest(list_distinct(list_transform(list_filter(dates, lambda x: regexp_full_match(x, '[0-9]{{14}}')), lambda x: x[:6]))) AS month
  FROM d),
p AS (SELECT phrase, {_terms_sql('phrase')} AS terms FROM (VALUES {", ".join(f"('{p}')" for p in PHRASES)}) v(phrase))
SELECT phrase, month, count(*) FILTER (contains(m.terms, p.terms)) AS found, count(*) AS total FROM m, p GROUP BY phrase, month
"""

BUILD_SNAPSHOT_SQL = f"""
WITH counting AS (SELECT * FROM captures WHERE url IS NOT NULL AND digest IS NOT NULL AND {_DATE_SQL} AND date <= '{AS_OF}'),
shown AS (SELECT DISTINCT ON (url) url, digest FROM counting ORDER BY url, date DESC, digest DESC),
present AS (SELECT counting.* FROM counting JOIN shown USING (url, digest)),
""" + sc.SCORING_CTES.lstrip().removeprefix("WITH").replace("FROM captures", "FROM present") + ",\n" + dd.DEDUP_CTE_BODY.replace(
    "FROM captures", "FROM counting") + """
SELECT d.*, coalesce(b.boost, 1.0) AS boost, 'harbor-city-web' AS collection
FROM dedup d JOIN shown USING (url, digest) LEFT JOIN (SELECT * FROM boost WHERE boost > 1) b USING (url, digest)
"""
