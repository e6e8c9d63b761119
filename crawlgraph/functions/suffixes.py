"""Registrable domains under public-suffix rules, resolved with broadcast joins.

The rule file is fixed-size (it does not grow with the collection), so after a
size check it is broadcast and every host is resolved in place: for each
shape that rules have (how many labels, and which of them are ``*``), the
host's last labels are put in that shape and looked up in the rule table. No
shuffle of the (large) frame that carries the host is needed, and popular
hosts cause no skew.

Matching follows the usual algorithm: ``*`` matches any one label,
wherever it stands; a matching exception ``!x`` makes the suffix
``x`` without its leftmost label; otherwise the matching rule with most labels
is the suffix. The domain is the suffix plus one more label. IP hosts, hosts
that are themselves a suffix and hosts under no rule get ``''``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.functions.urls import is_ip_host
from crawlgraph.session import cut_lineage

#: Section markers of the rule file.
ICANN_BEGIN = "===BEGIN ICANN DOMAINS==="
ICANN_END = "===END ICANN DOMAINS==="
PRIVATE_BEGIN = "===BEGIN PRIVATE DOMAINS==="
PRIVATE_END = "===END PRIVATE DOMAINS==="

#: Rule tables up to this many rows are broadcast (the full public list has
#: about 10,000 rules).
MAX_BROADCAST_RULES = 1_000_000


def suffix_rules(lines: DataFrame, private: bool = False) -> DataFrame:
    """Rules of a suffix-list file given as ``(line_no, line)`` rows.

    Keeps trimmed lines that are neither blank nor ``//`` comments and lie in
    the ICANN section (plus the PRIVATE section when ``private``). Returns one
    row per rule key: ``rkey`` (the rule without ``!``), ``nlabels``,
    ``is_rule`` (plain or wildcard rule) and ``is_exception``.
    """
    trimmed = lines.select("line_no", F.trim("line").alias("rule"))
    bounds = lines.agg(
        F.min(F.when(F.col("line").contains(ICANN_BEGIN), F.col("line_no"))).alias("ib"),
        F.min(F.when(F.col("line").contains(ICANN_END), F.col("line_no"))).alias("ie"),
        F.min(F.when(F.col("line").contains(PRIVATE_BEGIN), F.col("line_no"))).alias("pb"),
        F.min(F.when(F.col("line").contains(PRIVATE_END), F.col("line_no"))).alias("pe"),
    )
    in_icann = (F.col("line_no") > F.col("ib")) & (F.col("line_no") < F.col("ie"))
    in_private = (F.col("line_no") > F.col("pb")) & (F.col("line_no") < F.col("pe"))
    section = (in_icann | in_private) if private else in_icann
    # The bounds are a single row, so this cross join only appends four columns.
    rules = (trimmed.crossJoin(F.broadcast(bounds))
             .where(section & (F.col("rule") != "") & ~F.col("rule").startswith("//"))
             .select(F.col("rule").startswith("!").alias("exc"),
                     F.regexp_replace("rule", "^!", "").alias("rkey")))
    return (rules.groupBy("rkey")
            .agg(F.max(~F.col("exc")).alias("is_rule"), F.max("exc").alias("is_exception"))
            .withColumn("nlabels", F.size(F.split("rkey", r"\.", -1))))


@dataclass(frozen=True)
class RuleIndex:
    """A rule table prepared for host lookups: the (maybe broadcast) keys, and
    the shapes its rules have. A shape says for each label whether it is ``*``."""

    keys: DataFrame
    shapes: tuple[tuple[bool, ...], ...]


def prepare_rules(rules: DataFrame) -> RuleIndex:
    """Check the rule table's size and make it a broadcast lookup table.

    The parsed rules are checkpointed once (in the shared checkpoint folder),
    so every lookup join reads the same small stored table instead of
    re-reading and re-parsing the file. Only when its row count is proven at
    most ``MAX_BROADCAST_RULES`` is it broadcast; a larger table is joined by
    shuffle.
    """
    stars = F.transform(F.split("rkey", r"\.", -1), lambda label: label == "*")
    # A rule file is small by nature: store it once, then one aggregate gives
    # both the size check and the few shapes.
    stored = cut_lineage(rules.select("rkey", "is_rule", "is_exception", stars.alias("stars")).coalesce(1))
    shapes = stored.groupBy("stars").count().collect()
    lookup = stored.drop("stars")
    if sum(row["count"] for row in shapes) <= MAX_BROADCAST_RULES:
        lookup = F.broadcast(lookup)
    return RuleIndex(keys=lookup, shapes=tuple(sorted(tuple(row["stars"]) for row in shapes)))


def _last_labels(host: Column, k: int | Column) -> Column:
    labels = F.split(host, r"\.", -1)
    kk = F.lit(k) if isinstance(k, int) else k
    return F.array_join(F.slice(labels, -kk, kk), ".")


def _rule_of_shape(host: Column, shape: tuple[bool, ...]) -> Column:
    """The rule of this shape that matches a host: its last labels, some replaced by ``*``."""
    labels = F.split(host, r"\.", -1)
    parts = [F.lit("*") if star else F.get(labels, F.size(labels) - F.lit(len(shape) - i))
             for i, star in enumerate(shape)]
    return F.when(F.size(labels) >= len(shape), F.concat_ws(".", *parts))


def with_domain(df: DataFrame, host_col: str, out_col: str, rules: RuleIndex,
                effective: bool = True) -> DataFrame:
    """Add ``out_col``: the registrable domain of ``host_col``.

    With ``effective`` the host itself is used when there is no registrable
    domain (IPs, unknown suffixes, bare suffixes); otherwise that case gives
    ``''``. Runs as broadcast hash joins against the rule keys.
    """
    host = F.col(host_col)
    nlab = F.size(F.split(host, r"\.", -1))
    tag = f"__{out_col}"
    none = F.lit(None).cast("int")
    out, rule_terms, exc_terms = df, [none, none], [none, none]
    for number, shape in enumerate(rules.shapes):
        # Every probe joins the very same broadcast table, so Spark can reuse
        # one broadcast for all of them; columns are told apart by alias.
        key = f"{tag}_{number}"
        out = out.withColumn(key, _rule_of_shape(host, shape))
        out = (out.join(rules.keys.alias(key), F.col(key) == F.col(f"{key}.rkey"), "left")
               .select(*[F.col(c) for c in out.columns],
                       F.col(f"{key}.is_rule").alias(f"{key}_r"), F.col(f"{key}.is_exception").alias(f"{key}_x")))
        rule_terms.append(F.when(F.col(f"{key}_r"), F.lit(len(shape))))
        exc_terms.append(F.when(F.col(f"{key}_x"), F.lit(len(shape))))
    suffix_len = F.coalesce(F.greatest(*exc_terms) - 1, F.greatest(*rule_terms))
    domain = (F.when(host.isNull(), F.lit(None))
              .when(is_ip_host(host) | suffix_len.isNull() | (suffix_len < 1) | (nlab <= suffix_len), F.lit(""))
              .otherwise(_last_labels(host, suffix_len + 1)))
    if effective:
        domain = F.when(domain == "", host).otherwise(domain)
    helper_cols = [c for c in out.columns if c.startswith(tag + "_")]
    return out.withColumn(out_col, domain).drop(*helper_cols)


def resolve_rules(lines: DataFrame, private: bool = False) -> RuleIndex:
    """Parse a rule file and prepare it for lookups in one call."""
    return prepare_rules(suffix_rules(lines, private=private))


__all__ = ["suffix_rules", "prepare_rules", "resolve_rules", "with_domain", "RuleIndex",
           "MAX_BROADCAST_RULES"]
