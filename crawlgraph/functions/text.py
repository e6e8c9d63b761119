"""Text column functions: white-space trimming, tokens and truncation.

All are built-in Spark expressions (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode white space (ASCII controls 9-13 and 28-32, NEL, NBSP, the Zs/Zl/Zp
#: spaces). Written as an explicit class so Java and RE2 read it alike.
WS_CLASS = (r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

#: A token: a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim leading and trailing Unicode white space (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def tokens(c: Column | str) -> Column:
    """Lower-cased tokens of a text, in order (an empty array for null text).

    Runs are found first and lower-cased after, so lower-casing can never
    split or merge a token.
    """
    runs = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.transform(runs, lambda t: F.lower(t))


def truncate_chars(c: Column | str, max_chars: int) -> Column:
    """The first ``max_chars`` code points of a string (null stays null)."""
    return F.substring(_col(c), 1, max_chars)
