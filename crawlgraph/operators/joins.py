"""Join of many rows to a table with one row per key, whatever share of the rows a key holds.

A few keys (a site-wide error page's digest, a mirror farm, a large site's domain)
can hold a large share of all rows. Spark splits such keys at run time and sends
their one matching row to each part, but only where both sides of the join were
shuffled for it. Tables with one row per key mostly come out of an aggregation or
a window by that key and would be joined as they lie, unsplit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Graph nodes and urls with at least this many rows are handled apart from others.
HOT_ROWS = 1_000_000

#: At most this many of them are broadcast.
MAX_HOT_KEYS = 10_000


def join_unique(many: DataFrame, unique: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """``many.join(unique, key, how)`` for a ``unique`` side with one row per string key, safe for hot keys.

    ``how`` is ``inner`` or ``left``. Null keys never match, as in a plain join.
    """
    first = key if isinstance(key, str) else key[0]
    # An equal but computed key: Spark then shuffles this side again, and can split what lies across from it.
    return many.join(unique.withColumn(first, F.concat(first, F.lit(""))), key, how)
