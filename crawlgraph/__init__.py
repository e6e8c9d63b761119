"""crawlgraph: web-archive collection analytics on Apache Spark.

The library turns parsed captures of a web archive into the tables a search
index needs: the inter-domain link graph, page and domain inlink counts,
ranking boosts, a URL-agnostic content dedup and a sharded inverted index.
Every step is a ``DataFrame -> DataFrame`` function so Catalyst can plan the
whole build; I/O (archives, legacy JSON records, stage tables) stays at the
edges in :mod:`crawlgraph.sources` and :mod:`crawlgraph.plans`.
"""

__version__ = "0.1.0"
