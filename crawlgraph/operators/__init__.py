"""DataFrame-to-DataFrame operators: link graph and counts, boosts, dedup,
documents and index, reports, graph algorithms, sketches, similarity and
skew-aware joins."""
