"""Column functions and per-record helpers: URLs and hosts, suffix-rule domains,
text tokens, and the WARC/ARC and HTML readers that archive parsing calls."""
