"""Hostile records: none may hang or end a parsing job, or hide other records. All input is made up."""

from __future__ import annotations

import gzip

import pytest
from crawlgraph.sources import archives as ar


def _response(name: str, body: bytes, headers: str = "Content-Type: text/html", length: int | None = None) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    head = (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://{name}.test/\r\n"
            f"WARC-Date: 2010-01-01T00:00:00Z\r\nContent-Length: {len(block) if length is None else length}\r\n\r\n")
    return gzip.compress(head.encode() + block + b"\r\n\r\n")


def test_each_intact_record_of_a_damaged_archive_is_read(spark):
    damaged = bytearray(_response("damaged", b"<p>" + bytes(range(256)) * 8))
    damaged[len(damaged) // 2] ^= 0xFF
    members = [_response("chunked", b"-4\r\nabcd", "Content-Type: text/html\r\nTransfer-Encoding: chunked"),
               bytes(damaged), bytes(damaged),
               _response("negative", b"x", length=-5),
               _response("charset", b"<p>text</p>", "Content-Type: text/html; charset=idna"),
               _response("cut", b"<p>whole</p>")[:-4]]
    files = spark.createDataFrame([("hdfs://a/collections/c/warcs/x.warc.gz", bytearray(b"".join(members)))],
                                  "path string, content binary")
    records = ar.archive_record_rows(files).cache()
    complete = {r.url: r.offset for r in ar.archive_records(records).collect()}
    assert set(complete) == {"http://chunked.test/", "http://charset.test/", "http://cut.test/"}
    assert complete["http://charset.test/"] == sum(map(len, members[:4]))
    errors = sorted((r.offset, r.url) for r in ar.parse_errors(records).collect())
    assert [url for _, url in errors] == [f"http://{n}.test/" for n in ("damaged", "damaged", "negative", "cut")]
    texts = {r.url: r.content for r in ar.extract_text(records).collect()}
    assert texts["http://charset.test/"] == "text" and texts["http://cut.test/"] == "whole"
