"""Archive intake and WARC/ARC parsing on files built by the test.

Every record below is made up for the test: the sites, pages and bytes are
invented, and one member is cut short on purpose.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pytest
from crawlgraph import schemas
from crawlgraph.sources import archives as ar

HTML = (b'<!DOCTYPE html><html><head><title>A &amp; B\n page</title>'
        b'<meta name="Keywords" content="k1, k2"><meta name="description" content=" about  this ">'
        b'<base href="http://base.test/dir/"><script>var s = "</p>";</script><style>p{}</style></head>'
        b'<body><nav><a href="/">Home</a></nav><article><p>Main &eacute;text <a href="rel.html">'
        b'Rel\n link</a></p></article><footer><a href="mailto:x@y.test">Mail</a></footer>'
        b'<a href="//cdn.test/x">Scheme</a></body></html>')

LATIN = "<html><body><p>café</p><a href='b.html'>b</a></body></html>".encode("iso-8859-1")


def _warc(record_type, url, block, extra=None, date="2011-07-19T13:22:39Z"):
    headers = {"WARC-Type": record_type, "WARC-Date": date}
    if url:
        headers["WARC-Target-URI"] = url
    headers.update(extra or {})
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    head += f"Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode("utf-8") + block + b"\r\n\r\n")


def _http(body, ctype="text/html; charset=utf-8", status="200 OK", chunked=False):
    if chunked:
        body = b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in (body[:10], body[10:])) + b"0\r\n\r\n"
        extra = "Transfer-Encoding: chunked\r\n"
    else:
        extra = f"Content-Length: {len(body)}\r\n"
    return f"HTTP/1.1 {status}\r\nContent-Type: {ctype}\r\n{extra}\r\n".encode() + body


def _sha1(payload):
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


PLAIN = "abcdefghééxyz".encode("utf-8")   # the cap of 9 bytes splits the first é

MEMBERS = [
    _warc("warcinfo", None, b"software: test\r\n"),
    _warc("response", "http://site.test/page", _http(HTML), {"WARC-Payload-Digest": "sha1:PAGEDIGEST"}),
    _warc("response", "http://latin.test/", _http(LATIN, "text/html; charset=iso-8859-1", chunked=True)),
    _warc("revisit", "http://site.test/page", b"HTTP/1.1 304 Not Modified\r\n\r\n",
          {"WARC-Payload-Digest": "sha1:PAGEDIGEST"}, date="2012-01-02T03:04:05Z"),
    _warc("resource", "http://site.test/dump.txt", PLAIN, {"Content-Type": "text/plain"}),
    _warc("request", "http://site.test/page", b"GET /page HTTP/1.1\r\n\r\n"),
    _warc("response", "dns:site.test", b"20110719132239\nsite.test. 60 IN A 10.0.0.1\n",
          {"Content-Type": "text/dns"}),
]
NOISE = b"".join(hashlib.sha256(bytes([i])).digest() for i in range(200))   # does not compress
CUT = _warc("response", "http://cut.test/", _http(b"<html>" + NOISE + b"</html>"))
WARC_BYTES = b"".join(MEMBERS) + CUT[: len(CUT) // 2]
OFFSETS = [sum(len(m) for m in MEMBERS[:i]) for i in range(len(MEMBERS) + 1)]

ARC_DESC = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n\n"
ARC_HEAD = b"filedesc://x.arc 0.0.0.0 20090507143946 text/plain %d\n" % len(ARC_DESC) + ARC_DESC
ARC_BODY = _http(b"<html><title>Arc page</title><body>old text</body></html>")
ARC_BYTES = gzip.compress(ARC_HEAD) + gzip.compress(
    b"http://old.test/ 10.0.0.2 20090507151926 text/html %d\n" % len(ARC_BODY) + ARC_BODY + b"\n")


def _files(spark, extra=()):
    ts = datetime(2011, 7, 20, tzinfo=timezone.utc)
    rows = [("hdfs://nn/collections/c1/warcs/a.warc.gz", ts, len(WARC_BYTES), WARC_BYTES),
            ("hdfs://nn/collections/c1/incoming/b.arc.gz", ts, len(ARC_BYTES), ARC_BYTES),
            ("hdfs://nn/collections/c1/incoming/a.warc.gz", ts, 3, b"bad"),
            ("hdfs://nn/collections/c1/incoming/a.warc.gz.open", ts, 3, b"tmp"),
            ("hdfs://nn/collections/c1/incoming/MANIFEST.txt", ts, 3, b"txt"), *extra]
    return spark.createDataFrame(rows, schemas.ARCHIVE_FILE)


@pytest.fixture(scope="module")
def records(spark):
    files = _files(spark)
    return ar.archive_record_rows(ar.accepted_files(files), text_max_bytes=9).cache()


def test_intake_first_delivery_wins(spark):
    got = sorted(tuple(r) for r in ar.ingest_new_archives(_files(spark)).collect())
    assert got == [("c1", "a.warc.gz", "known", "hdfs://nn/collections/c1/warcs/a.warc.gz", len(WARC_BYTES)),
                   ("c1", "b.arc.gz", "new", "hdfs://nn/collections/c1/incoming/b.arc.gz", len(ARC_BYTES))]
    inv = ar.archive_inventory(_files(spark)).collect()[0]
    assert (inv.archives, inv.new_archives, inv.redelivered, inv.other_files) == (2, 1, 1, 2)
    assert inv.bytes == len(WARC_BYTES) + len(ARC_BYTES)


def test_record_headers_and_offsets(records):
    rows = {(r.file_name, r.offset): r for r in ar.archive_records(records).collect()}
    warc = {off: rows[("a.warc.gz", off)] for off in OFFSETS[:-1]}
    assert [warc[o].record_type for o in OFFSETS[:-1]] == [
        "warcinfo", "response", "response", "revisit", "resource", "request", "response"]
    page = warc[OFFSETS[1]]
    assert (page.url, page.date, page.digest, page.code) == (
        "http://site.test/page", "20110719132239", "sha1:PAGEDIGEST", "200")
    assert page.type == "text/html; charset=utf-8"
    assert warc[OFFSETS[2]].digest is None          # no header: never computed here
    assert warc[OFFSETS[3]].date == "20120102030405" and warc[OFFSETS[3]].code == "304"
    assert warc[OFFSETS[4]].type == "text/plain" and warc[OFFSETS[4]].code is None
    arc = sorted((r.offset, r.record_type, r.date) for k, r in rows.items() if k[0] == "b.arc.gz")
    assert arc == [(0, "filedesc", "20090507143946"), (len(gzip.compress(ARC_HEAD)), "response", "20090507151926")]


def test_cut_record_is_an_error_row(records):
    errs = ar.parse_errors(records).collect()
    assert [(e.file_name, e.offset, e.url) for e in errs] == [("a.warc.gz", OFFSETS[-1], "http://cut.test/")]
    assert errs[0].errorMessage


def test_text_metadata_and_main_text(records):
    text = {r.offset: r for r in ar.extract_text(records).collect() if r.file_name == "a.warc.gz"}
    page = text[OFFSETS[1]]
    assert page.title == "A & B page"
    assert (page.keywords, page.description) == ("k1, k2", "about this")
    assert "Main étext" in page.content and "var s" not in page.content and "p{}" not in page.content
    assert "café" in text[OFFSETS[2]].content           # ISO-8859-1, chunked
    main = {r.offset: r.boiled for r in ar.extract_main_text(records).collect() if r.file_name == "a.warc.gz"}
    assert main[OFFSETS[1]] == "Main étext Rel link"
    assert "Home" not in main[OFFSETS[1]]


def test_outlinks_resolve_against_base(records):
    links = [(r.pos, r.url, r.text) for r in ar.extract_outlinks(records).orderBy("pos").collect()
             if r.offset == OFFSETS[1]]
    assert links == [(0, "http://base.test/", "Home"), (1, "http://base.test/dir/rel.html", "Rel link"),
                     (2, "mailto:x@y.test", "Mail"), (3, "http://cdn.test/x", "Scheme")]
    latin = [r.url for r in ar.extract_outlinks(records).collect() if r.offset == OFFSETS[2]]
    assert latin == ["http://latin.test/b.html"]


def test_plain_text_cap_and_digests(records):
    lim = {r.offset: r for r in ar.limit_payload(records).collect()}
    assert (lim[OFFSETS[4]].payload_bytes, lim[OFFSETS[4]].kept_bytes) == (len(PLAIN), 9)
    parsed = ar.parsed_captures_of(records).collect()
    by_url = {}
    for r in parsed:
        by_url.setdefault(r.url, []).append(r)
    assert by_url["http://site.test/dump.txt"][0].content == "abcdefgh"   # split character dropped
    latin = by_url["http://latin.test/"][0]
    assert latin.digest == _sha1(LATIN)          # computed over the de-chunked body
    revisit = [r for r in by_url["http://site.test/page"] if r.date == "20120102030405"][0]
    assert revisit.content is None and revisit.digest == "sha1:PAGEDIGEST"
    assert "http://cut.test/" in by_url and by_url["http://cut.test/"][0].errorMessage
    assert "dns:site.test" in by_url and by_url["dns:site.test"][0].content is None
    assert not any(r.url and r.url.startswith("filedesc") for r in parsed)
    # Five complete WARC fetches, the cut record and the ARC response.
    assert len(parsed) == 7


def test_archive_folder_reader_and_stream(spark, scratch_dir):
    import os
    folder = os.path.join(scratch_dir, "collections", "c1", "warcs")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.warc.gz"), "wb") as fh:
        fh.write(WARC_BYTES)
    with open(os.path.join(folder, "notes.txt"), "wb") as fh:
        fh.write(b"not an archive")
    files = ar.read_archive_dir(spark, os.path.join(scratch_dir, "collections"))
    assert [r.length for r in files.collect()] == [len(WARC_BYTES)]
    recs = ar.archive_record_rows(files, text_max_bytes=9)
    assert ar.archive_records(recs).count() == len(MEMBERS)
    seen = []
    stream = ar.archive_file_stream(spark, os.path.join(scratch_dir, "collections"))
    (stream.writeStream.foreachBatch(lambda df, _id: seen.extend(r.path for r in df.select("path").collect()))
     .option("checkpointLocation", os.path.join(scratch_dir, "ck")).trigger(availableNow=True)
     .start().awaitTermination())
    assert len(seen) == 1 and seen[0].endswith("a.warc.gz")
