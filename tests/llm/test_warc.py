"""WARC tests. All archives are synthetic, and some are intentionally corrupt."""

import base64
import gzip
import hashlib
import json

from tests.llm.corpus import with_conflicting_columns
from tests.support.builders import frame
from tests.support.compare import assert_rows_equal, to_row_tuples
from walkmatch.llm import warc
from walkmatch.llm.derivatives import build_derivatives, derive_records
from walkmatch.llm.responses import parse_page

PAGE_HTML = """<html><head><title>Caf&eacute;</title><meta name=author content="A > B">
<script>"<p>no</p>"</script></head><body><!-- <a href=no> --><p>Un  <b>caf</b>é
<p><A HREF='/x?a=1&amp;b'>suite</a><img src=i.png> 1 < 2</body>"""
EXPECTED_TEXT = "Un café\nsuite 1 < 2"


def sha1(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def record(
    name: str, block: bytes, warc_type: str = "response", more: str = ""
) -> bytes:
    headers = f"""WARC/1.0\r\nwarc-type: {warc_type}\r\nWARC-Record-ID: <urn:test:{name}>\r
WARC-Date: 2020-02-02T00:00:00Z\r\nWARC-Target-URI: http://example.org/{name}\r
WARC-Block-Digest: {sha1(block)}\r\n{more}Content-Length: {len(block)}\r\n\r\n"""
    return headers.encode() + block + b"\r\n\r\n"


def response(payload: bytes, content_type: str = "text/html", more: str = "") -> bytes:
    return (
        f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\n{more}\r\n".encode()
        + payload
    )


def parsed(spark, **contents: bytes | None):
    archives = frame(spark, "path string, content binary", list(contents.items()))
    return warc.parse_warc(with_conflicting_columns(archives, "headers"))


def index_by_source_record(derived, warc_type: str) -> dict[str, tuple[dict, bytes]]:
    rows = [
        (dict(warc.parse_header_fields(h)), b)
        for h, b in to_row_tuples(derived.select("headers", "block"))
    ]
    return {
        h["WARC-Refers-To"][10:-1]: (h, block)
        for h, block in rows
        if h["WARC-Type"] == warc_type
    }


def test_records_round_trip_byte_for_byte(spark, tmp_path):
    blocks = [b"", bytes(range(256)) * 20_000, b"\r\n\r\n" + record("inner", b"x")]
    members = [record(str(i), block, "resource") for i, block in enumerate(blocks)]
    records = parsed(spark, a=b"".join(map(gzip.compress, members)), b=b"", c=None)
    offsets = [sum(map(len, members[:i])) for i in range(3)]
    assert_rows_equal(records.select("offset", "block"), zip(offsets, blocks))
    warc.write_warc(records.coalesce(1), str(tmp_path / "out"))
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert gzip.decompress(part_file.read_bytes()) == b"".join(members)
    reloaded = warc.read_warc(spark, str(tmp_path / "out")).drop("file")
    assert_rows_equal(reloaded, to_row_tuples(records.drop("file")))


def test_parser_reports_corrupt_records_and_continues(spark):
    valid_record = record("a", b"abc")
    records = parsed(
        spark,
        junk=b"junk\nmore\n"
        + valid_record
        + valid_record.replace(b"Content-Length: 3", b"X: y")
        + valid_record,
        cut=valid_record[:-5],
        packed=gzip.compress(valid_record)[:40],
    )
    errors = records.selectExpr("file", "substring_index(error, ':', 1)")
    junk_errors = [
        "not a record",
        None,
        "no valid Content-Length",
        "not a record",
        None,
    ]
    truncation_errors = [
        ("cut", "cut off 1 bytes before its end"),
        ("packed", "broken compression"),
    ]
    assert_rows_equal(
        errors, [("junk", error) for error in junk_errors] + truncation_errors
    )
    assert derive_records(records).where("error IS NOT NULL").count() == 5


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark):
    block = response(PAGE_HTML.encode(), more="Set-Cookie: a\r\nSet-Cookie: b\r\n")
    source = record(
        "a", block, more="WARC-Payload-Digest: sha1:WRONG\r\nX-Note: one\r\n two\r\n"
    )
    records = parsed(spark, file=record("q", b"GET /", "request") + source)
    derived = derive_records(with_conflicting_columns(records))
    (wat, metadata), (wet, text) = (
        index_by_source_record(derived, t)["a"] for t in ("metadata", "conversion")
    )
    assert derived.count() == 2 and text.decode() == EXPECTED_TEXT
    assert wat["WARC-Concurrent-To"] == wet["WARC-Record-ID"] != wat["WARC-Record-ID"]
    for headers, content in ((wat, metadata), (wet, text)):
        assert headers["WARC-Target-URI"] == "http://example.org/a"
        assert headers["WARC-Source-Block-Digest"] == sha1(block)
        assert headers["WARC-Block-Digest"] == sha1(content)
    envelope = json.loads(metadata)["Envelope"]
    assert ["X-Note", "one two"] in envelope["WARC-Header-Metadata"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert (
        envelope["Payload-Metadata"]["Block-Digest-Valid"]
        and not http["Entity-Digest-Valid"]
    )
    assert http["Headers"][1:] == [["Set-Cookie", "a"], ["Set-Cookie", "b"]]
    assert http["HTML-Metadata"] == {
        "Title": "Café",
        "Metas": [{"name": "author", "content": "A > B"}],
        "Links": [
            {"path": "A@/href", "url": "/x?a=1&b"},
            {"path": "IMG@/src", "url": "i.png"},
        ],
    }
    assert_rows_equal(
        derive_records(records.union(records)), to_row_tuples(derived) * 2
    )


def test_build_derivatives_extracts_text_across_payload_encodings(spark, tmp_path):
    compressed = gzip.compress(PAGE_HTML.encode())
    chunks = b"".join(
        b"%x\r\n%s\r\n" % (len(part), part)
        for part in (compressed[:9], compressed[9:], b"")
    )
    blocks = {
        "latin": response(PAGE_HTML.encode("latin-1"), "text/html; charset=ISO-8859-1"),
        "chunked": response(
            chunks, more="Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n"
        ),
        "plain": response(b"<p>\xff", "text/plain; charset=unheard-of"),
        "empty": response(b""),
        "image": response(b"\x89PNG", "image/png"),
        "broken": response(b"nonsense", more="Content-Encoding: gzip\r\n"),
    }
    archive = b"".join(record(name, block) for name, block in blocks.items())
    (tmp_path / "crawl.warc").write_bytes(archive)
    errors = build_derivatives(spark, str(tmp_path / "*.warc"), str(tmp_path / "out"))
    assert_rows_equal(errors.select("error"), [("broken gzip content",)])
    wat, wet = (
        index_by_source_record(
            warc.read_warc(spark, str(tmp_path / "out" / warc_type)), warc_type
        )
        for warc_type in ("metadata", "conversion")
    )
    assert set(wat) == set(blocks)
    texts = {name: block.decode() for name, (_, block) in wet.items()}
    assert texts == {
        "latin": EXPECTED_TEXT,
        "chunked": EXPECTED_TEXT,
        "plain": "<p>\ufffd",
        "empty": "",
    }


def test_null_fields_and_empty_tables(spark):
    rows = [{}, {"headers": "WARC/1.1\r\nWARC-Type: response"}]
    records = frame(spark, warc.RECORDS_SCHEMA, rows)
    assert_rows_equal(
        derive_records(records).select(warc.header("warc-type")), [("metadata",)]
    )
    assert derive_records(records.limit(0)).isEmpty() and parsed(spark).isEmpty()


def test_pathological_html_parses_in_linear_time():
    for fragment in ("<a ", "<!--", '<a b="', "<script>", "<a b='x\"", "<"):
        assert parse_page(f"start{fragment * 200_000}").text.startswith("start")
    assert parse_page(f"&#{'0' * 5000}65;&#{'9' * 5000};").text == "A\ufffd"
