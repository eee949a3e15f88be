"""Derive metadata (WAT) and plain-text (WET) records from WARC response records."""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from walkmatch.llm import warc
from walkmatch.llm.responses import Page, Response, PayloadDecodeError, parse_page
from walkmatch.runtime import files
from walkmatch.runtime.scratch import store

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with an algorithm prefix."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _verify_digest(expected_digest: str | None, data: bytes) -> bool | None:
    """Check a hex or Base32 digest against ``data``. Return None if missing or unsupported."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    if value == actual.hex():
        return True
    return value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def _parse_response_page(response: Response) -> Page | None:
    """Parse an HTML or plain-text response into a page. Return None for other media types."""
    media_type = response.header("content-type").partition(";")[0].strip()
    if media_type in _HTML_TYPES or (
        not media_type and response.payload.lstrip()[:1] == b"<"
    ):
        return parse_page(response.text())
    return Page(response.text()) if media_type == "text/plain" else None


def _format_headers(
    record_type: str, content_type: str, block: bytes, fields: dict[str, str | None]
) -> str:
    fields = {
        "WARC-Type": record_type,
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value]
    return warc.CRLF.join(["WARC/1.1", *lines])


def _derive_from_response(
    file: str | None, offset: int | None, headers: str, block: bytes
) -> Iterator[tuple]:
    """Yield the records derived from one response as rows matching ``warc.RECORDS_SCHEMA``."""
    fields = warc.parse_header_fields(headers)
    source_headers = {name.lower(): value for name, value in reversed(fields)}
    response = Response.parse(block)
    error_message = None
    try:
        page = _parse_response_page(response)
    except PayloadDecodeError as error:
        page, error_message = None, str(error)
    block_digest = source_headers.get("warc-block-digest")
    payload_digest = source_headers.get("warc-payload-digest")
    response_metadata = {
        "Status-Line": response.status_line,
        "Headers": response.headers,
        "Entity-Length": len(response.payload),
        "Entity-Digest": payload_digest or digest(response.payload),
        "Entity-Digest-Valid": _verify_digest(payload_digest, response.payload),
        "Entity-Error": error_message,
        "HTML-Metadata": page
        and {"Title": page.title, "Metas": page.metas, "Links": page.links},
    }
    payload_metadata = {
        "Block-Digest": block_digest or digest(block),
        "Block-Digest-Valid": _verify_digest(block_digest, block),
        "HTTP-Response-Metadata": response_metadata,
    }
    metadata = {
        "Container": {"Filename": file and file.rpartition("/")[2], "Offset": offset},
        "Envelope": {
            "WARC-Header-Metadata": fields,
            "Payload-Metadata": payload_metadata,
        },
    }
    contents = {
        "metadata": ("application/json", json.dumps(metadata, separators=(",", ":")))
    }
    if page:
        contents["conversion"] = ("text/plain; charset=utf-8", page.text)

    source_key = f"{source_headers.get('warc-record-id') or headers} {payload_metadata['Block-Digest']}"
    record_ids = {
        record_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type} {source_key}').urn}>"
        for record_type in contents
    }
    for record_type, (content_type, text) in contents.items():
        record_headers = {
            "WARC-Record-ID": record_ids[record_type],
            "WARC-Date": source_headers.get("warc-date"),
            "WARC-Target-URI": source_headers.get("warc-target-uri"),
            "WARC-Refers-To": source_headers.get("warc-record-id"),
            "WARC-Concurrent-To": (
                record_ids.get("conversion") if record_type == "metadata" else None
            ),
            "WARC-Truncated": (
                source_headers.get("warc-truncated")
                if record_type == "conversion"
                else None
            ),
            "WARC-Source-Block-Digest": payload_metadata["Block-Digest"],
            "WARC-Source-Payload-Digest": response_metadata["Entity-Digest"],
        }
        content = text.encode(errors="replace")
        yield file, offset, _format_headers(
            record_type, content_type, content, record_headers
        ), content, error_message


def derive_records(records: DataFrame) -> DataFrame:
    """Derive metadata and conversion records from responses in ``warc.RECORDS_SCHEMA`` format.

    Both reference the response in ``WARC-Refers-To`` and include its URI, date and digests along
    with their own digest. The metadata record also references the conversion record. It is JSON
    with all WARC and HTTP headers in order, the digest verification results, and the page's title,
    meta elements and links. The conversion record holds the full text of an HTML or plain-text
    payload, even if empty or very long. Record ids are derived deterministically from the
    response, so reruns and duplicate responses produce identical records.

    Other payloads produce only metadata, with ``error`` set if a text payload fails to decode.
    Rows that already have an error pass through, and other record types are skipped. A null block
    is treated as empty and missing headers are omitted. Empty input produces an empty result, and
    extra columns are ignored. No shuffle is required.
    """

    def derive_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for file, offset, headers, block, error in zip(
                *(c.to_pylist() for c in batch.columns)
            ):
                if error is None:
                    yield from _derive_from_response(
                        file, offset, headers, block or b""
                    )
                else:
                    yield file, offset, headers, None, error

    records_df = records.select(*warc.RECORDS_SCHEMA.names)
    filtered_df = records_df.where(
        warc.header("WARC-Type").ilike("response") | records_df["error"].isNotNull()
    )
    return filtered_df.mapInArrow(
        lambda batches: warc.to_record_batches(derive_rows(batches)),
        warc.RECORDS_SCHEMA,
    )


def build_derivatives(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Write records derived from the archives at ``location`` to new directories in ``output``.

    ``metadata`` and ``conversion`` contain gzipped WARC files. ``problems`` is a Parquet table
    with the file, offset and error of each decoding failure. Returns the ``problems`` table.
    """
    derived = store(derive_records(warc.read_warc(spark, location)))
    for record_type in ("metadata", "conversion"):
        records_df = derived.frame.where(warc.header("WARC-Type") == record_type)
        warc.write_warc(records_df, files.join_path(output, record_type))
    errors_df = derived.frame.where("error IS NOT NULL").select(
        "file", "offset", "error"
    )
    errors_df.write.parquet(files.join_path(output, "problems"))
    derived.release()
    return spark.read.parquet(files.join_path(output, "problems"))
