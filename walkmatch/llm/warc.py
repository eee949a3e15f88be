"""Read and write web archives in the WARC format (ISO 28500).

Each record is a ``RECORDS_SCHEMA`` row with its source file and offset, its raw ``headers``
including the version line, and its content ``block``. Unparseable data produces rows with an
``error``.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

_RECORDS_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.string(),
        "block": pa.binary(),
        "error": pa.string(),
    }
)
RECORDS_SCHEMA = from_arrow_schema(_RECORDS_ARROW_SCHEMA)

CRLF = "\r\n"

_BATCH_BYTES = 4 << 20
_READ_BYTES = 1 << 20
_VERSION_PATTERN = re.compile(rb"WARC/\d+\.\d+\r?\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r?\n", re.IGNORECASE
)


def header(name: str) -> Column:
    """Extract the value of a record's first ``name`` header, ignoring case, or null if absent."""
    pattern = rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)"
    return F.nullif(F.rtrim(F.regexp_extract("headers", pattern, 1)), F.lit(""))


def parse_header_fields(headers: str) -> list[tuple[str, str]]:
    """Parse WARC or HTTP headers after the first line into ordered, unfolded name-value pairs."""
    fields = []
    for line in headers.split("\n")[1:]:
        if fields and line.startswith((" ", "\t")):
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def to_record_batches(records: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Group ``RECORDS_SCHEMA`` rows into Arrow batches of a few megabytes."""
    rows, buffered_bytes = [], 0
    for record in records:
        rows.append(record)
        buffered_bytes += sum(len(value or "") for value in record[2:])
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=_RECORDS_ARROW_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORDS_ARROW_SCHEMA)


def _read_record(
    stream: BinaryIO, version_line: bytes
) -> tuple[str, bytes | None, str | None]:
    """Return (headers, block, error) for the record whose version line was just read."""
    lines = [version_line]
    while (line := stream.readline()).strip():
        lines.append(line)
    head = b"".join(lines)
    headers = head.decode(errors="replace").rstrip(CRLF)
    length_match = _CONTENT_LENGTH_PATTERN.search(head)
    if not length_match:
        return headers, None, "no valid Content-Length"
    chunks, remaining = [], int(length_match[1])
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        return headers, None, f"cut off {remaining} bytes before its end"
    return headers, b"".join(chunks), None


def _iter_file_records(path: str | None, content: pa.Buffer) -> Iterator[tuple]:
    """Stream the records of one file, resuming at the next version line after malformed data."""
    stream = io.BufferedReader(pa.BufferReader(content), _READ_BYTES)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    offset, resyncing = 0, False
    try:
        while line := stream.readline(_READ_BYTES):
            if _VERSION_PATTERN.fullmatch(line):
                resyncing = False
                yield path, offset, *_read_record(stream, line)
                offset = stream.tell()
                continue
            if line.strip() and not resyncing:
                resyncing = True
                yield path, offset, None, None, "not a record"
            offset += len(line)
    except (OSError, EOFError, zlib.error) as error:
        yield path, offset, None, None, f"broken compression: {error}"


def parse_warc(archives: DataFrame) -> DataFrame:
    """Parse rows of ``path`` and binary ``content``, plain or gzipped, into ``RECORDS_SCHEMA``.

    Offsets are in uncompressed bytes. Records of any length are read in full. Malformed data, a
    truncated record and corrupt compression each produce a row with an ``error`` and no block. A
    null or empty file, or an empty table, produces no rows. Duplicate files are parsed again, and
    other columns are ignored.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            record
            for batch in batches
            for path, content in zip(batch["path"].to_pylist(), batch["content"])
            if content.is_valid
            for record in _iter_file_records(path, content.as_buffer())
        )

    return archives.select("path", "content").mapInArrow(parse_batches, RECORDS_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC records from a file, directory or glob.

    Each file is loaded whole by a single task and can be at most 2 GB on disk.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return parse_warc(reader.load(path))


def write_warc(
    records: DataFrame,
    output_dir: str,
    compression: str = "gzip",
    records_per_file: int = 50_000,
) -> None:
    """Write the rows that have ``headers`` and a ``block`` as WARC files in a new directory.

    Each file is compressed as one stream, so it can be read sequentially but not from an offset.
    """
    valid = records.where("headers IS NOT NULL AND block IS NOT NULL")
    # Spark's text writer passes the bytes of a string through unchanged.
    serialized = valid.select(
        F.concat("headers", F.lit(CRLF * 2), F.col("block").cast("string"))
    )
    writer = serialized.write.option("maxRecordsPerFile", records_per_file)
    writer.text(output_dir, compression=compression, lineSep=CRLF * 2)
