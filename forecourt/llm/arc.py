"""Convert ARC files, the legacy web archive format, to WARC.

An ARC record is a header line followed by the number of bytes declared in that header. A file starts
with a `filedesc://` record whose first number is the format version, which determines the fields of
subsequent headers. ARC has no record IDs, record types or digests, so these are generated.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from forecourt.llm.warc import (
    HTTP_RESPONSE,
    Record,
    compute_digest,
    parse_archives,
    make_record_id,
    split_response,
    deduplicate_with_revisits,
    write_warc,
)

# Header line pattern for each ARC version. Old crawlers left spaces in URLs and content types.
_CAPTURE = rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<type>.*?)"
HEADER_PATTERNS = {
    b"1": re.compile(_CAPTURE + rb" (?P<length>\d{1,10})\r?\n"),
    # Extra fields before the length: result code, checksum, location, offset and file name.
    b"2": re.compile(
        _CAPTURE + rb" (?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d{1,10})\r?\n"
    ),
}
MAX_LINE_BYTES = 1 << 20
READ_BYTES = 1 << 24
UNKNOWN_TYPE = "application/octet-stream"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def convert_archives(
    archives_df: DataFrame,
    output_dir: str,
    order_by: Column | str = "date",
    min_revisit_bytes: int = 0,
) -> None:
    """Convert ARC files, given as `path` and `content` columns, to WARC files in a new directory.

    Responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the first by
    `order_by`, an expression over the output columns of `parse_arc_records`, is kept in full and the rest
    become revisit records. Ties are broken by the lowest record ID. Other columns of `archives_df` are
    ignored, and empty input produces no records.
    """
    write_warc(
        deduplicate_with_revisits(
            parse_arc_records(archives_df), order_by, min_revisit_bytes
        ),
        output_dir,
    )


def parse_arc_records(archives_df: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC v1 and v2 files into WARC records with `archive` and `offset` columns.

    The filedesc record maps to a warcinfo record, HTTP and DNS responses to response records, and anything
    else to resource records. Record IDs are derived from the path and offset, so a duplicate input file
    produces duplicate records. Null or empty files produce no records.

    Corrupt data is reported in the output without failing the job. Incomplete records are marked
    `truncated`. Unparseable bytes up to the next valid header become a metadata record, as does the error
    from a corrupt gzip stream.
    """
    return parse_archives(
        archives_df, parse_arc, {"archive": pa.string(), "offset": pa.int64()}
    )


def parse_arc(path: str, stream: BinaryIO) -> Iterator[Record]:
    for offset, record in _iter_records(stream):
        yield record | {
            "record_id": make_record_id(f"{path}#{offset}"),
            "archive": path,
            "offset": offset,
        }


def _iter_records(stream: BinaryIO) -> Iterator[tuple[int, Record]]:
    version = b"1"
    offset = 0
    unparsed = bytearray()
    error_message = None
    try:
        while line := stream.readline(MAX_LINE_BYTES):
            is_filedesc = line.startswith(b"filedesc://")
            candidate_versions = (b"2", b"1") if is_filedesc else (version,)
            header = next(
                filter(
                    None,
                    (HEADER_PATTERNS[v].fullmatch(line) for v in candidate_versions),
                ),
                None,
            )
            if not header:
                unparsed += line
                offset += len(line)
                continue
            if unparsed.strip():
                yield offset - len(unparsed), _build_metadata_record(
                    UNKNOWN_TYPE, unparsed
                )
            unparsed.clear()

            block = _read_chunked(stream, int(header["length"]))
            if is_filedesc and block[:1] in HEADER_PATTERNS:
                version = block[:1]
            yield offset, _to_warc_record(header, block, is_filedesc)
            offset += len(line) + len(block)
    except (EOFError, OSError, zlib.error) as error:
        error_message = f"the archive cannot be unpacked from here on: {error}"
    if unparsed.strip():
        yield offset - len(unparsed), _build_metadata_record(UNKNOWN_TYPE, unparsed)
    if error_message:
        yield offset, _build_metadata_record("text/plain", error_message.encode())


def _to_warc_record(header: re.Match[bytes], block: bytes, is_filedesc: bool) -> Record:
    is_http = block.startswith(b"HTTP/") and header["url"].lower().startswith(
        (b"http:", b"https:")
    )
    is_response = is_http or header["url"].startswith(b"dns:")
    http_head, payload = split_response(block) if is_http else (b"", block)
    declared_type = (
        UNKNOWN_TYPE
        if header["type"] in (b"", b"-", b"no-type")
        else header["type"].decode("latin-1")
    )
    return {
        "record_type": (
            "warcinfo" if is_filedesc else "response" if is_response else "resource"
        ),
        "date": _to_iso_date(header["date"]),
        "target_uri": (
            None if is_filedesc else quote(header["url"], safe=string.punctuation)
        ),
        "ip_address": (
            None
            if is_filedesc or header["ip"] in (b"-", b"0.0.0.0")
            else header["ip"].decode("latin-1")
        ),
        "truncated": "unspecified" if len(block) < int(header["length"]) else None,
        "payload_digest": None if is_filedesc else compute_digest(payload),
        "content_type": HTTP_RESPONSE if is_http else declared_type,
        "http_head": http_head,
        "payload": payload,
    }


def _build_metadata_record(content_type: str, content: bytes | bytearray) -> Record:
    return {
        "record_type": "metadata",
        "date": UNKNOWN_DATE,
        "content_type": content_type,
        "http_head": b"",
        "payload": bytes(content),
    }


def _to_iso_date(arc_date: bytes) -> str:
    """Convert an ARC date (YYYYMMDDhhmmss in UTC, trailing time fields optional) to ISO 8601."""
    padded = arc_date.decode().ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{padded[:8]}T{padded[8:]}").isoformat() + "Z"
    except ValueError:
        return UNKNOWN_DATE


def _read_chunked(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
