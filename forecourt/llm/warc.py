"""Read and write WARC 1.1 files, and deduplicate payloads with revisit records.

A record is a row of `RECORD_COLUMNS`. Its content block is `http_head` followed by `payload`.
`http_head` is empty unless the block is an HTTP response.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.batches import SLICE_BYTES
from forecourt.runtime import broadcast_if_size_fits, materialize
from forecourt.sources.folders import escape_glob, list_paths

# Maps column names to the header field names defined by the WARC standard.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "truncated": "WARC-Truncated",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
RECORD_COLUMNS = {
    **dict.fromkeys(HEADER_FIELDS, pa.string()),
    "http_head": pa.binary(),
    "payload": pa.binary(),
}

HTTP_RESPONSE = "application/http;msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")

Record = dict[str, str | bytes | int | None]


def compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_record_id(name: str) -> str:
    """Derive a deterministic record id from `name`, so that task retries write the same output."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def split_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head, including the blank line, and its payload."""
    separator = HTTP_HEADER_END.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def parse_archives(
    archives: DataFrame,
    parse: Callable[[str, BinaryIO], Iterable[Record]],
    extra_columns: dict[str, pa.DataType],
) -> DataFrame:
    """Extract records with `parse` from rows of `path` and optionally gzipped `content`.

    Archives are decompressed as a stream, and records are emitted in batches of a few megabytes.
    """
    schema = pa.schema(RECORD_COLUMNS | extra_columns)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path, content in (
            pair for batch in batches for pair in zip(*batch.columns)
        ):
            data = content.as_py() or b""
            stream = (
                gzip.open(io.BytesIO(data))
                if data.startswith(b"\x1f\x8b")
                else io.BytesIO(data)
            )
            for record in parse(path.as_py() or "", stream):
                buffer.append(record)
                buffered_bytes += 512 + len(record["payload"])
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return archives.select("path", "content").mapInArrow(
        parse_partition, from_arrow_schema(schema)
    )


def deduplicate_with_revisits(
    records: DataFrame, precedence: Column | str = "date", min_bytes: int = 0
) -> DataFrame:
    """Replace duplicate untruncated responses that have a payload of at least `min_bytes` with revisit records.

    For each payload digest, the record with the lowest `precedence` is kept (nulls last, then lowest `record_id`).
    A revisit keeps its HTTP head and digest but drops its payload. The input is scanned twice, first for digests.
    """
    is_eligible = expr(
        f"record_type = 'response' AND truncated IS NULL AND octet_length(payload) >= {min_bytes}"
    )
    sort_key = struct(isnull(precedence), precedence).alias("order")
    originals = (
        records.where(is_eligible)
        .groupBy("payload_digest")
        .agg(
            F.min(struct(sort_key, "record_id", "target_uri", "date")).alias(
                "original"
            ),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .select("payload_digest", col("original").dropFields("order").alias("original"))
    )
    row_bytes = 256 + zeroifnull(octet_length("original.target_uri"))
    originals = broadcast_if_size_fits(materialize(originals, "originals"), row_bytes)

    revisit = {
        "record_type": lit("revisit"),
        "refers_to": col("original.record_id"),
        "refers_to_uri": col("original.target_uri"),
        "refers_to_date": col("original.date"),
        "payload": lit(b""),
    }
    is_duplicate = is_eligible & (col("record_id") != col("original.record_id"))
    joined = records.select(*RECORD_COLUMNS).join(originals, "payload_digest", "left")
    updates = {
        name: when(is_duplicate, value).otherwise(col(name))
        for name, value in revisit.items()
    }
    return joined.withColumns(updates).select(*RECORD_COLUMNS)


def write_warc(records: DataFrame, folder: str, compression_level: int = 3) -> None:
    """Write one `.warc.gz` file per task to a new folder, with each record as a separate gzip member.

    Each file starts with a warcinfo record. Null header fields are omitted and null payloads are written as empty.
    Output goes through Spark's text writer, whose commit protocol discards the files of failed tasks on any
    file system. The writer ends each row with a separator, which supplies the member's trailing zero byte.
    """

    def compress_record(record: Record) -> bytes:
        member = zlib.compress(format_record(record), compression_level, wbits=31)
        # A gzip member ends with its uncompressed size, whose last byte is nonzero from 16 MB up.
        # In that case, append an empty member, which does end in zero.
        return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_first = True
        for batch in batches:
            for start in range(0, len(batch), 256):
                columns = [
                    column.to_numpy(zero_copy_only=False)
                    for column in batch.slice(start, 256).columns
                ]
                rows = [dict(zip(RECORD_COLUMNS, values)) for values in zip(*columns)]
                rows = [_build_warcinfo_record(rows[0]), *rows] if is_first else rows
                is_first = False
                yield pa.record_batch(
                    {"value": pa.array(map(compress_record, rows), pa.binary())}
                )

    lines = (
        records.select(*RECORD_COLUMNS)
        .mapInArrow(serialize_partition, "value binary")
        .selectExpr("string(value)")
    )
    lines.write.text(folder, compression="none", lineSep="\0")

    spark = records.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for part_file in list_paths(spark, folder, "part-*.txt"):
        if not fs.rename(
            hadoop_path(part_file),
            hadoop_path(part_file.removesuffix(".txt") + ".warc.gz"),
        ):
            raise OSError(f"could not give {part_file} its extension")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read WARC records under `folder`, with their `archive` path. A corrupt record fails the job."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return parse_archives(
        reader.load(escape_glob(folder)), parse_warc, {"archive": pa.string()}
    )


def format_record(record: Record) -> bytes:
    block = (record.get("http_head") or b"") + (record.get("payload") or b"")
    fields = {name: record.get(column) for column, name in HEADER_FIELDS.items()}
    fields["WARC-Profile"] = (
        REVISIT_PROFILE if record["record_type"] == "revisit" else None
    )
    fields |= {
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = (
        f"{name}: {' '.join(value.splitlines())}\r\n"
        for name, value in fields.items()
        if value is not None
    )
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"


def parse_warc(path: str, stream: BinaryIO) -> Iterator[Record]:
    while version := stream.readline():
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"{path}: a record begins with {version[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()

        record = {
            column: fields.get(name.lower()) for column, name in HEADER_FIELDS.items()
        }
        block = stream.read(int(fields["content-length"]))
        expected_digest = fields.get("warc-block-digest", "")
        is_verifiable = re.fullmatch("sha1:[A-Z2-7]{32}", expected_digest)
        if len(block) < int(fields["content-length"]) or (
            is_verifiable and expected_digest != compute_digest(block)
        ):
            raise ValueError(f"{path}: the record {record['record_id']} is damaged")
        is_http = (record["content_type"] or "").startswith("application/http")
        head, payload = split_response(block) if is_http else (b"", block)
        yield record | {"http_head": head, "payload": payload, "archive": path}


def _build_warcinfo_record(first_record: Record) -> Record:
    return {
        "record_type": "warcinfo",
        "record_id": make_record_id(f"file of {first_record['record_id']}"),
        "date": first_record["date"],
        "content_type": "application/warc-fields",
        "payload": b"software: forecourt\r\nformat: WARC File Format 1.1\r\n",
    }
