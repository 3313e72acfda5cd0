"""Tests for ARC-to-WARC conversion and WARC round trips. All captures and corrupt inputs are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from forecourt.llm.arc import parse_arc_records, convert_archives, parse_arc
from forecourt.llm.warc import (
    RECORD_COLUMNS,
    format_record,
    parse_warc,
    read_warc,
    write_warc,
)
from tests.support import collect_sorted

HTTP_RESPONSE_HEADER = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"
# Contains every byte value, plus lines that resemble ARC and WARC headers.
ADVERSARIAL_PAYLOAD = (
    bytes(range(256))
    + b"\r\n\r\nWARC/1.1\r\n\nhttp://fake.example/ 1.2.3.4 19990101000000 text/html 3\n"
)


def arc(version, *captures):
    """Build the bytes of an ARC file from `(url, date, block)` captures."""
    v2_fields = " 200 - - 0 a.arc" if version == 2 else ""
    description = f"{version} 0 Example\nURL IP-address Archive-date ...\n".encode()
    content = (
        f"filedesc://a.arc 0.0.0.0 19960923142103 text/plain{v2_fields} {len(description)}\n".encode()
        + description
    )
    for url, date, block in captures:
        content += (
            f"\n{url} 192.0.2.1 {date} text/html; charset=x{v2_fields} {len(block)}\n".encode()
            + block
        )
    return content + b"\n"


def make_archives_df(spark, *files):
    return (
        spark.createDataFrame(files, "path string, content binary")
        .withColumn("payload", lit("given"))
        .coalesce(2)
    )


def parse_arc_bytes(content):
    return list(
        parse_arc(
            "a.arc",
            (
                gzip.open(io.BytesIO(content))
                if content[:1] == b"\x1f"
                else io.BytesIO(content)
            ),
        )
    )


@pytest.mark.parametrize("version", [1, 2])
def test_parses_record_types_dates_and_digests_for_both_arc_versions(version):
    content = arc(
        version,
        (
            "http://example.org/a b é",
            "19961104142103",
            HTTP_RESPONSE_HEADER + ADVERSARIAL_PAYLOAD,
        ),
        ("dns:example.org", "199611041421", b"example.org. IN A 192.0.2.1"),
        ("ftp://example.org/f", "19961399", b""),
    )
    records = parse_arc_bytes(content)
    assert [
        (record["record_type"], record["target_uri"], record["date"])
        for record in records
    ] == [
        ("warcinfo", None, "1996-09-23T14:21:03Z"),
        ("response", "http://example.org/a%20b%20%C3%A9", "1996-11-04T14:21:03Z"),
        ("response", "dns:example.org", "1996-11-04T14:21:00Z"),
        ("resource", "ftp://example.org/f", "1970-01-01T00:00:00Z"),
    ]
    assert (
        records[1]["http_head"],
        records[1]["payload"],
        records[1]["ip_address"],
    ) == (HTTP_RESPONSE_HEADER, ADVERSARIAL_PAYLOAD, "192.0.2.1")
    assert (
        records[1]["payload_digest"]
        == "sha1:"
        + base64.b32encode(hashlib.sha1(ADVERSARIAL_PAYLOAD).digest()).decode()
    )
    assert records[3]["content_type"] == "text/html; charset=x" and content[
        records[3]["offset"] :
    ].startswith(b"ftp:")
    assert (
        len({record["record_id"] for record in records}) == 4
        and parse_arc_bytes(gzip.compress(content)) == records
    )


def test_corrupt_data_is_preserved_and_flagged_and_parsing_continues():
    capture = ("http://example.org/", "19961104142103", HTTP_RESPONSE_HEADER + b"body")
    records = parse_arc_bytes(arc(2, capture) + b"stray bytes\n" + arc(1, capture)[:-3])

    assert [record["record_type"] for record in records] == [
        "warcinfo",
        "response",
        "metadata",
        "warcinfo",
        "response",
    ]
    assert records[2]["payload"].strip() == b"stray bytes"
    assert (records[4]["payload"], records[4]["truncated"]) == (b"bo", "unspecified")
    assert (
        b"cannot be unpacked"
        in parse_arc_bytes(gzip.compress(arc(1, capture))[:-20])[-1]["payload"]
    )


def test_warc_round_trips_with_one_gzip_member_per_record(spark, tmp_path):
    payloads = [ADVERSARIAL_PAYLOAD, b"", bytes(17 << 20)]
    content = arc(
        1,
        *(
            (f"http://example.org/{i}", "20000101000000", HTTP_RESPONSE_HEADER + body)
            for i, body in enumerate(payloads)
        ),
    )
    records = parse_arc_records(
        make_archives_df(
            spark,
            ("a.arc.gz", gzip.compress(content)),
            (None, None),
            ("empty.arc", b""),
        )
    )
    write_warc(records, output_dir := str(tmp_path / "out [1]"))

    converted = read_warc(spark, output_dir).filter(
        "content_type != 'application/warc-fields'"
    )
    assert collect_sorted(converted.select(*RECORD_COLUMNS)) == collect_sorted(
        records.select(*RECORD_COLUMNS)
    )
    (remaining,), members = (
        filter(
            None, (path.read_bytes() for path in Path(output_dir).glob("*.warc.gz"))
        ),
        [],
    )
    while remaining:
        members.append((decompressor := zlib.decompressobj(31)).decompress(remaining))
        remaining = decompressor.unused_data
    assert [(member[:10], member[-4:]) for member in members if member] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 5


def test_duplicate_payloads_become_revisits_of_earliest_capture_unless_below_min_size(
    spark, tmp_path
):
    def make_arc_file(version, name, year):
        captures = [
            (
                f"http://{name}/{len(body)}",
                f"{year}0101000000",
                HTTP_RESPONSE_HEADER + body,
            )
            for body in (b"large", b"tiny")
        ]
        return name, arc(version, *captures)

    files = make_archives_df(
        spark,
        make_arc_file(1, "a", 2003),
        make_arc_file(2, "b", 2001),
        make_arc_file(1, "c", 2002),
        make_arc_file(1, "c", 2002),
    )
    convert_archives(files, str(tmp_path / "out"), min_revisit_bytes=5)
    records = read_warc(spark, str(tmp_path / "out")).filter(
        "record_type != 'warcinfo'"
    )
    original = records.filter("target_uri = 'http://b/5'").first()

    assert (
        records.filter("record_type = 'response'").count() == 5
        and original.payload == b"large"
    )
    revisits = records.filter("record_type = 'revisit'")
    actual = revisits.select(
        "refers_to", "refers_to_uri", "payload_digest", "http_head", "payload"
    )
    assert (
        collect_sorted(actual)
        == [
            (
                original.record_id,
                "http://b/5",
                original.payload_digest,
                HTTP_RESPONSE_HEADER,
                b"",
            )
        ]
        * 3
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    convert_archives(make_archives_df(spark), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).isEmpty()


@pytest.mark.parametrize(
    "damage", [lambda data: data.replace(b"body", b"bodY"), lambda data: data[:-6]]
)
def test_corrupt_warc_record_raises(damage):
    record = format_record(
        {"record_type": "resource", "record_id": "<urn:x>", "payload": b"body"}
    )
    with pytest.raises(ValueError, match="<urn:x> is damaged"):
        list(parse_warc("a.warc", io.BytesIO(damage(record))))
