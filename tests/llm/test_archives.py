"""Test ARC and WARC handling with synthetic archives, some deliberately corrupted."""

import gzip
import random
import zlib
from collections import Counter
from datetime import datetime

import pytest

from gearwatch.llm.arc import parse_arc_records, convert_to_warc
from gearwatch.llm.archive_bytes import read_archive_files
from gearwatch.llm.warc import parse_warc_records, write_warc
from tests.llm.corpus import with_clashing_columns

FILES_SCHEMA = "path string, content binary"
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
ABC_DIGEST = "VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
RECORD_LIKE_PAYLOAD = (
    b"\nhttp://x.example/ 0 19990101000000 a/b 1\nx\n\r\n\r\nWARC/1.1\r\n\xff\0"
)


def record(version, url, block, date="19961104142103", kind="text/html", length=None):
    v2_fields = " 200 - - 0 some.arc" if version == 2 else ""
    declared_length = len(block) if length is None else length
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {declared_length}\n".encode()
        + block
        + b"\n"
    )


def make_filedesc_record(version):
    return record(
        version, "filedesc://some.arc", b"%d 0 Test\nURL Archive-length\n" % version
    )


def test_plain_v1_and_gzipped_v2_round_trip_through_warc(spark, tmp_path):
    large_payload = random.Random(1).randbytes(1000) * 17_000
    v1_records = [
        make_filedesc_record(1),
        record(
            1,
            "http://a.example/a b/é",
            HTTP_HEADER + b"abc",
            kind="text/html; charset=x",
        ),
        record(1, "dns:a.example", b"an address", "199611041421", "text/dns"),
        record(1, "http://a.example/huge", HTTP_HEADER + large_payload),
    ]
    v2_records = [
        make_filedesc_record(2),
        record(2, "http://b.example/", HTTP_HEADER + RECORD_LIKE_PAYLOAD),
        record(2, "http://b.example/empty", b"", kind="no-type"),
    ]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/1.arc").write_bytes(b"".join(v1_records))
    (tmp_path / "arc/2.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    arc_files = read_archive_files(spark, str(tmp_path / "arc"))
    assert convert_to_warc(arc_files, str(tmp_path / "warc")).collect() == []

    warc_files = read_archive_files(spark, str(tmp_path / "warc"))
    rows = parse_warc_records(warc_files).drop("path", "offset").collect()
    assert Counter(rows) == Counter(
        parse_arc_records(arc_files).drop("path", "offset").collect()
    )
    by_url = {row.url: row for row in rows if row.record_type != "warcinfo"}
    assert {url: (row.record_type, row.payload) for url, row in by_url.items()} == {
        "http://a.example/a%20b/%C3%A9": ("response", b"abc"),
        "dns:a.example": ("resource", b"an address"),
        "http://a.example/huge": ("response", large_payload),
        "http://b.example/": ("response", RECORD_LIKE_PAYLOAD),
        "http://b.example/empty": ("resource", b""),
    }
    assert by_url["dns:a.example"].date == datetime(1996, 11, 4, 14, 21)
    assert by_url["dns:a.example"].content_type == "text/dns"
    assert len({row.record_id for row in rows}) == 7
    warcinfo_ids = {row.record_id for row in rows if row.record_type == "warcinfo"}
    assert {row.warcinfo_id for row in by_url.values()} == warcinfo_ids


def test_writes_record_as_single_gzip_member_with_standard_headers(spark, tmp_path):
    files = spark.createDataFrame(
        [("a.arc", record(1, "ftp://a.example/", b"abc"))], FILES_SCHEMA
    )
    write_warc(parse_arc_records(files), str(tmp_path / "warc"))
    (part_file,) = (
        path for path in tmp_path.glob("warc/part-*") if path.stat().st_size
    )
    decompressor = zlib.decompressobj(31)
    assert decompressor.decompress(part_file.read_bytes()).decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{parse_arc_records(files).first().record_id}>",
        "WARC-Date: 1996-11-04T14:21:03Z",
        "WARC-Target-URI: ftp://a.example/",
        "WARC-IP-Address: 192.0.2.7",
        f"WARC-Payload-Digest: sha1:{ABC_DIGEST}",
        "Content-Type: text/html",
        f"WARC-Block-Digest: sha1:{ABC_DIGEST}",
        "Content-Length: 3",
        *["", "abc", "", ""],
    ]
    assert decompressor.eof and not decompressor.unused_data


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_revisits_refer_to_earliest_capture_and_files_are_deduplicated(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    captures = [
        record(1, "http://late.example/", HTTP_HEADER + b"abc", "20050101000000")
    ] * 300
    captures += [record(1, "http://early.example/", HTTP_HEADER + b"abc")]
    captures += [record(1, "http://short.example/", HTTP_HEADER + b"ab")] * 2
    files = [("a.arc", b"".join(captures)), (None, None)] * 2 + [("b.arc", b"")]
    df = with_clashing_columns(spark.createDataFrame(files, FILES_SCHEMA))
    convert_to_warc(df, str(tmp_path / "warc"), min_revisit_bytes=3)
    rows = parse_warc_records(
        read_archive_files(spark, str(tmp_path / "warc"))
    ).collect()
    assert Counter((row.url, row.record_type, row.payload) for row in rows) == {
        ("http://late.example/", "revisit", b""): 300,
        ("http://early.example/", "response", b"abc"): 1,
        ("http://short.example/", "response", b"ab"): 2,
    }
    (earliest,) = (row for row in rows if row.payload == b"abc")
    assert {
        (
            row.refers_to,
            row.refers_to_url,
            row.refers_to_date,
            row.payload_digest,
            row.http_head,
        )
        for row in rows
        if row.record_type == "revisit"
    } == {(earliest.record_id, earliest.url, earliest.date, ABC_DIGEST, HTTP_HEADER)}


def test_reports_corruption_and_parses_surrounding_records(spark):
    valid = record(1, "http://good.example/", HTTP_HEADER)
    corrupt_files = {
        "header line": valid + b"noise\nmore noise\n" + valid,
        "no line end": valid
        + record(1, "http://a.example/", b"abcdef", length=3)
        + valid,
        "month": valid
        + record(1, "http://a.example/", b"abc", "19961304142103")
        + valid,
        "ends before": valid
        + record(1, "http://a.example/", b"abc", length=10**9)
        + valid,
        "unknown version": make_filedesc_record(3) + valid + valid,
        "unpacked": gzip.compress(valid * 2) + gzip.compress(valid)[:11],
    }
    rows = parse_arc_records(
        spark.createDataFrame(list(corrupt_files.items()), FILES_SCHEMA)
    ).collect()
    assert Counter(row.path for row in rows if row.url) == dict.fromkeys(
        corrupt_files, 2
    )
    errors = [(row.path, row.problem) for row in rows if row.problem]
    assert sorted(path for path, error in errors if path in error) == sorted(
        corrupt_files
    )
    assert len(errors) == len(corrupt_files)


def test_warc_parser_validates_lengths_and_digests(spark):
    def make_warc(block, length=3):
        fields = f"warc-type: resource\r\nWARC-Block-Digest: sha1:{ABC_DIGEST}\r\n"
        return f"WARC/1.0\r\n{fields}Content-Length: {length}\r\n\r\n{block}\r\n\r\n".encode()

    content = (
        make_warc("abd") + make_warc("abc", 2) + make_warc("abc", -1) + make_warc("abc")
    )
    rows = parse_warc_records(
        spark.createDataFrame([("a.warc", content)], FILES_SCHEMA)
    ).collect()
    assert [row.problem or row.payload for row in rows] == [
        "the block does not match its digest",
        "the record does not end at the declared length",
        "no length is declared",
        b"abc",
    ]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    convert_to_warc(spark.createDataFrame([], FILES_SCHEMA), str(tmp_path / "warc"))
    assert (
        parse_warc_records(read_archive_files(spark, str(tmp_path / "warc"))).collect()
        == []
    )
