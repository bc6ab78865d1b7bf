"""Parse ARC files, the web archive format that preceded WARC, into WARC records.

A file starts with a ``filedesc`` record that declares its version. Each record consists of a header
line, a content block of the declared length, and a line terminator. Header fields by version:

1. URL, IP address, date, content type, length
2. URL, IP address, date, content type, status, checksum, location, offset, file name, length
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote_from_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from gearwatch.llm.archive_bytes import (
    Cursor,
    parse_archives,
    sha1_base32_digest,
    split_http,
    fill_null_file_fields,
    write_archives,
)
from gearwatch.llm.notes import with_annotations
from gearwatch.llm.warc import (
    HTTP_RESPONSE,
    RECORD_SCHEMA,
    to_revisit_record,
    find_revisits,
    serialize_record,
)
from gearwatch.operators.relational import aggregate, assign
from gearwatch.staging import stage, cleanup_staged_tables

# Legacy crawlers left spaces in URLs and content types, and wrote dates of varying length.
_HEADER_PREFIX_PATTERN = (
    rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<type>.*?)"
)
_HEADER_SUFFIX_PATTERN = rb" (?P<length>\d{1,10})\r?\n"
_HEADER_PATTERN_BY_VERSION = {
    b"1": re.compile(_HEADER_PREFIX_PATTERN + _HEADER_SUFFIX_PATTERN),
    b"2": re.compile(
        _HEADER_PREFIX_PATTERN
        + rb" (?:\d+|-) \S+ \S+ (?:\d+|-) \S+"
        + _HEADER_SUFFIX_PATTERN
    ),
}
_FILEDESC_PREFIX = b"filedesc:"
_MISSING_IP_VALUES = (b"0.0.0.0", b"0", b"-")
_INVALID_URL_CHARS_PATTERN = re.compile(rb"[^!-~]+")
_MEDIA_TYPE_PATTERN = re.compile(rb"[\w.+-]+/[ -~]+")
_ROW_LOCATION_EXPRS = {"_file": "xxhash64(path)", "_row": "0L"}


@cleanup_staged_tables
def convert_to_warc(
    files: DataFrame,
    folder: str,
    preference: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Convert ARC ``files`` to WARC in a new ``folder``, deduplicating payloads.

    The first pass indexes the records and their digests. The second rewrites each file in record
    order within the task that reads it, so payloads are never shuffled. Duplicate input files are
    written once.

    Returns the ``path``, ``offset`` and ``problem`` of each byte range that failed to convert. See
    ``parse_arc_records`` for malformed input and ``warc.find_revisits`` for the other arguments.
    """

    def serialize_batch(batch: pa.RecordBatch) -> Iterator[bytes]:
        for path, content, revisits in zip(
            batch["path"], batch["content"], batch["note"]
        ):
            originals = {row["record_id"]: row["original"] for row in revisits.as_py()}
            for record in _iter_records(path.as_py(), Cursor(content.as_buffer())):
                if "problem" not in record:
                    original = originals.get(record["record_id"])
                    yield serialize_record(
                        to_revisit_record(record, original) if original else record
                    )

    files = _deduplicate_files(fill_null_file_fields(files))
    record_index = stage(parse_arc_records(files, payloads=False))
    revisits = find_revisits(record_index, preference, min_revisit_bytes)
    revisits_by_file = aggregate(
        revisits, ["path"], "collect_list(struct(record_id, original)) AS note"
    )
    annotated_files = with_annotations(
        *(assign(df, **_ROW_LOCATION_EXPRS) for df in (files, revisits_by_file)),
        ["path"],
    )
    write_archives(
        assign(annotated_files, note="nvl(note, array())"), serialize_batch, folder
    )
    return record_index.where("problem IS NOT NULL").select("path", "offset", "problem")


def parse_arc_records(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Parse ARC ``files`` (``path``, ``content``) into records matching ``warc.RECORD_SCHEMA``.

    The file description maps to ``warcinfo``, captures with HTTP headers to ``response``, and other
    captures to ``resource``. Dates are UTC. Record ids are derived from the path, offset and header
    line, so reruns and duplicate input files produce the same ids.

    Each malformed byte range produces one row with its offset and ``problem``, and parsing resumes
    at the next valid header line. Null or empty files have no records. Extra columns are ignored,
    and empty input gives an empty result. If ``payloads`` is false, the ``payload`` column is
    omitted.
    """
    return parse_archives(files, _iter_records, RECORD_SCHEMA, payloads)


def _deduplicate_files(files: DataFrame) -> DataFrame:
    duplicate_paths = stage(
        aggregate(files, ["path"], "count(*) > 1 AS note").where("note")
    )
    if duplicate_paths.isEmpty():
        return files
    annotated_files = with_annotations(
        *(assign(df, **_ROW_LOCATION_EXPRS) for df in (files, duplicate_paths)),
        ["path"],
    )
    return (
        annotated_files.where("note IS NULL")
        .union(annotated_files.where("note").distinct())
        .select(files.columns)
    )


def _iter_records(path: str, cursor: Cursor) -> Iterator[dict]:
    header_pattern = _HEADER_PATTERN_BY_VERSION[b"1"]
    warcinfo_id = None
    in_sync = True
    while line := cursor.line():
        if line.isspace():
            continue
        offset = cursor.offset - len(line)
        is_filedesc = line.startswith(_FILEDESC_PREFIX)
        try:
            fields = (
                _HEADER_PATTERN_BY_VERSION[b"1"] if is_filedesc else header_pattern
            ).fullmatch(line)
            if not fields:
                raise ValueError("not a header line of this version")
            date, block = _parse_date(fields["date"]), _read_block(
                cursor, int(fields["length"]), is_filedesc
            )
            if is_filedesc:
                header_pattern = _get_header_pattern(block)
        except ValueError as error:
            if in_sync:
                yield {"offset": offset, "problem": str(error)}
            in_sync = False
            continue

        cursor.skip(len(block))
        in_sync = True
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{offset} {line!r}").urn
        record = {"offset": offset, "record_id": record_id, "date": date}
        if is_filedesc:
            warcinfo_id = record_id
            yield record | _build_content_fields("warcinfo", "text/plain", b"", block)
        else:
            yield record | _build_capture_record(fields, block) | {
                "warcinfo_id": warcinfo_id
            }


def _parse_date(digits: bytes) -> datetime:
    padded = digits.ljust(14, b"0")
    return datetime(int(padded[:4]), *(int(padded[i : i + 2]) for i in range(4, 14, 2)))


def _read_block(cursor: Cursor, length: int, is_filedesc: bool) -> bytes:
    """Validate and return the next ``length`` bytes without advancing the cursor.

    The line terminator is not checked for ``filedesc`` records, because ARC writers disagree on
    whether their declared length includes it.
    """
    content = cursor.peek(length + 1)
    if len(content) < length:
        raise ValueError("the file ends before the declared length")
    if not is_filedesc and content[length:] not in b"\r\n":
        raise ValueError("no line end follows the declared length")
    return content[:length]


def _get_header_pattern(filedesc: bytes) -> re.Pattern:
    version = filedesc.partition(b" ")[0]
    if version not in _HEADER_PATTERN_BY_VERSION:
        raise ValueError("unknown version of the format")
    return _HEADER_PATTERN_BY_VERSION[version]


def _build_capture_record(fields: re.Match, block: bytes) -> dict:
    url = _INVALID_URL_CHARS_PATTERN.sub(
        lambda match: quote_from_bytes(match[0]).encode(), fields["url"]
    )
    ip_address = (
        None
        if fields["ip"] in _MISSING_IP_VALUES
        else fields["ip"].decode(errors="replace")
    )
    source_fields = {"url": url.decode(), "ip_address": ip_address}
    http_head, payload = split_http(block)
    if http_head:
        return source_fields | _build_content_fields(
            "response", HTTP_RESPONSE, http_head, payload
        )
    type_match = _MEDIA_TYPE_PATTERN.fullmatch(fields["type"])
    media_type = type_match[0].decode() if type_match else "application/octet-stream"
    return source_fields | _build_content_fields(
        "resource", media_type, http_head, payload
    )


def _build_content_fields(
    record_type: str, content_type: str, http_head: bytes, payload: bytes
) -> dict:
    return {
        "record_type": record_type,
        "content_type": content_type,
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": sha1_base32_digest(payload),
    }
