"""Read and write WARC 1.1 archives and detect duplicate payloads."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.llm.archive_bytes import (
    Cursor,
    parse_archives,
    sha1_base32_digest,
    split_http,
    write_archives,
)
from gearwatch.llm.groups import with_group_aggregates
from gearwatch.llm.texts import iter_chunk_slices
from gearwatch.operators.relational import join_lookup

HTTP_RESPONSE = "application/http; msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Each row is either a parsed record or an unreadable byte range, in which case ``problem`` is set.
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "warcinfo_id": pa.string(),
        "date": pa.timestamp("us"),
        "url": pa.string(),
        "ip_address": pa.string(),
        "content_type": pa.string(),
        "refers_to": pa.string(),
        "refers_to_url": pa.string(),
        "refers_to_date": pa.timestamp("us"),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)

# Maps each column to its (WARC header field, value prefix, value suffix).
_HEADER_FIELDS = {
    "record_type": ("WARC-Type", "", ""),
    "record_id": ("WARC-Record-ID", "<", ">"),
    "warcinfo_id": ("WARC-Warcinfo-ID", "<", ">"),
    "date": ("WARC-Date", "", "Z"),
    "url": ("WARC-Target-URI", "", ""),
    "ip_address": ("WARC-IP-Address", "", ""),
    "refers_to": ("WARC-Refers-To", "<", ">"),
    "refers_to_url": ("WARC-Refers-To-Target-URI", "", ""),
    "refers_to_date": ("WARC-Refers-To-Date", "", "Z"),
    "payload_digest": ("WARC-Payload-Digest", "sha1:", ""),
    "content_type": ("Content-Type", "", ""),
}
_DATE_FIELDS = ("date", "refers_to_date")
_RECORD_END = b"\r\n\r\n"


def find_revisits(
    records: DataFrame, priority: Column | None = None, min_bytes: int = 0
) -> DataFrame:
    """Return ``path``, ``record_id`` and ``original`` for responses with a duplicate payload.

    Among responses sharing a payload of at least ``min_bytes``, the original is the one with the
    highest ``priority`` (by default the earliest date), with ties broken by the largest record id.
    Only digests are compared, and very frequent digests are salted to avoid skew.
    """
    default_priority = -F.date_format("date", "yyyyMMddHHmmss").cast("long")
    rank = F.struct(
        default_priority if priority is None else priority, "record_id", "url", "date"
    )
    responses = records.where(
        f"record_type = 'response' AND payload_bytes >= {min_bytes:d}"
    )
    ranked = responses.select("path", "payload_digest", rank.alias("rank")).selectExpr(
        "*", "rank.record_id AS id"
    )
    duplicates = with_group_aggregates(
        ranked, ["payload_digest"], "max(rank) AS original", having="n_rows > 1"
    )
    return duplicates.where("id != original.record_id").selectExpr(
        "path", "id record_id", "original"
    )


def to_revisit_record(record: dict, original: dict) -> dict:
    return record | {
        "record_type": "revisit",
        "refers_to": original["record_id"],
        "refers_to_url": original["url"],
        "refers_to_date": original["date"],
        "payload": b"",
    }


def write_warc(
    records: DataFrame, output_dir: str, records_per_file: int = 4096
) -> None:
    """Write rows without a ``problem`` as gzipped WARC files to the new directory ``output_dir``.

    Each record is a separate gzip member. A null payload is written as empty, and null header
    fields are omitted.
    """

    def serialize(batch: pa.RecordBatch) -> Iterator[bytes]:
        for chunk in iter_chunk_slices(batch["payload"]):
            yield from map(serialize_record, batch[chunk].to_pylist())

    valid_records = records.where("problem IS NULL").select(
        *_HEADER_FIELDS, "http_head", "payload"
    )
    write_archives(valid_records, serialize, output_dir, records_per_file)


def parse_warc_records(files: DataFrame, include_payloads: bool = True) -> DataFrame:
    """Parse WARC ``files`` (``path``, ``content``) into records matching ``RECORD_SCHEMA``.

    Lengths and SHA-1 block digests are validated. A corrupt byte range produces one row with its
    offset and ``problem``, and parsing resumes at the next record. ``payload_digest`` is computed
    from the payload, except for revisits, which have no payload. The ``payload`` column is omitted
    unless ``include_payloads`` is set. Null or empty files and empty tables produce no records.
    """
    return parse_archives(files, _iter_records, RECORD_SCHEMA, include_payloads)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Enrich revisits in stored ``records`` with the referenced record's ``payload_bytes`` and its
    ``columns`` as the struct ``original``. Both are null if the referenced record is missing.
    """
    non_revisits = records.where("refers_to IS NULL")
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to"),
        "payload_bytes",
        F.struct(*columns).alias("original"),
    )
    revisits = records.where("refers_to IS NOT NULL").drop("payload_bytes")
    resolved = join_lookup(revisits, originals, ["refers_to"], "left")
    return resolved.unionByName(non_revisits, allowMissingColumns=True)


def serialize_record(record: dict) -> bytes:
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    lines = ["WARC/1.1"]
    for column, (field, prefix, suffix) in _HEADER_FIELDS.items():
        if (value := record.get(column)) is not None:
            text = (
                value.isoformat()
                if column in _DATE_FIELDS
                else " ".join(value.splitlines())
            )
            lines.append(f"{field}: {prefix}{text}{suffix}")
    if record["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {_IDENTICAL_PAYLOAD_PROFILE}")
    lines += [
        f"WARC-Block-Digest: sha1:{sha1_base32_digest(block)}",
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), _RECORD_END, block, _RECORD_END])


def _iter_records(_path: str, cursor: Cursor) -> Iterator[dict]:
    in_sync = True
    while line := cursor.line():
        if line.isspace():
            continue
        location = {"offset": cursor.offset - len(line)}
        try:
            if not line.startswith(b"WARC/"):
                raise ValueError("not the start of a record")
            yield location | _read_record(cursor)
            in_sync = True
        except ValueError as error:
            if in_sync or line.startswith(b"WARC/"):
                yield location | {"problem": str(error)}
            in_sync = False


def _read_header(cursor: Cursor) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. Indented lines continue the previous field."""
    fields, name = {}, None
    while line := cursor.line().decode(errors="replace").rstrip():
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _read_record(cursor: Cursor) -> dict:
    fields, record = _read_header(cursor), {}
    for column, (field, prefix, suffix) in _HEADER_FIELDS.items():
        if (text := fields.get(field.lower())) is not None:
            text = text.removeprefix(prefix).removesuffix(suffix)
            record[column] = (
                datetime.fromisoformat(text) if column in _DATE_FIELDS else text
            )

    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no length is declared")
    length = int(fields["content-length"])
    content = cursor.peek(length + len(_RECORD_END))
    if content[length:] != _RECORD_END:
        raise ValueError("the record does not end at the declared length")
    cursor.skip(len(content))
    block = content[:length]
    declared = fields.get("warc-block-digest", "")
    computed = f"sha1:{sha1_base32_digest(block)}"
    if (
        declared.startswith("sha1:")
        and len(declared) == len(computed)
        and declared != computed
    ):
        raise ValueError("the block does not match its digest")

    is_http = record.get("content_type", "").startswith("application/http")
    http_head, payload = split_http(block) if is_http else (b"", block)
    if record.get("record_type") != "revisit":
        record["payload_digest"] = sha1_base32_digest(payload)
    return record | {
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": len(payload),
    }
