"""Read and write web archive files with whole-file or per-record gzip compression."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from gearwatch.llm.ragged import batch_by_cost
from gearwatch.llm.texts import CHUNK_BYTES

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**16
_HEADER_BYTES = 512
_HTTP_HEAD_PATTERN = re.compile(rb"HTTP/\d.*?(?:\n\r?\n|\Z)", re.DOTALL)


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively load the ``path`` and ``content`` of the files under ``path``.

    A task holds one whole file in memory as stored, without decompressing it.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("path", "content")


def write_archives(
    df: DataFrame,
    serialize: Callable[[pa.RecordBatch], Iterable[bytes]],
    folder: str,
    members_per_file: int = 4096,
    compression_level: int = 2,
) -> None:
    """Write ``df`` to a new ``folder``, with one gzip member per record from ``serialize``.

    Uses Spark's text writer, so any file system is supported and task retries leave no partial
    output. The writer appends a separator to each row, which here supplies the trailing zero byte
    of the gzip member. Files keep the default ``part-*.txt`` names, because renaming them on an
    object store would copy each one.
    """

    def compress_member(content: bytes) -> bytes:
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        member = compressor.compress(content) + compressor.flush()
        # The last byte is the high byte of the uncompressed size. At 16 MiB and above it is
        # nonzero, so append an empty member to end on a zero byte.
        return member + compress_member(b"") if member[-1] else member[:-1]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            compress_member(content)
            for batch in batches
            for content in serialize(batch)
        )
        for chunk in batch_by_cost(members, len, CHUNK_BYTES):
            yield pa.record_batch({"member": pa.array(chunk, pa.binary())})

    writer = (
        df.mapInArrow(compress_batches, "member binary")
        .selectExpr("string(member)")
        .write
    )
    writer.option("maxRecordsPerFile", members_per_file).text(
        folder, "none", lineSep="\0"
    )


def parse_archives(
    files: DataFrame,
    parse: Callable[[str, Cursor], Iterable[dict]],
    schema: pa.Schema,
    include_payloads: bool,
) -> DataFrame:
    """Extract each file's records with ``parse``, adding a ``problem`` row for corrupt gzip data."""
    schema = pa.schema(
        field for field in schema if include_payloads or field.name != "payload"
    )

    def iter_records(batch: pa.RecordBatch) -> Iterator[dict]:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            cursor = Cursor(content.as_buffer())
            yield from (record | {"path": path} for record in parse(path, cursor))
            if cursor.damage:
                yield {"path": path, "offset": cursor.offset, "problem": cursor.damage}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in iter_records(batch))
        for chunk in batch_by_cost(
            records, lambda r: r.get("payload_bytes", 0) + _HEADER_BYTES, CHUNK_BYTES
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    spark_schema = from_arrow_schema(schema, prefer_timestamp_ntz=True)
    return fill_null_file_fields(files).mapInArrow(parse_batches, spark_schema)


def fill_null_file_fields(files: DataFrame) -> DataFrame:
    return files.selectExpr("nvl(path, '') AS path", "nvl(content, X'') AS content")


class Cursor:
    """Buffered reader over a file's uncompressed bytes. Only the lookahead is buffered in memory."""

    def __init__(self, content: pa.Buffer):
        raw_reader = pa.BufferReader(content)
        is_gzipped = bytes(content[:2]) == _GZIP_MAGIC
        self._read = (
            gzip.GzipFile(fileobj=raw_reader).read1 if is_gzipped else raw_reader.read
        )
        self._ahead = bytearray()
        self.offset = 0
        self.damage: str | None = None

    def peek(self, size: int) -> bytes:
        while len(self._ahead) < size and self._fill():
            pass
        return bytes(self._ahead[:size])

    def skip(self, size: int) -> None:
        del self._ahead[:size]
        self.offset += size

    def line(self) -> bytes:
        """Read the next line, including its terminator. Return empty bytes at EOF."""
        search_start = 0
        while (end := self._ahead.find(b"\n", search_start)) < 0:
            search_start = end = len(self._ahead)
            if not self._fill():
                break
        line = bytes(self._ahead[: end + 1])
        self.skip(len(line))
        return line

    def _fill(self) -> bool:
        try:
            chunk = b"" if self.damage else self._read(_READ_BYTES)
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            chunk, self.damage = (
                b"",
                f"the rest of the file cannot be unpacked: {error}",
            )
        self._ahead += chunk
        return bool(chunk)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP response head (empty if absent) and its payload."""
    head_match = _HTTP_HEAD_PATTERN.match(block)
    return (head_match[0], block[head_match.end() :]) if head_match else (b"", block)


def sha1_base32_digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()
