"""Small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.name = path.rstrip("/").rsplit("/", 1)[-1]
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, in the form Arrow and other non-Hadoop readers expect."""
        uri = self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()
        return re.sub("^s3a:", "s3:", uri)

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def size(self) -> int:
        """Return the file size in bytes. The file must exist."""
        if not self.file_system.isFile(self.hadoop_path):
            raise FileNotFoundError(f"there is no file {self.uri}")
        return self.file_system.getFileStatus(self.hadoop_path).getLen()

    def matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, has any matches."""
        return bool(self.file_system.globStatus(self.hadoop_path))

    def files(self, pattern: str) -> list[HadoopPath]:
        """List the paths in this directory that match a glob pattern."""
        statuses = (
            self.file_system.globStatus(self.hadoop_path.suffix(f"/{pattern}")) or []
        )
        return [
            HadoopPath(self._spark, status.getPath().toString()) for status in statuses
        ]

    def create_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def read_bytes(self) -> bytes:
        """Return the file contents, or empty bytes if the file does not exist."""
        if not self.exists():
            return b""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self.file_system.create(self.hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
