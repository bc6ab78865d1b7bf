"""Named datasets in a job's output directory."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gearwatch.sources.files import HadoopPath
from gearwatch.staging import run_concurrently

_ISO_MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_FORMAT_OPTIONS = {
    "csv": {"header": "true", "escape": '"', **_ISO_MICROSECONDS},
    "json": {"ignoreNullFields": "false", **_ISO_MICROSECONDS},
    "parquet": {},
}
# Write options for large numeric CSVs. Digit sequences rarely repeat, so Huffman-only compression
# skips the costly match search. Gzip files are not splittable, so cap the rows per file.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.strategy": "HUFFMAN_ONLY",
    "maxRecordsPerFile": 500_000,
}


class IncompleteDatasetError(FileNotFoundError):
    """Raised when a dataset is missing or was only partially written."""


@dataclass(frozen=True)
class OutputFolder:
    """A dataset's name ends in its format: ``results.csv``, ``metrics.json``, ``x.parquet``."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def file(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def write(self, name: str, df: DataFrame, **options: object) -> None:
        """Write a dataset in overwrite mode, passing any extra ``options`` to the writer."""
        fmt = _infer_format(name)
        writer = (
            df.write.mode("overwrite")
            .format(fmt)
            .options(**_FORMAT_OPTIONS[fmt], **options)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.option("partitionOverwriteMode", "static")
        writer.save(f"{self.path}/{name}")

    def write_all(self, datasets: dict[str, DataFrame]) -> None:
        """Write multiple datasets concurrently."""
        run_concurrently(
            self.spark, *(partial(self.write, *entry) for entry in datasets.items())
        )

    def has(self, name: str) -> bool:
        return self.file(f"{name}/_SUCCESS").exists()

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a fully written dataset. Without a schema, CSV columns are read as strings."""
        if not self.has(name):
            raise IncompleteDatasetError(f"{self.path}/{name} is missing or incomplete")
        fmt = _infer_format(name)
        return self.spark.read.load(
            f"{self.path}/{name}", fmt, schema, **_FORMAT_OPTIONS[fmt]
        )

    def store(self, name: str, df: DataFrame, **options: object) -> DataFrame:
        """Write a dataset and read it back."""
        self.write(name, df, **options)
        return self.read(name, df.schema)


def _infer_format(name: str) -> str:
    fmt = name.rpartition(".")[2]
    if fmt not in _FORMAT_OPTIONS:
        raise ValueError(
            f"dataset name {name!r} must end in one of {sorted(_FORMAT_OPTIONS)}"
        )
    return fmt
