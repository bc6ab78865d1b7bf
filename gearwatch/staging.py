"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Staging a table truncates lineage, protects against executor loss, enables column pruning
downstream, and gives the planner an accurate size for choosing join strategies.
"""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gearwatch.sources.files import HadoopPath

_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = threading.Lock()
_staged_in_scope: ContextVar[list[HadoopPath] | None] = ContextVar(
    "staged", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under ``spark.checkpoint.dir``.

    Local sessions without that setting use a temporary directory that is deleted when Python exits.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="gearwatch-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/gearwatch/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize ``df`` to Parquet and read it back.

    ``compact`` is slower to write, but compresses increasing positions and timestamps very well.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    register_for_cleanup(HadoopPath(spark, path))
    writer = df.write.option("parquet.enable.dictionary", "false")
    writer.options(**(_COMPACT_WRITE_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def register_for_cleanup(*paths: HadoopPath) -> None:
    """Register newly created paths for deletion when the ``temporary_staging`` scope exits."""
    if (staged_paths := _staged_in_scope.get()) is not None:
        staged_paths += paths


def drop_staged_table(df: DataFrame) -> None:
    """Immediately delete a table staged in the current ``temporary_staging`` scope."""
    input_dirs = _get_input_folders(df)
    for path in _staged_in_scope.get() or ():
        if path.name in input_dirs:
            path.file_system.delete(path.hadoop_path, True)


def _get_input_folders(df: DataFrame) -> set[str]:
    return {file.rsplit("/", 2)[-2] for file in df.inputFiles()}


@contextmanager
def temporary_staging() -> Iterator[list[HadoopPath]]:
    """Track the tables that ``stage`` creates inside the block and delete them on exit."""
    staged_paths: list[HadoopPath] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield staged_paths
    finally:
        _staged_in_scope.reset(token)
        for path in staged_paths:
            path.file_system.delete(path.hadoop_path, True)


def cleanup_staged_tables(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to delete any tables it stages that its result does not read.

    The rest are registered with the enclosing ``temporary_staging`` scope or decorated function.
    """

    @functools.wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with temporary_staging() as staged_paths:
            result = build(*args, **kwargs)
            input_dirs = _get_input_folders(result)
            retained_paths = [path for path in staged_paths if path.name in input_dirs]
            staged_paths[:] = [
                path for path in staged_paths if path.name not in input_dirs
            ]
        register_for_cleanup(*retained_paths)
        return result

    return wrapper


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the user has set the option.

    Otherwise shuffle files remain until the driver runs GC, and accumulate in long-running jobs.
    """
    with _shuffle_cleanup_lock:
        owns_conf = (
            _shuffle_cleanup_refcounts[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        )
        if owns_conf:
            _shuffle_cleanup_refcounts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if owns_conf:
                _shuffle_cleanup_refcounts[spark] -= 1
                if not _shuffle_cleanup_refcounts[spark]:
                    del _shuffle_cleanup_refcounts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable(action)) for action in actions
        ]
        return [future.result() for future in futures]
