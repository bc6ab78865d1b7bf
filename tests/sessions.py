"""Spark session, query execution and I/O measurement helpers for tests."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Executor, Future
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gearwatch.sources.files import HadoopPath

Query = Callable[[SparkSession, str], DataFrame]

_LOW_LIMITS = {
    "spark.gearwatch.blockRows": 32,
    "spark.gearwatch.cellRows": 120,
    "spark.gearwatch.quantileRows": 40,
    "spark.gearwatch.saltRows": 100,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def session_with_low_limits(spark: SparkSession) -> SparkSession:
    """Return a session with low size thresholds so small inputs use the large-data code paths."""
    session = spark.newSession()
    for key, value in _LOW_LIMITS.items():
        session.conf.set(key, value)
    return session


class QueryResults:
    """Runs each query once in the background and caches its result."""

    def __init__(self, spark: SparkSession, data_dir: str, pool: Executor):
        self._submit = lambda query: pool.submit(
            lambda: query(spark, data_dir).toArrow()
        )
        self._started: dict[Query, Future] = {}

    def start(self, query: Query) -> Future:
        if query not in self._started:
            self._started[query] = self._submit(query)
        return self._started[query]

    def of(self, query: Query) -> pa.Table:
        return self.start(query).result()


def get_staged_bytes(staging_dirs: list[HadoopPath]) -> int:
    """Return the total size in bytes of the tables recorded by ``temporary_staging`` so far."""
    return sum(
        file.size() for folder in staging_dirs for file in folder.files("*.parquet")
    )


@contextmanager
def track_shuffle_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that, on exit, holds the shuffle write bytes of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    shuffle_bytes = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield shuffle_bytes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            shuffle_bytes.append(
                jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
            )
