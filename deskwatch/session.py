"""Spark session configuration and helpers for repartitioning, caching and running actions concurrently."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Lower bound on file listing parallelism, since a cluster that is still starting reports too few cores.
_MIN_LISTING_TASKS = 16

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Held while the shuffle partition count is temporarily lowered, so other threads don't read the reduced value.
_SESSION_LOCK = threading.RLock()

_DEFAULTS = {
    # Unlike INT96, these timestamps have column statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a downstream shuffle or the plan is cached.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Views that accept arbitrarily late records keep more state than fits in an executor's heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LOCAL_DEFAULTS = {
    # The default manager spawns a shell process for every rename on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Isolation gives each streaming query its own class loader, so each one recompiles the same code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# These cannot be changed in a running session.
_NEW_SESSION_DEFAULTS = {
    # The monitor reruns the same plans in every micro-batch, and they exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    with _SESSION_LOCK:
        return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def sharing_shuffle_tasks(spark: SparkSession, among: int) -> Iterator[None]:
    """Temporarily divide the shuffle partition count by ``among`` for streaming queries started in the block.

    Each query gets at least one partition per core, capped at the configured count.
    Each task of a stateful query opens and commits a state store in every micro-batch, regardless of row count.
    A restarted query keeps the partition count stored in its checkpoint.
    """
    with _SESSION_LOCK:
        total_partitions = get_shuffle_partitions(apply_defaults(spark))
        partitions_per_query = max(
            math.ceil(total_partitions / among), spark.sparkContext.defaultParallelism
        )
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, min(partitions_per_query, total_partitions)
        )
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, total_partitions)


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default Spark settings without overriding explicitly set values."""
    defaults = dict(_DEFAULTS)
    num_cores = spark.sparkContext.defaultParallelism
    # A file stream lists each micro-batch's files, and again on restart. The default is one task per file.
    defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
        max(num_cores, _MIN_LISTING_TASKS)
    )
    if is_local(spark):
        defaults |= _LOCAL_DEFAULTS
        defaults[_SHUFFLE_PARTITIONS_SETTING] = str(num_cores)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. ``master`` is normally set by spark-submit."""
    builder = SparkSession.builder.appName("deskwatch").config(
        map=_NEW_SESSION_DEFAULTS
    )
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        # Loopback TCP can stall when large Arrow batches fill both directions at once.
        builder = builder.config("spark.python.unix.domain.socket.enabled", "true")
    return apply_defaults(builder.config(map=settings or {}).getOrCreate())


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the full shuffle partition count, ahead of a compute-heavy step.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce a small input into a few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so that straggler tasks don't leave the cluster idle.

    Actions inherit the caller's job group. All of them finish before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
