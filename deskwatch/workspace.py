"""Helpers for the cluster's file system and shared working directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from deskwatch.session import apply_defaults, is_local

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, folder: str) -> int:
        return self._system.getContentSummary(self._path(folder)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
        entries = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else ()
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def modified(self, path: str) -> float:
        """Return a file's modification time in epoch seconds."""
        return self._system.getFileStatus(self._path(path)).getModificationTime() / 1000

    def read(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, content: str | bytes) -> None:
        """Create a file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has created {path}")

    def remove(self, path: str) -> None:
        """Recursively delete a directory that the caller created during this run."""
        self._system.delete(self._path(path), True)

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(folder))
        self._system.deleteOnExit(self._path(folder))
        return folder


def work_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under ``spark.checkpoint.dir``, which outlives any executor.

    Only a single-process session may leave that setting unset.
    """
    spark_context = apply_defaults(spark).sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        or spark_context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="deskwatch-"))
        checkpoint_dir = spark_context.getCheckpointDir()
    return HadoopFileSystem(spark, checkpoint_dir).new_folder(checkpoint_dir, prefix)


def stage(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in a working directory and read them back for reuse.

    Unlike a checkpoint, the copy is columnar and provides size statistics for join planning.
    """
    spark = rows.sparkSession
    path = f"{work_folder(spark, prefix)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(rows: DataFrame, parent: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a temporary directory under ``parent``, deleting it when the block exits.

    Use this to truncate lineage between the steps of a micro-batch, whose plans would otherwise keep growing.
    """
    spark = rows.sparkSession
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    try:
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        HadoopFileSystem(spark, folder).remove(folder)
