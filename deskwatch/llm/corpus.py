"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.session import apply_defaults
from deskwatch.workspace import HadoopFileSystem

_BYTES_PER_TASK = 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``.

    A single small file is repartitioned across the cores, since it may contain only one row group.
    """
    path = f"{data_dir}/{table_name}.parquet"
    df = apply_defaults(spark).read.parquet(path)
    fs = HadoopFileSystem(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = fs.size(path) // _BYTES_PER_TASK if fs.is_file(path) else 0
    return (
        df.repartition(min(num_tasks, num_cores))
        if 1 < num_tasks <= 16 * num_cores
        else df
    )


def read_severity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels as ``doc_id`` and ``grade``, using ``severity`` if present and ``toxic`` (0 or 1) otherwise."""
    labels = read_table(spark, data_dir, "labels")
    return labels.select(
        "doc_id",
        F.col("severity" if "severity" in labels.columns else "toxic").alias("grade"),
    )


def resolve_tokenizer_file(filename: str, folder: str | None = None) -> Path:
    """Return the path to ``filename`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename)
