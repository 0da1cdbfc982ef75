"""Parquet exports that are globally sorted when their files are read in name order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskwatch.messages import HEADER_COLUMNS, SOURCE_POSITION

RECORD_SORT_COLUMNS = (*HEADER_COLUMNS, *SOURCE_POSITION)
METRIC_SORT_COLUMNS = ("time", "instance")

_MAX_BROADCAST_FILES = 500_000


def write_sorted(df: DataFrame, sort_columns: Sequence[str], path: str) -> None:
    """Write ``df`` to a new directory, sorted ascending by ``sort_columns`` with nulls last."""
    # The partition ID is a tiebreaker that lets range partitioning split large runs of identical rows.
    df.orderBy(
        *map(F.asc_nulls_last, sort_columns), F.spark_partition_id()
    ).write.parquet(path)


def read_with_row_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Read an export and add ``seq``, the 1-based global row number.

    It is computed from the row's index in its file plus the row count of all preceding files,
    which avoids shuffling the data.
    """
    export_df = spark.read.parquet(path)
    indexed_df = export_df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    partition_id, file_index = (
        F.regexp_extract("_file", r"^part-(\d+)-.*c(\d+)\.", group).cast("long")
        for group in (1, 2)
    )
    preceding_window = Window.orderBy(partition_id, file_index).rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_stats_df = indexed_df.groupBy("_file").count()
    file_stats_df = file_stats_df.select(
        "_file",
        F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias("_before"),
    )
    if len(export_df.inputFiles()) <= _MAX_BROADCAST_FILES:
        file_stats_df = F.broadcast(file_stats_df)
    return indexed_df.join(file_stats_df, "_file").select(
        (F.col("_before") + F.col("_row") + 1).alias("seq"), *export_df.columns
    )
