"""Conversions of the decoded history to flat, long, JSON and wire formats, and sorted exports."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.wire import hex_columns
from deskwatch.jobs.topic_files import publish_history
from deskwatch.messages import SOURCE_POSITION
from deskwatch.operators import flat, matrices
from deskwatch.operators.views import PNL_1M
from deskwatch.session import run_concurrently
from deskwatch.sources.archive import Archive
from deskwatch.sources.sorted_export import (
    METRIC_SORT_COLUMNS,
    RECORD_SORT_COLUMNS,
    read_with_row_numbers,
    write_sorted,
)
from deskwatch.workspace import work_folder


def flatten_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten decoded snapshots into a table of timestamps and the main amounts."""
    return flat.flatten_snapshots(Archive(spark, data_dir).snapshots())


def flatten_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten decoded trades into a table of timestamps and trade details."""
    return flat.flatten_trades(Archive(spark, data_dir).trades())


def pivot_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot decoded reports into flat positions: one row per matrix row, one column per standard metric."""
    return flat.pivot_positions(Archive(spark, data_dir).reports())


def unnest_instrument_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest the column names of each position report."""
    return matrices.unnest_columns(Archive(spark, data_dir).reports())


def unpivot_instrument_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot matrices to one row per cell, so that any reported column can be queried."""
    return matrices.unpivot_cells(Archive(spark, data_dir).reports())


def instrument_rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each matrix row to a JSON string."""
    return matrices.rows_to_json(Archive(spark, data_dir).reports())


def instrument_rows_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived JSON rows into a code and cells, flagging malformed rows."""
    return matrices.rows_from_json(Archive(spark, data_dir).json_reports())


def matrix_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each instance's column layouts and how often its matrices do not match them."""
    return matrices.layout_audit(Archive(spark, data_dir).reports())


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the history to wire format and return the records with hex-encoded keys and values."""
    envelopes_df = publish_history(
        Archive(spark, data_dir), f"{work_folder(spark, 'encoded')}/topic"
    )
    return envelopes_df.select("stream", *SOURCE_POSITION, *hex_columns("key", "value"))


def order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flat snapshots and trades sorted by header columns, and return row numbers and sort keys."""
    archive = Archive(spark, data_dir)
    export_dir = work_folder(spark, "ordered-records")

    def export_sorted(kind: str, df: DataFrame) -> DataFrame:
        write_sorted(df, RECORD_SORT_COLUMNS, f"{export_dir}/{kind}")
        return read_with_row_numbers(spark, f"{export_dir}/{kind}").select(
            F.lit(kind).alias("kind"), "seq", *RECORD_SORT_COLUMNS
        )

    dfs_by_kind = {
        "snapshot": flat.flatten_snapshots(archive.snapshots()),
        "trade": flat.flatten_trades(archive.trades()),
    }
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, (partial(export_sorted, *item) for item in dfs_by_kind.items())
        ),
    )


def order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the per-minute PnL view sorted by time and instance, and return it with row numbers."""
    path = f"{work_folder(spark, 'ordered-metrics')}/{PNL_1M.name}"
    write_sorted(
        PNL_1M.over(flatten_snapshots(spark, data_dir)), METRIC_SORT_COLUMNS, path
    )
    return read_with_row_numbers(spark, path)
