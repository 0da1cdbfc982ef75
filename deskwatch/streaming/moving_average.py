"""Row-based moving average of market value that stays exact however late snapshots arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.messages import SOURCE_POSITION
from deskwatch.operators.events import EVENT_ORDER
from deskwatch.operators.moving_average import (
    AVERAGE_COLUMN,
    PRECEDING_ROWS,
    frame_mean,
)
from deskwatch.operators.timeline import Timeline
from deskwatch.sources.table import Table
from deskwatch.streaming.hours import (
    HOUR_COLUMNS,
    HourIndex,
    with_hour,
    with_epoch_second,
)
from deskwatch.streaming.sinks import LiveTable, apply_batches

INPUT_COLUMNS = ("instance", "event_time", "market_value")


def keep_moving_average(
    snapshots: DataFrame,
    folder: str,
    *,
    preceding: int = PRECEDING_ROWS,
    interval: str | None = None,
) -> LiveTable:
    """Maintain the mean market value over each flat snapshot and the ``preceding`` rows before it.

    A new snapshot depends on that many earlier rows and affects as many later ones. A row-count index
    identifies the hours that contain them, so only those hours are read regardless of history size.
    Only rows whose window frame contains a new snapshot are upserted.
    """
    spark = snapshots.sparkSession
    projected_df = snapshots.select(
        *SOURCE_POSITION, F.col("event_time").alias("time"), "instance", "market_value"
    )
    input_df = with_hour(with_epoch_second(projected_df.dropna(subset="time")))
    schema = (
        input_df.withColumn(AVERAGE_COLUMN, F.col("market_value")).drop("second").schema
    )
    averages_table = Table.create(
        spark, f"{folder}/view", schema, ["instance", *SOURCE_POSITION], *HOUR_COLUMNS
    )
    hour_index = HourIndex(input_df, ["instance"], f"{folder}/index")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with hour_index.around(
            batch_df, preceding, preceding
        ) as lookup_keys_df, averages_table.fetched(lookup_keys_df) as stored_df:
            existing_df = (
                with_epoch_second(stored_df)
                .drop(AVERAGE_COLUMN)
                .withColumn("fresh", F.lit(False))
            )
            combined_df = batch_df.withColumn("fresh", F.lit(True)).unionByName(
                existing_df
            )
            recomputed_df = Timeline(combined_df, ["instance"], EVENT_ORDER).slide(
                combined_df,
                preceding,
                affected=lambda window: F.max("fresh").over(
                    window.rowsBetween(-preceding, Window.currentRow)
                ),
                **{AVERAGE_COLUMN: lambda window: frame_mean(window, preceding)},
            )
            averages_table.upsert(recomputed_df.where("affected"), batch_id)
        hour_index.add(batch_df, batch_id)

    return LiveTable(
        apply_batches(input_df, folder, process_batch, interval=interval),
        lambda: averages_table.read().drop(*HOUR_COLUMNS),
    )
