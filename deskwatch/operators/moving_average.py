"""Row-based and time-based moving averages of each instance's market value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_finite
from deskwatch.functions.epochs import MINUTE
from deskwatch.messages import SOURCE_POSITION
from deskwatch.operators.events import (
    EVENT_ORDER,
    second_to_timestamp,
    event_window_start,
    with_valid_event_second,
)
from deskwatch.operators.timeline import Timeline
from deskwatch.session import repartition_by_keys

VIEW_NAME = "market_value_moving_avg"
# Despite the established column name, the window is measured in rows, not minutes.
AVERAGE_COLUMN = "moving_avg_15min"
PRECEDING_ROWS = 15

_COPIES_PER_TASK = 100_000


def frame_mean(window: WindowSpec, preceding_rows: int) -> Column:
    """Return the mean market value over the current row and the ``preceding_rows`` before it."""
    return F.avg("market_value").over(
        window.rowsBetween(-preceding_rows, Window.currentRow)
    )


def moving_average(
    snapshots: DataFrame, preceding_rows: int = PRECEDING_ROWS
) -> DataFrame:
    """Average the market value of each snapshot and the ``preceding_rows`` before it, per instance.

    Duplicate rows are consecutive in the sort order and cannot be split across range partitions,
    so at most one frame of them is sorted. The frame of each remaining duplicate contains only
    its own value, which is therefore its average.
    """
    valid_df = with_valid_event_second(snapshots)
    frame_size = preceding_rows + 1
    duplicate_counts = valid_df.groupBy(
        "instance", *EVENT_ORDER, "market_value"
    ).count()
    capped_df = duplicate_counts.withColumn(
        "count", F.explode(F.sequence(F.lit(1), F.least("count", F.lit(frame_size))))
    )
    averaged_df = Timeline(valid_df, ["instance"], EVENT_ORDER).slide(
        capped_df,
        preceding_rows,
        **{AVERAGE_COLUMN: lambda window: frame_mean(window, preceding_rows)},
    )
    chunk_start = F.col("done")
    chunk_starts = F.sequence(
        F.lit(frame_size), F.col("count") - 1, F.lit(_COPIES_PER_TASK)
    )
    remaining_duplicates = (
        repartition_by_keys(
            duplicate_counts.where(F.col("count") > frame_size).withColumn(
                "done", F.explode(chunk_starts)
            ),
            *SOURCE_POSITION,
            "done",
        )
        .withColumn(
            "done",
            F.explode(
                F.sequence(
                    chunk_start + 1, F.least("count", chunk_start + _COPIES_PER_TASK)
                )
            ),
        )
        .withColumn(AVERAGE_COLUMN, F.col("market_value"))
    )
    output_cols = [
        *SOURCE_POSITION,
        second_to_timestamp("second"),
        "instance",
        "market_value",
        AVERAGE_COLUMN,
    ]
    return averaged_df.select(output_cols).union(
        remaining_duplicates.select(output_cols)
    )


def trailing_average(
    snapshots: DataFrame, window_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Average the finite market values of the last ``window_seconds``, per instance and event second.

    Time is bucketed into blocks of ``window_seconds``, so each frame is a prefix of the current
    block plus a suffix of the previous one. Both are running sums within a block, so no task holds
    more than two blocks of an instance, the work per row is constant, and no precision is lost by
    subtracting an outlier from a running total.
    """
    per_second_totals = (
        with_valid_event_second(snapshots)
        .where(is_finite("market_value"))
        .groupBy("instance", "second")
        .agg(F.count("*").alias("count"), F.sum("market_value").alias("total"))
    )
    is_current_block = F.col("own")
    bucketed_df = per_second_totals.select(
        "*", F.explode(F.array(F.lit(True), F.lit(False))).alias("own")
    ).withColumns(
        {
            "block": event_window_start(window_seconds)
            + F.when(is_current_block, 0).otherwise(window_seconds),
            "phase": F.pmod("second", F.lit(window_seconds)),
        }
    )
    block_window = Window.partitionBy("instance", "block")
    prefix_window = block_window.orderBy("phase").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_window = block_window.orderBy(F.desc("phase")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def sum_over_frame(name: str) -> Column:
        previous_block_sum = F.sum(F.when(~is_current_block, F.col(name))).over(
            suffix_window
        )
        return F.sum(F.when(is_current_block, F.col(name))).over(
            prefix_window
        ) + F.coalesce(previous_block_sum, F.lit(0))

    return (
        bucketed_df.withColumns(
            {
                "snapshots": sum_over_frame("count"),
                "avg_market_value": sum_over_frame("total") / sum_over_frame("count"),
            }
        )
        .where(is_current_block)
        .select(
            second_to_timestamp("second"), "instance", "snapshots", "avg_market_value"
        )
    )
