"""Inactivity gap detection: periods of a trading day in which an account sent no snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.operators.events import (
    ACCOUNT_DAY_KEY,
    second_to_timestamp,
    event_window_start,
    with_valid_event_second,
)
from deskwatch.operators.joins import null_safe_join
from deskwatch.operators.sequences import sessionize_intervals
from deskwatch.session import cached
from deskwatch.sources.table import Table
from deskwatch.streaming.sinks import LiveTable, apply_batches

_ACCOUNT_DAY_SCHEMA = "ds bigint, instance string, market_type string"
_SPANS_SCHEMA = f"{_ACCOUNT_DAY_SCHEMA}, first bigint, last bigint"
_SILENCES_SCHEMA = (
    f"{_ACCOUNT_DAY_SCHEMA}, last_seen timestamp, resumed timestamp, silent_s bigint"
)


def _find_activity_gaps(spans_df: DataFrame, patience: int) -> DataFrame:
    """Return gaps over ``patience`` seconds from each activity span to the next, or to the day's latest snapshot."""
    daily_latest_df = spans_df.groupBy("ds").agg(F.max("last").alias("newest"))
    next_span_start = F.lead("first").over(
        Window.partitionBy(*ACCOUNT_DAY_KEY).orderBy("first")
    )
    return (
        null_safe_join(
            spans_df.withColumn("resumed", next_span_start), daily_latest_df, ["ds"]
        )
        .withColumn("silent_s", F.coalesce("resumed", "newest") - F.col("last"))
        .where(F.col("silent_s") > patience)
        .select(
            *ACCOUNT_DAY_KEY,
            second_to_timestamp("last", "last_seen"),
            second_to_timestamp("resumed", "resumed"),
            "silent_s",
        )
    )


def keep_silences(
    snapshots: DataFrame,
    folder: str,
    *,
    patience: int = 120,
    interval: str | None = None,
) -> LiveTable:
    """Maintain one row per gap longer than ``patience`` seconds; ``resumed`` is null while the gap is open.

    Gaps are measured in event time, not processing time. A state table stores only the activity
    spans between gaps; late snapshots can extend, create or merge spans.
    """
    spark = snapshots.sparkSession
    spans_table = Table.create(
        spark, f"{folder}/spans", _SPANS_SCHEMA, [*ACCOUNT_DAY_KEY, "first"], "ds"
    )
    gaps_table = Table.create(
        spark, f"{folder}/view", _SILENCES_SCHEMA, [*ACCOUNT_DAY_KEY, "last_seen"], "ds"
    )
    span_bounds = [F.min("first").alias("first"), F.max("last").alias("last")]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        intervals_df = batch_df.withColumns(
            {"first": F.col("second"), "last": F.col("second")}
        )
        batch_spans_df = (
            intervals_df.groupBy(*ACCOUNT_DAY_KEY, event_window_start(patience + 1))
            .agg(*span_bounds)
            .drop("start")
        )
        with cached(batch_spans_df), spans_table.fetched(
            batch_spans_df.select(*ACCOUNT_DAY_KEY)
        ) as stored_df:
            sessionized_df = sessionize_intervals(
                batch_spans_df.unionByName(stored_df), ACCOUNT_DAY_KEY, patience
            )
            spans_table.upsert(
                sessionized_df.groupBy(*ACCOUNT_DAY_KEY, "origin").agg(*span_bounds),
                batch_id,
                replacing=stored_df,
            )
        # Recompute whole days: a snapshot from any account extends the open gaps of all other accounts that day.
        days_df = batch_df.select("ds")
        gaps_table.upsert(
            _find_activity_gaps(spans_table.lookup(days_df), patience),
            batch_id,
            replacing=gaps_table.lookup(days_df),
        )

    events_df = with_valid_event_second(snapshots).select(*ACCOUNT_DAY_KEY, "second")
    return LiveTable(
        apply_batches(events_df, folder, process_batch, interval=interval),
        gaps_table.read,
    )
