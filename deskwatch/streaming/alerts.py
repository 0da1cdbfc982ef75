"""Margin alerts with hysteresis, corrected or retracted when snapshots arrive late."""

from __future__ import annotations

import math
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_finite, is_positive
from deskwatch.messages import ACCOUNT_KEY
from deskwatch.operators.events import (
    EVENT_ORDER,
    second_to_timestamp,
    with_valid_event_second,
)
from deskwatch.operators.flat import EVENT_DATE
from deskwatch.operators.joins import null_safe_join
from deskwatch.operators.sequences import find_consecutive_runs
from deskwatch.operators.timeline import Timeline, preceding, running_max, running_sum
from deskwatch.sources.table import Table
from deskwatch.streaming.hours import HOUR_COLUMNS, HourIndex, with_hour
from deskwatch.streaming.sinks import LiveTable, apply_batches
from deskwatch.workspace import scratch

_ACCOUNT_SCHEMA = "instance string, market_type string"
# A run of readings and the state after it: the account's latest alert number, raise time and running peak.
_RUN_SCHEMA = f"{_ACCOUNT_SCHEMA}, event_date date, hour bigint, second bigint, src_partition int, src_offset bigint, usage double"
_STATE_SCHEMA = "alert bigint, raised bigint, peak double"
_ALERTS_SCHEMA = f"{_ACCOUNT_SCHEMA}, alert bigint, raised timestamp, cleared timestamp, peak_usage double"

_ACCOUNT_HOUR_KEYS = (*ACCOUNT_KEY, "hour")


def _aggregate_hourly_runs(readings_df: DataFrame, is_high: Column) -> DataFrame:
    """Collapse each run of high or low readings within an hour to its first reading, with the run's peak usage."""
    runs_df = find_consecutive_runs(
        readings_df.distinct(),
        Timeline(readings_df, _ACCOUNT_HOUR_KEYS, EVENT_ORDER),
        is_high,
        usage=F.max("usage"),
    )
    return with_hour(runs_df.select(*ACCOUNT_KEY, "begin.*", "usage"))


def _select_runs_to_recompute(
    runs_df: DataFrame, affected_hours_df: DataFrame
) -> DataFrame:
    """Return each account's runs from its earliest affected hour onward, plus the preceding run, flagged ``settled``."""
    earliest_df = affected_hours_df.groupBy(*ACCOUNT_KEY).agg(
        F.min("hour").alias("earliest")
    )
    runs_df = null_safe_join(runs_df, earliest_df, ACCOUNT_KEY).selectExpr(
        *runs_df.columns, "hour < earliest AS settled"
    )
    last_run = F.max_by(F.struct(runs_df.columns), F.struct(*EVENT_ORDER)).alias("run")
    return (
        runs_df.where("settled")
        .groupBy(*ACCOUNT_KEY)
        .agg(last_run)
        .select("run.*")
        .union(runs_df.where("NOT settled"))
    )


def _with_alert_state(
    runs_df: DataFrame, timeline: Timeline, is_high: Column
) -> DataFrame:
    """Compute the alert state after each run. An account's first run may supply the initial state."""
    lagged_df = timeline.scan(runs_df, was_high=preceding(is_high))
    is_alert_start = is_high & ~F.coalesce("was_high", F.lit(False))
    numbered_df = timeline.scan(
        lagged_df,
        number=running_sum(F.coalesce("alert", is_alert_start.cast("long"))),
        since=running_max(
            F.coalesce("raised", F.when(is_alert_start, F.col("second")))
        ),
    )
    peak_df = timeline.scan(
        numbered_df,
        best=running_max(
            F.struct("number", F.coalesce("peak", "usage").alias("usage"))
        ),
    )
    state_cols = {
        "alert": F.col("number"),
        "raised": F.col("since"),
        "peak": F.col("best.usage"),
    }
    return peak_df.withColumns(state_cols).select(runs_df.columns)


def _build_alerts(state_df: DataFrame, is_high: Column) -> DataFrame:
    """Return the alerts that are open during any of the given runs."""
    alerts_df = state_df.groupBy(*ACCOUNT_KEY, "alert", "raised").agg(
        F.min(F.when(~is_high, F.col("second"))).alias("cleared"),
        F.max(F.when(is_high, F.col("peak"))).alias("peak_usage"),
    )
    timestamp_cols = second_to_timestamp("raised", "raised"), second_to_timestamp(
        "cleared", "cleared"
    )
    return alerts_df.dropna(subset="peak_usage").select(
        *ACCOUNT_KEY, "alert", *timestamp_cols, "peak_usage"
    )


def keep_margin_alerts(
    snapshots: DataFrame,
    folder: str,
    *,
    raise_at: float = 0.8,
    clear_below: float = 0.7,
    interval: str | None = None,
) -> LiveTable:
    """Maintain one row per alert, raised when usage reaches ``raise_at`` and cleared below ``clear_below``.

    Usage is margin divided by total value. Readings between the thresholds cannot change the state
    and are dropped. The rest are aggregated per account and hour into runs of high or low readings,
    each stored with the resulting alert state. A micro-batch recomputes the affected hours and
    renumbers alerts from the preceding run onward, so its cost depends on how late its readings are
    rather than on the length of the history.
    """
    if clear_below > raise_at:
        raise ValueError("clear_below must not exceed raise_at")
    spark = snapshots.sparkSession
    is_high = F.col("usage") >= raise_at
    readings_df = with_hour(
        with_valid_event_second(snapshots)
        .where(is_finite("margin") & is_positive("total_value"))
        .select(
            *ACCOUNT_KEY,
            *EVENT_ORDER,
            F.try_divide("margin", "total_value").alias("usage"),
        )
        .where(is_high | (F.col("usage") < clear_below))
    )
    readings_table = Table.create(
        spark,
        f"{folder}/readings",
        readings_df.schema,
        partition_by=EVENT_DATE,
        cluster_by="hour",
    )
    runs_table = Table.create(
        spark,
        f"{folder}/runs",
        f"{_RUN_SCHEMA}, {_STATE_SCHEMA}",
        [*ACCOUNT_KEY, *EVENT_ORDER],
        *HOUR_COLUMNS,
    )
    alerts_table = Table.create(
        spark, f"{folder}/view", _ALERTS_SCHEMA, [*ACCOUNT_KEY, "alert"]
    )
    index = HourIndex(readings_df, ACCOUNT_KEY, f"{folder}/index")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_hours_df = batch_df.select(*ACCOUNT_KEY, *HOUR_COLUMNS)
        with ExitStack() as stack:

            def materialize(df: DataFrame) -> DataFrame:
                return stack.enter_context(scratch(df, folder))

            lookup_hours_df = stack.enter_context(
                index.around(batch_df, before=1, after=math.inf)
            )
            existing_df = materialize(
                _select_runs_to_recompute(
                    runs_table.lookup(lookup_hours_df), affected_hours_df
                )
            )
            recomputed_df = _aggregate_hourly_runs(
                batch_df.unionByName(
                    stack.enter_context(readings_table.fetched(affected_hours_df))
                ),
                is_high,
            )
            unaffected_df = null_safe_join(
                existing_df.where("NOT settled"),
                affected_hours_df,
                affected_hours_df.columns,
                "left_anti",
            ).select(recomputed_df.columns)
            runs_df = materialize(
                existing_df.where("settled").unionByName(
                    recomputed_df.union(unaffected_df), allowMissingColumns=True
                )
            )
            state_df = materialize(
                _with_alert_state(
                    runs_df, Timeline(runs_df, ACCOUNT_KEY, EVENT_ORDER), is_high
                )
            )
            alerts_table.upsert(
                _build_alerts(state_df, is_high),
                batch_id,
                replacing=_build_alerts(existing_df, is_high),
            )
            runs_table.upsert(state_df, batch_id, replacing=existing_df)
        readings_table.append(batch_df, batch_id)
        index.add(batch_df, batch_id)

    return LiveTable(
        apply_batches(readings_df, folder, process_batch, interval=interval),
        alerts_table.read,
    )
