"""Windowed aggregations maintained incrementally as materialized views."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_finite
from deskwatch.functions.epochs import truncating_divide, tumbling_window_start
from deskwatch.messages import ACCOUNT_KEY, SNAPSHOT, TRADE
from deskwatch.operators.flat import EVENT_DATE, with_event_date, with_timestamps
from deskwatch.operators.routing import decode_stream
from deskwatch.operators.views import View
from deskwatch.sources.table import StorageConflictError, Table
from deskwatch.streaming.hours import with_epoch_second
from deskwatch.streaming.sinks import LiveTable, apply_batches, upsert_stream

DIVERTED_TABLE = "diverted"

_STRETCHES = 3
_WINDOW_BOUNDS = ("window.start AS time", "window.end AS window_end")


def _upsert_windows(
    windows_df: DataFrame, keys: Sequence[str], folder: str, interval: str | None
) -> LiveTable:
    return upsert_stream(
        with_event_date(windows_df, "time"),
        folder,
        keys,
        partition_by=EVENT_DATE,
        interval=interval,
    )


def _is_on_time(allowance: timedelta) -> Column:
    """Check that a record arrived within ``allowance`` of its event time; historical records have no arrival time and pass."""
    abs_delay_micros = F.abs(F.unix_micros("src_time") - F.unix_micros("event_time"))
    return F.coalesce(
        abs_delay_micros <= allowance // timedelta(microseconds=1), F.lit(True)
    )


def _maintain_on_time_view(
    flat: DataFrame, view: View, folder: str, lateness: timedelta, interval: str | None
) -> LiveTable:
    """Maintain the view without a state store by recomputing each batch's windows from their stored inputs."""
    spark = flat.sparkSession
    is_on_time = _is_on_time(lateness)

    def select_inputs(df: DataFrame) -> DataFrame:
        windowed_df = df.where(is_on_time).select(
            *dict.fromkeys(view.inputs), tumbling_window_start("event_time", view.width)
        )
        return with_epoch_second(with_event_date(windowed_df, "time")).drop("time")

    def aggregate_windows(df: DataFrame) -> DataFrame:
        return with_event_date(view.over(df), "time")

    diverted_table = Table.create(spark, f"{folder}/{DIVERTED_TABLE}", flat.schema)
    inputs_table = Table.create(
        spark, f"{folder}/inputs", select_inputs(flat).schema, (), EVENT_DATE, "second"
    )
    view_table = Table.create(
        spark, folder, aggregate_windows(flat).schema, view.keys, EVENT_DATE
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_inputs_df = select_inputs(batch_df)
        stored_inputs_df = inputs_table.lookup(
            new_inputs_df.select(EVENT_DATE, "second", *view.groups)
        )
        view_table.upsert(
            aggregate_windows(new_inputs_df.unionByName(stored_inputs_df)), batch_id
        )
        inputs_table.append(new_inputs_df, batch_id)
        diverted_table.append(batch_df.where(~is_on_time), batch_id)

    return LiveTable(
        apply_batches(flat, folder, process_batch, interval=interval), view_table.read
    )


def keep_view(
    flat: DataFrame,
    view: View,
    folder: str,
    *,
    lateness: timedelta | None = None,
    interval: str | None = None,
) -> LiveTable:
    """Maintain ``view`` over a stream of its flat table, upserting windows as they change.

    By default a record updates its window however late it is, and the state store retains every
    window. With ``lateness`` the query is stateless, and a record whose ``src_time`` differs from its
    event time by more than that is written to ``folder/diverted`` instead. Lateness is evaluated per
    record, so unlike with a watermark the result does not depend on batch boundaries.
    """
    spark = flat.sparkSession
    has_lateness_limit = lateness is not None
    if (
        Table(spark, folder).exists()
        and Table(spark, f"{folder}/{DIVERTED_TABLE}").exists() != has_lateness_limit
    ):
        raise StorageConflictError(
            f"{folder} was begun {'without' if has_lateness_limit else 'with'} a limit on lateness"
        )
    if has_lateness_limit:
        return _maintain_on_time_view(flat, view, folder, lateness, interval)
    return _upsert_windows(view.over(flat), view.keys, folder, interval)


def keep_cash_revisions(
    envelopes: DataFrame, folder: str, *, interval: str | None = None
) -> LiveTable:
    """Maintain mean cash per minute and account, with and without snapshots that arrived after the window ended.

    A micro-batch may contain a large backlog, so it is committed in three arrival-time buckets.
    Later buckets update the sums and counts stored by earlier ones.
    """
    snapshots_df = with_timestamps(
        decode_stream(envelopes, SNAPSHOT, [*ACCOUNT_KEY, "event_time", "cash"])
    )
    snapshots_df = snapshots_df.select(*ACCOUNT_KEY, "event_time", "cash", "src_time")
    is_late = F.col("src_time") >= F.col("window.end")
    arrival_micros = F.unix_micros("src_time")
    aggregations = {
        "snapshots": F.count("*"),
        "late_snapshots": F.count_if(is_late),
        "sum_on_time": F.sum(F.when(~is_late, F.col("cash"))),
        "sum": F.sum("cash"),
        "last_arrival": F.max("src_time"),
    }

    def aggregate_windows(df: DataFrame) -> DataFrame:
        windows = df.withColumn("window", F.window("event_time", "1 minute")).groupBy(
            "window", *ACCOUNT_KEY
        )
        windows = windows.agg(
            *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
        )
        return with_event_date(
            windows.selectExpr(_WINDOW_BOUNDS[0], *ACCOUNT_KEY, *aggregations), "time"
        )

    table = Table.create(
        envelopes.sparkSession,
        folder,
        aggregate_windows(snapshots_df).schema,
        ["time", *ACCOUNT_KEY],
        EVENT_DATE,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_arrival, max_arrival = batch_df.agg(
            F.min(arrival_micros), F.max(arrival_micros)
        ).first()
        for bucket in range(_STRETCHES if min_arrival is not None else 0):
            in_bucket = (
                truncating_divide(
                    arrival_micros - min_arrival,
                    (max_arrival - min_arrival) // _STRETCHES + 1,
                )
                == bucket
            )
            table.accumulate(
                aggregate_windows(batch_df.where(in_bucket)),
                batch_id * _STRETCHES + bucket,
                greatest=["last_arrival"],
            )

    def read_averages() -> DataFrame:
        mean_cash_on_time = F.try_divide(
            "sum_on_time", F.col("snapshots") - F.col("late_snapshots")
        ).alias("cash_on_time")
        mean_cash = F.try_divide("sum", "snapshots").alias("cash")
        return table.read().select(
            "time",
            *ACCOUNT_KEY,
            "snapshots",
            "late_snapshots",
            mean_cash_on_time,
            mean_cash,
            "last_arrival",
        )

    return LiveTable(
        apply_batches(snapshots_df, folder, process_batch, interval=interval),
        read_averages,
    )


def keep_sliding_value(
    trades: DataFrame,
    folder: str,
    *,
    width: str = "30 minutes",
    step: str = "5 minutes",
    interval: str | None = None,
) -> LiveTable:
    """Maintain the trade count, total value and maximum value per instance and sliding window."""
    windows_df = (
        with_timestamps(trades.where(is_finite("value")))
        .groupBy(F.window("event_time", width, step), "instance")
        .agg(
            F.count("*").alias("trades"),
            F.sum("value").alias("value"),
            F.max("value").alias("max_value"),
        )
        .selectExpr(*_WINDOW_BOUNDS, "instance", "trades", "value", "max_value")
    )
    return _upsert_windows(windows_df, ["time", "instance"], folder, interval)


def keep_punctual_value(
    envelopes: DataFrame,
    folder: str,
    *,
    allowance: timedelta = timedelta(minutes=10),
    width: str = "15 minutes",
    interval: str | None = None,
) -> LiveTable:
    """Maintain traded value per window and instance for trades that arrived within ``allowance``.

    The view is stored in ``folder/view``; trades that are too late or dated too far ahead go to
    ``folder/diverted``. Each batch's totals are added to the stored windows, so the query is stateless.
    A watermark would also bound state, but would drop on-time trades from a lagging partition.
    """
    spark = envelopes.sparkSession
    trades_df = (
        with_timestamps(decode_stream(envelopes, TRADE))
        .where(F.col("event_time").isNotNull())
        .drop("decoded")
    )
    is_on_time = _is_on_time(allowance)

    def aggregate_windows(df: DataFrame) -> DataFrame:
        windows = df.where(is_on_time).groupBy(
            tumbling_window_start("event_time", width), "instance"
        )
        return with_event_date(
            windows.agg(F.count("*").alias("trades"), F.sum("value").alias("value")),
            "time",
        )

    view_table = Table.create(
        spark,
        f"{folder}/view",
        aggregate_windows(trades_df).schema,
        ["time", "instance"],
        EVENT_DATE,
    )
    diverted_table = Table.create(spark, f"{folder}/diverted", trades_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        diverted_table.append(batch_df.where(~is_on_time), batch_id)
        view_table.accumulate(aggregate_windows(batch_df), batch_id)

    return LiveTable(
        apply_batches(trades_df, folder, process_batch, interval=interval),
        view_table.read,
    )
