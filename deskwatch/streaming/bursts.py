"""Sessionize each account's trades into bursts, which arbitrarily late trades can extend or merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import finite_or_null, sum_or_zero
from deskwatch.functions.epochs import HOUR, date_of_second, window_start
from deskwatch.messages import ACCOUNT_KEY
from deskwatch.operators.events import (
    second_to_timestamp,
    event_window_start,
    with_valid_event_second,
)
from deskwatch.operators.flat import EVENT_DATE
from deskwatch.operators.joins import null_safe_join
from deskwatch.operators.sequences import sessionize_intervals
from deskwatch.session import cached
from deskwatch.sources.table import Table
from deskwatch.streaming.hours import HOUR_COLUMNS, explode_hour_ranges
from deskwatch.streaming.sinks import LiveTable, apply_batches

_BUCKET_SCHEMA = "instance string, market_type string, event_date date, hour bigint"
_BURSTS_SCHEMA = f"{_BUCKET_SCHEMA}, first_time timestamp, last_time timestamp, trades bigint, codes bigint, value double"
_BURST_CODES_SCHEMA = f"{_BUCKET_SCHEMA}, first bigint, last bigint, code string, trades bigint, value double"


def _burst_aggregates() -> list[Column]:
    return [
        F.max("last").alias("last"),
        F.sum("trades").alias("trades"),
        sum_or_zero("value").alias("value"),
    ]


def _with_hour_bucket(bursts_df: DataFrame) -> DataFrame:
    """Add each burst's date and hour bucket. Each is null if the burst crosses that bucket's boundary."""
    bucket_fns = {
        EVENT_DATE: date_of_second,
        "hour": lambda second: window_start(second, HOUR),
    }
    first, last = F.col("first"), F.col("last")
    return bursts_df.withColumns(
        {
            name: F.when(to_bucket(first) == to_bucket(last), to_bucket(first))
            for name, to_bucket in bucket_fns.items()
        }
    )


def _find_candidate_buckets(trades: DataFrame, gap: int) -> DataFrame:
    """Return every bucket that could contain a burst within ``gap`` seconds of these trades."""
    hours_df = explode_hour_ranges(
        trades, ACCOUNT_KEY, F.col("second") - gap, F.col("second") + gap
    )
    grouping_sets = [
        [*ACCOUNT_KEY, *HOUR_COLUMNS],
        [*ACCOUNT_KEY, EVENT_DATE],
        [*ACCOUNT_KEY],
    ]
    return hours_df.groupingSets(grouping_sets, *grouping_sets[0]).count().drop("count")


def _preaggregate_trades(trades: DataFrame, gap: int) -> DataFrame:
    """Aggregate an account's trades per code and window of ``gap`` + 1 seconds, which never spans two bursts."""
    return (
        trades.withColumns({"last": F.col("second"), "trades": F.lit(1)})
        .groupBy(*ACCOUNT_KEY, "code", event_window_start(gap + 1))
        .agg(F.min("second").alias("first"), *_burst_aggregates())
        .drop("start")
    )


def _aggregate_by_burst_and_code(intervals_df: DataFrame, gap: int) -> DataFrame:
    return (
        sessionize_intervals(intervals_df, ACCOUNT_KEY, gap)
        .groupBy(*ACCOUNT_KEY, F.col("origin").alias("first"), "code")
        .agg(*_burst_aggregates())
    )


def keep_bursts(
    trades: DataFrame, folder: str, *, gap: int = 30, interval: str | None = None
) -> LiveTable:
    """Maintain one row per burst: a sequence of an account's trades at most ``gap`` seconds apart.

    Bursts can only grow or merge, so individual trades are not stored. A side table holds each
    burst's totals per code, and each micro-batch is merged with nearby stored bursts. Spark's session
    windows are unsuitable because they require a watermark and cannot count distinct codes.
    """
    spark = trades.sparkSession
    bursts_table = Table.create(
        spark,
        f"{folder}/view",
        _BURSTS_SCHEMA,
        [*ACCOUNT_KEY, "first_time"],
        *HOUR_COLUMNS,
    )
    codes_table = Table.create(
        spark,
        f"{folder}/codes",
        _BURST_CODES_SCHEMA,
        [*ACCOUNT_KEY, "first", "code"],
        *HOUR_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(_find_candidate_buckets(batch_df, gap)) as buckets_df,
            codes_table.fetched(buckets_df) as existing_df,
            cached(_preaggregate_trades(batch_df, gap)) as intervals_df,
            cached(
                _aggregate_by_burst_and_code(
                    intervals_df.unionByName(existing_df.drop(*HOUR_COLUMNS)), gap
                )
            ) as code_totals_df,
        ):
            bursts_df = _with_hour_bucket(
                code_totals_df.groupBy(*ACCOUNT_KEY, "first").agg(
                    *_burst_aggregates(), F.count("code").alias("codes")
                )
            )
            timestamp_cols = [
                second_to_timestamp("first", "first_time"),
                second_to_timestamp("last", "last_time"),
            ]
            bursts_table.upsert(
                bursts_df.select("*", *timestamp_cols),
                batch_id,
                replacing=bursts_table.lookup(buckets_df),
            )
            bounds_df = bursts_df.select(*ACCOUNT_KEY, *HOUR_COLUMNS, "first", "last")
            codes_table.upsert(
                null_safe_join(
                    code_totals_df.drop("last"), bounds_df, [*ACCOUNT_KEY, "first"]
                ),
                batch_id,
                replacing=existing_df,
            )

    valid_trades_df = with_valid_event_second(trades).select(
        *ACCOUNT_KEY, "second", "code", finite_or_null("value").alias("value")
    )
    return LiveTable(
        apply_batches(valid_trades_df, folder, process_batch, interval=interval),
        lambda: bursts_table.read().drop(*HOUR_COLUMNS),
    )
