"""Streaming jobs beyond the monitor's views: late data, current state, sessions, joins and alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskwatch.operators.flat import EVENT_DATE
from deskwatch.sources.archive import Archive
from deskwatch.streaming.alerts import keep_margin_alerts
from deskwatch.streaming.bursts import keep_bursts
from deskwatch.streaming.current import keep_current_positions, keep_latest_accounts
from deskwatch.streaming.follow_ups import maintain_follow_ups
from deskwatch.streaming.silences import keep_silences
from deskwatch.streaming.tables import keep_distinct_trades
from deskwatch.streaming.views import (
    keep_cash_revisions,
    keep_punctual_value,
    keep_sliding_value,
)
from deskwatch.workspace import work_folder

_streaming_archive = partial(Archive, streaming=True)


def stream_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much late snapshots changed each cash window, processing the topic in arrival order."""
    return keep_cash_revisions(
        _streaming_archive(spark, data_dir).envelopes(),
        work_folder(spark, "cash-revisions"),
    ).final()


def stream_bounded_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum traded value per 15-minute window for trades that arrived within ten minutes of their event time."""
    view = keep_punctual_value(
        _streaming_archive(spark, data_dir).envelopes(),
        work_folder(spark, "punctual-value"),
    )
    return view.final().drop(EVENT_DATE)


def stream_dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trade stream by dropping producer retries."""
    table = keep_distinct_trades(
        _streaming_archive(spark, data_dir).envelopes(),
        work_folder(spark, "distinct-trades"),
    )
    return table.final().drop(EVENT_DATE)


def stream_latest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each account."""
    return keep_latest_accounts(
        _streaming_archive(spark, data_dir).envelopes(), work_folder(spark, "accounts")
    ).final()


def stream_current_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's current positions; a newer report fully replaces the previous one."""
    return keep_current_positions(
        _streaming_archive(spark, data_dir).envelopes(), work_folder(spark, "positions")
    ).final()


def stream_sliding_traded_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each instance's traded value over a 30-minute window that slides every five minutes."""
    view = keep_sliding_value(
        _streaming_archive(spark, data_dir).trades(),
        work_folder(spark, "sliding-value"),
    )
    return view.final().drop(EVENT_DATE)


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's trades into bursts of activity, such as rebalances."""
    return keep_bursts(
        _streaming_archive(spark, data_dir).trades(), work_folder(spark, "bursts")
    ).final()


def stream_trade_snapshot_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each trade to the account snapshot that followed it within one minute."""
    archive = _streaming_archive(spark, data_dir)
    return maintain_follow_ups(
        archive.trades(), archive.snapshots(), work_folder(spark, "follow-ups")
    ).final()


def stream_margin_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts raised when an account's margin reaches 80% of its value and cleared below 70%."""
    return keep_margin_alerts(
        _streaming_archive(spark, data_dir).snapshots(),
        work_folder(spark, "margin-alerts"),
    ).final()


def stream_silent_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than two minutes in an account's snapshots within a trading day."""
    return keep_silences(
        _streaming_archive(spark, data_dir).snapshots(), work_folder(spark, "silences")
    ).final()
