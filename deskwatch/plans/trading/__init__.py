"""Analyses of the trade history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskwatch.operators import trading
from deskwatch.operators.crossing import crossing_groups
from deskwatch.sources.archive import Archive
from deskwatch.sources.table import Table
from deskwatch.workspace import work_folder


def net_flow_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net buys against sells per instance and 15-minute window, with a daily running total."""
    return trading.compute_net_flows(Archive(spark, data_dir).trades())


def price_bars_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 15-minute OHLC bars per code from the firm's own fills."""
    return trading.build_ohlc_bars(Archive(spark, data_dir).trades())


def order_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fills into orders and compute slippage against the firm's average price at the time."""
    return trading.order_slippage(Archive(spark, data_dir).trades())


def top_codes_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most traded codes per market and 30-minute window."""
    return trading.rank_top_codes(Archive(spark, data_dir).trades())


def traded_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trading activity with subtotals by day, market, instance and code."""
    return trading.rollup_traded_value(Archive(spark, data_dir).trades())


def fifo_realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute FIFO realized PnL and the remaining open position per account and code."""
    return trading.compute_fifo_pnl(Archive(spark, data_dir).trades())


def turnover_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover (traded value relative to capital) per instance and 30-minute window."""
    archive = Archive(spark, data_dir)
    return trading.compute_turnover(archive.trades(), archive.snapshots())


def trades_with_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to its account's latest snapshot as of the trade time."""
    archive = Archive(spark, data_dir)
    return trading.with_account_state(archive.trades(), archive.snapshots())


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and traded codes per market from stored daily sketches."""
    sketch_table = Table.save(
        trading.build_order_sketches(Archive(spark, data_dir).trades()),
        work_folder(spark, "sketches"),
    )
    return trading.estimate_distinct_orders(sketch_table.read())


def cross_trade_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of instances connected, directly or transitively, by repeated cross trades."""
    return crossing_groups(Archive(spark, data_dir).trades())
