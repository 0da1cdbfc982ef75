"""Analyses of account snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskwatch.operators import accounts, moving_average
from deskwatch.sources.archive import Archive


def market_value_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot with the average market value of its instance's last 16 snapshots."""
    return moving_average.moving_average(Archive(spark, data_dir).snapshots())


def market_value_trailing_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instance's trailing 15-minute average market value, regardless of reporting rate."""
    return moving_average.trailing_average(Archive(spark, data_dir).snapshots())


def cash_change_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each account's cash between consecutive reported minutes."""
    return accounts.cash_changes(Archive(spark, data_dir).snapshots())


def account_minutes_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each account to one-minute intervals, forward-filling gaps of up to 15 minutes."""
    return accounts.forward_fill_minutes(Archive(spark, data_dir).snapshots())


def pnl_drawdown_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's maximum PnL drawdown per trading day."""
    return accounts.daily_drawdowns(Archive(spark, data_dir).snapshots())


def firm_return_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the firm's return on capital per minute, along with the worst-performing instance."""
    return accounts.firm_returns(Archive(spark, data_dir).snapshots())


def server_figure_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's reported margin and commission against the trading server's."""
    return accounts.server_figure_breaks(Archive(spark, data_dir).snapshots())


def ewma_pnl_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted volatility of each account's minute-to-minute PnL."""
    return accounts.ewma_volatility(Archive(spark, data_dir).snapshots())


def approx_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's historical one-minute value at risk (VaR)."""
    return accounts.value_at_risk(Archive(spark, data_dir).snapshots())
