"""Analyses of the position report history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskwatch.operators import positions
from deskwatch.operators.overlap import closest_peers
from deskwatch.sources.archive import Archive


def position_gap_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between actual and target positions per minute and instance."""
    return positions.target_gaps(Archive(spark, data_dir).reports())


def position_break_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find position breaks: periods when an account's position in a code differed from the trading server's."""
    return positions.break_episodes(Archive(spark, data_dir).reports())


def position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated reports into validity intervals for point-in-time lookups."""
    return positions.position_history(Archive(spark, data_dir).reports())


def position_trade_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported position changes against each account's trades and return the mismatches."""
    archive = Archive(spark, data_dir)
    return positions.unexplained_changes(archive.reports(), archive.trades())


def closing_exposure_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the firm's long and short exposure per code at the end of each trading day."""
    return positions.closing_exposure(Archive(spark, data_dir).reports())


def market_value_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's reported market value with the sum of its positions, per minute."""
    archive = Archive(spark, data_dir)
    return positions.market_value_cross_check(archive.reports(), archive.snapshots())


def portfolio_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account, find the three other accounts with the highest portfolio overlap."""
    return closest_peers(Archive(spark, data_dir).reports())
