"""Machine learning models fitted to historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskwatch.messages import HEADER_COLUMNS, SNAPSHOT
from deskwatch.models import anomalies, commission, forecast, risk_factor, styles
from deskwatch.operators.routing import decode_stream
from deskwatch.sources.archive import Archive


def fit_commission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each account's effective commission rate to its reported fees and report the goodness of fit."""
    archive = Archive(spark, data_dir)
    return commission.fit_commission_rates(archive.snapshots(), archive.trades())


def price_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal factor of one-minute returns and each code's loading on it."""
    return risk_factor.principal_factor_loadings(Archive(spark, data_dir).trades())


def cluster_trading_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four trading styles based on their fills."""
    return styles.cluster_styles(Archive(spark, data_dir).trades())


def forecast_traded_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest day's traded value per instance and 15-minute window from the previous days."""
    return forecast.forecast_latest_day(Archive(spark, data_dir).trades())


def snapshot_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic's snapshots for data errors and unusual moves, using the decoded history as a baseline."""
    archive = Archive(spark, data_dir)
    incoming_df = decode_stream(
        archive.envelopes(), SNAPSHOT, [*HEADER_COLUMNS, *anomalies.AMOUNT_COLUMNS]
    )
    return anomalies.Baselines.learn(archive.snapshots()).score(incoming_df)
