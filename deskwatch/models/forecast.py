"""Forecasting of each instance's traded value per 15-minute window."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_finite, is_positive
from deskwatch.functions.epochs import DAY, MINUTE
from deskwatch.operators.events import (
    second_to_timestamp,
    event_window_start,
    with_valid_event_second,
)
from deskwatch.workspace import stage

# An effect with n observations is scaled by n / (n + strength), shrinking rare ones towards zero.
_SHRINKAGE_STRENGTH = 5


def traded_value_by_window(
    trades: DataFrame, window_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Sum positive trade values into ``actual`` per day, instance and window; ``slot`` is the time of day."""
    valid_df = (
        with_valid_event_second(trades)
        .dropna(subset=["ds", "instance"])
        .where(is_positive("value"))
    )
    totals_df = valid_df.groupBy(
        "ds", "instance", event_window_start(window_seconds)
    ).agg(F.sum("value").alias("actual"))
    return totals_df.withColumn("slot", F.pmod("start", F.lit(DAY)))


@dataclass(frozen=True)
class VolumeModel:
    """Additive model: log(traded value) = instance level + firm-wide time-of-day effect."""

    overall: float | None
    levels: DataFrame
    slots: DataFrame

    @classmethod
    def fit(cls, window_totals: DataFrame) -> VolumeModel:
        log_values_df = window_totals.where(is_finite("actual")).withColumn(
            "log", F.log("actual")
        )
        levels_df = log_values_df.groupBy("instance").agg(F.avg("log").alias("level"))
        effect = F.sum(F.col("log") - F.col("level")) / (
            F.count("*") + _SHRINKAGE_STRENGTH
        )
        slot_effects_df = (
            log_values_df.join(levels_df, "instance")
            .groupBy("slot")
            .agg(effect.alias("effect"))
        )
        return cls(
            log_values_df.agg(F.avg("log")).first()[0], levels_df, slot_effects_df
        )

    def predict(self, windows: DataFrame) -> DataFrame:
        """Add ``predicted`` from ``instance`` and ``slot``; unseen instances fall back to the overall level."""
        log_prediction = F.coalesce("level", F.lit(self.overall)) + F.coalesce(
            "effect", F.lit(0.0)
        )
        joined_df = windows.join(self.levels, "instance", "left").join(
            self.slots, "slot", "left"
        )
        return joined_df.select(
            *windows.columns, F.exp(log_prediction).alias("predicted")
        )


def forecast_latest_day(trades: DataFrame) -> DataFrame:
    """Return actual and predicted values for the latest trading day, training on all earlier days."""
    totals_df = stage(traded_value_by_window(trades), "window-sums")
    latest_day = F.lit(totals_df.agg(F.max("ds")).first()[0])
    forecasts_df = VolumeModel.fit(totals_df.where(F.col("ds") < latest_day)).predict(
        totals_df.where(F.col("ds") == latest_day)
    )
    return forecasts_df.select(
        "instance", second_to_timestamp("start"), "actual", "predicted"
    )
