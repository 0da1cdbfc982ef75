"""Estimation of each account's effective commission rate from its trades and reported fees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_finite, is_positive
from deskwatch.messages import ACCOUNT_KEY, SOURCE_POSITION
from deskwatch.operators.events import (
    ACCOUNT_DAY_KEY,
    EVENT_ORDER,
    with_valid_event_second,
)
from deskwatch.operators.timeline import Timeline, running_sum


def fit_commission_rates(snapshots: DataFrame, trades: DataFrame) -> DataFrame:
    """Regress cumulative daily fees on cumulative daily traded value, by least squares with no intercept.

    Every snapshot after the day's first trade is a sample. ``fit`` is the uncentred R-squared:
    the fraction of the fees' sum of squares that the rate explains.
    """
    common_columns = [*ACCOUNT_DAY_KEY, *EVENT_ORDER]
    fills_df = (
        with_valid_event_second(trades)
        .where(is_positive("value"))
        .select(*common_columns, "value", F.lit(False).alias("is_sample"))
    )
    fees_df = (
        with_valid_event_second(snapshots)
        .where(is_finite("commission"))
        .select(*common_columns, "commission", F.lit(True).alias("is_sample"))
    )
    events_df = fills_df.unionByName(fees_df, allowMissingColumns=True)
    timeline = Timeline(
        events_df, ACCOUNT_DAY_KEY, ["second", "is_sample", *SOURCE_POSITION]
    )
    x, y = F.col("traded"), F.col("commission")
    rate = F.try_divide(F.sum(x * y), F.sum(x * x))
    return (
        timeline.scan(events_df.distinct(), traded=running_sum(F.col("value")))
        .where(F.col("is_sample") & x.isNotNull())
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.count("*").alias("samples"),
            rate.alias("rate"),
            F.try_divide(rate * F.sum(x * y), F.sum(y * y)).alias("fit"),
        )
    )
