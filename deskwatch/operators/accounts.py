"""Account analytics over decoded snapshots: cash, PnL, risk and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_finite, approx_quantiles
from deskwatch.functions.epochs import MINUTE, truncating_divide
from deskwatch.messages import ACCOUNT_KEY
from deskwatch.operators.events import (
    ACCOUNT_DAY_KEY,
    EVENT_ORDER,
    second_to_timestamp,
    last_event_value,
    deduplicate_by_offset,
    event_window_start,
    with_valid_event_second,
)
from deskwatch.operators.timeline import Timeline, following, preceding, running_max

_SERVER_FIGURES = {"margin": "server_margin", "commission": "server_commission"}
_DECAY_BLOCK_SIZE = 128


def _account_day_window() -> WindowSpec:
    """Return a window per account and trading day; rows are per minute, so event volume can't inflate partitions."""
    return Window.partitionBy(*ACCOUNT_DAY_KEY).orderBy("start")


def cash_changes(snapshots: DataFrame) -> DataFrame:
    """Compute mean cash per account and minute, and its change since the previous minute with data."""
    valid_df = (
        with_valid_event_second(snapshots)
        .where(is_finite("cash"))
        .select(*ACCOUNT_KEY, event_window_start(MINUTE), "cash")
    )
    per_minute_df = valid_df.groupBy(*ACCOUNT_KEY, "start").agg(
        F.avg("cash").alias("cash")
    )
    lagged_df = Timeline(valid_df, ACCOUNT_KEY, ["start"]).scan(
        per_minute_df, previous=preceding(F.struct("start", "cash"))
    )
    return lagged_df.select(
        second_to_timestamp("start"),
        *ACCOUNT_KEY,
        "cash",
        second_to_timestamp("previous.start", "previous_time"),
        (F.col("cash") - F.col("previous.cash")).alias("cash_change"),
    )


def forward_fill_minutes(snapshots: DataFrame, max_fill_minutes: int = 15) -> DataFrame:
    """Return each account's last state per minute, forward-filled for up to ``max_fill_minutes`` missing minutes."""
    valid_df = with_valid_event_second(snapshots).select(
        "*", event_window_start(MINUTE)
    )
    state = F.struct(
        second_to_timestamp("second", "as_of"), "total_value", "cash", "daily_pnl"
    )
    per_minute_df = valid_df.groupBy(*ACCOUNT_KEY, "start").agg(
        last_event_value(state).alias("state")
    )
    intervals_df = Timeline(valid_df, ACCOUNT_KEY, ["start"]).scan(
        per_minute_df, next_start=following(F.col("start"))
    )
    last_minute = F.least(
        F.col("start") + max_fill_minutes * MINUTE, F.col("next_start") - MINUTE
    )
    return intervals_df.withColumn(
        "minute", F.explode(F.sequence("start", last_minute, F.lit(MINUTE)))
    ).select(
        second_to_timestamp("minute"),
        *ACCOUNT_KEY,
        "state.as_of",
        (F.col("minute") > F.col("start")).alias("carried"),
        "state.total_value",
        "state.cash",
        "state.daily_pnl",
    )


def daily_drawdowns(snapshots: DataFrame) -> DataFrame:
    """Compute the maximum peak-to-trough PnL drawdown per account and trading day."""
    # The order of duplicate rows doesn't matter, so the input partition ID is a safe tie-breaker for splitting them.
    valid_df = (
        with_valid_event_second(snapshots)
        .where(is_finite("daily_pnl"))
        .withColumn("task", F.spark_partition_id())
    )
    highest_then_earliest = F.struct("daily_pnl", (-F.col("second")).alias("earliness"))
    peaks_df = Timeline(valid_df, ACCOUNT_DAY_KEY, [*EVENT_ORDER, "task"]).scan(
        valid_df, peak=running_max(highest_then_earliest)
    )
    change_from_peak = (F.col("daily_pnl") - F.col("peak.daily_pnl")).alias("rise")
    troughs_df = peaks_df.groupBy(*ACCOUNT_DAY_KEY).agg(
        F.min(F.struct(change_from_peak, *EVENT_ORDER, "peak")).alias("trough")
    )
    return troughs_df.select(
        *ACCOUNT_DAY_KEY,
        F.abs("trough.rise").alias("max_drawdown"),
        F.col("trough.peak.daily_pnl").alias("peak_pnl"),
        second_to_timestamp(-F.col("trough.peak.earliness"), "peak_time"),
        second_to_timestamp("trough.second", "trough_time"),
    )


def firm_returns(snapshots: DataFrame) -> DataFrame:
    """Compute, per minute, the PnL-to-value ratio across reporting accounts and the instance with the lowest PnL."""
    valid_df = with_valid_event_second(snapshots).where(
        is_finite("daily_pnl")
        & is_finite("total_value")
        & F.col("instance").isNotNull()
    )
    amount_columns = ("daily_pnl", "total_value")
    sum_exprs = [F.sum(name).alias(name) for name in amount_columns]
    per_account_df = valid_df.groupBy(event_window_start(MINUTE), *ACCOUNT_KEY).agg(
        *(F.avg(name).alias(name) for name in amount_columns)
    )
    per_instance_df = per_account_df.groupBy("start", "instance").agg(
        F.count("*").alias("accounts"), *sum_exprs
    )
    per_minute_df = per_instance_df.groupBy("start").agg(
        F.sum("accounts").alias("accounts"),
        *sum_exprs,
        F.min(F.struct("daily_pnl", "instance")).alias("worst"),
    )
    return per_minute_df.select(
        second_to_timestamp("start"),
        "accounts",
        *amount_columns,
        F.try_divide("daily_pnl", "total_value").alias("return_ratio"),
        F.col("worst.instance").alias("worst_instance"),
    )


def server_figure_breaks(snapshots: DataFrame) -> DataFrame:
    """Reconcile local and server figures, reporting the count and size of breaks per account, trading day and figure."""
    abs_diffs = (
        F.when(
            is_finite(local_column) & is_finite(server_column),
            F.abs(F.col(local_column) - F.col(server_column)),
        ).alias(local_column)
        for local_column, server_column in _SERVER_FIGURES.items()
    )
    diffs_df = (
        deduplicate_by_offset(
            with_valid_event_second(snapshots), *ACCOUNT_DAY_KEY, "second", *abs_diffs
        )
        .unpivot([*ACCOUNT_DAY_KEY, "second"], list(_SERVER_FIGURES), "figure", "gap")
        .where(F.col("gap").isNotNull())
    )
    break_second = F.when(F.col("gap") > 0, F.col("second"))
    return diffs_df.groupBy(*ACCOUNT_DAY_KEY, "figure").agg(
        F.count("*").alias("compared"),
        F.count(break_second).alias("breaks"),
        F.max("gap").alias("max_gap"),
        second_to_timestamp(F.min(break_second), "first_break"),
        second_to_timestamp(F.max(break_second), "last_break"),
    )


def _profit_changes(snapshots: DataFrame) -> DataFrame:
    """Compute the PnL change and elapsed time between consecutive minute closes of a trading day."""
    closes_df = (
        with_valid_event_second(snapshots)
        .where(is_finite("daily_pnl"))
        .groupBy(*ACCOUNT_DAY_KEY, event_window_start(MINUTE))
        .agg(last_event_value("daily_pnl").alias("close"))
    )
    diff_columns = {"pnl_change": "close", "elapsed": "start"}
    changes_df = closes_df.withColumns(
        {
            name: F.col(source) - F.lag(source).over(_account_day_window())
            for name, source in diff_columns.items()
        }
    )
    return changes_df.where(F.col("elapsed").isNotNull())


def ewma_volatility(snapshots: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute the exponentially weighted volatility of each account's intraday PnL changes.

    The recurrence ``v = decay * v + (1 - decay) * change ** 2`` unrolls into a running sum of
    terms scaled by powers of ``decay``. The exponents reset in every block of rows to avoid
    overflow and underflow, and the closing values of earlier blocks are folded in afterwards.
    """
    if not 0.1 <= decay < 1:
        raise ValueError("decay must be at least 0.1 and below 1")
    day_window = _account_day_window()
    index = F.col("index")
    block_offset = F.col("index") % _DECAY_BLOCK_SIZE
    term = (
        F.when(index == 0, 1.0).otherwise(1 - decay)
        * F.col("pnl_change") ** 2
        / F.pow(decay, block_offset)
    )
    block_window = Window.partitionBy(
        *ACCOUNT_DAY_KEY, truncating_divide(index, _DECAY_BLOCK_SIZE)
    ).orderBy("start")
    closing_values = F.collect_list(
        F.when(block_offset == _DECAY_BLOCK_SIZE - 1, F.col("own"))
    )
    prior_variance = F.aggregate(
        "earlier", F.lit(0.0), lambda acc, x: acc * decay**_DECAY_BLOCK_SIZE + x
    )
    return (
        _profit_changes(snapshots)
        .withColumn("index", F.row_number().over(day_window) - 1)
        .withColumn("own", F.sum(term).over(block_window) * F.pow(decay, block_offset))
        .withColumn(
            "earlier",
            closing_values.over(day_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "volatility",
            F.sqrt(F.col("own") + prior_variance * F.pow(decay, block_offset + 1)),
        )
        .select(
            *ACCOUNT_DAY_KEY, second_to_timestamp("start"), "pnl_change", "volatility"
        )
    )


def value_at_risk(snapshots: DataFrame) -> DataFrame:
    """Estimate the 95th and 99th percentile of each account's one-minute losses."""
    losses_df = (
        _profit_changes(snapshots)
        .where(F.col("elapsed") == MINUTE)
        .withColumn("loss", 0.0 - F.col("pnl_change"))
    )
    return losses_df.groupBy(*ACCOUNT_KEY).agg(
        F.count("*").alias("minutes"), *approx_quantiles("loss", var95=0.95, var99=0.99)
    )
