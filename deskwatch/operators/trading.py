"""Trading analytics over decoded trades: flows, prices, orders, rankings and realized PnL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_finite, is_positive, sum_or_zero
from deskwatch.functions.epochs import MINUTE
from deskwatch.messages import ACCOUNT_KEY, SOURCE_POSITION
from deskwatch.operators.events import (
    ACCOUNT_DAY_KEY,
    EVENT_ORDER,
    second_to_timestamp,
    first_event_value,
    last_event_value,
    deduplicate_by_offset,
    event_window_start,
    with_valid_event_second,
)
from deskwatch.operators.joins import null_safe_join
from deskwatch.operators.sequences import asof_join
from deskwatch.operators.timeline import Timeline, running_sum, total_sum

BUY, SELL = "buy", "sell"

# 2 ** 14 buckets give a standard error of 0.8% in at most 16 KiB per sketch.
_HLL_LG_CONFIG_K = 14


def normalized_side() -> Column:
    """Return a ``side`` column: the trade's free-text direction, trimmed of spaces and lowercased."""
    return F.lower(F.trim("direction")).alias("side")


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a valid event second and a finite, positive price and volume."""
    return with_valid_event_second(trades).where(
        is_positive("price") & is_positive("volume")
    )


def filter_buys_and_sells(trades: DataFrame) -> DataFrame:
    """Keep the buys and sells that pass :func:`filter_valid_trades`, and add their ``side``."""
    return (
        filter_valid_trades(trades)
        .select("*", normalized_side())
        .where(F.col("side").isin(BUY, SELL))
    )


def vwap() -> Column:
    """Return an aggregate expression for the volume-weighted average price (VWAP)."""
    return F.sum(F.col("price") * F.col("volume")) / F.sum("volume")


def compute_net_flows(
    trades: DataFrame, window_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Sum buy, sell and other traded value per instance and window, with an intraday running net."""
    flow_type = F.when(normalized_side().isin(BUY, SELL), normalized_side()).otherwise(
        "other"
    )
    side_by_col = {"bought": BUY, "sold": SELL, "other": "other"}
    return (
        with_valid_event_second(trades)
        .where(is_finite("value"))
        .withColumn("kind", flow_type)
        .groupBy(
            "ds", "instance", second_to_timestamp(event_window_start(window_seconds))
        )
        .agg(
            *(
                sum_or_zero(F.when(F.col("kind") == side, F.col("value"))).alias(name)
                for name, side in side_by_col.items()
            )
        )
        .withColumn("net", F.col("bought") - F.col("sold"))
        .withColumn(
            "running_net",
            F.sum("net").over(Window.partitionBy("ds", "instance").orderBy("time")),
        )
    )


def build_ohlc_bars(trades: DataFrame, window_seconds: int = 15 * MINUTE) -> DataFrame:
    """Compute open, high, low, close and VWAP per code and window."""
    fills_df = deduplicate_by_offset(
        filter_valid_trades(trades), "market_type", "code", "second", "price", "volume"
    )
    return fills_df.groupBy(
        "market_type", "code", second_to_timestamp(event_window_start(window_seconds))
    ).agg(
        first_event_value("price").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        last_event_value("price").alias("close_price"),
        F.count("*").alias("fills"),
        F.sum("volume").alias("volume"),
        vwap().alias("vwap"),
    )


def order_slippage(trades: DataFrame, window_seconds: int = 15 * MINUTE) -> DataFrame:
    """Compare each order's average price with the firm-wide VWAP in the window of its first fill.

    ``slippage_bps`` is positive when the order did worse: it bought above or sold below that VWAP.
    """
    order_keys = [*ACCOUNT_DAY_KEY, "order_ref", "code", "side"]
    bar_keys = ["market_type", "code", "start"]
    fills_df = deduplicate_by_offset(
        filter_buys_and_sells(trades), *order_keys, "second", "price", "volume"
    ).select("*", event_window_start(window_seconds))
    bars_df = fills_df.groupBy(*bar_keys).agg(vwap().alias("window_price"))
    # Fills without an order are dropped last, so that bars and orders share one deduplication.
    orders_df = fills_df.groupBy(*order_keys).agg(
        F.count_if(F.col("order_ref") != "").alias("fills"),
        F.sum("volume").alias("volume"),
        second_to_timestamp(F.min("second"), "first_time"),
        vwap().alias("avg_price"),
        F.min("start").alias("start"),
    )
    premium_bps = 10_000 * F.try_divide(
        F.col("avg_price") - F.col("window_price"), F.col("window_price")
    )
    slippage_bps = F.when(F.col("side") == BUY, premium_bps).otherwise(
        0.0 - premium_bps
    )
    return (
        null_safe_join(orders_df.where(F.col("fills") > 0), bars_df, bar_keys)
        .withColumn("slippage_bps", slippage_bps)
        .drop("start")
    )


def rank_top_codes(
    trades: DataFrame, top_n: int = 5, window_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Return the ``top_n`` codes by traded value per market and window, with their share of the total."""
    group_cols = ["time", "market_type"]
    valid_df = (
        with_valid_event_second(trades)
        .where(is_positive("value") & (F.col("code") != ""))
        .select("*", second_to_timestamp(event_window_start(window_seconds)))
    )
    top_codes_df = (
        valid_df.groupBy(*group_cols, "code")
        .agg(
            F.sum("value").alias("value"),
            F.count_distinct("instance").alias("instances"),
        )
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*group_cols).orderBy(F.desc("value"), "code")
            ),
        )
        .where(F.col("place") <= top_n)
    )
    totals_df = valid_df.groupBy(*group_cols).agg(F.sum("value").alias("total"))
    share = (F.col("value") / F.col("total")).alias("share")
    return null_safe_join(top_codes_df, totals_df, group_cols).select(
        *group_cols, "place", "code", "value", "instances", share
    )


def rollup_traded_value(trades: DataFrame) -> DataFrame:
    """Roll up trade count, value and distinct codes by day, market, instance and code.

    ``depth`` is the number of grouping columns; it distinguishes a subtotal from a null key.
    """
    dimensions = ["ds", "market_type", "instance", "code"]
    preaggregated_df = (
        trades.where(is_finite("value"))
        .groupBy(*dimensions)
        .agg(F.count("*").alias("trades"), F.sum("value").alias("value"))
        .withColumn("counted_code", F.col("code"))
    )
    rollup_df = preaggregated_df.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("trades").alias("trades"),
        F.sum("value").alias("value"),
        F.count_distinct("counted_code").alias("codes"),
    )
    return rollup_df.select("depth", *dimensions, "trades", "value", "codes")


def compute_fifo_pnl(trades: DataFrame) -> DataFrame:
    """Compute realized PnL and the open position per account and code using FIFO matching.

    FIFO pairs the n-th unit bought with the n-th unit sold, whichever comes first. So each side's
    earliest units are matched, up to the smaller side's total, and a running sum replaces the queue.
    """
    position_keys = [*ACCOUNT_KEY, "code"]
    valid_df = filter_buys_and_sells(trades)
    is_buy = F.col("side") == BUY
    volume = F.col("volume")
    buy_volume = F.when(is_buy, volume).otherwise(0.0)
    sell_volume = F.when(is_buy, 0.0).otherwise(volume)
    fills_df = Timeline(valid_df, position_keys, EVENT_ORDER).scan(
        deduplicate_by_offset(
            valid_df, *position_keys, "second", "side", "price", "volume"
        ),
        bought_before=running_sum(buy_volume, inclusive=False),
        sold_before=running_sum(sell_volume, inclusive=False),
        all_bought=total_sum(buy_volume),
        all_sold=total_sum(sell_volume),
    )
    # The running sums exclude the current fill, as a huge volume would cause floating-point precision loss.
    prior_volume = F.zeroifnull(
        F.when(is_buy, F.col("bought_before")).otherwise(F.col("sold_before"))
    )
    available_volume = (
        F.when(is_buy, F.col("all_sold")).otherwise(F.col("all_bought")) - prior_volume
    )
    closed_volume = F.least(volume, F.greatest(available_volume, F.lit(0.0)))
    unit_cost = F.when(is_buy, F.col("price")).otherwise(-F.col("price"))
    return fills_df.groupBy(*position_keys).agg(
        F.least(F.sum(buy_volume), F.sum(sell_volume)).alias("matched_volume"),
        F.sum(-closed_volume * unit_cost).alias("realized_pnl"),
        (F.sum(buy_volume) - F.sum(sell_volume)).alias("open_volume"),
        F.sum((volume - closed_volume) * unit_cost).alias("open_cost"),
    )


def compute_turnover(
    trades: DataFrame, snapshots: DataFrame, window_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Compute traded value divided by capital per instance and window.

    An instance's capital is the sum of its accounts' average total values.
    """
    window_start = second_to_timestamp(event_window_start(window_seconds))
    traded_df = (
        with_valid_event_second(trades)
        .where(is_finite("value"))
        .select(window_start, "instance", "value")
    )
    grouped_snapshots = (
        with_valid_event_second(snapshots)
        .where(is_finite("total_value"))
        .groupBy(window_start, *ACCOUNT_KEY)
    )
    return (
        traded_df.unionByName(
            grouped_snapshots.agg(F.avg("total_value").alias("capital")),
            allowMissingColumns=True,
        )
        .groupBy("time", "instance")
        .agg(
            sum_or_zero("value").alias("traded_value"),
            F.sum("capital").alias("capital"),
        )
        .withColumn("turnover", F.try_divide("traded_value", "capital"))
    )


def with_account_state(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Enrich each trade with its account's latest cash, total value and margin as of the event second."""
    state_cols = ("cash", "total_value", "margin")
    trades = with_valid_event_second(trades)
    snapshots = with_valid_event_second(snapshots).dropna(subset=list(ACCOUNT_KEY))
    states_df = snapshots.groupBy(*ACCOUNT_KEY, "second").agg(
        last_event_value(F.struct(*state_cols)).alias("state")
    )
    distribution_df = trades.select(*ACCOUNT_KEY, "second").union(
        snapshots.select(*ACCOUNT_KEY, "second")
    )
    return asof_join(
        deduplicate_by_offset(trades, *ACCOUNT_KEY, "second", "value"),
        states_df,
        ACCOUNT_KEY,
        distribution_df,
    ).select(
        *SOURCE_POSITION,
        *ACCOUNT_KEY,
        second_to_timestamp("second"),
        "value",
        second_to_timestamp("match.second", "snapshot_time"),
        *(f"match.state.{name}" for name in state_cols),
    )


def build_order_sketches(trades: DataFrame) -> DataFrame:
    """Count fills and build HyperLogLog sketches of orders and traded codes per trading day and market."""
    valid_df = trades.dropna(subset=[*ACCOUNT_DAY_KEY, "code"]).where(
        F.col("order_ref") != ""
    )
    return valid_df.groupBy("ds", "market_type").agg(
        F.count("*").alias("fills"),
        F.hll_sketch_agg(
            F.xxhash64("ds", "instance", "order_ref"), _HLL_LG_CONFIG_K
        ).alias("orders"),
        F.hll_sketch_agg(F.xxhash64("instance", "code"), _HLL_LG_CONFIG_K).alias(
            "instance_codes"
        ),
    )


def estimate_distinct_orders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from :func:`build_order_sketches`, per day and overall (null ``ds``)."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("orders", "instance_codes")
    )
    grouped_sketches = sketches.groupingSets(
        [["ds", "market_type"], ["market_type"]], "ds", "market_type"
    )
    return grouped_sketches.agg(F.sum("fills").alias("fills"), *estimates)
