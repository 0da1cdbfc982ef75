"""Position analytics over decoded reports: target gaps, breaks, history, exposure and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import finite_or_null, is_finite, sum_or_zero
from deskwatch.functions.epochs import MINUTE, tumbling_window_start
from deskwatch.functions.matrices import cells_by_name, cells_by_code
from deskwatch.messages import ACCOUNT_KEY, SOURCE_POSITION
from deskwatch.operators.events import (
    ACCOUNT_DAY_KEY,
    EVENT_ORDER,
    second_to_timestamp,
    last_event_value,
    deduplicate_by_offset,
    event_window_start,
    with_valid_event_second,
)
from deskwatch.operators.flat import pivot_positions
from deskwatch.operators.joins import null_safe_join
from deskwatch.operators.sequences import number_active_runs
from deskwatch.operators.timeline import Timeline, following, preceding
from deskwatch.operators.trading import BUY, SELL, normalized_side


def latest_holdings(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``code`` with a finite, non-zero ``market_value`` in the latest report per ``keys``."""
    latest_reports = (
        with_valid_event_second(reports)
        .groupBy(*keys)
        .agg(last_event_value(F.struct("columns", "rows")).alias("report"))
    )
    holdings = latest_reports.select(*keys, "report.*").select(
        *keys, F.inline(cells_by_code("market_value"))
    )
    return holdings.where(finite_or_null("market_value") != 0)


def target_gaps(reports: DataFrame) -> DataFrame:
    """Summarize the absolute difference between real and target positions per instance and minute."""
    gap = F.col("gap")
    gaps = (
        pivot_positions(reports, ["real_position", "target_position"])
        .where(
            F.col("code").isNotNull()
            & is_finite("real_position")
            & is_finite("target_position")
        )
        .withColumn("gap", F.abs(F.col("real_position") - F.col("target_position")))
    )
    by_minute = gaps.groupBy(
        tumbling_window_start("event_time", "1 minute"), "instance"
    )
    return by_minute.agg(
        F.count("*").alias("positions"),
        F.count_if(gap > 0).alias("off_target"),
        F.avg(gap).alias("mean_gap"),
        F.max(gap).alias("max_gap"),
        F.min(F.when(gap > 0, F.struct(-gap, "code")))["code"].alias("worst_code"),
    )


def break_episodes(reports: DataFrame) -> DataFrame:
    """Find runs of consecutive reports in which an account's position in a code differs from the server's."""
    position_keys = [*ACCOUNT_KEY, "code"]
    reports = with_valid_event_second(reports)
    observations = (
        deduplicate_by_offset(
            reports,
            *ACCOUNT_KEY,
            "second",
            cells_by_code("real_position", "server_position").alias("entries"),
        )
        # inline_outer stops Catalyst from evaluating the entries two more times to filter out empty arrays.
        .select(*ACCOUNT_KEY, *EVENT_ORDER, F.inline_outer("entries"))
        .where(is_finite("real_position") & is_finite("server_position"))
        .select(
            *position_keys,
            *EVENT_ORDER,
            F.abs(F.col("real_position") - F.col("server_position")).alias("gap"),
        )
    )
    timeline = Timeline(_explode_codes(reports), position_keys, EVENT_ORDER)
    episodes = number_active_runs(
        observations,
        timeline,
        F.col("gap") > 0,
        reports=F.count("*"),
        max_gap=F.max("gap"),
    )
    return episodes.select(
        *position_keys,
        F.col("number").alias("episode"),
        second_to_timestamp("begin.second", "started"),
        second_to_timestamp("end.second", "resolved"),
        "reports",
        "max_gap",
    )


def _explode_codes(reports: DataFrame) -> DataFrame:
    return reports.withColumn("code", F.explode("rows.code"))


def _filter_position_reports(reports: DataFrame) -> DataFrame:
    return with_valid_event_second(reports).where(
        F.array_contains("columns", "real_position")
    )


def _position_changes(reports: DataFrame, unreadable: Column) -> DataFrame:
    """Return the codes whose positions ``before`` and ``after`` a report differ or are unknown.

    Only an account's last report in each second is used. A code absent from a report has a zero
    position, and a missing or non-finite cell is replaced with ``unreadable``. Reports are compared
    as maps, so unchanged positions are never exploded.
    """
    entries = F.transform(
        cells_by_code("real_position"),
        lambda entry: F.struct(
            entry["code"],
            F.array(F.coalesce(finite_or_null(entry["real_position"]), unreadable)),
        ),
    )
    latest_per_second = (
        reports.withColumn("held", entries)
        .groupBy(*ACCOUNT_KEY, "second")
        .agg(last_event_value("held").alias("held"))
    )
    lagged_df = Timeline(reports, ACCOUNT_KEY, ["second"]).slide(
        latest_per_second, 1, since=F.lag("second").over, held_before=F.lag("held").over
    )

    def unwrap_position(wrapped: Column, name: str) -> Column:
        return F.when(wrapped.isNull(), 0.0).otherwise(wrapped[0]).alias(name)

    transitions = F.map_zip_with(
        F.map_from_entries(F.coalesce("held_before", F.array())),
        F.map_from_entries("held"),
        lambda code, old, new: F.struct(
            code.alias("code"),
            unwrap_position(old, "before"),
            unwrap_position(new, "after"),
        ),
    )
    changes = F.filter(
        F.map_values(transitions),
        lambda transition: F.coalesce(
            transition["before"] != transition["after"], F.lit(True)
        ),
    )
    return lagged_df.select(*ACCOUNT_KEY, "since", "second", F.inline(changes))


def position_history(reports: DataFrame) -> DataFrame:
    """Return the validity interval of each non-zero position per account and code. ``valid_to`` is exclusive."""
    position_keys = [*ACCOUNT_KEY, "code"]
    reports = _filter_position_reports(reports)
    changes = _position_changes(reports, unreadable=F.lit(0.0))
    intervals = Timeline(_explode_codes(reports), position_keys, ["second"]).scan(
        changes, until=following(F.col("second"))
    )
    return intervals.where(F.col("after") != 0).select(
        *position_keys,
        second_to_timestamp("second", "valid_from"),
        second_to_timestamp("until", "valid_to"),
        F.col("after").alias("real_position"),
    )


def unexplained_changes(
    reports: DataFrame, trades: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Find intervals between consecutive reports where the position change differs from the net traded volume."""
    reports = _filter_position_reports(reports)
    signed_volume = F.when(normalized_side() == BUY, F.col("volume")).when(
        normalized_side() == SELL, -F.col("volume")
    )
    fills = with_valid_event_second(trades).select(
        *ACCOUNT_KEY,
        *EVENT_ORDER,
        "code",
        finite_or_null(signed_volume).alias("traded"),
    )
    fills = fills.dropna(subset=["code", "traded"])
    report_times = reports.select(
        *ACCOUNT_KEY, "second", F.col("second").alias("reported")
    )

    # Nulls sort first, so trades precede a report in the same second and count toward it.
    timeline = Timeline(
        fills.unionByName(report_times, allowMissingColumns=True),
        ACCOUNT_KEY,
        ["second", "reported", *SOURCE_POSITION],
    )
    volumes = timeline.scan(
        fills.distinct().unionByName(report_times.distinct(), allowMissingColumns=True),
        since=preceding(F.col("reported")),
        until=following(F.col("reported")),
    )
    changes = _position_changes(reports, unreadable=F.lit(None)).select(
        *ACCOUNT_KEY,
        "code",
        "since",
        F.col("second").alias("until"),
        (F.col("after") - F.col("before")).alias("change"),
    )
    comparison_df = (
        changes.withColumn("unknown", F.col("change").isNull())
        .unionByName(volumes, allowMissingColumns=True)
        .dropna(subset=["code", "since", "until"])
        .groupBy(
            *ACCOUNT_KEY,
            "code",
            second_to_timestamp("since", "from_time"),
            second_to_timestamp("until", "to_time"),
        )
        .agg(
            sum_or_zero("change").alias("position_change"),
            sum_or_zero("traded").alias("net_volume"),
            F.count_if("unknown").alias("unknown"),
        )
    )
    exceeds_tolerance = (
        F.abs(F.col("position_change") - F.col("net_volume")) > tolerance
    )
    return comparison_df.where((F.col("unknown") == 0) & exceeds_tolerance).drop(
        "unknown"
    )


def closing_exposure(reports: DataFrame) -> DataFrame:
    """Compute firm-wide long and short market value per code from each account's last report of the day."""
    market_value = F.col("market_value")
    return (
        latest_holdings(reports, ACCOUNT_DAY_KEY)
        .groupBy("ds", "market_type", "code")
        .agg(
            F.count("*").alias("holders"),
            F.sum(F.greatest(market_value, F.lit(0.0))).alias("long_value"),
            F.sum(F.least(market_value, F.lit(0.0))).alias("short_value"),
            (F.max(F.abs(market_value)) / F.sum(F.abs(market_value))).alias(
                "top_share"
            ),
        )
    )


def market_value_cross_check(reports: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Reconcile the latest report's total market value with the latest snapshot's, per account and minute."""
    minute = second_to_timestamp(event_window_start(MINUTE))
    total = F.aggregate(
        F.filter(cells_by_name("market_value"), is_finite),
        F.lit(0.0),
        lambda acc, cell: acc + cell,
    )
    report_values = (
        with_valid_event_second(reports)
        .withColumn("total", total)
        .groupBy(minute, *ACCOUNT_KEY)
        .agg(last_event_value("total").alias("position_value"))
    )
    snapshot_values = (
        with_valid_event_second(snapshots)
        .where(is_finite("market_value"))
        .groupBy(minute, *ACCOUNT_KEY)
        .agg(last_event_value("market_value").alias("snapshot_value"))
    )
    comparison_df = null_safe_join(
        report_values, snapshot_values, ["time", *ACCOUNT_KEY], "left"
    )
    return comparison_df.withColumn(
        "difference", F.col("snapshot_value") - F.col("position_value")
    )
