"""End-of-day account statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import finite_or_null, sum_or_zero
from deskwatch.functions.matrices import column_index
from deskwatch.operators.events import (
    ACCOUNT_DAY_KEY,
    first_event_value,
    last_event_value,
    deduplicate_by_offset,
    with_valid_event_second,
)


def build_account_statements(
    snapshots: DataFrame, trades: DataFrame, reports: DataFrame
) -> DataFrame:
    """Summarize account values, trading activity and open position count for each account and trading day in any input."""
    daily_values = (
        with_valid_event_second(snapshots)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            first_event_value("total_value").alias("open_value"),
            last_event_value(
                F.struct(
                    F.col("total_value").alias("close_value"), "daily_pnl", "commission"
                )
            ).alias("close"),
        )
    )
    fills = deduplicate_by_offset(
        with_valid_event_second(trades),
        *ACCOUNT_DAY_KEY,
        finite_or_null("value").alias("value"),
    )
    latest_reports = (
        with_valid_event_second(reports)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(last_event_value(F.struct("columns", "rows")).alias("report"))
    )
    open_positions = F.filter(
        "rows",
        lambda row: finite_or_null(F.get(row["data"], column_index("real_position")))
        != 0,
    )
    open_code_count = F.zeroifnull(
        F.array_size(F.array_distinct(F.array_compact(open_positions["code"])))
    )
    holdings = latest_reports.select(*ACCOUNT_DAY_KEY, "report.*").select(
        *ACCOUNT_DAY_KEY, open_code_count.alias("open_codes")
    )
    # Union and aggregate once to avoid two full outer joins.
    return (
        daily_values.select(*ACCOUNT_DAY_KEY, "open_value", "close.*")
        .unionByName(fills, allowMissingColumns=True)
        .unionByName(holdings, allowMissingColumns=True)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("open_value", "close_value", "daily_pnl", "commission")
            ),
            F.count("src_offset").alias("trades"),
            sum_or_zero("value").alias("traded_value"),
            F.sum("open_codes").alias("open_codes"),
        )
    )
