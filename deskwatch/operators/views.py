"""Windowed metric view definitions, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.operators.flat import POSITIONS, SNAPSHOTS, TRADES, FlatTable


class Metric(NamedTuple):
    name: str
    aggregate: Callable[[str], Column]
    column: str


@dataclass(frozen=True)
class View:
    """Metrics of a flat table, grouped by tumbling window, instance and an optional ``detail`` column."""

    name: str
    table: FlatTable
    width: str
    metrics: tuple[Metric, ...]
    detail: str | None = None
    shows_end: bool = False

    @property
    def groups(self) -> list[str]:
        return ["instance", self.detail] if self.detail else ["instance"]

    @property
    def keys(self) -> list[str]:
        return ["time", *self.groups]

    @property
    def inputs(self) -> list[str]:
        return ["event_time", *self.groups, *(metric.column for metric in self.metrics)]

    def over(self, flat_df: DataFrame) -> DataFrame:
        """Compute the view over a flat table or stream. ``time`` is the window start.

        Rows without an event time, such as records that failed to decode, are dropped.
        """
        aggregated_df = flat_df.groupBy(
            F.window("event_time", self.width), *self.groups
        ).agg(
            *(
                metric.aggregate(metric.column).alias(metric.name)
                for metric in self.metrics
            )
        )
        window_end_cols = (
            [F.col("window.end").alias("window_end")] if self.shows_end else []
        )
        return aggregated_df.select(
            F.col("window.start").alias("time"),
            *window_end_cols,
            *self.groups,
            *(metric.name for metric in self.metrics),
        )


def _mean(column: str) -> Metric:
    return Metric(column, F.avg, column)


def _sum(column: str, name: str | None = None) -> Metric:
    return Metric(name or column, F.sum, column)


CASH_1M = View(
    "cash_1m",
    SNAPSHOTS,
    "1 minute",
    (_mean("cash"), _mean("total_value")),
    "market_type",
    shows_end=True,
)
PNL_1M = View(
    "pnl_1m",
    SNAPSHOTS,
    "1 minute",
    (_mean("daily_pnl"), _mean("total_value"), _sum("total_value", "sum_total_value")),
)
TRADED_VALUE_15M = View("traded_value_15m", TRADES, "15 minutes", (_sum("value"),))
TRADED_VALUE_30M = View("traded_value_30m", TRADES, "30 minutes", (_sum("value"),))
TRADED_VALUE_BY_DIRECTION_15M = View(
    "traded_value_by_direction_15m", TRADES, "15 minutes", (_sum("value"),), "direction"
)
MARKET_VALUE_1M = View(
    "market_value_1m", POSITIONS, "1 minute", (_sum("market_value"),)
)
POSITION_DIFF_1M = View(
    "position_diff_1m",
    POSITIONS,
    "1 minute",
    (_mean("real_position"), _mean("target_position")),
)

VIEWS = (
    CASH_1M,
    PNL_1M,
    TRADED_VALUE_15M,
    TRADED_VALUE_30M,
    TRADED_VALUE_BY_DIRECTION_15M,
    MARKET_VALUE_1M,
    POSITION_DIFF_1M,
)


def compute_cash_ratio(cash_view: DataFrame) -> DataFrame:
    """Compute the ratio of cash to total account value per minute; null if the total is zero.

    The ratio uses sums of per-account averages, so reporting frequency does not affect an account's weight.
    """
    return cash_view.groupBy("time").agg(
        F.try_divide(F.sum("cash"), F.sum("total_value")).alias("cash_ratio")
    )


def unpivot_views(view_dfs: Mapping[View, DataFrame]) -> DataFrame:
    """Unpivot and union several views into one long-format table, with one row per view row and metric."""
    unpivoted_dfs = (
        df.unpivot(
            view.keys, [metric.name for metric in view.metrics], "metric", "value"
        ).select(
            F.lit(view.name).alias("view_name"),
            "time",
            "instance",
            (F.col(view.detail) if view.detail else F.lit("")).alias("detail"),
            "metric",
            "value",
        )
        for view, df in view_dfs.items()
    )
    return reduce(DataFrame.unionByName, unpivoted_dfs)
