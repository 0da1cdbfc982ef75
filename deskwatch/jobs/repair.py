"""Repair views from replays: re-consumed offset ranges of the topic that supersede the stored records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.epochs import tumbling_window_start
from deskwatch.messages import SOURCE_POSITION
from deskwatch.operators.flat import EVENT_DATE, TRADES, with_event_date
from deskwatch.operators.joins import null_safe_join
from deskwatch.operators.views import TRADED_VALUE_15M
from deskwatch.sources.table import Table
from deskwatch.workspace import stage

_WINDOW_KEY = ("time", "instance", EVENT_DATE)


def _trade_contributions(envelopes_df: DataFrame) -> DataFrame:
    """Return each trade's contribution to the view: its window and value."""
    trades_df = TRADES.from_topic(envelopes_df, TRADED_VALUE_15M.inputs)
    window_start = tumbling_window_start("event_time", TRADED_VALUE_15M.width)
    return with_event_date(
        trades_df.select(*SOURCE_POSITION, window_start, "instance", "value"), "time"
    )


def _aggregate_windows(contributions_df: DataFrame) -> DataFrame:
    return contributions_df.groupBy(*_WINDOW_KEY).agg(
        F.count("*").alias("trades"), F.sum("value").alias("value")
    )


class RevisableTradedValue:
    """Traded value per 15-minute window and instance, stored so that replays can revise it.

    Per-trade contributions are stored alongside the view. Windows affected by a replay are recomputed
    from them, since a NaN or an infinity cannot be subtracted from a stored sum. Contributions are
    partitioned by date and sorted by offset, so lookups by window and by offset range are both cheap.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.view = Table(spark, f"{folder}/view")
        self._trades = Table(spark, f"{folder}/trades")

    def build(self, envelopes_df: DataFrame) -> None:
        """Build the view from the full log, overwriting any existing view."""
        Table.save(
            _trade_contributions(envelopes_df),
            self._trades.path,
            [*_WINDOW_KEY, *SOURCE_POSITION],
            EVENT_DATE,
            "src_offset",
        )
        Table.save(
            _aggregate_windows(self._trades.read()),
            self.view.path,
            _WINDOW_KEY,
            EVENT_DATE,
        )

    def revise(self, replays_df: DataFrame) -> None:
        """Apply replays. The view is written first, so an interrupted run is safe to retry."""
        existing_df = self._trades.lookup(replays_df.select(*SOURCE_POSITION))
        combined_df = existing_df.withColumn("side", F.lit(-1)).unionByName(
            _trade_contributions(replays_df).withColumn("side", F.lit(1))
        )
        diff_df = combined_df.groupBy(*existing_df.columns).agg(
            (F.min("side") + F.max("side")).alias("side")
        )
        changes_df = stage(diff_df.where(F.col("side") != 0), "changes")
        removed_df, added_df = (
            changes_df.where(condition).drop("side")
            for condition in (F.col("side") < 0, F.col("side") > 0)
        )

        affected_keys_df = changes_df.select(*_WINDOW_KEY)
        remaining_df = self._trades.lookup(affected_keys_df).join(
            removed_df, list(SOURCE_POSITION), "left_anti"
        )
        self.view.upsert(
            _aggregate_windows(remaining_df.unionByName(added_df)),
            replacing=self.view.lookup(affected_keys_df),
        )
        self._trades.upsert(added_df, replacing=removed_df)


def compare_views(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two versions of a traded-value view with a full outer join on window and instance."""
    suffixed_dfs = (
        df.select(
            "time",
            "instance",
            F.col("trades").alias(f"trades_{suffix}"),
            F.col("value").alias(f"value_{suffix}"),
        )
        for suffix, df in {"before": before_df, "after": after_df}.items()
    )
    count_cols = ["trades_before", "trades_after"]
    joined_df = null_safe_join(*suffixed_dfs, ["time", "instance"], "full").fillna(
        0, count_cols
    )
    return joined_df.select(
        "time", "instance", *count_cols, "value_before", "value_after"
    )
