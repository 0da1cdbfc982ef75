"""Join the trade and snapshot streams to check whether each trade was followed by an account update."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.messages import ACCOUNT_KEY, SOURCE_POSITION
from deskwatch.operators.events import (
    EVENT_ORDER,
    second_to_timestamp,
    first_event_value,
    with_valid_event_second,
)
from deskwatch.operators.flat import EVENT_DATE
from deskwatch.operators.sequences import asof_join
from deskwatch.sources.table import Table
from deskwatch.streaming.hours import (
    HOUR_COLUMNS,
    explode_hour_ranges,
    with_hour,
    with_epoch_second,
)
from deskwatch.streaming.sinks import LiveTable, apply_batches

_RECORD_SCHEMA = "src_partition int, src_offset bigint, instance string, market_type string, event_date date, hour bigint"
_UPDATES_SCHEMA = f"{_RECORD_SCHEMA}, second bigint, cash double"
_FOLLOW_UPS_SCHEMA = f"{_RECORD_SCHEMA}, time timestamp, delay_s int, cash_after double"


def _match_next_update(
    trades_df: DataFrame, updates_df: DataFrame, max_delay_seconds: int
) -> DataFrame:
    """Deduplicate trades and add the delay and cash of the next update within ``max_delay_seconds``."""
    matched_df = asof_join(
        trades_df.distinct(),
        updates_df.groupBy(*ACCOUNT_KEY, "second").agg(
            first_event_value("cash").alias("cash")
        ),
        ACCOUNT_KEY,
        like=trades_df.select(*ACCOUNT_KEY, "second").union(
            updates_df.select(*ACCOUNT_KEY, "second")
        ),
        after=True,
    )
    delay = F.col("match.second") - F.col("second")
    return matched_df.select(
        *trades_df.columns,
        second_to_timestamp("second"),
        F.when(delay <= max_delay_seconds, delay).cast("int").alias("delay_s"),
        F.when(delay <= max_delay_seconds, F.col("match.cash")).alias("cash_after"),
    )


def maintain_follow_ups(
    trades: DataFrame,
    snapshots: DataFrame,
    folder: str,
    *,
    within: int = 60,
    interval: str | None = None,
) -> LiveTable:
    """Maintain one row per trade, with its account's first snapshot 1 to ``within`` seconds later, if any.

    Either side may arrive arbitrarily late, and a closer match may replace an existing one, which
    Spark's stream-stream join cannot express. Instead, both sides are stored and each micro-batch
    recomputes the matches for the affected hours.
    """
    spark = trades.sparkSession
    second = F.col("second")
    follow_ups_table = Table.create(
        spark,
        f"{folder}/view",
        _FOLLOW_UPS_SCHEMA,
        [*ACCOUNT_KEY, *SOURCE_POSITION],
        *HOUR_COLUMNS,
    )
    updates_table = Table.create(
        spark,
        f"{folder}/updates",
        _UPDATES_SCHEMA,
        partition_by=EVENT_DATE,
        cluster_by="hour",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_trades_df = batch_df.where("is_trade").drop("is_trade", "cash")
        new_updates_df = batch_df.where(~F.col("is_trade")).drop("is_trade")
        with follow_ups_table.fetched(
            explode_hour_ranges(
                new_updates_df, ACCOUNT_KEY, second - within, second - 1
            )
        ) as existing_df:
            trades_to_match_df = new_trades_df.union(
                with_epoch_second(existing_df).select(new_trades_df.columns)
            )
            with updates_table.fetched(
                explode_hour_ranges(
                    trades_to_match_df, ACCOUNT_KEY, second + 1, second + within
                )
            ) as existing_updates_df:
                matched_df = _match_next_update(
                    trades_to_match_df,
                    new_updates_df.unionByName(existing_updates_df),
                    within,
                )
                follow_ups_table.upsert(matched_df, batch_id, replacing=existing_df)
        updates_table.append(new_updates_df, batch_id)

    input_streams = (
        with_valid_event_second(trades).select(
            *ACCOUNT_KEY,
            *EVENT_ORDER,
            F.lit(None).alias("cash"),
            F.lit(True).alias("is_trade"),
        ),
        with_valid_event_second(snapshots)
        .dropna(subset=list(ACCOUNT_KEY))
        .select(*ACCOUNT_KEY, *EVENT_ORDER, "cash", F.lit(False)),
    )
    query = apply_batches(
        with_hour(input_streams[0].union(input_streams[1])),
        folder,
        process_batch,
        interval=interval,
    )
    return LiveTable(query, lambda: follow_ups_table.read().drop(*HOUR_COLUMNS))
