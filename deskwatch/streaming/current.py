"""Each account's current state and positions. The state store holds one record per account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.matrices import cells_by_code
from deskwatch.messages import (
    ACCOUNT_KEY,
    INSTRUMENT,
    SOURCE_POSITION,
    POSITION_METRICS,
    SNAPSHOT,
)
from deskwatch.operators.events import (
    second_to_timestamp,
    last_event_value,
    with_valid_event_second,
)
from deskwatch.operators.flat import SNAPSHOT_AMOUNTS
from deskwatch.operators.routing import decode_stream
from deskwatch.session import cached
from deskwatch.sources.table import Table
from deskwatch.streaming.sinks import LiveTable, apply_updates, upsert_stream


def _get_latest_per_account(df: DataFrame, *columns: str) -> DataFrame:
    latest_record = last_event_value(
        F.struct(second_to_timestamp("second", "as_of"), *columns)
    )
    return (
        with_valid_event_second(df)
        .groupBy(*ACCOUNT_KEY)
        .agg(latest_record.alias("latest"))
        .select(*ACCOUNT_KEY, "latest.*")
    )


def keep_latest_accounts(
    envelopes: DataFrame, folder: str, *, interval: str | None = None
) -> LiveTable:
    """Maintain each account's latest snapshot in event order, regardless of arrival order."""
    snapshots_df = decode_stream(
        envelopes, SNAPSHOT, [*ACCOUNT_KEY, "event_time", *SNAPSHOT_AMOUNTS]
    )
    return upsert_stream(
        _get_latest_per_account(snapshots_df, *SOURCE_POSITION, *SNAPSHOT_AMOUNTS),
        folder,
        ACCOUNT_KEY,
        interval=interval,
    )


def keep_current_positions(
    envelopes: DataFrame, folder: str, *, interval: str | None = None
) -> LiveTable:
    """Maintain one row per account and code from its latest report, deleting codes that are no longer listed."""
    latest_reports_df = _get_latest_per_account(
        decode_stream(
            envelopes, INSTRUMENT, [*ACCOUNT_KEY, "event_time", "columns", "rows"]
        ),
        "columns",
        "rows",
    )

    def explode_positions(reports_df: DataFrame) -> DataFrame:
        positions_df = reports_df.select(
            *ACCOUNT_KEY, "as_of", F.inline(cells_by_code(*POSITION_METRICS))
        )
        return positions_df.select(*ACCOUNT_KEY, "code", "as_of", *POSITION_METRICS)

    table = Table.create(
        envelopes.sparkSession,
        folder,
        explode_positions(latest_reports_df).schema,
        [*ACCOUNT_KEY, "code"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.upsert(
                explode_positions(batch_df),
                batch_id,
                replacing=table.lookup(batch_df.select(*ACCOUNT_KEY)),
            )

    return apply_updates(latest_reports_df, table, process_batch, interval=interval)
