"""Flattened snapshot, trade and position tables read by the views, with epochs converted to timestamps."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.epochs import MICROS, MILLIS, epoch_to_timestamp, utc_date
from deskwatch.functions.matrices import column_index
from deskwatch.messages import (
    HEADER_COLUMNS,
    INSTRUMENT,
    SOURCE_POSITION,
    POSITION_METRICS,
    SNAPSHOT,
    TRADE,
    Message,
)
from deskwatch.operators.routing import decode_stream

SNAPSHOT_AMOUNTS = (
    "total_value",
    "cash",
    "frozen_cash",
    "daily_pnl",
    "market_value",
    "margin",
)
TRADE_DETAILS = ("order_ref", "code", "direction", "value", "price", "volume")

# Partition column of the stored tables.
EVENT_DATE = "event_date"

# Records read from the topic keep their arrival time, which is used to detect late data.
_ARRIVAL_TIME_COLUMN = "src_time"
_EPOCH_UNITS = {"ds": MILLIS, "event_time": MILLIS, "log_time": MICROS}


def _existing_columns(records: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the ``names`` present in ``records``, which may have been decoded with only a subset of fields."""
    return [name for name in names if name in records.columns]


def _convert_if_epoch(name: str) -> Column:
    return (
        epoch_to_timestamp(F.col(name), _EPOCH_UNITS[name]).alias(name)
        if name in _EPOCH_UNITS
        else F.col(name)
    )


def with_timestamps(records: DataFrame) -> DataFrame:
    """Convert the header's epoch columns to timestamps with second precision."""
    return records.withColumns(
        {
            name: _convert_if_epoch(name)
            for name in _existing_columns(records, list(_EPOCH_UNITS))
        }
    )


def with_event_date(df: DataFrame, timestamp_col: str = "event_time") -> DataFrame:
    """Add the UTC date of a timestamp column as ``event_date``."""
    return df.withColumn(EVENT_DATE, utc_date(timestamp_col))


def flatten_snapshots(records: DataFrame) -> DataFrame:
    """Select the header and main amount columns of each snapshot."""
    return with_timestamps(records).select(
        _existing_columns(
            records,
            [
                *SOURCE_POSITION,
                *HEADER_COLUMNS,
                *SNAPSHOT_AMOUNTS,
                _ARRIVAL_TIME_COLUMN,
            ],
        )
    )


def flatten_trades(records: DataFrame, *, null_log_time: bool = False) -> DataFrame:
    """Select each trade's header and details. Set ``null_log_time`` for consumers that expect a null ``log_time``."""
    flat_df = with_timestamps(records).select(
        _existing_columns(
            records,
            [*SOURCE_POSITION, *HEADER_COLUMNS, *TRADE_DETAILS, _ARRIVAL_TIME_COLUMN],
        )
    )
    return (
        flat_df.withColumn("log_time", F.lit(None).cast("timestamp"))
        if null_log_time
        else flat_df
    )


def explode_matrix_rows(reports: DataFrame) -> DataFrame:
    """Explode each report's ``rows`` array into ``row``, with its index as ``row_pos``."""
    return reports.select("*", F.posexplode("rows").alias("row_pos", "row")).drop(
        "rows"
    )


def explode_position_rows(
    reports: DataFrame, metrics: Sequence[str] = POSITION_METRICS
) -> DataFrame:
    """Convert epochs and look up ``metrics`` once per report, not per row, then apply :func:`explode_matrix_rows`."""
    index_cols = {
        f"_index_{i}": column_index(metric) for i, metric in enumerate(metrics)
    }
    return explode_matrix_rows(with_timestamps(reports).withColumns(index_cols))


def position_columns(
    df: DataFrame, metrics: Sequence[str] = POSITION_METRICS
) -> list[Column | str]:
    """Return the columns to select from :func:`explode_position_rows` to get flat positions."""
    metric_cols = (
        F.get("row.data", F.col(f"_index_{i}")).alias(metric)
        for i, metric in enumerate(metrics)
    )
    return [
        *SOURCE_POSITION,
        "row_pos",
        *_existing_columns(df, HEADER_COLUMNS),
        "row.code",
        *metric_cols,
        *_existing_columns(df, [_ARRIVAL_TIME_COLUMN]),
    ]


def pivot_positions(
    reports: DataFrame, metrics: Sequence[str] = POSITION_METRICS
) -> DataFrame:
    """Return one row per matrix row and one column per metric, null if the column name or cell is missing."""
    return explode_position_rows(reports, metrics).select(
        position_columns(reports, metrics)
    )


@dataclass(frozen=True)
class FlatTable:
    """Definition of a flat table: its name, source message type and flattening function."""

    name: str
    message: Message
    flatten: Callable[[DataFrame], DataFrame]

    def from_topic(
        self, envelopes: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Build the table directly from envelopes, decoding only the fields needed for ``columns``."""
        fields = columns and [
            field.name
            for field in self.message.fields
            if field.name in columns or field.repeated
        ]
        return self.flatten(decode_stream(envelopes, self.message, fields))


SNAPSHOTS = FlatTable("snapshots", SNAPSHOT, flatten_snapshots)
TRADES = FlatTable("trades", TRADE, flatten_trades)
POSITIONS = FlatTable("positions", INSTRUMENT, pivot_positions)
FLAT_TABLES = (SNAPSHOTS, TRADES, POSITIONS)
