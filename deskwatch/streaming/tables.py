"""Record-level tables streamed from the topic: raw, decoded, flat and deduplicated."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskwatch.functions.amounts import finite_or_null
from deskwatch.functions.epochs import epoch_to_timestamp, utc_date
from deskwatch.messages import PAYLOADS, SOURCE_POSITION, TRADE, Message
from deskwatch.operators.flat import (
    EVENT_DATE,
    FLAT_TABLES,
    POSITIONS,
    SNAPSHOTS,
    TRADES,
    FlatTable,
    with_event_date,
)
from deskwatch.operators.routing import (
    select_stream_records,
    decode_stream,
    decode_all_streams,
)
from deskwatch.session import run_concurrently
from deskwatch.sources.retained import ARRIVAL_DATE, with_arrival_date
from deskwatch.sources.table import Table
from deskwatch.streaming.sinks import LiveLog, append_stream, apply_batches

_CONTROL_TOTAL_COLUMNS = {
    SNAPSHOTS: "total_value",
    TRADES: "value",
    POSITIONS: "market_value",
}


def _with_event_date_from_epoch(df: DataFrame) -> DataFrame:
    return df.withColumn(EVENT_DATE, utc_date(epoch_to_timestamp(F.col("event_time"))))


def write_raw_stream(
    envelopes: DataFrame, folder: str, *, interval: str | None = None
) -> LiveLog:
    """Append the undecoded topic to a table that downstream jobs can replay."""
    return append_stream(
        with_arrival_date(envelopes),
        folder,
        partition_by=ARRIVAL_DATE,
        interval=interval,
    )


def decode_for_storage(envelopes: DataFrame, message: Message) -> DataFrame:
    """Decode one stream's records and add the event date partition column."""
    return _with_event_date_from_epoch(decode_stream(envelopes, message))


def write_decoded_stream(
    envelopes: DataFrame, message: Message, folder: str, *, interval: str | None = None
) -> LiveLog:
    """Write every record of one stream with all its fields and raw epoch values."""
    return append_stream(
        decode_for_storage(envelopes, message),
        folder,
        partition_by=EVENT_DATE,
        interval=interval,
    )


def write_routed_stream(
    envelopes: DataFrame, folder: str, *, interval: str | None = None
) -> LiveLog:
    """Decode all three streams in a single pass into one table partitioned by ``stream`` and date.

    ``select_stream_records`` reads one stream from this table, scanning only that stream's partitions.
    """
    streams = [message.stream for message in PAYLOADS]
    event_date = utc_date(
        epoch_to_timestamp(
            F.coalesce(*(F.col(stream)["event_time"] for stream in streams))
        )
    )
    known_streams_df = decode_all_streams(envelopes).where(
        F.col("stream").isin(streams)
    )
    routed_df = known_streams_df.select(
        *SOURCE_POSITION, "src_time", *streams, "stream", event_date.alias(EVENT_DATE)
    )
    return append_stream(
        routed_df, folder, partition_by=["stream", EVENT_DATE], interval=interval
    )


def write_flat_stream(
    flat_df: DataFrame, folder: str, *, interval: str | None = None
) -> LiveLog:
    """Write a stream of flat snapshots, trades or positions, partitioned by event date."""
    return append_stream(
        with_event_date(flat_df), folder, partition_by=EVENT_DATE, interval=interval
    )


def keep_distinct_trades(
    envelopes: DataFrame, folder: str, *, interval: str | None = None
) -> LiveLog:
    """Deduplicate and store trades, no matter how late a producer resends them.

    The state store holds only a fixed-size SHA-256 digest of each trade's fields.
    """
    trades_df = (
        decode_stream(envelopes, TRADE, thinned=True)
        .where("decoded")
        .select(*TRADE.names)
    )
    # Adding zero normalizes -0.0 to 0.0, and JSON serializes all NaN values identically.
    normalized_columns = (
        F.col(field.name) + 0.0 if field.kind == "double" else F.col(field.name)
        for field in TRADE.fields
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct(*normalized_columns)), 256))
    deduplicated_df = trades_df.withColumn("digest", digest).dropDuplicates(["digest"])
    return append_stream(
        _with_event_date_from_epoch(deduplicated_df.drop("digest")),
        folder,
        partition_by=EVENT_DATE,
        interval=interval,
    )


@dataclass(frozen=True)
class FanOut:
    """The three flat tables and the single streaming query that writes them."""

    query: StreamingQuery
    tables: dict[FlatTable, Table]

    def control_totals(self) -> DataFrame:
        """Return the row count and sum of finite amounts per table, event date and instance."""
        totals_dfs = (
            table.read()
            .groupBy(F.lit(flat_table.name).alias("table_name"), EVENT_DATE, "instance")
            .agg(
                F.count("*").alias("row_count"),
                F.sum(finite_or_null(_CONTROL_TOTAL_COLUMNS[flat_table])).alias(
                    "amount"
                ),
            )
            for flat_table, table in self.tables.items()
        )
        return reduce(DataFrame.union, totals_dfs)


def fan_out(
    envelopes: DataFrame, folder: str, *, interval: str | None = None
) -> FanOut:
    """Write all three flat tables, reading and decoding the topic only once.

    Each table tracks its committed batches, so retrying a partially failed batch writes only to the
    tables that are missing it.
    """
    spark = envelopes.sparkSession
    routed_df = decode_all_streams(envelopes).drop("key", "value")

    def flatten_records(flat_table: FlatTable, df: DataFrame) -> DataFrame:
        return with_event_date(
            flat_table.flatten(select_stream_records(df, flat_table.message))
        )

    tables = {
        flat_table: Table.create(
            spark,
            f"{folder}/{flat_table.name}",
            flatten_records(flat_table, routed_df).schema,
            partition_by=EVENT_DATE,
        )
        for flat_table in FLAT_TABLES
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            (
                partial(table.append, flatten_records(flat_table, batch_df), batch_id)
                for flat_table, table in tables.items()
            ),
        )

    return FanOut(
        apply_batches(routed_df, folder, process_batch, interval=interval), tables
    )
