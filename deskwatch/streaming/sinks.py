"""Streaming sinks: append, upsert and ``foreachBatch``.

Each job stores its checkpoint and tables in one directory, and resumes when restarted on that
directory. With an ``interval`` such as ``"10 seconds"`` it runs until stopped; without one, it
processes the available data and terminates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from deskwatch.session import apply_defaults, cached
from deskwatch.sources.parquet import read_parquet_stream
from deskwatch.sources.table import StorageConflictError, Table


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the streaming query that maintains it."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class LiveLog(LiveTable):
    """An append-only live table that downstream jobs can stream from the beginning."""

    follow: Callable[[], DataFrame]


def _start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def read_log_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream the output of :func:`append_stream` in ``folder`` from the beginning."""
    # Sink files appear in chronological order, so the reader does not need to track old file names.
    return read_parquet_stream(spark, folder, schema, {"maxFileAge": "7d"})


def append_stream(
    df: DataFrame,
    folder: str,
    *,
    partition_by: str | list[str] | None = None,
    interval: str | None = None,
) -> LiveLog:
    """Append a stream to Parquet exactly once, using Spark's file sink."""
    spark = apply_defaults(df.sparkSession)
    if Table(spark, folder).exists():
        raise StorageConflictError(
            f"{folder} holds a table that a stream cannot append to"
        )
    writer = df.writeStream.format("parquet").option("path", folder)
    query = _start(
        writer.partitionBy(partition_by) if partition_by else writer, folder, interval
    )
    return LiveLog(
        query,
        read=lambda: spark.read.schema(df.schema).parquet(folder),
        follow=lambda: read_log_stream(spark, folder, df.schema),
    )


def apply_updates(
    aggregated_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    *,
    interval: str | None = None,
) -> LiveTable:
    """Call ``process_batch`` with the updated rows of a streaming aggregation to write them to ``table``."""

    def process_if_uncommitted(updates_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A replayed batch is already committed, but must still run to update the state store.
            updates_df.write.format("noop").mode("append").save()
        else:
            process_batch(updates_df, batch_id)

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        process_if_uncommitted
    )
    return LiveTable(_start(writer, table.path, interval), table.read)


def upsert_stream(
    aggregated_df: DataFrame,
    folder: str,
    keys: Sequence[str],
    *,
    partition_by: str | None = None,
    interval: str | None = None,
) -> LiveTable:
    """Upsert a streaming aggregation into a table with one current row per key."""
    table = Table.create(
        aggregated_df.sparkSession, folder, aggregated_df.schema, keys, partition_by
    )
    return apply_updates(aggregated_df, table, table.upsert, interval=interval)


def apply_batches(
    df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each cached micro-batch of a stateless stream and its batch ID.

    The last batch is replayed after a failure, so ``process_batch`` must pass the batch ID to its
    writes, and must write a table only after all tables derived from its previous contents.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, batch_id)

    return _start(df.writeStream.foreachBatch(process_cached_batch), folder, interval)
