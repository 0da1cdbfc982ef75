"""End-to-end pipeline: topic, raw table, decoded tables, flat tables and metric views."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from deskwatch.messages import PAYLOADS, Message
from deskwatch.operators import moving_average
from deskwatch.operators.flat import FLAT_TABLES, SNAPSHOTS, FlatTable
from deskwatch.operators.routing import select_stream_records
from deskwatch.operators.views import VIEWS, View, unpivot_views
from deskwatch.schemas import IncompatibleSchemaError
from deskwatch.session import sharing_shuffle_tasks
from deskwatch.sources.archive import Archive
from deskwatch.sources.parquet import read_parquet_if_present
from deskwatch.sources.retained import RAW_TABLE_SCHEMA, RetainedTopic
from deskwatch.sources.sorted_export import METRIC_SORT_COLUMNS, write_sorted
from deskwatch.sources.table import StorageConflictError, Table
from deskwatch.sources.topic import Topic
from deskwatch.streaming.hours import HOUR_COLUMNS
from deskwatch.streaming.migration import DecodedTable
from deskwatch.streaming.moving_average import keep_moving_average
from deskwatch.streaming.sinks import LiveTable, read_log_stream
from deskwatch.streaming.tables import (
    write_flat_stream,
    write_routed_stream,
    write_raw_stream,
)
from deskwatch.streaming.views import DIVERTED_TABLE, keep_view
from deskwatch.workspace import HadoopFileSystem

RAW_TABLE = "raw_topic"
DECODED_TABLE = "decoded"

_VIEW_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_POLL_SECONDS = 1


@dataclass(frozen=True)
class Monitor:
    """The monitor's live tables, keyed by subdirectory name within the output directory."""

    views: Sequence[View]
    tables: dict[str, LiveTable] = field(default_factory=dict)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        active_queries = [table.query for table in self.tables.values()]
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        for table in self.tables.values():
            if table.query.isActive:
                table.query.stop()

    def metrics(self) -> DataFrame:
        """Return the stored windowed views, unpivoted to one row per view row and metric."""
        return unpivot_views(
            {view: self.tables[view.name].read() for view in self.views}
        )


def _resolve_history_source(
    spark: SparkSession, output: str, history: str | None
) -> str | None:
    """Return the history path of the monitor under ``output``, which is fixed on its first start."""
    fs = HadoopFileSystem(spark, output)
    marker_path = f"{output}/_history"
    if any(
        Table(spark, f"{output}/{flat_table.name}").exists()
        for flat_table in FLAT_TABLES
    ):
        raise StorageConflictError(
            f"{output} holds a backfill; give the monitor a new folder, and the same history"
        )
    if (
        history
        and not fs.exists(marker_path)
        and not fs.exists(f"{output}/{RAW_TABLE}")
    ):
        fs.publish(marker_path, history)
    stored_history = fs.read(marker_path) if fs.exists(marker_path) else None
    if history not in (None, stored_history):
        raise StorageConflictError(
            f"the monitor in {output} was begun with {stored_history or 'no history'}"
        )
    return stored_history


def get_decoded_tables(spark: SparkSession, output: str) -> dict[str, DecodedTable]:
    """Return each stream's decoded table by name. Streams use the shared table until their first migration."""
    messages_by_table = {
        f"{DECODED_TABLE}_{message.name.lower()}s": message for message in PAYLOADS
    }
    return {
        name: DecodedTable(spark, f"{output}/{name}", message)
        for name, message in messages_by_table.items()
    }


def start_monitor(
    spark: SparkSession,
    topic: Topic,
    output: str,
    *,
    views: Sequence[View] = VIEWS,
    history: str | None = None,
    lateness: timedelta | None = None,
    interval: str | None = None,
) -> Monitor:
    """Start or resume the streaming queries for every table and view under ``output``.

    The topic is read once into the raw table, which is read once for decoding. Every other query
    streams from its upstream table with its own checkpoint, so a view added later covers all
    retained data. With an ``interval`` the queries run continuously; without one, each layer
    processes the available data in turn and terminates.

    ``history`` is a directory of previously decoded records. They are loaded into the flat tables
    once, so all views cover both the history and the topic. ``lateness`` is passed to ``keep_view``.
    """
    decoded_tables = get_decoded_tables(spark, output)
    table_names = [
        RAW_TABLE,
        DECODED_TABLE,
        *decoded_tables,
        moving_average.VIEW_NAME,
        *(spec.name for spec in (*FLAT_TABLES, *views)),
    ]
    if len(set(table_names)) < len(table_names) or not all(
        map(_VIEW_NAME_PATTERN.fullmatch, table_names)
    ):
        raise ValueError("every view needs a name of its own that SQL accepts")
    history = _resolve_history_source(spark, output, history)
    monitor = Monitor(views)
    tables = monitor.tables

    def build_flat_stream(flat_table: FlatTable) -> DataFrame:
        live_df = flat_table.flatten(
            select_stream_records(tables[DECODED_TABLE].follow(), flat_table.message)
        )
        if history is None:
            return live_df
        history_df = Archive(spark, history, streaming=True).records(flat_table.message)
        return live_df.unionByName(
            flat_table.flatten(history_df), allowMissingColumns=True
        )

    def await_layer() -> None:
        if interval is None:
            monitor.wait()

    try:
        raw_table = tables[RAW_TABLE] = write_raw_stream(
            topic.read(spark, streaming=True),
            f"{output}/{RAW_TABLE}",
            interval=interval,
        )
        await_layer()
        tables[DECODED_TABLE] = write_routed_stream(
            raw_table.follow(), f"{output}/{DECODED_TABLE}", interval=interval
        )
        for name, table in decoded_tables.items():
            if table.migrated:
                tables[name] = table.keep(raw_table.follow(), interval=interval)
        await_layer()
        for flat_table in FLAT_TABLES:
            tables[flat_table.name] = write_flat_stream(
                build_flat_stream(flat_table),
                f"{output}/{flat_table.name}",
                interval=interval,
            )
        await_layer()
        name = moving_average.VIEW_NAME
        tables[name] = keep_moving_average(
            tables[SNAPSHOTS.name].follow(), f"{output}/{name}", interval=interval
        )
        for view in views:
            source_df, folder = (
                tables[view.table.name].follow(),
                f"{output}/{view.name}",
            )
            # Even a view started on its own will later run concurrently with the built-in views.
            with sharing_shuffle_tasks(
                spark, among=len(VIEWS) if lateness is None else 1
            ):
                tables[view.name] = keep_view(
                    source_df, view, folder, lateness=lateness, interval=interval
                )
        await_layer()
    except BaseException:
        monitor.stop()
        raise
    return monitor


def migrate_monitor(spark: SparkSession, output: str, new_message: Message) -> None:
    """Evolve the schema of one stream's decoded table, backfilling new fields from the raw table.

    The monitor can keep running during the migration, and writes to the migrated table after its
    next restart. The flat tables and views do not use the new fields and are left unchanged.
    """
    tables_by_stream = {
        table.message.stream: table
        for table in get_decoded_tables(spark, output).values()
    }
    if new_message.stream not in tables_by_stream:
        raise IncompatibleSchemaError(
            f"the monitor decodes no stream {new_message.stream}"
        )
    tables_by_stream[new_message.stream].migrate(
        new_message, read_log_stream(spark, f"{output}/{RAW_TABLE}", RAW_TABLE_SCHEMA)
    )


def _find_stored_table(spark: SparkSession, folder: str) -> Table | None:
    return next(
        (
            table
            for table in (Table(spark, folder), Table(spark, f"{folder}/view"))
            if table.exists()
        ),
        None,
    )


def read_output(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read all tables and views under ``output``, including user-defined ones, keyed by name.

    Safe to call from any application, even while the monitor is running. Also reads backfill output.
    Records that a view rejected as late are returned as ``<view>_diverted``.
    """
    fs = HadoopFileSystem(spark, output)
    dfs_by_name = {}
    for name in filter(_VIEW_NAME_PATTERN.fullmatch, fs.names(output)):
        folder = f"{output}/{name}"
        if name == RAW_TABLE:
            dfs_by_name[name] = RetainedTopic(spark, folder).read()
        elif table := _find_stored_table(spark, folder):
            dfs_by_name[name] = table.read()
            if (diverted_table := Table(spark, f"{folder}/{DIVERTED_TABLE}")).exists():
                dfs_by_name[f"{name}_{DIVERTED_TABLE}"] = diverted_table.read()
        elif (
            fs.exists(f"{folder}/_spark_metadata")
            and (df := read_parquet_if_present(spark.read, folder)) is not None
        ):
            dfs_by_name[name] = df
    if (routed_df := dfs_by_name.pop(DECODED_TABLE, None)) is not None:
        for name, decoded_table in get_decoded_tables(spark, output).items():
            dfs_by_name[name] = (
                decoded_table.read()
                if decoded_table.migrated
                else select_stream_records(routed_df, decoded_table.message)
            )
    return dfs_by_name


def export_view(spark: SparkSession, output: str, name: str, path: str) -> None:
    """Export a view stored under ``output`` to a new directory, sorted by time, instance and its other keys."""
    table = _find_stored_table(spark, f"{output}/{name}")
    if table is None or not set(METRIC_SORT_COLUMNS) <= set(
        (view_df := table.read().drop(*HOUR_COLUMNS)).columns
    ):
        raise ValueError(f"{output} holds no view named {name}")
    # Key columns precede metric columns in every view.
    write_sorted(
        view_df, list(dict.fromkeys([*METRIC_SORT_COLUMNS, *view_df.columns])), path
    )
