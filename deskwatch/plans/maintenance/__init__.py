"""Batch plans that build, load and repair persisted tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.wire import hex_columns
from deskwatch.jobs import backfill, repair
from deskwatch.jobs.incremental import IncrementalCashView, TradeLedger
from deskwatch.jobs.loads import split_into_loads
from deskwatch.messages import SOURCE_POSITION, TRADE, Field
from deskwatch.operators.flat import EVENT_DATE
from deskwatch.operators.views import VIEWS, unpivot_views
from deskwatch.sources.archive import Archive
from deskwatch.sources.retained import RetainedTopic
from deskwatch.streaming.migration import DecodedTable
from deskwatch.streaming.retention import TieredTopic
from deskwatch.streaming.tables import write_raw_stream
from deskwatch.workspace import work_folder

# Fields that newer producers add to the trade schema.
_NEWER_TRADE_FIELDS = (
    Field(20, "sequence", "int64"),
    Field(21, "weight", "float"),
    Field(31, "build", "string"),
    Field(40, "note", "string"),
    Field(300, "fx_rate", "double"),
)


def rebuild_views_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the flat tables and all views, and return the windowed views with one row per metric."""
    tables = backfill.rebuild_views(spark, data_dir, work_folder(spark, "backfill"))
    return unpivot_views({view: tables[view.name].read() for view in VIEWS})


def positions_from_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy reports, whose matrix rows are JSON strings, and return the flat positions."""
    migration = backfill.migrate_json_reports(
        Archive(spark, data_dir).json_reports(), work_folder(spark, "migration")
    )
    return migration.positions.read().drop(EVENT_DATE)


def daily_account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the end-of-day statement for every account."""
    return backfill.write_statements(
        Archive(spark, data_dir), work_folder(spark, "statements")
    ).read()


def merge_replay_into_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the replays into the raw table and return each record with its merge action."""
    archive = Archive(spark, data_dir)
    raw_table = RetainedTopic.store(
        archive.envelopes(), f"{work_folder(spark, 'raw')}/topic"
    )
    raw_table.merge_replays(archive.replays())
    return raw_table.read().select(
        *SOURCE_POSITION, "src_time", *hex_columns("key", "value"), "action"
    )


def archive_expired_raw(
    spark: SparkSession, data_dir: str, keep_days: int = 1
) -> DataFrame:
    """Move expired days from the raw table to its archive and return control totals for both."""
    tiered_topic = TieredTopic(spark, work_folder(spark, "tiers"), keep_days)
    tiered_topic.retain(
        Archive(spark, data_dir, streaming=True).envelopes(), maintained=False
    ).query.awaitTermination()
    tiered_topic.maintain(grace_seconds=0)
    return tiered_topic.control_totals()


def migrate_message_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the trades table to a schema with five new fields, backfilled from the raw table, and return it."""
    work_dir = work_folder(spark, "migration")
    raw_table = write_raw_stream(
        Archive(spark, data_dir, streaming=True).envelopes(), f"{work_dir}/raw"
    )
    raw_table.query.awaitTermination()
    trades_table = DecodedTable(spark, f"{work_dir}/trades", TRADE)
    trades_table.keep(raw_table.follow()).query.awaitTermination()
    trades_table.migrate(
        replace(TRADE, fields=(*TRADE.fields, *_NEWER_TRADE_FIELDS)), raw_table.follow()
    )
    return trades_table.keep(raw_table.follow()).final().drop("src_time", EVENT_DATE)


def revise_view_from_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traded value per 15-minute window and instance before and after applying the replays."""
    archive = Archive(spark, data_dir)
    traded_value = repair.RevisableTradedValue(
        spark, work_folder(spark, "traded-value")
    )
    traded_value.build(archive.envelopes())
    before_df = traded_value.view.read()
    traded_value.revise(archive.replays())
    return repair.compare_views(before_df, traded_value.view.read())


def load_and_compact_view(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Load the per-minute cash view incrementally from consecutive offset ranges, then compact and return it."""
    view = IncrementalCashView(spark, work_folder(spark, "cash-view"))
    for load_name, snapshots in split_into_loads(
        Archive(spark, data_dir).snapshots(), F.col("src_offset"), loads
    ).items():
        view.load(snapshots, load_name)
    view.table.compact()
    return view.read()


def upsert_trade_ledger(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> DataFrame:
    """Upsert trades from consecutive offset ranges and return the current version of each trade."""
    ledger = TradeLedger(spark, work_folder(spark, "ledger"))
    for trades in split_into_loads(
        Archive(spark, data_dir).trades(), F.col("src_offset"), loads
    ).values():
        ledger.load(trades)
    return ledger.current.read()
