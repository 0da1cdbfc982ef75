"""Streaming plans that run the trading monitor, or its individual stages, on the raw topic."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch import sql
from deskwatch.functions.wire import hex_columns
from deskwatch.messages import INSTRUMENT, SOURCE_POSITION, SNAPSHOT, TRADE, Message
from deskwatch.operators import views
from deskwatch.operators.flat import EVENT_DATE, POSITIONS, SNAPSHOTS, TRADES, FlatTable
from deskwatch.operators.moving_average import AVERAGE_COLUMN, VIEW_NAME
from deskwatch.session import run_concurrently
from deskwatch.sources.archive import Archive
from deskwatch.sources.sorted_export import read_with_row_numbers
from deskwatch.streaming import moving_average, tables
from deskwatch.streaming.monitor import export_view, start_monitor
from deskwatch.streaming.views import keep_view
from deskwatch.workspace import work_folder

_MARGIN_5M_VIEW = views.View(
    "margin_5m",
    SNAPSHOTS,
    "5 minutes",
    (
        views.Metric("snapshots", F.count, "event_time"),
        views.Metric("margin", F.avg, "margin"),
        views.Metric("frozen_cash", F.avg, "frozen_cash"),
    ),
    detail="market_type",
)
_MARGIN_AND_TRADING_SQL = """
SELECT m.time, m.instance, m.market_type, m.snapshots, m.margin, m.frozen_cash, t.value AS traded_value
FROM margin_5m m LEFT JOIN traded_value_15m t
ON t.instance = m.instance AND unix_seconds(t.time) = unix_seconds(m.time) - pmod(unix_seconds(m.time), 900)
"""


def _read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir, streaming=True).envelopes()


def _run_decode_stream(
    spark: SparkSession, data_dir: str, message: Message
) -> DataFrame:
    table = tables.write_decoded_stream(
        _read_topic_stream(spark, data_dir), message, work_folder(spark, message.stream)
    )
    return table.final().drop("src_time", EVENT_DATE)


def _run_flat_stream(spark: SparkSession, data_dir: str, flat: FlatTable) -> DataFrame:
    table = tables.write_flat_stream(
        flat.from_topic(_read_topic_stream(spark, data_dir)),
        work_folder(spark, flat.name),
    )
    return table.final().drop("src_time", EVENT_DATE)


def _run_view_stream(spark: SparkSession, data_dir: str, view: views.View) -> DataFrame:
    input_df = view.table.from_topic(_read_topic_stream(spark, data_dir), view.inputs)
    return (
        keep_view(input_df, view, work_folder(spark, view.name))
        .final()
        .drop(EVENT_DATE)
    )


def run_trading_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor end to end and return its seven windowed views, one row per metric."""
    return start_monitor(
        spark, Archive(spark, data_dir).topic, work_folder(spark, "monitor")
    ).metrics()


def cut_over_history_to_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monitor from the decoded history, then consume the topic and return views covering both."""
    topic = Archive(spark, data_dir).topic
    return start_monitor(
        spark, topic, work_folder(spark, "monitor"), history=data_dir
    ).metrics()


def query_custom_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a margin view to a monitor that has already run, and join it with a built-in view in SQL."""
    topic = Archive(spark, data_dir).topic
    output_dir = work_folder(spark, "monitor")
    start_monitor(spark, topic, output_dir)
    start_monitor(spark, topic, output_dir, views=[_MARGIN_5M_VIEW])
    sql.register_output(spark, output_dir)
    return spark.sql(_MARGIN_AND_TRADING_SQL)


def export_stored_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monitor's eight metric views in sorted order and return their unpivoted metrics with row numbers."""
    output_dir = work_folder(spark, "monitor")
    export_dir = work_folder(spark, "exports")
    start_monitor(spark, Archive(spark, data_dir).topic, output_dir)

    def export_and_unpivot(
        view_name: str,
        label: str,
        metric_names: list[str],
        detail_col: str | None = None,
    ) -> DataFrame:
        export_view(spark, output_dir, view_name, f"{export_dir}/{view_name}")
        df = read_with_row_numbers(spark, f"{export_dir}/{view_name}")
        position_cols = (
            F.col(name) if name in df.columns else F.lit(None).alias(name)
            for name in SOURCE_POSITION
        )
        base_cols = F.lit(label).alias("view_name"), "seq", "time", "instance"
        id_cols = [
            *base_cols,
            (F.col(detail_col) if detail_col else F.lit("")).alias("detail"),
            *position_cols,
        ]
        return df.unpivot(id_cols, metric_names, "metric", "value")

    actions = [
        partial(
            export_and_unpivot,
            VIEW_NAME,
            "moving_avg",
            ["market_value", AVERAGE_COLUMN],
        )
    ]
    for view in views.VIEWS:
        actions.append(
            partial(
                export_and_unpivot,
                view.name,
                view.name,
                [metric.name for metric in view.metrics],
                view.detail,
            )
        )
    return reduce(DataFrame.union, run_concurrently(spark, actions))


def retain_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the raw table and return its records with hex-encoded keys and values."""
    raw_table = tables.write_raw_stream(
        _read_topic_stream(spark, data_dir), work_folder(spark, "raw")
    )
    return raw_table.final().select(
        *SOURCE_POSITION, "src_time", *hex_columns("key", "value")
    )


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out a single read of the topic to the three flat tables and return their control totals."""
    job = tables.fan_out(
        _read_topic_stream(spark, data_dir), work_folder(spark, "flat-tables")
    )
    job.query.awaitTermination()
    return job.control_totals()


def decode_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode account snapshots, keeping all fields and raw epoch values."""
    return _run_decode_stream(spark, data_dir, SNAPSHOT)


def decode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode trades, keeping all fields and raw epoch values."""
    return _run_decode_stream(spark, data_dir, TRADE)


def decode_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode position reports, including the full labelled matrix."""
    return _run_decode_stream(spark, data_dir, INSTRUMENT)


def stream_snapshots_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flat snapshots table. An undecodable snapshot becomes a row of nulls."""
    return _run_flat_stream(spark, data_dir, SNAPSHOTS)


def stream_trades_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flat trades table. An undecodable trade becomes a row of nulls."""
    return _run_flat_stream(spark, data_dir, TRADES)


def stream_positions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flat positions table: one row per matrix row, with the five standard metrics."""
    return _run_flat_stream(spark, data_dir, POSITIONS)


def cash_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cash and account value per minute and account."""
    return _run_view_stream(spark, data_dir, views.CASH_1M)


def cash_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute ratio of cash to total account value from the materialized cash view."""
    return views.compute_cash_ratio(cash_1m(spark, data_dir))


def pnl_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PnL and the mean and sum of account value per minute and instance."""
    return _run_view_stream(spark, data_dir, views.PNL_1M)


def traded_value_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traded value per 15-minute window and instance."""
    return _run_view_stream(spark, data_dir, views.TRADED_VALUE_15M)


def traded_value_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traded value per 30-minute window and instance."""
    return _run_view_stream(spark, data_dir, views.TRADED_VALUE_30M)


def traded_value_by_direction_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traded value per 15-minute window, instance and direction. Direction values are not normalized."""
    return _run_view_stream(spark, data_dir, views.TRADED_VALUE_BY_DIRECTION_15M)


def market_value_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum market value across all positions in all reports, per minute and instance."""
    return _run_view_stream(spark, data_dir, views.MARKET_VALUE_1M)


def position_diff_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean actual position and mean target position per minute and instance."""
    return _run_view_stream(spark, data_dir, views.POSITION_DIFF_1M)


def stream_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot with the moving average of market value over its instance's last 16 snapshots."""
    snapshots_df = SNAPSHOTS.from_topic(
        _read_topic_stream(spark, data_dir), moving_average.INPUT_COLUMNS
    )
    return moving_average.keep_moving_average(
        snapshots_df, work_folder(spark, "moving-average")
    ).final()
