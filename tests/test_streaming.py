"""Streaming jobs under out-of-order arrival, restarts, and crashes in the middle of a batch."""

import os
import random
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from deskwatch.functions.epochs import MIN_EPOCH_SECOND, MAX_EPOCH_SECOND
from deskwatch.messages import INSTRUMENT, SNAPSHOT, TRADE
from deskwatch.operators.flat import SNAPSHOTS, flatten_snapshots
from deskwatch.operators.moving_average import AVERAGE_COLUMN
from deskwatch.operators.views import CASH_1M, TRADED_VALUE_15M
from deskwatch.session import sharing_shuffle_tasks
from deskwatch.sources.archive import Archive
from deskwatch.sources.table import StorageConflictError, Table
from deskwatch.sources.topic import FileTopic, select_envelope_columns
from deskwatch.streaming import tables, views
from deskwatch.streaming.alerts import keep_margin_alerts
from deskwatch.streaming.bursts import keep_bursts
from deskwatch.streaming.current import keep_current_positions, keep_latest_accounts
from deskwatch.streaming.follow_ups import maintain_follow_ups
from deskwatch.streaming.monitor import read_output, start_monitor
from deskwatch.streaming.moving_average import keep_moving_average
from deskwatch.streaming.silences import keep_silences
from deskwatch.streaming.sinks import LiveTable
from tests.build import timestamp_at, envelopes, records, replay_as_stream, work_done
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


class Inbox:
    """A streaming input directory that receives a source dataset's rows in shuffled batches."""

    def __init__(self, spark, source_dir: str, folder: Path, parts: int):
        self.streams = Archive(spark, str(folder), streaming=True)
        self.folder = folder
        self.parts = parts
        self.tables = {}
        for name in ("envelopes", "snapshot_records", "trade_records"):
            table = pq.read_table(f"{source_dir}/{name}.parquet")
            self.tables[name] = table.take(
                random.Random(0).sample(range(len(table)), len(table))
            )
            (folder / f"{name}.parquet").mkdir(parents=True)

    def deliver(self, part_index: int) -> None:
        for name, table in self.tables.items():
            temp_path = self.folder / f"{name}.parquet" / f".{part_index}"
            pq.write_table(table[part_index :: self.parts], temp_path)
            temp_path.rename(temp_path.with_name(f"{part_index}.parquet"))


def fan_out_totals(streams, folder):
    job = tables.fan_out(streams.envelopes(), folder)
    return LiveTable(job.query, job.control_totals)


def bind_source(read_source, job):
    return lambda streams, folder: job(read_source(streams), folder=folder)


def flat_snapshots(streams):
    return SNAPSHOTS.from_topic(streams.envelopes())


# Name of the plan whose result the job must match -> (job, crash timing, subdirectory to inject the crash in).
JOBS = {
    "cash_1m": (
        bind_source(flat_snapshots, partial(views.keep_view, view=CASH_1M)),
        "after",
        ".",
    ),
    "stream_fanout": (fan_out_totals, "before", "trades"),
    "stream_moving_avg": (
        bind_source(flat_snapshots, keep_moving_average),
        "after",
        "view",
    ),
    "stream_late_updates": (
        bind_source(Archive.envelopes, views.keep_cash_revisions),
        "before",
        ".",
    ),
    "stream_bounded_lateness": (
        bind_source(Archive.envelopes, views.keep_punctual_value),
        "after",
        "view",
    ),
    "stream_dedup_trades": (
        bind_source(Archive.envelopes, tables.keep_distinct_trades),
        None,
        None,
    ),
    "stream_latest_accounts": (
        bind_source(Archive.envelopes, keep_latest_accounts),
        "after",
        ".",
    ),
    "stream_current_positions": (
        bind_source(Archive.envelopes, keep_current_positions),
        "after",
        ".",
    ),
    "stream_sliding_traded_value": (
        bind_source(Archive.trades, views.keep_sliding_value),
        "after",
        ".",
    ),
    "stream_trade_bursts": (bind_source(Archive.trades, keep_bursts), "after", "view"),
    "stream_margin_alerts": (
        bind_source(Archive.snapshots, keep_margin_alerts),
        "before",
        "view",
    ),
    "stream_silent_accounts": (
        bind_source(Archive.snapshots, keep_silences),
        "before",
        "view",
    ),
    "stream_trade_snapshot_join": (
        lambda streams, folder: maintain_follow_ups(
            streams.trades(), streams.snapshots(), folder
        ),
        "after",
        "view",
    ),
}


def test_view_failure_stops_all_monitor_queries(spark, awkward_data, tmp_path, crash):
    inbox = Inbox(spark, awkward_data, tmp_path / "inbox", parts=1)
    monitor = start_monitor(
        spark, inbox.streams.topic, str(tmp_path), views=[CASH_1M], interval="1 second"
    )
    crash("before", tmp_path / CASH_1M.name)
    inbox.deliver(0)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        monitor.wait()
    assert not spark.streams.active


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that runs a streaming job over the given micro-batches and returns its final table."""

    def run(job, message, *batches, build=records, folder=tmp_path):
        partitioned_batches = (
            [{"src_partition": index} | row for row in rows]
            for index, rows in enumerate(batches)
        )
        batch_dfs = (
            build(spark, message, rows).coalesce(1) for rows in partitioned_batches
        )
        return replay_as_stream(
            batch_dfs, f"{folder}/inbox", partial(job, folder=f"{folder}/job")
        )

    return run


def make_cash_view_job(lateness):
    return lambda topic, folder: views.keep_view(
        SNAPSHOTS.from_topic(topic), CASH_1M, folder, lateness=lateness
    )


@pytest.mark.parametrize(
    ("lateness", "cash"), [(None, 2.0), (timedelta(minutes=1), 1.0)]
)
def test_late_snapshot_updates_window_unless_lateness_is_bounded(feed, lateness, cash):
    first_batch = [
        {"at": 10, "cash": 1},
        {"at": 3600, "cash": 2},
        {"at": 10**11, "cash": -1, "delay": -(10**11)},
    ]
    second_batch = [{"at": 20, "cash": 3, "delay": 3600}, {"at": 3610, "cash": 4}]
    view = feed(
        make_cash_view_job(lateness),
        SNAPSHOT,
        first_batch,
        second_batch,
        build=envelopes,
    )
    assert_same_rows(
        view.where("cash > 0").select("time", "cash"),
        [(timestamp_at(0), cash), (timestamp_at(3600), 3.0)],
    )
    with pytest.raises(StorageConflictError, match="lateness"):
        feed(
            make_cash_view_job(None if lateness else timedelta(0)),
            SNAPSHOT,
            [],
            build=envelopes,
        )


@pytest.mark.parametrize("size", [300, 100], ids=["one_batch", "three_batches"])
def test_future_dated_record_is_quarantined_without_advancing_watermark(
    spark, feed, tmp_path, size
):
    rows = [{"at": 60 * minute, "cash": minute} for minute in range(300)]
    rows[50] = {"at": 30 * 86400, "cash": 50, "delay": 3000 - 30 * 86400}
    batches = (rows[start : start + size] for start in range(0, 300, size))
    view = feed(
        make_cash_view_job(timedelta(days=2)), SNAPSHOT, *batches, build=envelopes
    )
    on_time_rows = [
        (timestamp_at(60 * minute), float(minute))
        for minute in range(300)
        if minute != 50
    ]
    assert_same_rows(view.select("time", "cash"), on_time_rows)
    assert_same_rows(
        read_output(spark, str(tmp_path))["job_diverted"].select("cash"), [(50.0,)]
    )


def test_early_and_late_trades_are_quarantined_and_lagging_partition_loses_no_data(
    spark, feed, tmp_path
):
    job = partial(views.keep_punctual_value, allowance=timedelta(minutes=1))
    first_batch = [
        {"at": 86400, "value": 1},
        {"value": 2, "delay": 60},
        {"value": 4, "delay": 60.001},
    ]
    view = feed(
        job,
        TRADE,
        first_batch,
        [{"value": 8, "delay": -60}, {"value": 16, "delay": -61}],
        build=envelopes,
    )
    assert_same_rows(
        view.select("time", "value"),
        [(timestamp_at(0), 10.0), (timestamp_at(86400), 1.0)],
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/job/diverted").read().select("value"),
        [(4.0,), (16.0,)],
    )


def test_late_snapshot_rewrites_only_affected_moving_averages(spark, feed, tmp_path):
    def job(snapshots, folder):
        return keep_moving_average(flatten_snapshots(snapshots), folder)

    sparse_rows = [{"at": 20_000 * step, "market_value": 0} for step in range(60)]
    view = feed(
        job, SNAPSHOT, sparse_rows, [{"at": 20_000 * 25 + 9000, "market_value": 16}]
    )
    assert [
        average
        for (average,) in collect_rows(view.orderBy("time").select(AVERAGE_COLUMN))
    ] == [0] * 26 + [1] * 16 + [0] * 19
    assert (
        spark.read.parquet(Table(spark, f"{tmp_path}/job/view").folders()[-1]).count()
        == 16
    )


def test_out_of_order_report_does_not_restore_closed_position(feed):
    def make_report_batch(second, *codes):
        return [
            {
                "at": second,
                "columns": ["real_position"],
                "rows": [{"code": code, "data": [1]} for code in codes],
            }
        ]

    batches = make_report_batch(0, "X"), make_report_batch(9), make_report_batch(5, "X")
    assert feed(keep_current_positions, INSTRUMENT, *batches, build=envelopes).isEmpty()


def test_late_trade_merges_multi_day_bursts(feed):
    periodic_trades = [
        {"at": 30 * step, "code": "X", "value": 1}
        for step in range(-3000, 6000)
        if step != 4000
    ]
    bursts = feed(
        keep_bursts,
        TRADE,
        periodic_trades,
        [{"at": 120_000, "code": "Y"}],
        [{"at": 45_000, "code": "X", "value": 1}],
    )
    assert_same_rows(
        bursts,
        [("a", "stock", timestamp_at(-90_000), timestamp_at(179_970), 9001, 2, 9000.0)],
    )


def test_late_snapshots_split_and_renumber_alerts(feed):
    def make_snapshots(margin_by_day):
        return [
            {"at": 86400 * day, "margin": margin, "total_value": 100}
            for day, margin in margin_by_day.items()
        ]

    job = partial(keep_margin_alerts, raise_at=0.5, clear_below=0.2)
    alerts = feed(
        job,
        SNAPSHOT,
        make_snapshots({0: 50, 1: 20, 3: 90, 4: 10, 5: 60}),
        make_snapshots({2: 19}),
    )
    expected = [
        (1, timestamp_at(0), timestamp_at(2 * 86400), 0.5),
        (2, timestamp_at(3 * 86400), timestamp_at(4 * 86400), 0.9),
        (3, timestamp_at(5 * 86400), None, 0.6),
    ]
    assert_same_rows(alerts.drop("instance", "market_type"), expected)


def test_open_alert_keeps_number_and_peak_across_long_inactivity_gap(feed):
    def make_snapshot(day, margin):
        return {"at": 86400 * day, "margin": margin, "total_value": 100}

    first_batch = [
        make_snapshot(0, 80),
        make_snapshot(1, 10),
        make_snapshot(2, 95),
        make_snapshot(3, 85),
    ]
    alerts = feed(
        keep_margin_alerts,
        SNAPSHOT,
        first_batch,
        [make_snapshot(100, 90)],
        [make_snapshot(400, 0), make_snapshot(401, 81)],
    )
    day_starts = [timestamp_at(86400 * day) for day in range(402)]
    expected = [
        (1, day_starts[0], day_starts[1], 0.8),
        (2, day_starts[2], day_starts[400], 0.95),
        (3, day_starts[401], None, 0.81),
    ]
    assert_same_rows(alerts.drop("instance", "market_type"), expected)


@pytest.mark.parametrize(
    "job",
    [
        lambda snapshots, folder: keep_moving_average(
            flatten_snapshots(snapshots), folder
        ),
        keep_margin_alerts,
    ],
    ids=["moving_average", "margin_alerts"],
)
def test_rows_read_by_small_batch_do_not_scale_with_history(spark, feed, tmp_path, job):
    def count_rows_read(history_days):
        history = [
            {"at": 1200 * step, "margin": step % 2, "total_value": 1}
            for step in range(-72 * history_days, 0)
        ]
        feed(job, SNAPSHOT, history, folder=tmp_path / str(history_days))
        with work_done(spark) as metrics:
            feed(
                job,
                SNAPSHOT,
                [{"src_partition": 1, "margin": 0, "total_value": 1}],
                folder=tmp_path / str(history_days),
            )
        return metrics["rows_read"]

    assert count_rows_read(60) < 1.5 * count_rows_read(2)


def test_trade_deduplication_plan_has_single_python_udf_node(
    spark, awkward_data, tmp_path, capsys
):
    table = tables.keep_distinct_trades(
        Archive(spark, awkward_data, streaming=True).envelopes(), str(tmp_path)
    )
    table.final()
    table.query.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_late_snapshots_split_and_retract_inactivity_gaps(feed):
    first_batch = [{"at": 0}, {"at": 200}, {"at": 1000}, {"at": 950, "instance": "b"}]
    gaps = feed(
        keep_silences, SNAPSHOT, first_batch, [{"at": 120}, {"at": 600}, {"at": 1100}]
    )
    expected = [
        ("a", timestamp_at(200), timestamp_at(600), 400),
        ("a", timestamp_at(600), timestamp_at(1000), 400),
        ("b", timestamp_at(950), None, 150),
    ]
    assert_same_rows(gaps.drop("ds", "market_type"), expected)


def test_bursts_at_min_and_max_timestamps(feed):
    boundary_trades = [
        {"event_time": second * 1000} for second in (MIN_EPOCH_SECOND, MAX_EPOCH_SECOND)
    ]
    bursts = feed(keep_bursts, TRADE, boundary_trades, boundary_trades).select(
        "first_time", "trades"
    )
    assert_same_rows(
        bursts, [(datetime(1, 1, 1), 2), (datetime(9999, 12, 31, 23, 59, 59), 2)]
    )


def test_new_file_with_old_modification_time_is_ingested(spark, awkward_data, tmp_path):
    inbox = Inbox(spark, awkward_data, tmp_path / "inbox", parts=2)
    inbox.deliver(0)
    tables.write_raw_stream(inbox.streams.envelopes(), f"{tmp_path}/raw").final()
    inbox.deliver(1)
    os.utime(inbox.folder / "envelopes.parquet" / "1.parquet", (1, 1))
    raw_df = tables.write_raw_stream(
        inbox.streams.envelopes(), f"{tmp_path}/raw"
    ).final()
    assert_same_rows(
        select_envelope_columns(raw_df), Archive(spark, awkward_data).envelopes()
    )


def test_stream_restart_does_not_launch_task_per_file_of_last_batch(spark, tmp_path):
    num_files = 100 + 4 * spark.sparkContext.defaultParallelism
    arrow_table = envelopes(spark, TRADE, [{"value": 1}] * num_files).toArrow()
    (input_dir := tmp_path / "inbox").mkdir()
    for index in range(num_files):
        pq.write_table(arrow_table.slice(index, 1), input_dir / f"{index}.parquet")

    def run_ingestion():
        return tables.write_raw_stream(
            FileTopic(str(input_dir)).read(spark, streaming=True), f"{tmp_path}/raw"
        ).final()

    run_ingestion()
    with work_done(spark) as metrics:
        raw_df = run_ingestion()
    assert metrics["tasks"] < num_files / 2
    assert raw_df.count() == num_files


def test_view_keeps_state_when_restarted_with_fewer_shuffle_partitions(
    spark, feed, settings
):
    def shared_shuffle_job(topic, folder):
        with sharing_shuffle_tasks(spark, among=2):
            return make_cash_view_job(None)(topic, folder)

    settings(
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism + 1)}
    )
    for job, cash in [(make_cash_view_job(None), 1), (shared_shuffle_job, 3)]:
        view = feed(
            job,
            SNAPSHOT,
            [{"instance": name, "cash": cash} for name in "abcdef"],
            build=envelopes,
        )
    assert_same_rows(
        view.select("instance", "cash"), [(name, 2.0) for name in "abcdef"]
    )
