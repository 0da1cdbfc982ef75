"""End-to-end tests of the monitor's output: history seeding, repairs, custom views and exports."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskwatch import cli, sql
from deskwatch.jobs.backfill import rebuild_views
from deskwatch.messages import INSTRUMENT, SNAPSHOT, TRADE
from deskwatch.operators.flat import SNAPSHOTS
from deskwatch.operators.moving_average import AVERAGE_COLUMN, VIEW_NAME
from deskwatch.operators.views import CASH_1M, Metric, View
from deskwatch.sources.archive import Archive
from deskwatch.sources.table import StorageConflictError
from deskwatch.streaming.monitor import (
    DECODED_TABLE,
    export_view,
    read_output,
    start_monitor,
)
from tests.build import timestamp_at, envelopes, records
from tests.compare import assert_same_rows, collect_rows

PEAK_CASH = View("peak_cash", SNAPSHOTS, "1 hour", (Metric("cash", F.max, "cash"),))
HISTORY_ROWS = [
    {"at": -86400, "cash": 7, "market_value": 3},
    {"at": 10, "cash": 1, "market_value": 6},
]
LIVE_ROWS = [
    {"at": 20, "cash": 2, "market_value": 9},
    {"at": 30, "cash": 6},
    {"at": 40, "cash": 5, "instance": "B"},
]


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="module")
def data(session, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("data")
    topic_df = envelopes(
        session, SNAPSHOT, [row | {"src_partition": 1} for row in LIVE_ROWS]
    )
    tables = {
        "envelopes": topic_df.union(
            envelopes(session, TRADE, [{"src_partition": 2, "value": 4}])
        ),
        "envelope_replays": envelopes(
            session, TRADE, [{"src_partition": 2, "value": value} for value in (5, 6)]
        ),
        "snapshot_records": records(session, SNAPSHOT, HISTORY_ROWS),
        "trade_records": records(session, TRADE, []),
        "instrument_records": records(session, INSTRUMENT, []),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return Archive(session, str(data_dir))


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("output")


@pytest.fixture(scope="module", autouse=True)
def monitor(session, data, output):
    return start_monitor(
        session, data.topic, str(output), views=[CASH_1M], history=data.folder
    )


def test_decoding_reads_each_payload_once(monitor):
    assert (
        sum(
            progress.numInputRows
            for progress in monitor.tables[DECODED_TABLE].query.recentProgress
        )
        == 4
    )


def test_views_cover_history_and_topic_and_seeding_is_idempotent(session, data, output):
    start_monitor(
        session, data.topic, str(output), views=[CASH_1M], history=data.folder
    )
    tables = read_output(session, str(output))
    assert_same_rows(
        tables["cash_1m"].select("time", "cash"),
        [(timestamp_at(-86400), 7.0), (timestamp_at(0), 3.0), (timestamp_at(0), 5.0)],
    )
    assert_same_rows(
        tables[VIEW_NAME].select(AVERAGE_COLUMN),
        [(3.0,), (4.5,), (6.0,), (4.5,), (0.0,)],
    )
    with pytest.raises(StorageConflictError, match="was begun with"):
        start_monitor(session, data.topic, str(output), history=str(output))


def test_custom_view_is_backfilled_and_queryable_from_sql(spark, session, data, output):
    start_monitor(session, data.topic, str(output), views=[PEAK_CASH])
    new_session = spark.newSession()
    assert {"peak_cash", "cash_1m", "decoded_trades"} <= set(
        sql.register_output(new_session, str(output))
    )
    assert collect_rows(
        new_session.sql("SELECT cash FROM peak_cash ORDER BY time, instance")
    ) == [(7.0,), (5.0,), (6.0,)]
    with pytest.raises(ValueError, match="name of its own"):
        start_monitor(
            session,
            data.topic,
            str(output),
            views=[View("trades", SNAPSHOTS, "1 hour", PEAK_CASH.metrics)],
        )


def test_views_split_shuffle_partitions_and_preserve_session_config(
    spark, data, tmp_path
):
    new_session = spark.newSession()
    num_cores = spark.sparkContext.defaultParallelism
    new_session.conf.set("spark.sql.shuffle.partitions", 3 * num_cores)
    new_monitor = start_monitor(
        new_session, data.topic, str(tmp_path), views=[PEAK_CASH]
    )
    assert len(list(tmp_path.glob("peak_cash/_checkpoint/state/0/[0-9]*"))) == num_cores
    assert new_session.conf.get("spark.sql.shuffle.partitions") == str(3 * num_cores)
    assert_same_rows(
        new_monitor.metrics().select("instance", "value"), [("a", 6.0), ("B", 5.0)]
    )


def test_exports_stored_view_in_sorted_order(session, output, tmp_path):
    cli.main(["export", "--output", str(output), "cash_1m", "--to", f"{tmp_path}/cash"])
    files = sorted((tmp_path / "cash").glob("*.parquet"))
    assert [
        cash for file in files for cash in pq.read_table(file)["cash"].to_pylist()
    ] == [7, 5, 3]
    with pytest.raises(ValueError, match="no view named"):
        export_view(session, str(output), "absent", f"{tmp_path}/absent")


def test_repair_upserts_replays_without_rewriting_raw_topic(session, data, output):
    existing_files = set(output.glob("raw_topic/arrival_date=*/*.parquet"))
    cli.main(
        ["repair", "--output", str(output), f"{data.folder}/envelope_replays.parquet"]
    )
    sql.register_output(session, str(output))
    trades = session.sql(
        "SELECT proto_decode_trade(value).value, action FROM tag WHERE stream = 'trade'"
    )
    assert_same_rows(trades, [(5.0, "updated"), (6.0, "inserted")])
    assert session.table("raw_topic").count() == 5
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(output.glob("raw_topic/**/*.parquet")) - existing_files
        )
        == 2
    )


def test_backfill_and_monitor_reject_each_others_output_dir_before_writing(
    session, data, output, tmp_path
):
    rebuild_views(session, data.folder, str(tmp_path))
    paths_before = {*output.rglob("*"), *tmp_path.rglob("*")}
    with pytest.raises(StorageConflictError, match="belongs to a monitor"):
        rebuild_views(session, data.folder, str(output))
    with pytest.raises(StorageConflictError, match="holds a backfill"):
        start_monitor(session, data.topic, str(tmp_path))
    assert {*output.rglob("*"), *tmp_path.rglob("*")} == paths_before
