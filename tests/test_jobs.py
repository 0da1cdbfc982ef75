"""Tests for batch jobs: side outputs, idempotent reruns, and recovery from partial failures."""

import math

import pytest
from pyspark.sql import functions as F

from deskwatch.jobs import backfill, repair
from deskwatch.jobs.incremental import TradeLedger
from deskwatch.jobs.loads import split_into_loads
from deskwatch.jobs.topic_files import validate_topic
from deskwatch.messages import TRADE
from deskwatch.operators.views import VIEWS
from deskwatch.plans.maintenance import daily_account_statement
from deskwatch.sources.archive import JSON_REPORT_SCHEMA, Archive
from deskwatch.sources.parquet import SchemaError
from deskwatch.sources.retained import RetainedTopic
from deskwatch.sources.topic import FileTopic, select_envelope_columns
from tests.build import timestamp_at, envelopes, create_df, work_done
from tests.compare import assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture
def archive(spark, awkward_data):
    return Archive(spark, awkward_data)


def test_backfill_validates_input_schema_before_writing(spark, archive, tmp_path):
    archive.snapshots().drop("cash").write.parquet(
        f"{tmp_path}/snapshot_records.parquet"
    )
    with pytest.raises(SchemaError, match="cash:double"):
        backfill.rebuild_views(spark, str(tmp_path), f"{tmp_path}/output")
    assert not (tmp_path / "output").exists()


def test_migration_quarantines_malformed_json_and_writes_no_duplicates(spark, tmp_path):
    # The first JSON string is deliberately truncated.
    json_rows = ['{"code":"X","data":[1', '{"code":"Y","data":["NaN"]}', None]
    report = {
        "src_partition": 1,
        "src_offset": 7,
        "columns": ["market_value"],
        "rows": json_rows,
    }
    for _ in range(2):
        migration = backfill.migrate_json_reports(
            create_df(spark, JSON_REPORT_SCHEMA, [report] * 2), str(tmp_path)
        )
    assert_same_rows(
        migration.positions.read().select("row_pos", "code", "market_value"),
        [(1, "Y", math.nan)],
    )
    assert_same_rows(
        migration.unreadable.read(), [(1, 7, 0, json_rows[0]), (1, 7, 2, None)]
    )


def test_union_of_accepted_and_quarantined_records_equals_input(
    spark, archive, tmp_path
):
    validation = validate_topic(archive.envelopes(), f"{tmp_path}/topic")
    assert_same_rows(
        validation.accepted.union(select_envelope_columns(validation.quarantined)),
        archive.envelopes(),
    )
    assert_same_rows(
        FileTopic(f"{tmp_path}/topic/status=accepted").read(spark), validation.accepted
    )


def test_merge_replays_recovers_from_failure_and_is_idempotent(
    archive, tmp_path, crash
):
    raw_table = RetainedTopic.store(archive.envelopes(), f"{tmp_path}/raw")
    raw_table.merge_replays(archive.replays().limit(0))
    crash("before", raw_table.repairs.path)
    with pytest.raises(OSError, match="simulated"):
        raw_table.merge_replays(archive.replays())
    assert_same_rows(select_envelope_columns(raw_table.read()), archive.envelopes())
    raw_table.merge_replays(archive.replays())
    merged_df = raw_table.read()
    raw_table.merge_replays(archive.replays())
    assert_same_rows(raw_table.read(), merged_df)
    assert merged_df.select("action").distinct().count() == 4


def test_rows_read_by_replay_do_not_scale_with_history_size(spark, tmp_path):
    def measure_rows_read(days):
        topic_df = envelopes(
            spark, TRADE, [{"at": 864 * i, "value": 1} for i in range(100 * days)]
        ).coalesce(1)
        raw_table = RetainedTopic.store(topic_df, f"{tmp_path}/raw{days}")
        view = repair.RevisableTradedValue(spark, f"{tmp_path}/view{days}")
        view.build(topic_df)
        for apply_replays in (raw_table.merge_replays, view.revise):
            with work_done(spark) as metrics:
                apply_replays(envelopes(spark, TRADE, [{"value": 2}]))
            yield metrics["rows_read"]

    assert all(
        0 < large <= 1.2 * small
        for small, large in zip(measure_rows_read(2), measure_rows_read(60))
    )


def test_replays_move_trades_drop_empty_windows_and_replace_nan(spark, tmp_path, crash):
    traded_value = repair.RevisableTradedValue(spark, str(tmp_path))
    traded_value.build(
        envelopes(
            spark, TRADE, [{"value": math.nan}, {"at": 900, "value": 5}, {"value": 1}]
        )
    )
    replays = envelopes(spark, TRADE, [{"value": 2}, {"at": 86400, "value": 5}])
    crash("before", tmp_path / "trades")
    with pytest.raises(OSError, match="simulated"):
        traded_value.revise(replays)
    for _ in range(2):
        traded_value.revise(replays.union(replays))
        assert_same_rows(
            traded_value.view.read().select("time", "trades", "value"),
            [(timestamp_at(0), 2, 3.0), (timestamp_at(86400), 1, 5.0)],
        )


def split_into_random_loads(df):
    """Split ``df`` round-robin into three loads, ignoring time and offset order. Duplicates may span loads."""
    table = df.toArrow()
    return {
        name: df.sparkSession.createDataFrame(table[i::3], df.schema)
        for i, name in enumerate("abc")
    }


def test_ledger_is_independent_of_load_order_and_retries(
    spark, archive, tmp_path, crash
):
    ledger = TradeLedger(spark, str(tmp_path))
    loads = split_into_random_loads(archive.trades())
    crash("before", ledger.versions.path)
    with pytest.raises(OSError, match="simulated"):
        ledger.load(loads["c"])
    for name in "bcab":
        ledger.load(loads[name])
    assert_matches_sql(ledger.current.read(), "upsert_trade_ledger", archive.folder)
    missing_key_sql = "SELECT DISTINCT * FROM trade_records WHERE ds || instance || market_type || nullif(trade_id, '') IS NULL"
    assert_same_rows(
        ledger.unidentified.read(), run_sql(missing_key_sql, archive.folder)
    )


@pytest.mark.parametrize("count", [1, 3])
@pytest.mark.parametrize("arrival", ["id", "7"])
def test_loads_contain_each_row_exactly_once(spark, arrival, count):
    loads = split_into_loads(spark.range(100), F.expr(arrival), count)
    assert len(loads) == count
    assert [row.id for load in loads.values() for row in load.collect()] == list(
        range(100)
    )
