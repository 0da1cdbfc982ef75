"""Test the batch operators against hand-computed results and check their physical plans."""

import json
import math
import random
from collections import deque
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskwatch import sql
from deskwatch.functions.epochs import epoch_to_timestamp, utc_date
from deskwatch.messages import INSTRUMENT, SNAPSHOT, TRADE
from deskwatch.operators import accounts, moving_average, routing, trading, views
from deskwatch.operators.flat import (
    FLAT_TABLES,
    flatten_snapshots,
    flatten_trades,
    pivot_positions,
)
from deskwatch.plans.records import instrument_rows_to_json
from deskwatch.sources.archive import Archive
from deskwatch.sources.retained import RetainedTopic
from tests.build import (
    timestamp_at,
    envelopes,
    create_df,
    physical_plan,
    records,
    work_done,
)
from tests.compare import assert_same_rows, collect_rows


def test_epochs_truncate_toward_zero_and_are_null_when_out_of_range(spark):
    expected = {
        -999: datetime(1970, 1, 1),
        -1000: datetime(1969, 12, 31, 23, 59, 59),
        253402300799999: datetime(9999, 12, 31, 23, 59, 59),
        -62135596800999: datetime(1, 1, 1),
    } | dict.fromkeys([253402300800000, -62135596801000, 2**63 - 1, -(2**63), None])
    time = epoch_to_timestamp(F.col("ms"))
    converted = create_df(spark, "ms bigint", [(ms,) for ms in expected]).select(
        "ms", time, utc_date(time)
    )
    assert_same_rows(
        converted, [(ms, time, time and time.date()) for ms, time in expected.items()]
    )


def test_windows_are_half_open(spark):
    snapshots = records(
        spark,
        SNAPSHOT,
        [{"cash": 10}, {"at": 59.999, "cash": 30}, {"at": 60, "cash": 50}],
    )
    view = views.CASH_1M.over(flatten_snapshots(snapshots))
    assert_same_rows(
        view.select("time", "window_end", "cash"),
        [
            (timestamp_at(0), timestamp_at(60), 20.0),
            (timestamp_at(60), timestamp_at(120), 50.0),
        ],
    )


def test_cash_ratio_divides_sums_of_means(spark):
    balances = [
        (0, "a", 10, 100),
        (0, "a", 30, 100),
        (0, "b", 80, 300),
        (60, "a", 10, 0),
    ]
    rows = [
        dict(zip(["at", "instance", "cash", "total_value"], balance))
        for balance in balances
    ]
    view = views.CASH_1M.over(flatten_snapshots(records(spark, SNAPSHOT, rows)))
    assert_same_rows(
        views.compute_cash_ratio(view),
        [(timestamp_at(0), 0.25), (timestamp_at(60), None)],
    )


def test_flatten_trades_optionally_nulls_log_time(spark):
    trades = records(spark, TRADE, [{"log_time": 2_500_000}])
    assert collect_rows(flatten_trades(trades).select("log_time")) == [
        (datetime(1970, 1, 1, 0, 0, 2),)
    ]
    assert collect_rows(
        flatten_trades(trades, null_log_time=True).select("log_time")
    ) == [(None,)]


def test_pivot_positions_selects_first_matching_column_by_name(spark):
    matrix = [
        {"code": "full", "data": [1, 2, 3, 4]},
        {"code": "short", "data": [5]},
        None,
    ]
    reports = records(
        spark, INSTRUMENT, [{"columns": ["weight", "weight", "price"], "rows": matrix}]
    )
    positions = pivot_positions(reports, ["price", "weight", "absent"]).select(
        "code", "price", "weight", "absent"
    )
    assert_same_rows(
        positions,
        [
            ("full", 3.0, 1.0, None),
            ("short", None, 5.0, None),
            (None, None, None, None),
        ],
    )


def test_moving_average_uses_row_frame_and_breaks_ties_by_offset(spark):
    hourly_rows = [{"at": 3600 * hour, "market_value": hour} for hour in range(1, 18)]
    tied_rows = [
        {"instance": "b", "at": 0.9, "market_value": 100},
        {"instance": "b", "at": 0.1, "market_value": 200},
    ]
    result = moving_average.moving_average(
        records(spark, SNAPSHOT, hourly_rows + tied_rows)
    )
    averages = dict(
        collect_rows(result.select("market_value", moving_average.AVERAGE_COLUMN))
    )
    assert [averages[value] for value in (1, 16, 17, 100, 200)] == [
        1,
        8.5,
        9.5,
        100,
        150,
    ]


def test_moving_average_preserves_heavily_duplicated_rows(spark):
    snapshots = records(
        spark,
        SNAPSHOT,
        [{"market_value": 32}, {"market_value": 16}, {"market_value": 0}],
    )
    duplicated_df = snapshots.withColumn(
        "copy", F.expr("explode(sequence(1, IF(src_offset = 1, 250000, 1)))")
    )
    counts = (
        moving_average.moving_average(duplicated_df)
        .groupBy(moving_average.AVERAGE_COLUMN)
        .count()
    )
    assert_same_rows(
        counts,
        [*((16 + 16 / size, 1) for size in range(1, 17)), (16.0, 249_985), (15.0, 1)],
    )


def test_trailing_average_is_unaffected_by_outlier_outside_window(spark):
    values = {0: 1e300, 899: 1.0, 900: 2.0, 1798: 6.0, 1799: 7.0}
    snapshots = records(
        spark,
        SNAPSHOT,
        [{"at": second, "market_value": value} for second, value in values.items()],
    )
    result = moving_average.trailing_average(snapshots).drop("instance")
    expected = [
        (0, 1, 1e300),
        (899, 2, 5e299),
        (900, 2, 1.5),
        (1798, 3, 3.0),
        (1799, 3, 5.0),
    ]
    assert_same_rows(
        result, [(timestamp_at(second), *rest) for second, *rest in expected]
    )


@pytest.mark.parametrize("decay", [0.1, 0.94, 0.999])
def test_ewma_volatility_matches_recurrence_on_long_series(spark, decay):
    rng = random.Random(0)
    closes = [
        rng.choice([0.0, 1.0, 1e9]) if minute < 300 else 5.0 for minute in range(15_000)
    ]
    expected, variance = [], None
    for minute in range(1, len(closes)):
        squared_diff = (closes[minute] - closes[minute - 1]) ** 2
        variance = (
            squared_diff
            if variance is None
            else decay * variance + (1 - decay) * squared_diff
        )
        expected.append((timestamp_at(60 * minute), math.sqrt(variance)))
    snapshots = records(
        spark,
        SNAPSHOT,
        [{"at": 60 * minute, "daily_pnl": pnl} for minute, pnl in enumerate(closes)],
    )
    assert_same_rows(
        accounts.ewma_volatility(snapshots, decay).select("time", "volatility"),
        expected,
    )


def test_fifo_pnl_matches_sequential_lot_matching(spark, small_slices):
    rng = random.Random(3)
    fills = [
        (rng.choice([1, -1]), rng.randint(1, 40) / 4, float(rng.randint(90, 110)))
        for _ in range(300)
    ]
    lots, matched, realized = deque(), 0.0, 0.0
    for sign, volume, price in fills:
        while volume and lots and lots[0][0] != sign:
            lot_sign, lot_volume, lot_price = lots.popleft()
            closed = min(volume, lot_volume)
            matched = matched + closed
            realized = realized + closed * (price - lot_price) * lot_sign
            volume -= closed
            if lot_volume > closed:
                lots.appendleft((lot_sign, lot_volume - closed, lot_price))
        if volume:
            lots.append((sign, volume, price))
    rows = [
        {"direction": "buy" if sign > 0 else "sell", "volume": size, "price": price}
        for sign, size, price in fills
    ]
    result = trading.compute_fifo_pnl(records(spark, TRADE, rows)).drop(
        "instance", "market_type", "code"
    )
    assert_same_rows(
        result,
        [
            (
                matched,
                realized,
                sum(lot[0] * lot[1] for lot in lots),
                sum(map(math.prod, lots)),
            )
        ],
    )


@pytest.mark.parametrize("huge", [1e12, 1e18])
def test_fifo_pnl_preserves_precision_with_extreme_volume(spark, huge):
    fills = [
        {"direction": "buy", "price": 10, "volume": huge},
        {"direction": "sell", "price": 11, "volume": 100.3},
    ]
    pnl_df = trading.compute_fifo_pnl(records(spark, TRADE, fills)).select(
        "matched_volume", "realized_pnl", "open_cost"
    )
    assert_same_rows(pnl_df, [(100.3, 100.3, (huge - 100.3) * 10)])


def test_matrix_rows_round_trip_through_json(spark, awkward_data):
    def to_json(row):
        fields = {name: value for name, value in row.items() if value is not None}
        if "data" in fields:
            fields["data"] = [
                x if x is None or math.isfinite(x) else json.dumps(x)
                for x in fields["data"]
            ]
        return json.dumps(fields)

    expected = [
        (report["src_partition"], report["src_offset"], row_index, row and to_json(row))
        for report in pq.read_table(
            f"{awkward_data}/instrument_records.parquet"
        ).to_pylist()
        for row_index, row in enumerate(report["rows"] or [])
    ]
    result = collect_rows(instrument_rows_to_json(spark, awkward_data))
    assert_same_rows(
        [(*key, text and json.dumps(json.loads(text))) for *key, text in result],
        expected,
    )


def test_decoders_and_tag_view_work_from_sql(spark):
    sql.register_topic(envelopes(spark, TRADE, [{"price": 2.5}, {"price": 4}]))
    total = spark.sql(
        "SELECT sum(proto_decode_trade(value).price) FROM tag WHERE stream = 'trade'"
    )
    assert collect_rows(total) == [(6.5,)]


def test_narrow_transforms_have_no_shuffle_and_one_python_eval(spark, awkward_data):
    topic_df = Archive(spark, awkward_data).envelopes()
    dfs = [
        routing.with_headers(topic_df),
        *(flat_table.from_topic(topic_df) for flat_table in FLAT_TABLES),
    ]
    for df in dfs:
        plan = physical_plan(df.where("instance <> '' AND event_time IS NOT NULL"))
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_time_filters_are_pushed_down_and_columns_are_pruned(
    spark, awkward_data, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(
        trading.compute_net_flows(Archive(spark, awkward_data).trades())
    )
    assert "LessThanOrEqual(event_time,253402300799999)" in plan
    assert (
        "ReadSchema: struct<ds:bigint,instance:string,event_time:bigint,direction:string,value:double>"
        in plan
    )


def test_tag_view_filters_are_pushed_down_on_repaired_topic(spark, tmp_path, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    raw_table = RetainedTopic.store(
        envelopes(spark, TRADE, [{"at": 86400 * day} for day in range(3)]),
        f"{tmp_path}/raw",
    )
    raw_table.merge_replays(envelopes(spark, TRADE, [{"value": 1}]))
    sql.register_topic(raw_table.read())
    result = spark.sql(
        f"SELECT stream FROM tag WHERE arrival_date = '{timestamp_at(86400).date()}' AND src_partition = 0"
    )
    assert "PartitionFilters: [isnotnull(arrival_date" in physical_plan(result)
    assert "EqualTo(src_partition,0)" in physical_plan(result)
    assert collect_rows(result) == [("trade",)]


def test_preview_avoids_full_scan_unless_ordered(spark, tmp_path):
    envelopes_df = envelopes(spark, TRADE, [{"value": i} for i in range(4000)])
    envelopes_df.repartition(40).write.parquet(f"{tmp_path}/topic")
    topic_df = spark.read.parquet(f"{tmp_path}/topic")
    with work_done(spark) as metrics:
        preview_rows = collect_rows(routing.preview(topic_df, TRADE))
    assert len(set(preview_rows)) == 10 and set(preview_rows) <= set(
        collect_rows(routing.decode_stream(topic_df, TRADE))
    )
    assert 0 < metrics["rows_read"] <= 2000
    assert_same_rows(
        routing.preview(topic_df, TRADE, 3, ordered=True).select("value"),
        [(0.0,), (1.0,), (2.0,)],
    )
    assert routing.preview(topic_df, SNAPSHOT).isEmpty()
