"""Check that the monitor's query plans avoid redundant per-row computation."""

from deskwatch.functions.epochs import DAY, HOUR
from deskwatch.messages import INSTRUMENT
from deskwatch.operators.flat import pivot_positions
from deskwatch.streaming.hours import HourIndex
from tests.build import timestamp_at, create_df, physical_plan, records
from tests.compare import assert_same_rows


def test_column_names_and_epochs_are_resolved_once_per_report(spark, tmp_path):
    matrix = [{"code": "X", "data": [1, 2]}, {"code": "Y", "data": [3, 4]}]
    records(
        spark, INSTRUMENT, [{"columns": ["weight", "price"], "rows": matrix}]
    ).write.parquet(f"{tmp_path}/reports")
    positions = pivot_positions(spark.read.parquet(f"{tmp_path}/reports"), ["price"])
    per_row_plan, per_report_plan = physical_plan(positions).split("Generate")
    assert "array_position" in per_report_plan
    assert (
        "array_position" not in per_row_plan and "timestamp_seconds" not in per_row_plan
    )
    assert_same_rows(
        positions.select("event_time", "code", "price"),
        [(timestamp_at(0), "X", 2.0), (timestamp_at(0), "Y", 4.0)],
    )


def test_hour_index_aggregates_by_hour_before_exploding_spans(spark, tmp_path):
    df = create_df(
        spark, "instance string, hour bigint", [(None, 0), (None, 0), (None, HOUR)]
    )
    counts = HourIndex(df, ["instance"], str(tmp_path))._counts(df)
    assert "Aggregate" in physical_plan(counts).split("Generate")[1]
    expected = [(HOUR, 0, 2), (HOUR, HOUR, 1), (DAY, 0, 3), (32 * DAY, 0, 3)]
    assert_same_rows(counts.select("width", "start", "count"), expected)
