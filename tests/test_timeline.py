"""Tests that sliced windows match native Spark windows and spread a skewed key across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from deskwatch.operators.timeline import (
    SLICE_ROWS_SETTING,
    Timeline,
    following,
    preceding,
    running_max,
    running_sum,
    total_sum,
)
from tests.build import physical_plan, work_done
from tests.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return a DataFrame with a null key in half of its rows and long runs of null values."""
    return spark.range(600).selectExpr(
        "CASE WHEN id % 2 = 1 THEN concat('k', id % 7, repeat('x', CAST(id / 590 AS INT))) END AS key",
        "id * 7919 % 601 AS place",
        "CASE WHEN place % 200 > 120 THEN hash(id) % 50 END AS value",
    )


@pytest.mark.parametrize("slice_rows", ["1", "40", "1000000"])
@pytest.mark.parametrize("kept", ["true", "place % 97 < 4"])
def test_results_are_independent_of_slice_boundaries(rows, settings, slice_rows, kept):
    settings({SLICE_ROWS_SETTING: slice_rows})
    timeline = Timeline(rows, ["key"], ["place"])
    value = F.col("value")
    rows = rows.where(kept)
    window = Window.partitionBy("key").orderBy("place")
    preceding_window = window.rowsBetween(-1000, -1)
    following_window = window.rowsBetween(1, 1000)
    expr_pairs = {
        "sum": (running_sum(value), F.sum(value).over(window)),
        "whole": (total_sum(value), F.sum(value).over(Window.partitionBy("key"))),
        "max": (running_max(value), F.max(value).over(window)),
        "max_before": (
            running_max(value, inclusive=False),
            F.max(value).over(preceding_window),
        ),
        "preceding": (preceding(value), F.last(value, True).over(preceding_window)),
        "following": (following(value), F.first(value, True).over(following_window)),
    }
    assert_same_rows(
        timeline.scan(
            rows, **{name: sliced for name, (sliced, _) in expr_pairs.items()}
        ),
        rows.withColumns({name: native for name, (_, native) in expr_pairs.items()}),
    )

    def collect_recent(window_spec):
        return F.collect_list("place").over(window_spec.rowsBetween(-15, 0))

    assert_same_rows(
        timeline.slide(rows, 15, recent=collect_recent),
        rows.withColumn("recent", collect_recent(window)),
    )


def test_skewed_key_with_tied_timestamps_is_spread_across_tasks(spark, settings):
    settings(
        {
            SLICE_ROWS_SETTING: "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", "0 AS second", "id"
    )
    numbered_df = Timeline(skewed_df, ["key"], ["second", "id"]).scan(
        skewed_df, number=running_sum(F.lit(1))
    )
    by_task = (
        numbered_df.withColumn("task", F.spark_partition_id())
        .where("key = -1")
        .groupBy("task")
    )
    task_stats = by_task.agg(
        F.count("*").alias("rows"),
        F.bool_and(F.expr("number = id / 3 + 1")).alias("right"),
    ).collect()
    assert all(stats.right for stats in task_stats)
    assert max(stats.rows for stats in task_stats) < 12_000


def test_uses_single_native_window_without_skewed_keys(rows):
    plan = physical_plan(
        Timeline(rows, ["key"], ["place"]).scan(rows, total=running_sum(F.col("value")))
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_input_is_scanned_once_regardless_of_slice_count(spark, small_slices):
    with work_done(spark) as metrics:
        Timeline(spark.range(500_000).withColumn("key", F.lit(0)), ["key"], ["id"])
    assert 500_000 <= metrics["rows_read"] < 510_000
