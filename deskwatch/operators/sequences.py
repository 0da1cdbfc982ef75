"""Time-series operators: as-of joins, consecutive runs (gaps and islands) and sessionization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.operators.timeline import (
    Timeline,
    following,
    preceding,
    running_max,
    running_sum,
)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    like: DataFrame,
    *,
    after: bool = False,
) -> DataFrame:
    """Add ``match`` to each left row: the latest right row at or before its ``second``, or null.

    With ``after``, match the first strictly later row instead. ``right`` must have one row per key
    and second. Both sides are sorted together and scanned once, so no candidate pairs are formed.
    Key matching is null-safe. ``like`` is used to choose partition boundaries: it must contain the
    keys and ``second``, with a distribution similar to the two sides.
    """
    payload = F.struct(*(name for name in right.columns if name not in keys))
    # Right rows sort first within a second. Hashing left rows lets even one skewed second be split across partitions.
    combined_df = left.withColumn("_tie", F.xxhash64(*left.columns)).unionByName(
        right.select(
            *keys, "second", payload.alias("_right"), F.lit(-(2**63)).alias("_tie")
        ),
        allowMissingColumns=True,
    )
    timeline = Timeline(
        like.withColumn("_tie", F.xxhash64(F.rand(0))), keys, ["second", "_tie"]
    )
    find_nearest = following if after else preceding
    matched_df = timeline.scan(combined_df, match=find_nearest(F.col("_right")))
    return matched_df.where(F.col("_right").isNull()).drop("_right", "_tie")


def find_consecutive_runs(
    rows: DataFrame, timeline: Timeline, is_active: Column, **aggregations: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same ``is_active``, with ``aggregations``.

    ``begin`` holds the ordering columns of the run's first row. ``end`` holds those of the first
    row after the run, or null if there is none.
    """
    sort_key = F.struct(*timeline.order)
    lookahead_df = timeline.scan(
        rows,
        _on=following(F.when(is_active, sort_key)),
        _off=following(F.when(~is_active, sort_key)),
    )
    run_end = F.when(is_active, F.col("_off")).otherwise(F.col("_on"))
    return lookahead_df.groupBy(
        *timeline.keys, is_active.alias("active"), run_end.alias("end")
    ).agg(
        F.min(sort_key).alias("begin"),
        *(aggregation.alias(name) for name, aggregation in aggregations.items()),
    )


def number_active_runs(
    rows: DataFrame, timeline: Timeline, is_active: Column, **aggregations: Column
) -> DataFrame:
    """Return the active runs from :func:`find_consecutive_runs`, with a 1-based ``number`` per key."""
    active_runs = (
        find_consecutive_runs(rows, timeline, is_active, **aggregations)
        .where("active")
        .select("*", "begin.*")
    )
    return timeline.scan(active_runs, number=running_sum(F.lit(1))).drop(
        "active", *timeline.order
    )


def sessionize_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Add ``origin``, the start of the session that each (``first``, ``last``) interval belongs to.

    Intervals with the same key share a session if they are at most ``max_gap`` apart.
    """
    timeline = Timeline(intervals, keys, ["first"])
    with_previous_end = timeline.scan(
        intervals, _reached=running_max(F.col("last"), inclusive=False)
    )
    is_session_start = F.coalesce(
        F.col("first") - F.col("_reached") > max_gap, F.lit(True)
    )
    return timeline.scan(
        with_previous_end, origin=running_max(F.when(is_session_start, F.col("first")))
    ).drop("_reached")
