"""Pushdown filters for partition pruning and row group skipping in lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.operators.joins import null_safe_isin

_MAX_IN_LIST_VALUES = 5000
_MAX_RANGES = 128


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge ``ranges`` into at most ``_MAX_RANGES`` covering ranges, preserving the widest gaps."""
    ranges, gaps = sorted(ranges), []
    end = ranges[0][1]
    for low, high in ranges:
        if low > end + 1:
            gaps.append((end, low))
        end = max(end, high)
    gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1])
    return list(
        zip(
            [ranges[0][0], *(low for _, low in gaps)],
            [*(high for high, _ in gaps), end],
        )
    )


def _build_range_predicate(
    column: str, ranges: list[tuple[int | None, int | None]]
) -> str:
    non_null_ranges = [(low, high) for low, high in ranges if low is not None]
    conditions = [
        f"= {low}" if low == high else f"BETWEEN {low} AND {high}"
        for low, high in non_null_ranges and _coalesce_ranges(non_null_ranges)
    ]
    conditions += ["IS NULL"] * (len(non_null_ranges) < len(ranges))
    return " OR ".join(f"`{column}` {condition}" for condition in conditions) or "false"


def apply_pruning_filters(
    df: DataFrame, keys_df: DataFrame, partition_by: str | None, cluster_by: str | None
) -> DataFrame:
    """Filter ``df`` to a superset of the rows that match ``keys_df`` on the partition and cluster columns.

    Partitions are filtered with an IN list, and the integer column ``cluster_by`` with range predicates. For
    large key sets both filters still apply but become coarser, which bounds the data collected to the driver.
    """
    partition_col = F.col(partition_by) if partition_by in keys_df.columns else None
    cluster_col = (
        F.col(cluster_by).cast("long") if cluster_by in keys_df.columns else None
    )
    if partition_col is None and cluster_col is None:
        return df
    # Cast to string so that dates just outside Python's supported range can still be collected.
    partition_str = F.lit("") if partition_col is None else partition_col.cast("string")
    values_df = keys_df.select(
        partition_str.alias("name"),
        (F.lit(0) if cluster_col is None else cluster_col).alias("value"),
    )
    key_rows = values_df.distinct().take(_MAX_IN_LIST_VALUES + 1)
    partition_values = {row["name"] for row in key_rows}
    ranges = [(row["value"], row["value"]) for row in key_rows]
    if len(key_rows) > _MAX_IN_LIST_VALUES and partition_col is not None:
        partition_values = {
            row["name"]
            for row in values_df.select("name").distinct().take(_MAX_IN_LIST_VALUES + 1)
        }
    for shift_bits in range(8, 64, 8):
        if len(ranges) > _MAX_IN_LIST_VALUES:
            buckets_df = values_df.groupBy(F.shiftright("value", shift_bits)).agg(
                F.min("value"), F.max("value")
            )
            ranges = [bucket[1:] for bucket in buckets_df.take(_MAX_IN_LIST_VALUES + 1)]

    if cluster_col is not None:
        df = df.where(_build_range_predicate(cluster_by, ranges))
    if len(partition_values) > _MAX_IN_LIST_VALUES:
        bounds = keys_df.agg(
            F.min(partition_col).cast("string"), F.max(partition_col).cast("string")
        ).first()
        return df.where(partition_col.between(*bounds) | partition_col.isNull())
    return (
        df
        if partition_col is None
        else df.where(null_safe_isin(partition_str, partition_values))
    )
