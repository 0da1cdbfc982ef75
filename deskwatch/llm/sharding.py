"""Sharding that preserves the corpus's source distribution, using proportional stratified interleaving.

Rows are shuffled by a seeded hash and ranked within their source. Rank r of n maps to the fraction
(r + u) / n, where u in [0, 1) is a seeded per-source offset, so every source is spread evenly over
[0, 1). All rows are then sorted by that fraction and split into equal-sized ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.epochs import truncating_divide
from deskwatch.llm.frames import materialize, spare_name
from deskwatch.session import apply_defaults, get_shuffle_partitions

_SLICES_PER_TASK = 8


def _uniform_hash(*values: Column | str) -> Column:
    """Hash ``values`` to a deterministic number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / 2**53


def _with_group_rank(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    n_slices: int,
    rank_col: str,
    size_col: str,
) -> DataFrame:
    """Add each row's zero-based rank within its group as ``rank_col``, and the group size as ``size_col``.

    The first of ``order_cols`` must lie in [0, 1) and is used to split each group into slices. The
    rank is the row's index within its slice plus the row count of all preceding slices, so no task
    has to process a whole group.
    """
    slice_col, count_col, offset_col = map(spare_name, ("slice", "count", "earlier"))
    df = df.withColumn(slice_col, F.floor(F.col(order_cols[0]) * n_slices))
    slice_counts = df.groupBy(*group_cols, slice_col).agg(F.count("*").alias(count_col))
    group_window = Window.partitionBy(*group_cols)
    slice_counts = slice_counts.withColumns(
        {
            offset_col: F.sum(count_col).over(group_window.orderBy(slice_col))
            - F.col(count_col),
            size_col: F.sum(count_col).over(group_window),
        }
    )
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols, slice_col).orderBy(*order_cols)
    )
    return (
        df.join(slice_counts, [*group_cols, slice_col])
        .withColumn(rank_col, F.col(offset_col) + row_number - 1)
        .drop(slice_col, count_col, offset_col)
    )


def _salt_repeated_draws(df: DataFrame, draw_col: str, max_rows: int) -> DataFrame:
    """Salt ``draw_col`` values shared by more than ``max_rows`` rows, which would overload a single slice."""
    skewed_counts = (
        df.groupBy(draw_col)
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") > max_rows)
    )
    if not (hot_draws := [row[draw_col] for row in skewed_counts.collect()]):
        return df
    salted_draw = F.when(
        F.col(draw_col).isin(hot_draws),
        _uniform_hash(draw_col, F.monotonically_increasing_id()),
    )
    return materialize(
        df.withColumn(draw_col, F.coalesce(salted_draw, draw_col)), "scattered"
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    source: str = "source",
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous zero-based index within the shard.

    Shard sizes differ by at most one row. Each shard, like any long range of slots, has the same
    source proportions as the full input. The result depends on ``seed`` and on the ``identity`` and
    ``source`` columns, not on the input partitioning.

    Null is treated as a separate source. Rows with equal values in those columns, including nulls,
    each get a slot, in undefined relative order. If there are fewer rows than shards, some shards
    are empty. The input is read several times, so it must be deterministic.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_slices = _SLICES_PER_TASK * get_shuffle_partitions(
        apply_defaults(docs.sparkSession)
    )
    total_rows = max(docs.count(), 1)
    temp_cols = [
        spare_name(name) for name in ("stratum", "draw", "rank", "size", "fraction")
    ]
    stratum_col, draw_col, rank_col, size_col, fraction_col = temp_cols
    # Serialize to JSON so that a source of any type, including null, works as a join key.
    source_key = F.to_json(F.struct(F.col(source).alias("source")))
    df = docs.withColumns(
        {stratum_col: source_key, draw_col: _uniform_hash(F.lit(seed), *identity)}
    )
    df = _with_group_rank(
        _salt_repeated_draws(df, draw_col, 1 + total_rows // n_slices),
        [stratum_col],
        [draw_col],
        n_slices,
        rank_col,
        size_col,
    )
    df = df.withColumn(
        fraction_col,
        (F.col(rank_col) + _uniform_hash(F.lit(seed), stratum_col)) / F.col(size_col),
    )
    df = _with_group_rank(
        df.drop(rank_col, size_col),
        [],
        [fraction_col, stratum_col],
        n_slices,
        rank_col,
        size_col,
    )

    shard = truncating_divide(F.col(rank_col) * n_shards, total_rows)
    first_rank = truncating_divide(shard * total_rows + n_shards - 1, n_shards)
    return df.withColumns(
        {"shard": shard.cast("int"), "slot": F.col(rank_col) - first_rank}
    ).drop(*temp_cols)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files in name order gives slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
