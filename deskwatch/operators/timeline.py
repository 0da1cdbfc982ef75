"""Ordered window functions that stay parallel when the partition key is skewed.

``Window.partitionBy(key)`` sorts all of a key's rows in one task. A :class:`Timeline` samples the
rows, splits skewed keys into slices of consecutive rows, and partitions by key and slice instead.
Slices exchange little data: one summary row each for running aggregates, or their last few rows
for a sliding frame. Other keys get a plain window. Slice boundaries only affect how the work is
distributed, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from deskwatch.operators.joins import null_safe_join
from deskwatch.session import cached, get_shuffle_partitions

# Session config key: keys with fewer rows than this threshold aren't worth splitting.
SLICE_ROWS_SETTING = "spark.deskwatch.sliceRows"
_SLICE_ROWS = 100_000
_SAMPLES_PER_SLICE = 16
_SLICES_PER_TASK = 4
_MAX_SLICE_BOUNDARIES = 16_384

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate over a timeline. Create one with the factory functions below."""

    value: Column
    aggregate: Callable[[Column], Column]
    # Merges the partial result within a slice with the carry-over from the other slices.
    combine: Callable[[Column, Column], Column]
    frame_end: int = Window.currentRow
    backward: bool = False
    order_matters: bool = False

    def over(
        self, value: Column, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if self.backward else F.asc, order)
        )
        frame_between = (
            window.rangeBetween
            if self.frame_end == Window.currentRow
            else window.rowsBetween
        )
        return self.aggregate(value).over(
            frame_between(Window.unboundedPreceding, self.frame_end)
        )

    def carry(self, summary: Column, keys: Sequence[str]) -> Column:
        """Compute a slice's carry-over from the per-slice summaries of the same key."""
        carry_agg = (
            replace(self, frame_end=-1) if self.frame_end == Window.currentRow else self
        )
        return carry_agg.over(summary, keys, [_SLICE])

    def summary(self, order: Sequence[str]) -> Column:
        if not self.order_matters:
            return self.aggregate(self.value)
        min_or_max_by = F.min_by if self.backward else F.max_by
        return min_or_max_by(
            self.value, F.when(self.value.isNotNull(), F.struct(*order))
        )


def running_sum(value: Column, *, inclusive: bool = True) -> RunningAggregate:
    """Return the cumulative sum of ``value``, including the current row and its ties if ``inclusive``."""
    frame_end = Window.currentRow if inclusive else -1
    return RunningAggregate(
        value,
        F.sum,
        lambda local, carry: F.coalesce(local + carry, local, carry),
        frame_end,
    )


def total_sum(value: Column) -> RunningAggregate:
    """Return the sum of ``value`` over all rows of the key."""
    return RunningAggregate(
        value,
        F.sum,
        lambda local, carry: F.coalesce(carry, local),
        Window.unboundedFollowing,
    )


def running_max(value: Column, *, inclusive: bool = True) -> RunningAggregate:
    """Return the cumulative maximum of ``value``, including the current row and its ties if ``inclusive``."""
    return RunningAggregate(
        value, F.max, F.greatest, Window.currentRow if inclusive else -1
    )


def preceding(value: Column) -> RunningAggregate:
    """Return the nearest non-null ``value`` before each row."""
    return RunningAggregate(value, _last_non_null, F.coalesce, -1, order_matters=True)


def following(value: Column) -> RunningAggregate:
    """Return the nearest non-null ``value`` after each row."""
    return RunningAggregate(
        value, _last_non_null, F.coalesce, -1, backward=True, order_matters=True
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


class Timeline:
    """A skew-aware window partitioned by ``keys`` and sorted by ``order``.

    ``order`` must break any ties that would affect the result.

    ``like`` is scanned once, eagerly, to detect skewed keys. It need not be the DataFrame that is
    windowed later: pass the cheapest one with the same distribution.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        sort_keys_df = like.select(*keys, *order)
        boundaries = self._find_cuts(sort_keys_df)
        self._cut_count = len(boundaries)
        self._is_cut = F.xxhash64(*keys).isin(
            sorted({boundary.key_hash for boundary in boundaries})
        )
        boundaries_json = F.lit(
            f"[{','.join(boundary.point for boundary in boundaries)}]"
        )
        self._cuts = F.sort_array(
            F.from_json(boundaries_json, ArrayType(sort_keys_df.schema))
        )

    def scan(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add the given running aggregates to ``rows`` as new columns."""
        if not self._cut_count:
            return rows.withColumns(
                {
                    name: agg.over(agg.value, self.keys, self.order)
                    for name, agg in columns.items()
                }
            )
        sliced_df = self._sliced(rows)
        slice_keys = [*self.keys, _SLICE]
        summaries_df = (
            sliced_df.where(self._is_cut)
            .groupBy(*slice_keys)
            .agg(
                *(agg.summary(self.order).alias(name) for name, agg in columns.items())
            )
        )
        carry_cols = {name: f"_carried_{name}" for name in columns}
        carry_df = summaries_df.select(
            *slice_keys,
            *(
                agg.carry(F.col(name), self.keys).alias(carry_cols[name])
                for name, agg in columns.items()
            ),
        )
        partial_df = sliced_df.withColumns(
            {
                name: agg.over(agg.value, slice_keys, self.order)
                for name, agg in columns.items()
            }
        )
        # Safe to broadcast: at most two slices per boundary, and at most _MAX_SLICE_BOUNDARIES boundaries.
        return (
            null_safe_join(partial_df, F.broadcast(carry_df), slice_keys, "left")
            .withColumns(
                {
                    name: agg.combine(F.col(name), F.col(carry_cols[name]))
                    for name, agg in columns.items()
                }
            )
            .drop(_SLICE, *carry_cols.values())
        )

    def slide(
        self,
        rows: DataFrame,
        lookback_rows: int,
        **columns: Callable[[WindowSpec], Column],
    ) -> DataFrame:
        """Add sliding window columns to ``rows``; each may look back at most ``lookback_rows`` rows."""
        if not self._cut_count:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumns(
                {name: build_expr(window) for name, build_expr in columns.items()}
            )
        sliced_df = self._sliced(rows)
        window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        return (
            sliced_df.withColumn("_own", F.lit(True))
            .unionByName(
                self._lead_in(sliced_df, lookback_rows).withColumn("_own", F.lit(False))
            )
            .withColumns(
                {name: build_expr(window) for name, build_expr in columns.items()}
            )
            .where("_own")
            .drop("_own", _SLICE)
        )

    def _find_cuts(self, sort_keys_df: DataFrame) -> list[Row]:
        """Select evenly spaced slice boundaries for skewed keys: a few per task, up to a fixed limit.

        The input is sampled in one pass, then downsampled to a bounded size before sorting.
        """
        rows_per_slice = int(
            sort_keys_df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(_SLICE_ROWS))
        )
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        boundary_cols = (
            F.xxhash64(*self.keys).alias("key_hash"),
            "_place",
            F.to_json(F.struct(*sort_keys_df.columns)).alias("point"),
        )
        with cached(
            sort_keys_df.sample(samples_per_slice / rows_per_slice, seed=0)
        ) as sample_df:
            if (sample_size := sample_df.count()) < samples_per_slice:
                return []
            downsampled_df = sample_df.sample(
                min(_MAX_SLICE_BOUNDARIES * samples_per_slice / 2 / sample_size, 1.0),
                seed=2**31,
            ).withColumn("_place", row_number)
            boundaries = (
                downsampled_df.where(F.col("_place") % samples_per_slice == 0)
                .select(*boundary_cols)
                .take(_MAX_SLICE_BOUNDARIES)
            )
        stride = (
            len(boundaries)
            // (_SLICES_PER_TASK * get_shuffle_partitions(sort_keys_df.sparkSession))
            + 1
        )
        return sorted(boundaries)[stride - 1 :: stride]

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID: the number of boundaries at or before it, found by binary search."""
        sort_key = F.struct(*self.keys, *self.order)
        steps = F.array(
            *(F.lit(1 << bit) for bit in reversed(range(self._cut_count.bit_length())))
        )
        slice_id = F.aggregate(
            steps,
            F.lit(0),
            lambda acc, step: F.when(
                F.get(self._cuts, acc + step - 1) <= sort_key, acc + step
            ).otherwise(acc),
        )
        return rows.withColumn(_SLICE, F.when(self._is_cut, slice_id).otherwise(0))

    def _lead_in(self, sliced_df: DataFrame, lookback_rows: int) -> DataFrame:
        """Return copies of the ``lookback_rows`` rows before each slice, which may span several slices."""
        reverse_window = Window.partitionBy(*self.keys, _SLICE).orderBy(
            *map(F.desc, self.order)
        )
        ranked_df = sliced_df.where(self._is_cut).withColumn(
            "_back", F.row_number().over(reverse_window)
        )
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        last_slice = F.max(_SLICE).over(
            key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return (
            ranked_df.where(F.col("_back") <= lookback_rows)
            .withColumn(
                "_until",
                F.coalesce(F.lead(_SLICE, lookback_rows).over(key_window), last_slice),
            )
            .where(F.col("_until") > F.col(_SLICE))
            .withColumn(_SLICE, F.explode(F.sequence(F.col(_SLICE) + 1, "_until")))
            .drop("_back", "_until")
        )
