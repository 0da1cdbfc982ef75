"""Hourly event-time buckets, the granularity at which order-dependent jobs reprocess stored rows.

A late record affects results close to it in event time. Partitioning tables by ``event_date`` and
clustering them by ``hour`` lets a micro-batch read only that range, regardless of history length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.epochs import DAY, HOUR, date_of_second, window_start
from deskwatch.operators.flat import EVENT_DATE
from deskwatch.sources.table import Table
from deskwatch.workspace import scratch

HOUR_COLUMNS = (EVENT_DATE, "hour")

# Bucket widths for the index's row counts, from coarsest to finest.
_BUCKET_WIDTHS = (32 * DAY, DAY, HOUR)
_ROOT_PARTITION = "all"


def with_epoch_second(df: DataFrame) -> DataFrame:
    """Add the epoch ``second`` column, derived from the event timestamp ``time``."""
    return df.withColumn("second", F.unix_seconds("time"))


def with_hour(df: DataFrame, second_col: str = "second") -> DataFrame:
    """Add the event date and the start of the hour, derived from the epoch seconds in ``second_col``."""
    return df.withColumns(
        {
            "hour": window_start(F.col(second_col), HOUR),
            EVENT_DATE: date_of_second(F.col(second_col)),
        }
    )


def explode_hour_ranges(
    df: DataFrame, keys: Sequence[str], start_second: Column, end_second: Column
) -> DataFrame:
    """Return the distinct keys and hours that overlap each row's inclusive range of epoch seconds."""
    hours = F.sequence(
        window_start(start_second, HOUR), window_start(end_second, HOUR), F.lit(HOUR)
    )
    return with_hour(
        df.select(*keys, F.explode(hours).alias("hour")).distinct(), "hour"
    )


def _index_partition_key(start: Column, width: int) -> Column:
    return F.concat(F.lit(f"{width}s_from_"), start.cast("string"))


class HourIndex:
    """A hierarchical index of row counts per key and hour, day and month, for locating a batch's neighbouring rows.

    Neighbours may be arbitrarily far apart in time. Each bucket's counts are partitioned by its parent
    bucket (the ``shelf`` column), so a search descends from the month level and reads only the few
    partitions on its path.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], folder: str):
        self._keys = list(keys)
        schema = self._counts(like).schema
        self._table = Table.create(
            like.sparkSession,
            folder,
            schema,
            [*keys, "width", "start"],
            partition_by="shelf",
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch's row counts to the index. The batch must have the key columns and ``hour``."""
        self._table.accumulate(self._counts(batch_df), batch_id)

    @contextmanager
    def around(
        self, batch_df: DataFrame, before: float, after: float
    ) -> Iterator[DataFrame]:
        """Yield the keys and hours of ``batch_df`` and of the stored rows around each of those hours.

        ``before`` and ``after`` are the numbers of preceding and following rows to cover. The result
        is only valid inside the ``with`` block.
        """
        if not self._table.folders():
            yield batch_df.select(*self._keys, *HOUR_COLUMNS)
            return
        counts_df = self._counts(batch_df)
        partitions_df = batch_df.select(
            *self._keys, F.lit(_ROOT_PARTITION).alias("shelf")
        )
        with ExitStack() as stack:
            for width in _BUCKET_WIDTHS:
                affected_df, existing_df = counts_df.where(
                    F.col("width") == width
                ), self._table.lookup(partitions_df)
                in_range_df = self._within_reach(
                    affected_df, existing_df, before, after
                )
                buckets_df = stack.enter_context(scratch(in_range_df, self._table.path))
                partitions_df = buckets_df.select(
                    *self._keys,
                    _index_partition_key(F.col("start"), width).alias("shelf"),
                )
            yield with_hour(buckets_df, "start").drop("start")

    def _counts(self, df: DataFrame) -> DataFrame:
        bucket_starts = [window_start(F.col("hour"), width) for width in _BUCKET_WIDTHS]
        partition_keys = [
            F.lit(_ROOT_PARTITION),
            *map(_index_partition_key, bucket_starts, _BUCKET_WIDTHS),
        ]
        bucket_structs = (
            F.struct(
                F.lit(width).alias("width"),
                partition_key.alias("shelf"),
                start.alias("start"),
            )
            for width, partition_key, start in zip(
                _BUCKET_WIDTHS, partition_keys, bucket_starts
            )
        )
        hourly_counts_df = df.groupBy(*self._keys, "hour").count()
        exploded_df = hourly_counts_df.select(
            *self._keys, F.inline(F.array(*bucket_structs)), "count"
        )
        return exploded_df.groupBy(*self._keys, "width", "shelf", "start").agg(
            F.sum("count").alias("count")
        )

    def _within_reach(
        self,
        affected_df: DataFrame,
        existing_df: DataFrame,
        before: float,
        after: float,
    ) -> DataFrame:
        buckets_df = (
            affected_df.withColumns({"count": F.lit(0), "touched": F.lit(True)})
            .unionByName(existing_df.withColumn("touched", F.lit(False)))
            .groupBy(*self._keys, "start")
            .agg(F.sum("count").alias("count"), F.max("touched").alias("touched"))
        )
        for flag_col, sort_order, row_limit in [
            ("after_touched", F.asc, after),
            ("before_touched", F.desc, before),
        ]:
            window = Window.partitionBy(*self._keys).orderBy(sort_order("start"))
            running_count_at_last_affected = F.max(
                F.when(F.col("touched"), F.col("passed"))
            ).over(window)
            buckets_df = buckets_df.withColumn("passed", F.sum("count").over(window))
            buckets_df = buckets_df.withColumn(
                flag_col,
                F.col("passed") - F.col("count") - running_count_at_last_affected
                < row_limit,
            )
        return buckets_df.where("touched OR after_touched OR before_touched").select(
            *self._keys, "start"
        )
