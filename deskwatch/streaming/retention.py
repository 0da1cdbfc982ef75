"""Raw table retention: keep recent days in the table and move older ones to a replayable archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.messages import SOURCE_POSITION
from deskwatch.sources.retained import ARRIVAL_DATE, RAW_TABLE_SCHEMA, with_arrival_date
from deskwatch.sources.table import GRACE_SECONDS, Table
from deskwatch.sources.topic import FileTopic
from deskwatch.streaming.sinks import LiveTable, apply_batches
from deskwatch.workspace import HadoopFileSystem


def _get_latest_arrival_date(df: DataFrame) -> date | None:
    return df.agg(F.max(ARRIVAL_DATE)).first()[0]


class TieredTopic:
    """Tiered storage for the undecoded topic: a ``raw`` table and a plain Parquet ``archive`` under ``folder``.

    A record expires if it arrived more than ``keep_days`` UTC days before the latest record, so
    expiry is independent of wall-clock time. Only one application may write at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, keep_days: int):
        if keep_days < 0:
            raise ValueError("keep_days cannot be negative")
        self._spark = spark
        self._folder = folder
        self._keep_days = keep_days
        self.raw = Table.create(
            spark, f"{folder}/raw", RAW_TABLE_SCHEMA, partition_by=ARRIVAL_DATE
        )
        self.archive = FileTopic(f"{folder}/archive")

    def retain(
        self,
        envelopes: DataFrame,
        *,
        maintained: bool = True,
        interval: str | None = None,
    ) -> LiveTable:
        """Start or resume appending a stream to the raw table, exactly once.

        If ``maintained``, :meth:`maintain` runs after the first batch and each batch that starts a new day.
        """
        last_maintenance_date = date.min

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal last_maintenance_date
            self.raw.append(batch_df, batch_id)
            if (
                maintained
                and (batch_date := _get_latest_arrival_date(batch_df) or date.min)
                > last_maintenance_date
            ):
                self.maintain()
                last_maintenance_date = batch_date

        query = apply_batches(
            with_arrival_date(envelopes), self._folder, process_batch, interval=interval
        )
        return LiveTable(query, self.raw.read)

    def maintain(self, grace_seconds: float = GRACE_SECONDS) -> None:
        """Archive expired records, compact the raw table's small files, and vacuum the replaced files.

        Records are deleted from the raw table only after they are archived. A crash in between leaves
        them in both tiers until the next call completes the move. Replaced files are deleted after
        readers have had ``grace_seconds`` to finish, and only if this instance wrote them; files from
        earlier runs are left to ``Table.leftovers``.
        """
        raw_df = self.raw.read()
        min_date, max_date = raw_df.agg(
            F.min(ARRIVAL_DATE), F.max(ARRIVAL_DATE)
        ).first()
        if max_date is None:
            return
        is_expired = F.datediff(F.lit(max_date), ARRIVAL_DATE) > self._keep_days
        if (max_date - min_date).days > self._keep_days:
            archived_df = self._archived().where(
                is_expired & (F.col(ARRIVAL_DATE) >= min_date)
            )
            self._add_to_archive(raw_df.where(is_expired), archived_df)
        self.raw.delete(is_expired)
        self.raw.free(grace_seconds)

    def read(self) -> DataFrame:
        """Return the records of both tiers, with a ``tier`` column of 'raw' or 'archive'."""
        archived_df = self._archived().withColumn("tier", F.lit("archive"))
        return self.raw.read().withColumn("tier", F.lit("raw")).unionByName(archived_df)

    def control_totals(self) -> DataFrame:
        """Return record counts, offset ranges and bytes per tier, day and partition. Nulls count as zero bytes."""
        return (
            self.read()
            .groupBy("tier", ARRIVAL_DATE, "src_partition")
            .agg(
                F.count("*").alias("records"),
                F.min("src_offset").alias("first_offset"),
                F.max("src_offset").alias("last_offset"),
                *(
                    F.coalesce(F.sum(F.length(column)), F.lit(0)).alias(
                        f"{column}_bytes"
                    )
                    for column in ("key", "value")
                ),
                F.count_if(F.col("value").isNull()).alias("null_values"),
            )
        )

    def _archived(self) -> DataFrame:
        if not HadoopFileSystem(self._spark, self._folder).exists(self.archive.path):
            return self.raw.read().limit(0)
        return self._spark.read.schema(RAW_TABLE_SCHEMA).parquet(self.archive.path)

    def _add_to_archive(self, expired_df: DataFrame, archived_df: DataFrame) -> None:
        # These days are rarely archived already, so skip the anti-join when possible: it reshuffles every payload.
        unarchived_df = (
            expired_df
            if archived_df.isEmpty()
            else expired_df.join(archived_df, list(SOURCE_POSITION), "left_anti")
        )
        sorted_df = unarchived_df.hint("rebalance", ARRIVAL_DATE).sortWithinPartitions(
            ARRIVAL_DATE, *SOURCE_POSITION
        )
        sorted_df.write.parquet(
            self.archive.path, mode="append", partitionBy=ARRIVAL_DATE
        )
