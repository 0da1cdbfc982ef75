"""Raw topic storage, with repairs from replayed records merged on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from deskwatch.functions.epochs import utc_date
from deskwatch.messages import SOURCE_POSITION
from deskwatch.sources.pruning import apply_pruning_filters
from deskwatch.sources.table import Table
from deskwatch.sources.topic import ENVELOPE_SCHEMA, select_envelope_columns

ARRIVAL_DATE = "arrival_date"

RAW_TABLE_SCHEMA = StructType([*ENVELOPE_SCHEMA, StructField(ARRIVAL_DATE, DateType())])
_REPAIRS_SCHEMA = StructType([*RAW_TABLE_SCHEMA, StructField("action", StringType())])


def with_arrival_date(envelopes_df: DataFrame) -> DataFrame:
    """Select the envelope columns and add the UTC arrival date used to partition the raw table."""
    return select_envelope_columns(envelopes_df).withColumn(
        ARRIVAL_DATE, utc_date("src_time")
    )


class RetainedTopic:
    """An append-only raw table, such as the monitor's. Existing files are immutable, even while a stream appends.

    Repairs are stored in a small, separate keyed table and override the raw records on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.repairs = Table(spark, f"{folder}/_repairs")

    @classmethod
    def store(cls, envelopes_df: DataFrame, folder: str) -> RetainedTopic:
        """Write an entire topic to a new directory in one batch."""
        sorted_df = with_arrival_date(envelopes_df).sortWithinPartitions(
            ARRIVAL_DATE, *SOURCE_POSITION
        )
        sorted_df.write.parquet(folder, partitionBy=ARRIVAL_DATE)
        return cls(envelopes_df.sparkSession, folder)

    def read(self) -> DataFrame:
        """Return the records with repairs applied. ``action`` is the merge outcome, or 'kept' if never replayed."""
        raw_df = self._retained()
        if not self.repairs.exists():
            return raw_df
        repairs_df = self.repairs.read()
        return repairs_df.unionByName(
            raw_df.join(repairs_df, list(SOURCE_POSITION), "left_anti")
        )

    def merge_replays(self, replays_df: DataFrame) -> None:
        """Upsert replays by source position, marking each as 'inserted', 'updated' or 'unchanged'.

        Only the replayed offset ranges are read. The merge is idempotent: repeating it writes no rows.
        """
        keys_df = replays_df.select(*SOURCE_POSITION)
        deduped_df = select_envelope_columns(replays_df).distinct()
        raw_df = apply_pruning_filters(self._retained(), keys_df, None, "src_offset")
        repairs_table = Table.create(
            self._spark,
            self.repairs.path,
            _REPAIRS_SCHEMA,
            SOURCE_POSITION,
            cluster_by="src_offset",
        )
        record = F.struct("key", "value", "src_time")
        is_repair = F.col("action") != "kept"
        grouped_versions = raw_df.unionByName(repairs_table.lookup(keys_df)).groupBy(
            *SOURCE_POSITION
        )
        current_df = grouped_versions.agg(
            F.max_by(record, is_repair).alias("stored"),
            F.bool_or(is_repair).alias("repaired"),
        )
        is_unchanged = record.eqNullSafe(F.col("stored"))
        action = (
            F.when(F.col("stored").isNull(), "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
        )
        changes_df = deduped_df.join(current_df, list(SOURCE_POSITION), "left").where(
            ~is_unchanged | ~F.col("repaired")
        )
        repairs_table.upsert(
            changes_df.withColumns(
                {"action": action, ARRIVAL_DATE: utc_date("src_time")}
            )
        )

    def _retained(self) -> DataFrame:
        return (
            self._spark.read.schema(RAW_TABLE_SCHEMA)
            .parquet(self._folder)
            .withColumn("action", F.lit("kept"))
        )
