"""Batch jobs that write topic envelopes: validation and re-encoding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.epochs import MICROS, is_in_timestamp_range
from deskwatch.messages import INSTRUMENT, SNAPSHOT, TRADE
from deskwatch.operators.routing import encode_envelopes
from deskwatch.operators.topic_audit import with_rejection_reason
from deskwatch.sources.archive import Archive
from deskwatch.sources.topic import select_envelope_columns


@dataclass(frozen=True)
class ValidationResult:
    accepted: DataFrame
    quarantined: DataFrame


def validate_topic(envelopes_df: DataFrame, output_dir: str) -> ValidationResult:
    """Split the topic into ``status=accepted`` and ``status=quarantined`` partitions.

    Both preserve the original bytes and are written to the new directory ``output_dir`` in a single pass.
    """
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    validated_df = with_rejection_reason(
        select_envelope_columns(envelopes_df)
    ).withColumn("status", status)
    validated_df.write.partitionBy("status").parquet(output_dir)
    written_df = envelopes_df.sparkSession.read.schema(validated_df.schema).parquet(
        output_dir
    )
    return ValidationResult(
        accepted=select_envelope_columns(
            written_df.where(F.col("status") == "accepted")
        ),
        quarantined=written_df.where(F.col("status") == "quarantined").drop("status"),
    )


def publish_history(archive: Archive, output_dir: str) -> DataFrame:
    """Re-encode the decoded history into the new directory ``output_dir``, which a ``FileTopic`` can read.

    A record's arrival time is its producer's log time, or the Unix epoch if that is null or out of range.
    Returns the written envelopes with their ``stream`` partition column.
    """
    log_time = F.col("log_time")
    sent_at = F.timestamp_micros(
        F.when(is_in_timestamp_range(log_time, MICROS), log_time).otherwise(0)
    )
    record_dfs = {
        SNAPSHOT: archive.snapshots(),
        TRADE: archive.trades(),
        INSTRUMENT: archive.reports(),
    }
    encoded_dfs = (
        encode_envelopes(df, message, sent_at).withColumn(
            "stream", F.lit(message.stream)
        )
        for message, df in record_dfs.items()
    )
    envelopes_df = reduce(DataFrame.union, encoded_dfs)
    envelopes_df.write.partitionBy("stream").parquet(output_dir)
    return archive.spark.read.schema(envelopes_df.schema).parquet(output_dir)
