"""Ad-hoc queries and audits over the retained topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch import sql
from deskwatch.functions.wire import hex_columns
from deskwatch.jobs.topic_files import validate_topic
from deskwatch.messages import KEY, SOURCE_POSITION, SNAPSHOT, TRADE
from deskwatch.operators import routing, topic_audit
from deskwatch.sources.archive import Archive
from deskwatch.workspace import work_folder


def decode_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the routing key of every record."""
    return routing.decode_keys(Archive(spark, data_dir).envelopes()).select(
        *SOURCE_POSITION, *KEY.names
    )


def tag_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each raw value with the stream name from its routing key."""
    tagged_df = routing.tag_streams(Archive(spark, data_dir).envelopes())
    return tagged_df.select(*SOURCE_POSITION, "stream", *hex_columns("value"))


def preview_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary decoded snapshots."""
    return routing.preview(Archive(spark, data_dir).envelopes(), SNAPSHOT)


def preview_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary decoded trades."""
    return routing.preview(Archive(spark, data_dir).envelopes(), TRADE)


def sql_over_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and summarize the three streams per instance using plain SQL."""
    sql.register_topic(Archive(spark, data_dir).envelopes())
    return spark.sql(sql.STREAM_OVERVIEW_SQL)


def quarantine_bad_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic and return the quarantined records with their rejection reasons."""
    validation = validate_topic(
        Archive(spark, data_dir).envelopes(),
        f"{work_folder(spark, 'validation')}/topic",
    )
    return validation.quarantined.select(
        *SOURCE_POSITION, "reason", "stream", F.length("value").alias("value_bytes")
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the topic and how much of each is recoverable from replays."""
    archive = Archive(spark, data_dir)
    return topic_audit.find_offset_gaps(archive.envelopes(), archive.replays())


def topic_traffic_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume and producer retries per 15-minute window, partition and stream."""
    return topic_audit.summarize_traffic(Archive(spark, data_dir).envelopes())


def wire_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields that producers actually send, to detect schema drift."""
    return topic_audit.profile_wire_fields(Archive(spark, data_dir).envelopes())


def lateness_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records and one-minute windows that would be lost at each lateness threshold."""
    return topic_audit.profile_lateness(Archive(spark, data_dir).envelopes())


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail event-to-broker latency per stream and instance."""
    return topic_audit.estimate_latency_quantiles(Archive(spark, data_dir).envelopes())
