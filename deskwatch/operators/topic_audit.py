"""Audits of the raw topic: invalid records, offset gaps, traffic, schema drift and late data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import approx_quantiles
from deskwatch.functions.epochs import (
    MINUTE,
    truncating_divide,
    is_plausible_epoch,
    tumbling_window_start,
)
from deskwatch.functions.wire import wire_tags
from deskwatch.messages import PAYLOADS, SOURCE_POSITION
from deskwatch.operators.events import event_window_start, with_valid_event_second
from deskwatch.operators.routing import decode_all_streams, tag_streams, with_headers
from deskwatch.operators.timeline import Timeline, preceding, running_max
from deskwatch.workspace import stage

LATENESS_THRESHOLDS = (0, 10, 60, 600, 3600, 86400)


def with_rejection_reason(envelopes: DataFrame) -> DataFrame:
    """Add ``stream`` and ``reason``: why the views would drop or misattribute the record, or null if valid."""
    reason = (
        F.when(F.col("key").isNull(), "null_key")
        .when(F.col("stream").isNull(), "bad_key")
        .when(
            ~F.col("stream").isin([message.stream for message in PAYLOADS]),
            "unknown_stream",
        )
        .when(F.col("value").isNull(), "null_value")
        .when(F.col("event_time").isNull(), "bad_value")
        .when(~is_plausible_epoch(F.col("event_time")), "bad_time")
        .when(F.col("instance") == "", "no_instance")
    )
    return with_headers(envelopes).select(
        *envelopes.columns, "stream", reason.alias("reason")
    )


def find_offset_gaps(envelopes: DataFrame, replays: DataFrame) -> DataFrame:
    """Find the missing offset ranges in each partition and count the offsets recoverable from replays.

    Each offset is compared with the previous retained offset, so the cost is independent of gap size.
    """
    offset_dfs = (
        envelopes.select(*SOURCE_POSITION, "src_time", F.lit(False).alias("replayed")),
        replays.select(
            *SOURCE_POSITION,
            F.lit(None).alias("src_time"),
            F.lit(True).alias("replayed"),
        ),
    )
    retained_record = F.when(~F.col("replayed"), F.struct("src_offset", "src_time"))
    timeline = Timeline(
        offset_dfs[0].union(offset_dfs[1]),
        ["src_partition"],
        ["src_offset", "replayed"],
    )
    with_previous_df = timeline.scan(
        offset_dfs[0].union(offset_dfs[1].distinct()), below=preceding(retained_record)
    )
    offset_delta = F.col("src_offset").cast("decimal(20)") - F.col("below.src_offset")
    gaps_df = (
        with_previous_df.where(offset_delta > F.when(F.col("replayed"), 0).otherwise(1))
        .groupBy(
            "src_partition", (F.col("below.src_offset") + 1).alias("first_missing")
        )
        .agg(
            (F.max(retained_record["src_offset"]) - 1).alias("last_missing"),
            F.count_if("replayed").alias("recoverable"),
            F.max("below.src_time").alias("time_before"),
            F.max("src_time").alias("time_after"),
        )
        .where(F.col("last_missing").isNotNull())
    )
    missing_count = (F.col("last_missing") - F.col("first_missing") + 1).alias(
        "missing"
    )
    return gaps_df.select(
        "src_partition",
        "first_missing",
        "last_missing",
        missing_count,
        "recoverable",
        "time_before",
        "time_after",
    )


def summarize_traffic(
    envelopes: DataFrame, window_duration: str = "15 minutes"
) -> DataFrame:
    """Count records, bytes and producer retries per arrival window, partition and stream.

    A retry duplicates the key and value of a lower offset in the same partition. Retries are
    therefore counted as the records with a non-null key and value, minus the first occurrence of
    each. Only the SHA-256 digest of each value is shuffled.
    """
    windowed_df = envelopes.select(
        "*", tumbling_window_start("src_time", window_duration)
    )
    group_cols = ["time", "src_partition", "key"]
    value_bytes = F.coalesce(F.length("value"), F.lit(0)).cast("long")
    has_key_and_value = F.col("key").isNotNull() & F.col("value").isNotNull()
    counts_df = windowed_df.select(
        *group_cols,
        F.lit(1).alias("records"),
        value_bytes.alias("value_bytes"),
        has_key_and_value.cast("int").alias("resent"),
    )
    first_occurrences_df = (
        windowed_df.where(has_key_and_value)
        .groupBy("src_partition", "key", F.unhex(F.sha2("value", 256)))
        .agg(F.min_by("time", "src_offset").alias("time"))
        .select(
            *group_cols,
            F.lit(0).alias("records"),
            F.lit(0).alias("value_bytes"),
            F.lit(-1).alias("resent"),
        )
    )
    agg_exprs = (
        F.sum("records").alias("records"),
        F.sum("value_bytes").alias("value_bytes"),
        F.max("max_value_bytes").alias("max_value_bytes"),
        F.sum("resent").alias("resent"),
    )
    by_key_df = (
        counts_df.union(first_occurrences_df)
        .withColumn("max_value_bytes", F.col("value_bytes"))
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )
    return (
        tag_streams(by_key_df)
        .groupBy("time", "src_partition", "stream")
        .agg(*agg_exprs)
    )


def profile_wire_fields(envelopes: DataFrame) -> DataFrame:
    """Count the top-level fields in each stream's decodable values, including those not in the schema."""
    tags = F.coalesce(*(message.stream for message in PAYLOADS)).alias("tags")
    layouts_df = (
        decode_all_streams(envelopes, wire_tags).groupBy("stream", tags).count()
    )
    tag = F.col("tag")
    fields_df = layouts_df.withColumn(
        "tag", F.explode(F.array_distinct("tags"))
    ).select(
        "stream",
        truncating_divide(tag, 8).cast("int").alias("field_number"),
        (tag % 8).cast("int").alias("wire_type"),
        "count",
        F.size(F.filter("tags", lambda x: x == tag)).alias("repeats"),
    )
    is_declared = F.concat_ws("/", "stream", "field_number", "wire_type").isin(
        [
            f"{message.stream}/{field.number}/{field.wire_type}"
            for message in PAYLOADS
            for field in message.fields
        ]
    )
    return fields_df.groupBy(
        "stream", "field_number", "wire_type", is_declared.alias("declared")
    ).agg(
        F.sum("count").alias("messages"),
        F.sum(F.col("count") * F.col("repeats")).alias("occurrences"),
    )


def profile_lateness(
    envelopes: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS
) -> DataFrame:
    """Count late records and affected minute windows per stream and watermark threshold (in seconds).

    A record's lateness is its lag behind the maximum event time seen so far in its stream and partition.
    """
    arrivals_df = stage(
        with_valid_event_second(with_headers(envelopes)).select(
            "stream", *SOURCE_POSITION, "instance", "second"
        ),
        "arrivals",
    )
    timeline = Timeline(arrivals_df, ["stream", "src_partition"], ["src_offset"])
    lateness = F.col("newest") - F.col("second")
    threshold_by_col = {
        f"late_{index}": threshold for index, threshold in enumerate(thresholds)
    }
    windows_df = (
        timeline.scan(arrivals_df, newest=running_max(F.col("second")))
        .groupBy("stream", "instance", event_window_start(MINUTE))
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_if(lateness > threshold).alias(name)
                for name, threshold in threshold_by_col.items()
            ),
        )
    )
    threshold_stats = (
        F.struct(
            F.lit(threshold).alias("allowance_s"),
            F.sum("records").alias("records"),
            F.sum(name).alias("late_records"),
            F.count_if(F.col(name) > 0).alias("windows_hit"),
        )
        for name, threshold in threshold_by_col.items()
    )
    return (
        windows_df.groupBy("stream")
        .agg(F.array(*threshold_stats).alias("costs"))
        .select("stream", F.inline("costs"))
    )


def estimate_latency_quantiles(envelopes: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 event-to-broker latency per stream and instance."""
    latency_ms = F.unix_millis("src_time") - F.col("event_time")
    return (
        with_headers(envelopes)
        .where(is_plausible_epoch(F.col("event_time")))
        .groupBy("stream", "instance")
        .agg(
            F.count("*").alias("records"),
            *approx_quantiles(latency_ms, p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
        )
    )
