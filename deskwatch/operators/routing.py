"""Decode envelopes into records, using the key to determine the value's message type.

All transformations are row-wise, support streaming DataFrames and need one JVM-to-Python round trip.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.expressions import is_first_in_batch
from deskwatch.functions.wire import decode, make_decoder_udf, encode
from deskwatch.messages import KEY, PAYLOADS, SOURCE_POSITION, Message


def _may_contain_stream(message: Message) -> Column:
    """Match the stream name in the raw key bytes, a JVM-side prefilter that keeps most other streams out of Python."""
    return F.contains(F.col("key"), F.lit(message.stream.encode()))


def decode_keys(envelopes: DataFrame) -> DataFrame:
    """Add the key's ``stream`` and ``pan``. Both are null if the key is null or cannot be decoded."""
    return envelopes.withColumn("_key", decode("key", KEY)).select(
        *envelopes.columns, "_key.*"
    )


def tag_streams(envelopes: DataFrame) -> DataFrame:
    """Add the key's ``stream`` without blocking predicate pushdown on the other columns."""
    return envelopes.withColumn(
        "stream", make_decoder_udf(KEY, ["stream"])("key")["stream"]
    )


def decode_stream(
    envelopes: DataFrame,
    message: Message,
    fields: Sequence[str] | None = None,
    *,
    thinned: bool = False,
) -> DataFrame:
    """Decode one stream's envelopes into source position, ``src_time``, ``decoded`` and message fields.

    Rows with a null or undecodable value are kept, with ``decoded`` false and null fields.
    ``thinned`` deduplicates by key and value within each batch, which needs no shuffle.
    """
    candidates = envelopes.where(_may_contain_stream(message)).select(
        *SOURCE_POSITION,
        "src_time",
        decode("key", KEY, ["stream"]).alias("key"),
        decode("value", message, fields).alias("record"),
        (is_first_in_batch("key", "value") if thinned else F.lit(True)).alias("wanted"),
    )
    return candidates.where(
        (F.col("key.stream") == message.stream) & F.col("wanted")
    ).select(
        *SOURCE_POSITION,
        "src_time",
        F.col("record").isNotNull().alias("decoded"),
        "record.*",
    )


def decode_all_streams(
    envelopes: DataFrame, decoder: Callable[[Column, Message], Column] = decode
) -> DataFrame:
    """Add ``stream`` and one column named after each known stream, in a single pass.

    Each column holds ``decoder(value, message)`` for envelopes of its stream and null otherwise.
    """
    decoded_df = envelopes.select(
        "*",
        decode("key", KEY, ["stream"])["stream"].alias("stream"),
        *(
            decoder(
                F.when(_may_contain_stream(message), F.col("value")), message
            ).alias(message.stream)
            for message in PAYLOADS
        ),
    )
    return decoded_df.withColumns(
        {
            message.stream: F.when(
                F.col("stream") == message.stream, F.col(message.stream)
            )
            for message in PAYLOADS
        }
    )


def select_stream_records(decoded_df: DataFrame, message: Message) -> DataFrame:
    """Select one stream's records from :func:`decode_all_streams` output, with the schema of :func:`decode_stream`."""
    stream_df = decoded_df.where(F.col("stream") == message.stream)
    is_decoded = F.col(message.stream).isNotNull()
    return stream_df.select(
        *SOURCE_POSITION, "src_time", is_decoded.alias("decoded"), f"{message.stream}.*"
    )


def with_headers(envelopes: DataFrame) -> DataFrame:
    """Add ``stream``, ``instance`` and ``event_time``. The last two are null if the value cannot be decoded."""
    decoded_df = decode_all_streams(
        envelopes,
        lambda value, message: decode(value, message, ["instance", "event_time"]),
    )
    header = F.coalesce(*(message.stream for message in PAYLOADS))
    return decoded_df.withColumn("_header", header).select(
        *envelopes.columns, "stream", "_header.*"
    )


def preview(
    envelopes: DataFrame, message: Message, limit: int = 10, *, ordered: bool = False
) -> DataFrame:
    """Return up to ``limit`` arbitrary records of one stream, stopping the scan early and decoding only those.

    With ``ordered``, return the records with the lowest offsets, which requires a full topic scan.
    """
    stream_df = tag_streams(envelopes.where(_may_contain_stream(message))).where(
        F.col("stream") == message.stream
    )
    if ordered:
        return decode_stream(
            stream_df.orderBy("src_offset", "src_partition").limit(limit), message
        )
    # A limit() followed by more transformations launches a task per split; take() scans a few at a time.
    stream_df = stream_df.select(
        "key", "value", *SOURCE_POSITION, F.unix_micros("src_time").alias("micros")
    )
    sample_df = envelopes.sparkSession.createDataFrame(
        stream_df.take(limit), stream_df.schema
    ).coalesce(1)
    return decode_stream(
        sample_df.withColumn("src_time", F.timestamp_micros("micros")), message
    )


def encode_envelopes(
    records: DataFrame, message: Message, sent_at: Column
) -> DataFrame:
    """Serialize decoded records, using ``instance`` as ``pan``. Records that failed to decode get a null value."""
    key = F.struct(
        F.lit(message.stream).alias("stream"), F.col("instance").alias("pan")
    )
    has_content = F.greatest(*(F.col(name).isNotNull() for name in message.names))
    return records.select(
        encode(key, KEY).alias("key"),
        F.when(has_content, encode(F.struct(*message.names), message)).alias("value"),
        *SOURCE_POSITION,
        sent_at.alias("src_time"),
    )
