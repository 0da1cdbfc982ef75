"""Spark SQL access to the raw topic, the decoder UDFs and the stored views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskwatch.functions.wire import make_decoder_udf
from deskwatch.messages import INSTRUMENT, KEY, SNAPSHOT, TRADE
from deskwatch.operators.routing import tag_streams
from deskwatch.streaming.monitor import RAW_TABLE, read_output

# SQL function names that analysts' queries use to call the decoders.
DECODERS = {
    "proto_header_decode": KEY,
    "proto_decode_snapshot": SNAPSHOT,
    "proto_decode_trade": TRADE,
    "proto_decode_elixir_instrument": INSTRUMENT,
}

# The raw key bytes include the stream name, so contains() routes each value to a single decoder
# without depending on the decoded key. This lets all four UDFs run in one Python evaluation step.
STREAM_OVERVIEW_SQL = f"""
WITH decoded AS (
    SELECT proto_header_decode(key).stream AS stream,
           proto_decode_snapshot(IF(contains(key, binary('{SNAPSHOT.stream}')), value, NULL)) AS s,
           proto_decode_trade(IF(contains(key, binary('{TRADE.stream}')), value, NULL)) AS t,
           proto_decode_elixir_instrument(IF(contains(key, binary('{INSTRUMENT.stream}')), value, NULL)) AS i
    FROM raw_topic
), records AS (
    SELECT stream,
           CASE stream
               WHEN '{SNAPSHOT.stream}' THEN struct(s.instance, s.event_time, s.total_value <> 0 AS active)
               WHEN '{TRADE.stream}' THEN struct(t.instance, t.event_time, t.volume <> 0 AS active)
               WHEN '{INSTRUMENT.stream}' THEN struct(i.instance, i.event_time, array_size(i.rows) > 0 AS active)
           END AS record
    FROM decoded
)
SELECT stream, record.instance, count(*) AS records, min(record.event_time) AS first_event_ms,
       max(record.event_time) AS last_event_ms, count_if(record.active) AS active
FROM records
GROUP BY stream, record.instance
-- Testing an aggregate keeps this filter from being pushed down as a second decoding of the keys.
HAVING bool_or(stream IN ('{SNAPSHOT.stream}', '{TRADE.stream}', '{INSTRUMENT.stream}'))
"""


def register_decoders(spark: SparkSession) -> None:
    """Register the four decoders as SQL UDFs. Each takes bytes and returns a struct or null."""
    for name, message in DECODERS.items():
        spark.udf.register(name, make_decoder_udf(message))


def register_topic(envelopes: DataFrame) -> None:
    """Register the decoders, the ``raw_topic`` view, and the ``tag`` view, which adds each value's stream."""
    register_decoders(envelopes.sparkSession)
    envelopes.createOrReplaceTempView("raw_topic")
    tag_streams(envelopes).drop("key").createOrReplaceTempView("tag")


def register_output(spark: SparkSession, output_path: str) -> list[str]:
    """Register the monitor or backfill tables under ``output_path`` as temp views and return their names."""
    tables = read_output(spark, output_path)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if RAW_TABLE in tables:
        register_topic(tables[RAW_TABLE])
    return list(tables)
