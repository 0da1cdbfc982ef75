"""Sources of keyed protobuf records: a Kafka topic, or Parquet files with the same columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StructType,
    TimestampType,
)

from deskwatch.session import apply_defaults
from deskwatch.sources.parquet import read_parquet, require_columns

ENVELOPE_SCHEMA = (
    StructType()
    .add("key", BinaryType())
    .add("value", BinaryType())
    .add("src_partition", IntegerType())
    .add("src_offset", LongType())
    .add("src_time", TimestampType())
)

_KAFKA_COLUMNS = {
    "partition": "src_partition",
    "offset": "src_offset",
    "timestamp": "src_time",
}
_RECORDS_PER_BATCH = 100_000_000
_RECORDS_PER_TASK = 500_000
_PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


class Topic(Protocol):
    """A source of envelopes, read from the earliest offset."""

    def read(self, spark: SparkSession, *, streaming: bool = False) -> DataFrame: ...


def select_envelope_columns(df: DataFrame) -> DataFrame:
    """Select the envelope columns from ``df``, raising an error if any are missing."""
    require_columns(df.schema, ENVELOPE_SCHEMA, "the topic")
    return df.select(*ENVELOPE_SCHEMA.names)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from the Kafka connector's schema to the envelope schema."""
    return select_envelope_columns(kafka_df.withColumnsRenamed(_KAFKA_COLUMNS))


@dataclass(frozen=True)
class FileTopic:
    """Envelopes stored as Parquet. ``options`` are passed to the reader, for example ``maxBytesPerTrigger``."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, *, streaming: bool = False) -> DataFrame:
        return read_parquet(
            spark, self.path, ENVELOPE_SCHEMA, streaming=streaming, options=self.options
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with optional SASL/PLAIN authentication. Requires Spark's Kafka connector package.

    Backlogs are read in bounded micro-batches, and large offset ranges within a partition are split
    across tasks. ``options`` are passed to the connector and override the defaults, for example
    ``maxOffsetsPerTrigger``.
    """

    brokers: str
    topic: str
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    security_protocol: str = "SASL_SSL"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if (self.username is None) != (self.password is None):
            raise ValueError("a login needs both a username and a password")

    def reader_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(_RECORDS_PER_BATCH),
            "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
        }
        if self.username is not None:
            credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
            options |= {
                "kafka.security.protocol": self.security_protocol,
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": f"{_PLAIN_LOGIN_MODULE} required {credentials};",
            }
        return options | dict(self.options)

    def read(self, spark: SparkSession, *, streaming: bool = False) -> DataFrame:
        reader = apply_defaults(spark).readStream if streaming else spark.read
        return from_kafka(
            reader.format("kafka").options(**self.reader_options()).load()
        )


def _quote_jaas_value(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'
