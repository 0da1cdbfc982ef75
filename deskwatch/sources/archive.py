"""Readers for a data directory holding the retained topic, its replays and the decoded history as ``NAME.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructType

from deskwatch.messages import INSTRUMENT, SOURCE_POSITION, SNAPSHOT, TRADE, Message
from deskwatch.sources.parquet import read_parquet
from deskwatch.sources.topic import ENVELOPE_SCHEMA, FileTopic


def record_schema(message: Message) -> StructType:
    """Return the schema of a decoded table: the source position columns followed by the message fields."""
    return StructType(
        [*(ENVELOPE_SCHEMA[name] for name in SOURCE_POSITION), *message.schema]
    )


JSON_REPORT_SCHEMA = record_schema(INSTRUMENT)[:-1].add("rows", ArrayType(StringType()))


@dataclass(frozen=True)
class Archive:
    """Schema-validated readers for the tables in ``folder``. Set ``streaming`` to read them as streams."""

    spark: SparkSession
    folder: str
    streaming: bool = False

    @property
    def topic(self) -> FileTopic:
        return FileTopic(f"{self.folder}/envelopes.parquet")

    def envelopes(self) -> DataFrame:
        return self.topic.read(self.spark, streaming=self.streaming)

    def replays(self) -> DataFrame:
        return self._read("envelope_replays", ENVELOPE_SCHEMA)

    def snapshots(self) -> DataFrame:
        return self._read("snapshot_records", record_schema(SNAPSHOT))

    def trades(self) -> DataFrame:
        return self._read("trade_records", record_schema(TRADE))

    def reports(self) -> DataFrame:
        return self._read("instrument_records", record_schema(INSTRUMENT))

    def records(self, message: Message) -> DataFrame:
        return {SNAPSHOT: self.snapshots, TRADE: self.trades, INSTRUMENT: self.reports}[
            message
        ]()

    def json_reports(self) -> DataFrame:
        return self._read("instrument_json", JSON_REPORT_SCHEMA)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_parquet(
            self.spark,
            f"{self.folder}/{table_name}.parquet",
            schema,
            streaming=self.streaming,
        )
