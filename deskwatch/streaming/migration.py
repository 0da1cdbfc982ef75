"""Migrate to a newer message schema while the stored table stays readable.

Each schema version has its own table and checkpoint. A migration backfills the new table from the
retained raw records and only then publishes its schema, a single small file that switches readers
and the stream to the new table. The stream resumes from the migration's checkpoint, so no records
are lost or duplicated during the cutover.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from deskwatch import schemas
from deskwatch.messages import SOURCE_POSITION, Message
from deskwatch.sources.table import StorageConflictError
from deskwatch.sources.topic import ENVELOPE_SCHEMA
from deskwatch.streaming.sinks import LiveLog
from deskwatch.streaming.tables import decode_for_storage, write_decoded_stream
from deskwatch.workspace import HadoopFileSystem


class DecodedTable:
    """The table that ``write_decoded_stream`` writes to ``folder`` with initial schema ``first``, and its later versions."""

    def __init__(self, spark: SparkSession, folder: str, first: Message):
        self._spark = spark
        self._folder = folder
        self._first = first
        self._files = HadoopFileSystem(spark, folder)

    @property
    def message(self) -> Message:
        """The current message schema."""
        schema_paths = self._published()
        return (
            schemas.from_json(self._files.read(schema_paths[-1]))
            if schema_paths
            else self._first
        )

    @property
    def migrated(self) -> bool:
        return bool(self._published())

    def keep(self, envelopes: DataFrame, *, interval: str | None = None) -> LiveLog:
        """Start or resume decoding a stream of retained envelopes with the current schema."""
        message = self.message
        return write_decoded_stream(
            envelopes, message, self._folder_of(message), interval=interval
        )

    def read(self) -> DataFrame:
        """Return the stored rows in the current schema, or an empty DataFrame if nothing has been written."""
        message = self.message
        empty_df = decode_for_storage(
            self._spark.createDataFrame([], ENVELOPE_SCHEMA), message
        )
        folder = self._folder_of(message)
        has_metadata = self._files.exists(f"{folder}/_spark_metadata")
        return (
            self._spark.read.schema(empty_df.schema).parquet(folder)
            if has_metadata
            else empty_df.limit(0)
        )

    def migrate(self, new_message: Message, envelopes: DataFrame) -> None:
        """Migrate the table to ``new_message``, backfilling new fields from the stream passed to :meth:`keep`.

        Non-additive schema changes are rejected before any write, and nothing is published if a
        stored row is missing from ``envelopes``. An interrupted migration resumes where it stopped,
        and a completed one is a no-op. The stream may run during the migration but must be restarted
        afterwards. The old table stays on disk for existing readers.
        """
        current_message = self.message
        schemas.validate_schema_evolution(current_message, new_message)
        if new_message == current_message:
            return
        existing_offsets_df = self.read().select(*SOURCE_POSITION)
        migrated_df = write_decoded_stream(
            envelopes, new_message, self._folder_of(new_message)
        ).final()
        if not existing_offsets_df.join(
            migrated_df, list(SOURCE_POSITION), "left_anti"
        ).isEmpty():
            raise StorageConflictError(
                f"{self._folder} holds rows whose raw records are not retained"
            )
        self._files.publish(
            f"{self._folder}/_schemas/{len(self._published()):06d}.json",
            schemas.to_json(new_message),
        )

    def _published(self) -> list[str]:
        folder = f"{self._folder}/_schemas"
        return [
            f"{folder}/{name}"
            for name in self._files.names(folder)
            if name.endswith(".json")
        ]

    def _folder_of(self, message: Message) -> str:
        if message == self._first:
            return self._folder
        return f"{self._folder}/_versions/{hashlib.sha256(schemas.to_json(message).encode()).hexdigest()[:16]}"
