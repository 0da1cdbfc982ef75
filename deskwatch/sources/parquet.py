"""Batch and streaming Parquet readers with an explicit schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from deskwatch.session import apply_defaults, get_shuffle_partitions
from deskwatch.workspace import HadoopFileSystem

_BATCH_BYTES_PER_TASK = 2**28


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def require_columns(actual: StructType, expected: StructType, source_name: str) -> None:
    """Raise :class:`SchemaError` unless ``actual`` contains every expected column with a matching type."""
    actual_fields = {field.simpleString() for field in actual}
    missing_fields = [
        field.simpleString()
        for field in expected
        if field.simpleString() not in actual_fields
    ]
    if missing_fields:
        raise SchemaError(
            f"{source_name} lacks the columns {', '.join(missing_fields)}"
        )


def read_parquet_if_present(reader: DataFrameReader, path: str) -> DataFrame | None:
    """Read ``path`` with its inferred schema, or return None if the directory has no data files yet."""
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        # Match on the message, because this error has no error condition for a file sink directory.
        if "Unable to infer schema" in str(error):
            return None
        raise


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a file or directory, capping bytes per micro-batch unless ``options`` sets its own rate limit."""
    # By default Spark would skip newly arrived files with a modification time over a week old.
    options = {"maxFileAge": "36500d", **(options or {})}
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger",
            str(_BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark)),
        )
    if HadoopFileSystem(spark, path).is_file(path):
        # A file stream requires a directory or a glob, so turn a single file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(path)
        .select(*schema.names)
    )


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    streaming: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a file or directory, validating its schema first because Spark reads missing columns as null."""
    reader = apply_defaults(spark).read.options(**(options or {}))
    if (inferred_df := read_parquet_if_present(reader, path)) is not None:
        require_columns(_convert_ntz_timestamps(inferred_df.schema), schema, path)
    if streaming:
        return read_parquet_stream(spark, path, schema, options)
    return reader.schema(schema).parquet(path).select(*schema.names)


def _convert_ntz_timestamps(schema: StructType) -> StructType:
    """Replace top-level ``TimestampNTZType`` fields with ``TimestampType``, since their values are read as UTC."""
    ntz_type = TimestampNTZType()
    return StructType(
        [
            StructField(f.name, TimestampType()) if f.dataType == ntz_type else f
            for f in schema
        ]
    )
