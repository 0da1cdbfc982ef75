"""Helpers for building small test inputs and inspecting Spark execution."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskwatch.messages import KEY, Message
from deskwatch.sources.archive import record_schema
from deskwatch.sources.topic import ENVELOPE_SCHEMA
from deskwatch.streaming.sinks import LiveTable
from tests import wire_format
from tests.awkward import MIDNIGHT


def timestamp_at(seconds: float) -> datetime:
    """Return the naive UTC timestamp ``seconds`` after ``MIDNIGHT``."""
    return datetime(1970, 1, 1) + timedelta(seconds=MIDNIGHT + seconds)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: list[tuple | dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def _fill_defaults(rows: list[dict]) -> list[dict]:
    """Add default header fields and increasing offsets; ``at`` is the event time in seconds after midnight."""
    defaults = {
        "src_partition": 0,
        "ds": MIDNIGHT * 1000,
        "instance": "a",
        "market_type": "stock",
    }
    return [
        defaults
        | {
            "src_offset": offset,
            "event_time": int((MIDNIGHT + row.get("at", 0)) * 1000),
        }
        | row
        for offset, row in enumerate(rows)
    ]


def records(spark: SparkSession, message: Message, rows: list[dict]) -> DataFrame:
    """Build a DataFrame of decoded records from only the fields a test specifies."""
    return create_df(spark, record_schema(message), _fill_defaults(rows))


def envelopes(spark: SparkSession, message: Message, rows: list[dict]) -> DataFrame:
    """Like ``records``, but serialized as envelopes; each arrives ``delay`` seconds after its event time."""
    envelope_rows = [
        row
        | {
            "key": wire_format.write({"stream": message.stream}, KEY),
            "value": wire_format.write(row, message),
            "src_time": row["event_time"] * 1000 + int(row.get("delay", 0) * 10**6),
        }
        for row in _fill_defaults(rows)
    ]
    return create_df(spark, ENVELOPE_SCHEMA, envelope_rows)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def replay_as_stream(
    batches: Iterable[DataFrame],
    input_dir: str,
    start_job: Callable[[DataFrame], LiveTable],
) -> DataFrame:
    """Append each batch to ``input_dir``, resuming the streaming job after each one, and return the final table."""
    for batch_df in batches:
        batch_df.write.parquet(input_dir, mode="append")
        table = start_job(
            batch_df.sparkSession.readStream.schema(batch_df.schema).parquet(input_dir)
        )
        table.query.awaitTermination()
    return table.read()


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the total metrics of the Spark stages run in the block."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store early, so the lookup can fail.
        with suppress(Py4JJavaError):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                tasks=stage.numCompleteTasks(),
                rows_read=stage.inputRecords(),
                rows_shuffled=stage.shuffleWriteRecords(),
                bytes_shuffled=stage.shuffleWriteBytes(),
            )
