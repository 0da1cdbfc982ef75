"""DataFrame and Arrow UDF utilities shared by the corpus operators."""

from __future__ import annotations

import threading
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.batches import BATCH_BYTES, slice_by_bytes
from deskwatch.session import apply_defaults
from deskwatch.workspace import stage

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STALLED_SECONDS = 2
_MAX_READ_AHEAD = 12


def spare_name(purpose: str) -> str:
    """Return a temporary column name that avoids collisions with input columns."""
    return f"_{purpose}_{uuid.uuid5(uuid.NAMESPACE_URL, purpose).hex[:8]}"


def text_key(text: Column | str) -> Column:
    """Return a 128-bit content hash to use as a join key, since ids may be missing or duplicated."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def limit_arrow_batch_bytes(rows: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size in bytes unless already configured, since one row can be very large."""
    conf = apply_defaults(rows.sparkSession).conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, str(2 * BATCH_BYTES))
    return rows


def map_with_read_ahead(
    batches: Iterator, process_batch: Callable[..., Iterable]
) -> Iterator:
    """Yield the results of ``process_batch`` for each batch, prefetching input while output is blocked.

    Spark keeps writing input while a worker writes results. When the buffers in both directions of a
    loopback TCP connection are full, the kernel can drop ACKs, and only reading clears the deadlock.
    """
    prefetched = deque()
    with ThreadPoolExecutor(1) as reader:

        def prefetch_while_stalled(sent: threading.Event) -> None:
            while not sent.wait(_STALLED_SECONDS) and len(prefetched) < _MAX_READ_AHEAD:
                prefetched.append(reader.submit(next, batches, None))

        while (
            batch := (
                prefetched.popleft().result() if prefetched else next(batches, None)
            )
        ) is not None:
            for result in process_batch(batch):
                watchdog = threading.Thread(
                    target=prefetch_while_stalled,
                    args=[sent := threading.Event()],
                    daemon=True,
                )
                watchdog.start()
                try:
                    yield result
                finally:
                    sent.set()
                    watchdog.join()


def text_udf(
    func_factory: Callable[[], Callable[..., pa.Array]], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column followed by any other columns.

    Each task calls ``func_factory`` once and applies the returned function to size-bounded slices of each batch.
    """

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()

        def process_batch(batch: pa.StructArray) -> Iterator[pa.Array]:
            yield pa.concat_arrays(
                [
                    func(*batch[row_slice].flatten())
                    for row_slice in slice_by_bytes(batch.field(0))
                ]
            )

        return map_with_read_ahead(batches, process_batch)

    # Marked nondeterministic only to stop Catalyst from duplicating the call in every filter on its result.
    udf = F.arrow_udf(process_partition, return_type).asNondeterministic()
    return lambda *columns: udf(F.struct(*columns))


def map_texts(rows: DataFrame, func: Callable[..., dict], schema: str) -> DataFrame:
    """Flat-map ``func`` over size-bounded slices of ``rows``. The first column must be the text."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(*batch[row_slice].columns))
            for row_slice in slice_by_bytes(batch.column(0))
        )

    return limit_arrow_batch_bytes(rows).mapInArrow(
        lambda batches: map_with_read_ahead(batches, process_batch), schema
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    tmp_col = spare_name("result")
    rows = limit_arrow_batch_bytes(rows).withColumn(tmp_col, struct_col)
    return rows.withColumns(
        {field: F.col(tmp_col)[field] for field in rows.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared work directory and immediately clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(rows, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
