"""Event time and event ordering of decoded records.

Operators work on ``second``, the event time in whole epoch seconds, and convert to timestamps last.
Many records share a second, so event order breaks ties by source partition and offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.epochs import (
    MILLIS,
    truncating_divide,
    is_in_timestamp_range,
    window_start,
)
from deskwatch.messages import ACCOUNT_KEY, SOURCE_POSITION

EVENT_ORDER = ("second", *SOURCE_POSITION)
ACCOUNT_DAY_KEY = ("ds", *ACCOUNT_KEY)


def with_valid_event_second(records: DataFrame) -> DataFrame:
    """Keep records whose event time is in the valid timestamp range, and add it as epoch ``second``."""
    event_time = F.col("event_time")
    return records.where(is_in_timestamp_range(event_time)).withColumn(
        "second", truncating_divide(event_time, MILLIS)
    )


def deduplicate_by_offset(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the source position and ``columns``, dropping the duplicates caused by at-least-once exports."""
    return records.select(*SOURCE_POSITION, *columns).distinct()


def event_window_start(window_seconds: int) -> Column:
    """Return ``start``, the first epoch second of the tumbling window that contains the record."""
    return window_start(F.col("second"), window_seconds).alias("start")


def second_to_timestamp(second: Column | str, name: str = "time") -> Column:
    """Convert an epoch second to a timestamp column called ``name``."""
    return F.timestamp_seconds(second).alias(name)


def first_event_value(value: Column | str) -> Column:
    """Aggregate to the ``value`` of the first record in event order, even if it is null."""
    return F.min_by(value, F.struct(*EVENT_ORDER))


def last_event_value(value: Column | str) -> Column:
    """Aggregate to the ``value`` of the last record in event order, even if it is null."""
    return F.max_by(value, F.struct(*EVENT_ORDER))
