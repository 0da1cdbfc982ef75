"""Epoch conversions that are independent of the session time zone and tolerate out-of-range input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# Units per second.
MILLIS = 1_000
MICROS = 1_000_000

# The first second of the year 1 and the last of the year 9999, UTC.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799


def truncating_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def is_in_timestamp_range(epoch: Column, unit: int = MILLIS) -> Column:
    """Return whether an epoch is in the years 1 to 9999, using a range check that allows predicate pushdown."""
    return epoch.between(
        (MIN_EPOCH_SECOND - 1) * unit + 1, (MAX_EPOCH_SECOND + 1) * unit - 1
    )


def is_plausible_epoch(epoch_ms: Column) -> Column:
    """Return whether the producer set this time, i.e. it is positive and within the timestamp range."""
    return (epoch_ms > 0) & is_in_timestamp_range(epoch_ms)


def epoch_to_timestamp(epoch: Column, unit: int = MILLIS) -> Column:
    """Convert an epoch to a timestamp, truncated toward zero to whole seconds; null if out of range."""
    return F.when(
        is_in_timestamp_range(epoch, unit),
        F.timestamp_seconds(truncating_divide(epoch, unit)),
    )


def window_start(second: Column, width: int) -> Column:
    """Return the start of the epoch-aligned window of ``width`` seconds that contains ``second``."""
    return second - F.pmod(second, F.lit(width))


def tumbling_window_start(timestamp: str, width: str) -> Column:
    """Return the start of a timestamp's epoch-aligned window as ``time``. Rows with null timestamps are dropped."""
    return F.window(timestamp, width)["start"].alias("time")


def date_of_second(second: Column) -> Column:
    """Return the UTC date of an epoch second."""
    return F.date_from_unix_date(
        truncating_divide(window_start(second, DAY), DAY).cast("int")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_of_second(F.unix_seconds(timestamp))
