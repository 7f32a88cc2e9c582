"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Maximum skew between a row's event time (browser clock) and arrival time for it to count as on time.
ARRIVAL_TOLERANCE = timedelta(minutes=10)

# JSON options that preserve microsecond precision when timestamps are written and read back.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Add `duration` to `ts`."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def floor_timestamp(ts: Column | str, width: timedelta) -> Column:
    """Round `ts` down to the start of its epoch-aligned window of size `width`."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(width))))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return date_from_unix_date(
        floor(unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def is_late(ts: str = "ts", received_at: str = "received_at") -> Column:
    """Return true if a row arrived more than `ARRIVAL_TOLERANCE` after its event time."""
    return shift_timestamp(ts, ARRIVAL_TOLERANCE) < col(received_at)


def is_early(ts: str = "ts", received_at: str = "received_at") -> Column:
    """Return true if a row arrived more than `ARRIVAL_TOLERANCE` before its event time."""
    return shift_timestamp(received_at, ARRIVAL_TOLERANCE) < col(ts)
