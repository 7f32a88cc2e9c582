"""Event-time handling for streamed logs: late and early data, watermarks and heartbeats.

Logs arrive in `received_at` order. Browser clocks are unreliable, so only on-time rows are processed:
those whose `ts` is within tolerance of their arrival time. A log's first column is the record id. A row
with a null id is a heartbeat, which guarantees that everything received before it has been delivered.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, isnotnull, isnull

from gangway.functions.clock import (
    SECOND,
    ARRIVAL_TOLERANCE,
    is_early,
    is_late,
    to_micros,
    shift_timestamp,
)
from gangway.functions.text import first_matching_rule

# Allow twice the tolerance: one on-time row can be early by the full tolerance and the next equally late.
WATERMARK_DELAY = 2 * ARRIVAL_TOLERANCE + SECOND


def _is_heartbeat(log: DataFrame) -> Column:
    return isnull(log.columns[0])


def filter_on_time(log: DataFrame) -> DataFrame:
    """Return the records whose event time is within tolerance of their arrival time, excluding heartbeats."""
    return log.where(~(_is_heartbeat(log) | is_late() | is_early()))


def filter_late_or_early(log: DataFrame) -> DataFrame:
    """Return the records outside the arrival tolerance, with `reason` set to 'late' or 'early'."""
    reason = first_matching_rule({"late": is_late(), "early": is_early()})
    return log.withColumn("reason", reason).where(isnotnull("reason"))


def with_watermark(events: DataFrame, lead: timedelta = timedelta(0)) -> DataFrame:
    """Apply a watermark that never drops on-time events. `lead` is how far their `ts` was shifted forward."""
    return events.withWatermark(
        "ts", f"{to_micros(WATERMARK_DELAY + lead)} microseconds"
    )


def with_heartbeats(
    events: DataFrame, log: DataFrame, lead: timedelta = timedelta(0)
) -> DataFrame:
    """Like `with_watermark`, but heartbeats in the source `log` also advance the watermark.

    Each heartbeat becomes two rows with only `ts` set: one advances the watermark, and the other falls
    just behind it so that the job can tell up to when its events are final. Filter `events` first: Spark
    would push a downstream filter below the watermark, where it would drop the heartbeats.
    """
    timestamps = array(
        shift_timestamp("ts", lead), shift_timestamp("ts", -WATERMARK_DELAY - SECOND)
    )
    heartbeats = log.where(_is_heartbeat(log)).select(explode(timestamps).alias("ts"))
    return with_watermark(
        events.unionByName(heartbeats, allowMissingColumns=True), lead
    )


def buffer_until_watermark(events: DataFrame) -> DataFrame:
    """Buffer watermarked events until all earlier events have arrived, then emit each one once.

    In append mode, a group is emitted when the watermark passes its event time. Unlike `dropDuplicates`,
    grouping combines duplicates before the shuffle, so a heavily duplicated event does not cause skew.
    """
    return events.groupBy(events.columns).count().drop("count")
