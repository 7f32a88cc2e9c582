"""Streaming jobs whose results depend on event order and are never updated once written.

Each event is buffered in the state store until the watermark passes it. By then all earlier events
have arrived too, so the event is finalized. Each micro-batch then runs a regular batch operator over
the newly finalized events.

The state is keyed by event. Keying it by browser or account, or using a stream-stream join on either,
would send all rows of a hot key through one task. The batch operators split such keys, and reusing
them also keeps each rule defined in one place.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, timestamp_micros, when
from pyspark.sql.streaming import StreamingQuery

from gangway.functions.clock import shift_timestamp
from gangway.streaming.arrivals import buffer_until_watermark, with_heartbeats
from gangway.streaming.job import StreamJob, drain_if_stored
from gangway.streaming.memory import RecentRows


def tag_for_buffering(
    kind: str, events: DataFrame, source_log: DataFrame, extra: timedelta = timedelta(0)
) -> DataFrame:
    """Tag on-time `events` from `source_log` with `kind`, to be finalized `extra` after their event time."""
    tagged = events.select(
        shift_timestamp("ts", extra).alias("ts"), struct(events.columns).alias(kind)
    )
    return with_heartbeats(tagged, source_log, lead=extra)


def _select_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.where(isnotnull(kind)).select(f"{kind}.*")


@dataclass(frozen=True)
class FinalizedBatch:
    """The events that a micro-batch processes, deduplicated and complete up to `until`."""

    batch_id: int
    until: Column
    released: DataFrame
    remembered: DataFrame

    def new(self, kind: str) -> DataFrame:
        """Return the events finalized in this batch. Each event is finalized in exactly one batch."""
        return _select_kind(self.released, kind)

    def recent(self, kind: str) -> DataFrame:
        """Return the new events, plus those finalized within the job's `memory` window before the first of them."""
        return _select_kind(self.remembered, kind)


class BufferedStreamJob(StreamJob):
    """Base class for jobs that write their results in `settle`. Each batch appends its events to the `settled` table."""

    has_watermark = holds_back = True
    memory = timedelta(0)

    @abstractmethod
    def settle(self, batch: FinalizedBatch) -> None:
        """Write the results that have become final."""

    def _start_settling(self, *tagged_streams: DataFrame) -> StreamingQuery:
        """Start the query on outputs of `tag_for_buffering`. The watermark follows the slowest source log."""
        events = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_streams,
        )
        return self._for_each_batch(
            "settled", buffer_until_watermark(events), self._advance
        )

    def _settled_in(self, batch_ids: Sequence[int], schema: str) -> DataFrame:
        """Read the events finalized in the given batches, with one struct column per kind."""
        return RecentRows(self.folder / "settled", schema, "ts").table.read_versions(
            batch_ids
        )

    def _advance(self, finalized: DataFrame, batch_id: int) -> None:
        event_history = RecentRows(self.folder / "settled", finalized.schema, "ts")
        drain_if_stored(finalized, batch_id, event_history.table)
        is_event = reduce(or_, map(isnotnull, finalized.drop("ts").columns))
        finalized, start_micros, end_micros = event_history.append(
            finalized, batch_id, looks_back=when(is_event, col("ts"))
        )
        if end_micros is not None:
            recent_events = (
                event_history.since(start_micros, self.memory, batch_id)
                if self.memory
                else finalized
            )
            self.settle(
                FinalizedBatch(
                    batch_id,
                    timestamp_micros(lit(end_micros)),
                    finalized,
                    recent_events,
                )
            )
