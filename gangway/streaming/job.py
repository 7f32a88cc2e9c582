"""Base class for streaming jobs, providing a folder for checkpoints and tables, and common sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gangway.session import overriding, get_stream_settings
from gangway.sources.folders import Folder
from gangway.sources.store import Table, UpsertTable
from gangway.streaming.arrivals import filter_late_or_early
from gangway.streaming.inbox import Inbox

BatchHandler = Callable[[DataFrame, int], None]


def drain_if_stored(batch_df: DataFrame, batch_id: int, table: Table) -> None:
    """Consume a replayed batch that is already in `table`. Spark only commits a batch's state if it is consumed."""
    if table.has(batch_id):
        batch_df.write.format("noop").mode("append").save()


def _await_all(queries: list[StreamingQuery]) -> None:
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


class StreamJob(ABC):
    """A job made up of one or more streaming queries over the logs named in `logs`.

    Table writes are versioned by micro-batch id, so they are idempotent when Spark replays a batch
    after a failure. With a trigger `interval` such as '1 minute', the job runs continuously. Without
    one, it stops after processing the available data and resumes from its checkpoint on the next run.
    """

    logs: tuple[str, ...]
    # Whether the job uses a watermark, which would drop rows that arrive out of order.
    has_watermark = False
    # Whether the job buffers results. It flushes the last of them only at end of input, then accepts no more data.
    holds_back = False

    def __init__(self, folder: Folder, interval: str | None = None):
        self.folder = folder
        self._is_live = interval is not None
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries, given one streaming DataFrame per log."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def inbox(self, log_name: str) -> Inbox:
        """Return the inbox for file-based deliveries of the given log."""
        return Inbox(self.folder / "inbox", log_name)

    def run(
        self, *streams: DataFrame, settings: Mapping[str, str] | None = None
    ) -> None:
        """Start the job with optional Spark `settings` and await termination. If one query fails, all are stopped."""
        with overriding(self.folder.spark, settings or {}):
            queries = self.start(*streams)
        _await_all(queries)
        if not self._is_live:
            _await_all(self._start_followers())

    def _start_followers(self) -> list[StreamingQuery]:
        """Start the downstream queries that read this job's output. In a backfill, they run after the upstream ones."""
        return []

    def _live_followers(self) -> list[StreamingQuery]:
        return self._start_followers() if self._is_live else []

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint = self.folder / "checkpoints" / name
        with overriding(self.folder.spark, get_stream_settings(self.folder.spark)):
            return (
                writer.option("checkpointLocation", checkpoint.path)
                .trigger(**self._trigger)
                .start()
            )

    def _append_to(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append a stream to the Parquet folder `name`."""
        return self._start(
            name,
            df.writeStream.format("parquet").option("path", (self.folder / name).path),
        )

    def _appended(self, name: str, schema: str) -> DataFrame:
        """Read the rows that `_append_to` has committed so far."""
        return (self.folder / name).create().read(schema)

    def _set_aside(self, name: str, log: DataFrame) -> StreamingQuery:
        """Quarantine a log's late and early rows in the folder `untimely_<name>`."""
        return self._append_to(f"untimely_{name}", filter_late_or_early(log))

    def _for_each_batch(
        self, name: str, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        return self._start(name, df.writeStream.outputMode(mode).foreachBatch(handler))

    def _upsert_into(
        self, name: str, aggregated_df: DataFrame, table: UpsertTable
    ) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregation into `table`."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            drain_if_stored(batch_df, batch_id, table)
            table.upsert(batch_df, batch_id)

        return self._for_each_batch(name, aggregated_df, upsert_batch, mode="update")
