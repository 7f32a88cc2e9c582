"""Streaming job for contact messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gangway.operators import support
from gangway.sources.folders import Folder
from gangway.sources.store import AppendTable, with_verdict
from gangway.streaming.arrivals import filter_on_time
from gangway.streaming.job import StreamJob, drain_if_stored
from gangway.streaming.memory import keep_first_arrivals

_CONTACT_SCHEMA = "message_id string, uid string, ts timestamp, email string, message string, contact_key string, verdict string"


class MessageStream(StreamJob):
    """Appends messages to `contacts`, quarantining those from unknown senders.

    The deduplication state is never evicted by a watermark, so each message ID is appended only once,
    no matter how much later it is redelivered.
    """

    logs = ("contact_messages",)

    def __init__(
        self, folder: Folder, accounts: DataFrame, interval: str | None = None
    ):
        super().__init__(folder, interval)
        self.accounts = accounts

    def start(self, messages: DataFrame) -> list[StreamingQuery]:
        new_messages = keep_first_arrivals(filter_on_time(messages), "message_id")
        return [
            self._for_each_batch("contacts", new_messages, self._append, mode="update"),
            self._set_aside("messages", messages),
        ]

    def _append(self, messages: DataFrame, batch_id: int) -> None:
        staging_table = AppendTable(self.folder / "arrived", messages.schema)
        drain_if_stored(messages, batch_id, staging_table)
        enriched = support.append_messages(
            staging_table.append(messages, batch_id), self.accounts
        )
        validated = with_verdict(enriched, col("status") == "appended")
        AppendTable(self.folder / "contacts", validated.schema, ["verdict"]).append(
            validated, batch_id
        )

    def result(self) -> DataFrame:
        return (
            AppendTable(self.folder / "contacts", _CONTACT_SCHEMA)
            .read()
            .where("verdict = 'accepted'")
            .drop("verdict")
        )
