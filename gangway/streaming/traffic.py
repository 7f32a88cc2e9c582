"""Streaming jobs on page requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnotnull,
    lit,
    max_by,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from gangway.functions.clock import shift_timestamp
from gangway.operators import audiences, logins, visits
from gangway.sources.folders import Folder
from gangway.sources.store import AppendTable
from gangway.streaming.arrivals import (
    buffer_until_watermark,
    filter_on_time,
    with_heartbeats,
)
from gangway.streaming.job import StreamJob, drain_if_stored
from gangway.streaming.memory import with_previous_value
from gangway.streaming.settling import (
    FinalizedBatch,
    BufferedStreamJob,
    tag_for_buffering,
)

_DECISION_SCHEMA = "request_id long, client_id long, ts timestamp, page string, signed_in boolean, uid string, decision string"
_PAGE_LOAD_SCHEMA = "request_id long, client_id long, ts timestamp, page string"
_LOGIN_SCHEMA = "auth_id long, client_id long, ts timestamp, action string, uid string"
_BURST_SCHEMA = "first_request_id long, client_id long, first_ts timestamp, last_request_id long, last_ts timestamp, requests long"
_TRAFFIC_SCHEMA = "window_start timestamp, destination string, views long, viewers long"


class GateStream(BufferedStreamJob):
    """Appends an authorization decision for each page load to `decisions`.

    Each batch of finalized events is aggregated to one row per browser in `browsers`. A downstream query
    streams from that table, looks up each browser's previous login state in the state store, and
    authorizes the batch's requests.
    """

    logs = ("page_requests", "auth_events")

    def __init__(self, folder: Folder, interval: str | None = None):
        super().__init__(folder, interval)
        self.decisions = AppendTable(folder / "decisions", _DECISION_SCHEMA)
        self.browsers = AppendTable(
            folder / "browsers",
            f"client_id long, batch long, value struct<{_LOGIN_SCHEMA}>",
        )

    def start(
        self, requests: DataFrame, auth_events: DataFrame
    ) -> list[StreamingQuery]:
        return [
            self._start_settling(
                tag_for_buffering(
                    "load", logins.parse_page_loads(filter_on_time(requests)), requests
                ),
                tag_for_buffering(
                    "change",
                    logins.filter_login_changes(filter_on_time(auth_events)),
                    auth_events,
                ),
            ),
            self._set_aside("requests", requests),
            self._set_aside("auth_events", auth_events),
            *self._live_followers(),
        ]

    def settle(self, batch: FinalizedBatch) -> None:
        latest_change = max_by("change", struct("change.ts", "change.auth_id")).alias(
            "value"
        )
        by_browser = batch.released.groupBy(
            coalesce("load.client_id", "change.client_id").alias("client_id")
        )
        self.browsers.append(
            by_browser.agg(
                latest_change, lit(batch.batch_id).cast("long").alias("batch")
            ),
            batch.batch_id,
        )

    def _start_followers(self) -> list[StreamingQuery]:
        return [
            self._for_each_batch(
                "decisions",
                with_previous_value(self.browsers.stream(), "client_id"),
                self._decide,
            )
        ]

    def _decide(self, login_states: DataFrame, batch_id: int) -> None:
        login_state_table = AppendTable(
            self.folder / "standing_logins",
            f"batch long, previous struct<{_LOGIN_SCHEMA}>",
        )
        drain_if_stored(login_states, batch_id, login_state_table)
        login_states = login_state_table.append(login_states, batch_id)
        upstream_batch_ids = [
            row.batch for row in login_states.select("batch").distinct().collect()
        ]
        events = self._settled_in(
            upstream_batch_ids,
            f"load struct<{_PAGE_LOAD_SCHEMA}>, change struct<{_LOGIN_SCHEMA}>",
        )
        login_changes = (
            login_states.select("previous")
            .union(events.select("change"))
            .dropna()
            .select("previous.*")
        )
        self.decisions.append(
            logins.authorize_page_loads(
                events.where("load IS NOT NULL").select("load.*"), login_changes
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.decisions.read()


class DebounceStream(BufferedStreamJob):
    """Writes each burst of requests to `bursts`, setting `is_over` once no on-time request can extend it.

    Each batch runs the sliced batch operator over its finalized requests and the bursts left open by
    the previous batch. A browser has at most one open burst.
    """

    logs = ("page_requests",)

    def __init__(
        self,
        folder: Folder,
        interval: str | None = None,
        wait: timedelta = visits.DEBOUNCE_WAIT,
    ):
        super().__init__(folder, interval)
        self.wait = wait
        self.bursts = AppendTable(
            folder / "bursts", f"{_BURST_SCHEMA}, is_over boolean", ["is_over"]
        )

    def start(self, requests: DataFrame) -> list[StreamingQuery]:
        hits = (
            filter_on_time(requests)
            .where(isnotnull("client_id"))
            .select("client_id", "ts", "request_id")
        )
        return [self._start_settling(tag_for_buffering("hit", hits, requests))]

    def settle(self, batch: FinalizedBatch) -> None:
        previous_bursts = self.bursts.read_versions(
            self.bursts.versions(before=batch.batch_id)[-1:]
        )
        partial_bursts = visits.to_bursts(batch.new("hit")).unionByName(
            previous_bursts.where("NOT is_over").drop("is_over")
        )
        is_over = shift_timestamp("last_ts", self.wait) <= batch.until
        self.bursts.append(
            visits.merge_bursts(partial_bursts, self.wait).withColumn(
                "is_over", is_over
            ),
            batch.batch_id,
        )

    def result(self) -> DataFrame:
        return self.bursts.read().where("is_over").drop("is_over")


class DestinationTrafficStream(StreamJob):
    """Appends exact view and viewer counts per destination to `traffic` as each one-hour sliding window closes."""

    logs = ("page_requests",)
    has_watermark = holds_back = True

    def __init__(
        self, folder: Folder, menu_entries: DataFrame, interval: str | None = None
    ):
        super().__init__(folder, interval)
        self.menu_entries = menu_entries

    def start(self, requests: DataFrame) -> list[StreamingQuery]:
        views = audiences.destination_views(filter_on_time(requests), self.menu_entries)
        # Streaming does not support distinct counts, so aggregate per browser first. This also
        # distributes the state of a popular destination across all tasks.
        counts = (
            buffer_until_watermark(with_heartbeats(views, requests))
            .groupBy(window("ts", "1 hour", "15 minutes"), "destination", "client_id")
            .agg(count("request_id").alias("views"))
            .groupBy("window", "destination")
            .agg(F.sum("views").alias("views"), count("client_id").alias("viewers"))
            .where("views > 0")
            .selectExpr(
                "window.start AS window_start", "destination", "views", "viewers"
            )
        )
        return [self._append_to("traffic", counts)]

    def result(self) -> DataFrame:
        return self._appended("traffic", _TRAFFIC_SCHEMA)
