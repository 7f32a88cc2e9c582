"""Streaming jobs for passenger forms and payments. Payment attempts are the output of `payments.mask_and_validate`."""

from datetime import timedelta
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, when, window
from pyspark.sql.streaming import StreamingQuery

from gangway.functions.clock import shift_timestamp
from gangway.operators import bookings, payments
from gangway.primitives.joins import lookup_join
from gangway.schemas import SELECTION_FIELDS
from gangway.session import CARD_SECRET_SETTING, derive_card_key
from gangway.sources.folders import Folder
from gangway.sources.store import AppendTable, UpsertTable, with_verdict
from gangway.streaming.arrivals import filter_on_time, with_watermark
from gangway.streaming.inbox import Inbox
from gangway.streaming.job import StreamJob
from gangway.streaming.memory import deduplicate_stream
from gangway.streaming.settling import (
    FinalizedBatch,
    BufferedStreamJob,
    tag_for_buffering,
)

FORM_TIMEOUT = timedelta(hours=2)

_SELECTION_SCHEMA = ", ".join(f"{field} string" for field in SELECTION_FIELDS)
_BOOKING_SCHEMA = f"form_id long, uid string, ts timestamp, status string, email string, {_SELECTION_SCHEMA}"
_REMINDER_SCHEMA = "form_id long, uid string, due_at timestamp, outcome string"
_ALERT_SCHEMA = "payment_id long, uid string, ts timestamp, attempts long, cards long"
_OUTCOME_SCHEMA = "hour_start timestamp, status string, brand string, attempts long"


def with_recent_url(forms: DataFrame, page_loads: DataFrame) -> DataFrame:
    """Join each form to its page load, adding `loaded_at` and, if submitted within `FORM_TIMEOUT`, the `url`."""
    within_timeout = col("ts").between(
        col("loaded_at"), shift_timestamp("loaded_at", FORM_TIMEOUT)
    )
    forms = lookup_join(
        forms, page_loads.withColumnRenamed("ts", "loaded_at"), "request_id"
    )
    return forms.withColumn("url", when(within_timeout, col("url")))


class BookingStream(BufferedStreamJob):
    """Appends accepted and quarantined forms to `bookings`, and the accepted forms' patches to `booking_writes`.

    A form's selection is only used if the form was submitted within `FORM_TIMEOUT` of its page load.
    """

    logs = ("passenger_forms", "page_requests")
    memory = FORM_TIMEOUT

    def __init__(
        self, folder: Folder, accounts: DataFrame, interval: str | None = None
    ):
        super().__init__(folder, interval)
        self.accounts = accounts

    def start(self, forms: DataFrame, requests: DataFrame) -> list[StreamingQuery]:
        page_loads = bookings.filter_requests_with_query(
            filter_on_time(requests)
        ).select("request_id", "ts", "url")
        return [
            self._start_settling(
                tag_for_buffering("form", filter_on_time(forms), forms),
                tag_for_buffering("load", page_loads, requests),
            ),
            self._set_aside("forms", forms),
        ]

    def settle(self, batch: FinalizedBatch) -> None:
        forms = with_recent_url(batch.new("form"), batch.recent("load"))
        validated_df = with_verdict(
            bookings.validate_bookings(forms, self.accounts), col("status") == "booked"
        )

        stored_df = AppendTable(
            self.folder / "bookings", validated_df.schema, ["verdict"]
        ).append(validated_df, batch.batch_id)
        patches = bookings.build_booking_patches(stored_df)
        AppendTable(self.folder / "booking_writes", patches.schema).append(
            patches, batch.batch_id
        )

    def result(self) -> DataFrame:
        return AppendTable(self.folder / "bookings", _BOOKING_SCHEMA).read()


class AbandonedCartStream(BufferedStreamJob):
    """Appends to `reminders` when a cart's payment timeout expires without an accepted payment."""

    logs = ("passenger_forms", "payment_attempts")
    memory = payments.PAYMENT_TIMEOUT

    def __init__(self, folder: Folder, interval: str | None = None):
        super().__init__(folder, interval)
        self.reminders = AppendTable(folder / "reminders", _REMINDER_SCHEMA)

    def start(self, forms: DataFrame, attempts: DataFrame) -> list[StreamingQuery]:
        carts = tag_for_buffering(
            "cart",
            payments.get_submitted_carts(filter_on_time(forms)),
            forms,
            extra=payments.PAYMENT_TIMEOUT,
        )
        outcomes = filter_on_time(attempts).select("payment_id", "uid", "ts", "status")
        return [
            self._start_settling(
                carts, tag_for_buffering("outcome", outcomes, attempts)
            )
        ]

    def settle(self, batch: FinalizedBatch) -> None:
        unpaid_carts = payments.abandoned_carts(
            batch.new("cart"), batch.recent("outcome")
        ).where("outcome != 'paid'")
        self.reminders.append(
            unpaid_carts.withColumn(
                "due_at", shift_timestamp("ts", payments.PAYMENT_TIMEOUT)
            ),
            batch.batch_id,
        )

    def result(self) -> DataFrame:
        return self.reminders.read()


class CardTestingStream(BufferedStreamJob):
    """Appends to `alerts`. Cards are identified by fingerprint, so the card secret must not change between runs."""

    logs = ("payment_attempts",)
    memory = payments.CARD_TESTING_WINDOW

    def __init__(self, folder: Folder, interval: str | None = None):
        super().__init__(folder, interval)
        self.alerts = AppendTable(folder / "alerts", _ALERT_SCHEMA)

    def inbox(self, log_name: str) -> Inbox:
        self._require_same_secret()
        return Inbox(self.folder / "inbox", log_name, fingerprints=True)

    def start(self, attempts: DataFrame) -> list[StreamingQuery]:
        card_attempts = (
            filter_on_time(attempts)
            .where(isnotnull("card"))
            .select("payment_id", "uid", "ts", "card")
        )
        return [self._start_settling(tag_for_buffering("use", card_attempts, attempts))]

    def _require_same_secret(self) -> None:
        marker_folder = self.folder / "secret_marks"
        secret_hash = sha256(
            f"mark:{derive_card_key(self.folder.spark)}".encode()
        ).hexdigest()
        if set(marker_folder.names()) - {secret_hash}:
            raise ValueError(
                f"set {CARD_SECRET_SETTING} to the value that this job was first started with"
            )
        (marker_folder / secret_hash).create()

    def settle(self, batch: FinalizedBatch) -> None:
        alerts = payments.card_testing_alerts(batch.recent("use"))
        self.alerts.append(
            alerts.join(batch.new("use"), "payment_id", "left_semi"), batch.batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class PaymentOutcomeStream(StreamJob):
    """Upserts payment attempt counts per hour, status and card brand into `outcomes`."""

    logs = ("payment_attempts",)
    has_watermark = True

    def __init__(self, folder: Folder, interval: str | None = None):
        super().__init__(folder, interval)
        self.outcomes = UpsertTable(
            folder / "outcomes", _OUTCOME_SCHEMA, ["hour_start", "status", "brand"]
        )

    def start(self, attempts: DataFrame) -> list[StreamingQuery]:
        on_time_attempts = filter_on_time(attempts).select(
            "payment_id", "ts", "status", "brand"
        )
        counts = (
            deduplicate_stream(with_watermark(on_time_attempts), ["payment_id", "ts"])
            .groupBy(window("ts", "1 hour"), "status", "brand")
            .agg(count("*").alias("attempts"))
            .withColumn("hour_start", col("window.start"))
        )
        return [self._upsert_into("outcomes", counts, self.outcomes)]

    def result(self) -> DataFrame:
        return self.outcomes.read()
