"""Backfill a streaming job by replaying historical logs as if they were arriving live.

Use this to catch a job up before it goes live, or to rebuild its tables after a rule change. Each
entry point returns its job's final output table. Rerunning with the same `output_dir` resumes with
the undelivered rows, whether the backfill was interrupted or the logs have grown. Rows that are too
late for the job to process raise an error instead of being dropped.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, unix_micros

from gangway.session import CARD_SECRET_SETTING, has_card_secret, get_shuffle_partitions
from gangway.sources.folders import resolve_output_folder
from gangway.sources.tables import read_table, read_tables
from gangway.streaming.checkout import (
    AbandonedCartStream,
    BookingStream,
    CardTestingStream,
    PaymentOutcomeStream,
)
from gangway.streaming.inbox import END_OF_INPUT, Inbox
from gangway.streaming.job import StreamJob
from gangway.streaming.live_checkout import CheckoutStream, SignupStream
from gangway.streaming.profiles import CartTotalStream, ProfileStream
from gangway.streaming.support import MessageStream
from gangway.streaming.traffic import (
    DebounceStream,
    DestinationTrafficStream,
    GateStream,
)

MIN_DELIVERIES = 3

# An entire delivery may be held in state at once, so its size scales with the number of state partitions.
_ROWS_PER_STATE_PARTITION = 1_000_000
# No-data micro-batches only advance the watermark, which is wasted work while more deliveries are pending.
_DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


class TooLate(RuntimeError):
    """Raised when a log has new rows with arrival times in a range the job already considers complete."""


def _compute_delivery_bounds(arrival_dfs: Sequence[DataFrame]) -> list[int]:
    """Return the arrival-time boundaries, in microseconds, that split the logs into roughly equal deliveries."""
    arrival_times = (
        reduce(DataFrame.union, arrival_dfs)
        .toDF("at")
        .select(unix_micros("at").alias("at"))
    )
    rows_per_delivery = _ROWS_PER_STATE_PARTITION * get_shuffle_partitions(
        arrival_times.sparkSession
    )
    num_deliveries = max(
        MIN_DELIVERIES, ceil(arrival_times.count() / rows_per_delivery)
    )
    quantiles = arrival_times.approxQuantile(
        "at", [n / num_deliveries for n in range(num_deliveries)], 0.05 / num_deliveries
    )
    return sorted(set(map(int, quantiles[1:])))


def _get_pending_rows(job: StreamJob, inbox: Inbox, input_dir: str) -> DataFrame:
    """Return the log rows not yet delivered to the job, raising `TooLate` if any are too late."""
    pending_df = inbox.undelivered(read_table(job.folder.spark, input_dir, inbox.log))
    latest_arrival = inbox.latest_arrival() if job.has_watermark else None
    if (
        latest_arrival is not None
        and not pending_df.where(unix_micros(inbox.arrival) < latest_arrival).isEmpty()
    ):
        raise TooLate(
            f"{inbox.log} has new rows, but the job in {job.folder.path} is closed or past their time"
        )
    return pending_df


def backfill(job: StreamJob, input_dir: str, close: bool = True) -> DataFrame:
    """Replay the logs in `input_dir` through the job's `inbox` folder and return the job's result.

    The job must not have a trigger interval. If it buffers results, `close` marks the input as complete,
    which flushes them and permanently closes the job. Otherwise it can resume with a later backfill or with
    live deliveries to the same inbox. Each log is copied in one pass, regardless of the number of deliveries.
    """
    pending_by_inbox = {
        inbox: _get_pending_rows(job, inbox, input_dir)
        for inbox in map(job.inbox, job.logs)
    }
    bounds = _compute_delivery_bounds(
        [df.select(inbox.arrival) for inbox, df in pending_by_inbox.items()]
    )
    complete_until = END_OF_INPUT if close and job.holds_back else None

    publishers = []
    for inbox, df in pending_by_inbox.items():
        earlier_bounds = F.filter(
            lit(bounds).cast("array<long>"),
            lambda bound: bound < unix_micros(inbox.arrival),
        )
        publishers.append(inbox.stage(df, size(earlier_bounds), complete_until))
    for delivery_index in range(len(bounds) + 1):
        for publish in publishers:
            publish(delivery_index)
        job.run(
            *[inbox.stream() for inbox in pending_by_inbox],
            settings=_DISABLE_NO_DATA_BATCHES if delivery_index < len(bounds) else {},
        )
    return job.result()


def stream_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the profile table from a stream of writes that may arrive out of order.

    The result matches `replay_writes`, plus each profile's `last_seq`. Late writes are never dropped.
    """
    return backfill(
        ProfileStream(resolve_output_folder(spark, output_dir) / "stream_profiles"),
        input_dir,
    )


def stream_cart_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain booking, passenger and value totals for each sailing from a stream of writes.

    Returns one row per destination and start date with a booking. A rebooking moves the customer between rows.
    """
    return backfill(
        CartTotalStream(
            resolve_output_folder(spark, output_dir) / "stream_cart_totals"
        ),
        input_dir,
    )


def stream_gate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Authorize streamed requests against login state, waiting for delayed login events.

    Returns one final decision per on-time request, as in `gate_requests`.
    """
    return backfill(
        GateStream(resolve_output_folder(spark, output_dir) / "stream_gate"), input_dir
    )


def stream_debounce(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each burst of streamed requests as soon as no further request can extend it.

    Returns one row per burst of on-time requests, as in `debounce_requests`.
    """
    return backfill(
        DebounceStream(resolve_output_folder(spark, output_dir) / "stream_debounce"),
        input_dir,
    )


def stream_destination_traffic(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count views and distinct viewers per destination in one-hour windows that slide every 15 minutes.

    Returns one row per window and destination with an on-time view. Both counts are exact.
    """
    folder = resolve_output_folder(spark, output_dir) / "stream_destination_traffic"
    return backfill(
        DestinationTrafficStream(folder, read_table(spark, input_dir, "menu_entries")),
        input_dir,
    )


def stream_bookings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create bookings by joining streamed forms to the page loads that contain their selections.

    Returns one row per on-time form, validated as in `take_bookings`. The page load may be up to two hours older.
    """
    folder = resolve_output_folder(spark, output_dir) / "stream_bookings"
    return backfill(
        BookingStream(folder, read_table(spark, input_dir, "accounts")), input_dir
    )


def stream_abandoned_carts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate reminders for streamed forms that remain unpaid for an hour.

    Returns one row per unpaid on-time form, written only once an on-time payment can no longer arrive.
    """
    return backfill(
        AbandonedCartStream(
            resolve_output_folder(spark, output_dir) / "stream_abandoned_carts"
        ),
        input_dir,
    )


def stream_card_testing(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag streamed payment attempts from accounts that try many cards in a short time.

    Returns one row per flagged on-time attempt, as in `card_testing_alerts`, written once its counts are final.
    Fingerprints are only stable across sessions with a configured card secret, so `output_dir` requires one.
    """
    if output_dir and not has_card_secret(spark):
        raise ValueError(
            f"set {CARD_SECRET_SETTING}, or this job could not tell cards apart after a restart"
        )
    return backfill(
        CardTestingStream(
            resolve_output_folder(spark, output_dir) / "stream_card_testing"
        ),
        input_dir,
    )


def stream_payment_outcomes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count streamed payment attempts per hour, status and card brand.

    The current hour is updated incrementally, so a spike in rejections is visible as it happens.
    """
    return backfill(
        PaymentOutcomeStream(
            resolve_output_folder(spark, output_dir) / "stream_payment_outcomes"
        ),
        input_dir,
    )


def stream_messages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate streamed contact messages and append them to the contact table.

    Returns one row per message id from a known sender, keeping the first on-time delivery.
    """
    folder = resolve_output_folder(spark, output_dir) / "stream_messages"
    return backfill(
        MessageStream(folder, read_table(spark, input_dir, "accounts")), input_dir
    )


def stream_signups(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create accounts from streamed signups, assigning each email to the first signup that requests it.

    Returns one row per signup, from its first delivery: 'malformed_email', 'email_taken' or 'created'.
    Signups are ordered by arrival time rather than browser time, and late signups are never dropped.
    """
    folder = resolve_output_folder(spark, output_dir) / "stream_signups"
    return backfill(
        SignupStream(folder, read_table(spark, input_dir, "accounts")), input_dir
    )


def stream_checkout(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge signups, bookings, cards and confirmation numbers into the stored profiles as they arrive.

    Returns one row per profile, as in `run_checkout`. Signups are validated as in `stream_signups` and
    forms as in `stream_bookings`. A new account can book as soon as its signup has arrived.
    """
    profile_writes, accounts = read_tables(
        spark, input_dir, "profile_writes", "accounts"
    )
    return backfill(
        CheckoutStream(
            resolve_output_folder(spark, output_dir) / "stream_checkout",
            profile_writes,
            accounts,
        ),
        input_dir,
    )
