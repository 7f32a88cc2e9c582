"""Micro-batch tests for the streaming jobs: buffering, watermark-based emission and restart recovery."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gangway import session
from gangway.session import CARD_SECRET_SETTING, overriding
from gangway.streaming import backfill
from gangway.streaming.checkout import (
    AbandonedCartStream,
    BookingStream,
    CardTestingStream,
    PaymentOutcomeStream,
)
from gangway.streaming.inbox import END_OF_INPUT, Inbox
from gangway.streaming.live_checkout import CheckoutStream
from gangway.streaming.profiles import CartTotalStream, ProfileStream
from gangway.streaming.support import MessageStream
from gangway.streaming.traffic import DebounceStream, GateStream
from tests.builders import (
    BOOKING_LINK,
    account,
    at,
    attempt,
    auth_event,
    booking_write,
    form,
    message,
    request,
    signup_delivery,
    table,
    visa,
    write,
    write_site_tables,
)
from tests.comparison import (
    assert_same_rows,
    run_sql_definition,
    to_mapping,
    read_folder_text,
    to_sorted_tuples,
)
from tests.odd_site import generate_edge_case_tables


def feed_and_restart_job(job, complete_until=None, **rows_by_log):
    """Deliver rows and an optional heartbeat, restart the job, and return its result once it has caught up."""
    inboxes = {log: job.inbox(log) for log in job.logs}
    for log, inbox in inboxes.items():
        if complete_until or log in rows_by_log:
            inbox.deliver(
                table(job.folder.spark, log, rows_by_log.get(log, [])),
                complete_until=complete_until,
            )
    job.run(*[inbox.stream() for inbox in inboxes.values()])
    return job.result()


def read_table(job, name: str):
    return job.folder.spark.read.parquet((job.folder / name).path)


def test_late_writes_do_not_overwrite_newer_values_or_restore_cleared_fields(folder):
    job = ProfileStream(folder)
    columns = ("last_seq", "first_name", "email", "destination")
    first_batch = [
        write(1, email="old"),
        write(5, destination="Reef"),
        write(9, uid=""),
    ]
    assert to_sorted_tuples(
        feed_and_restart_job(job, profile_writes=first_batch), *columns
    ) == [(5, None, "old", "Reef")]
    late_reset = [write(3, op="set", first_name="Ada")]
    assert to_sorted_tuples(
        feed_and_restart_job(job, profile_writes=late_reset), *columns
    ) == [(5, "Ada", None, "Reef")]
    last_batch = [write(2, email="late"), write(4, destination="Isle"), *first_batch]
    assert to_sorted_tuples(
        feed_and_restart_job(job, profile_writes=last_batch), *columns
    ) == [(5, "Ada", None, "Reef")]
    assert to_sorted_tuples(read_table(job, "quarantined_writes"), "seq", "reason") == [
        (9, "empty_uid")
    ]


def test_cart_totals_reflect_rebookings_and_resets(folder):
    job = CartTotalStream(folder)
    rebookings = [
        write(3, "a", destination="Reef"),
        booking_write(2, "b"),
        booking_write(4, "c", destination=None),
    ]
    for writes, expected_totals in [
        ([booking_write(1, "a"), booking_write(2, "b")], {"Isle": 2}),
        (rebookings, {"Isle": 1, "Reef": 1, None: 1}),
        ([write(5, "b", op="set"), write(6, "c", op="set")], {"Reef": 1}),
    ]:
        assert (
            to_mapping(
                feed_and_restart_job(job, profile_writes=writes),
                "destination",
                "bookings",
            )
            == expected_totals
        )


def test_authorization_waits_for_lagging_auth_events_and_never_expires_login_state(
    folder,
):
    job = GateStream(folder)
    requests = [
        request(1),
        request(2, received_at=at(minutes=11)),
        request(3, ts=at(hours=5), client_id=2),
    ]
    assert feed_and_restart_job(job, page_requests=requests).isEmpty()
    decisions = feed_and_restart_job(
        job,
        at(hours=6),
        auth_events=[auth_event(1, "sign_in", received_at=at(minutes=10))],
    )
    assert to_mapping(decisions, "request_id", "decision") == {
        1: "allowed",
        3: "redirected",
    }
    decisions = feed_and_restart_job(
        job, END_OF_INPUT, page_requests=[request(4, ts=at(days=400))]
    )
    assert to_mapping(decisions, "request_id", "uid") == {1: "u1", 3: None, 4: "u1"}
    assert to_sorted_tuples(
        read_table(job, "untimely_requests"), "request_id", "reason"
    ) == [(2, "late")]


def test_request_at_lateness_limit_still_merges_two_bursts(folder):
    job = DebounceStream(folder)
    bridge_ts = at(milliseconds=200)
    tolerance = timedelta(minutes=10)
    early_request = request(
        9, ts=bridge_ts + 2 * tolerance, client_id=2, received_at=bridge_ts + tolerance
    )
    assert feed_and_restart_job(
        job,
        page_requests=[request(1), request(3, ts=at(milliseconds=400)), early_request],
    ).isEmpty()
    delayed_request = request(2, ts=bridge_ts, received_at=bridge_ts + tolerance)
    bursts = feed_and_restart_job(
        job, at(hours=1), page_requests=[delayed_request, early_request]
    )
    assert to_sorted_tuples(
        bursts, "first_request_id", "last_request_id", "requests"
    ) == [(1, 3, 3), (9, 9, 1)]


def test_selection_expires_after_two_hours(spark, folder):
    job = BookingStream(folder, table(spark, "accounts", [account("u1")]))
    late_form = form(1, received_at=at(minutes=11))
    feed_and_restart_job(
        job,
        at(minutes=30),
        page_requests=[request(1, BOOKING_LINK)],
        passenger_forms=[late_form],
    )
    feed_and_restart_job(
        job, at(minutes=110), page_requests=[request(2, BOOKING_LINK, at(minutes=80))]
    )
    forms = [form(2, at(hours=2)), form(3, at(hours=2, microseconds=1))]
    statuses = to_mapping(
        feed_and_restart_job(job, END_OF_INPUT, passenger_forms=forms),
        "form_id",
        "status",
    )
    assert statuses == {2: "booked", 3: "incomplete_selection"}
    assert to_mapping(
        read_table(job, "booking_writes"), "source_id", "patch.passenger_one.city"
    ) == {2: "Porton"}
    assert to_sorted_tuples(read_table(job, "untimely_forms"), "form_id") == [(1,)]


def test_payment_received_after_deadline_can_still_suppress_reminder(folder):
    job = AbandonedCartStream(folder)
    forms = [form(1), form(2, uid="u2"), form(3, uid="u3")]
    assert feed_and_restart_job(
        job,
        at(minutes=69),
        passenger_forms=forms,
        payment_attempts=[attempt(1, uid="u2", cvv="")],
    ).isEmpty()
    reminders = feed_and_restart_job(
        job,
        at(hours=2),
        payment_attempts=[attempt(2, at(hours=1), received_at=at(minutes=70))],
    )
    assert to_sorted_tuples(reminders) == [
        (2, "u2", at(hours=1), "failed"),
        (3, "u3", at(hours=1), "abandoned"),
    ]


def test_card_testing_counts_across_batches_without_persisting_card_data(folder):
    job = CardTestingStream(folder)
    attempts = [
        attempt(n, at(minutes=2 * n), card_number=visa(n), cvv="SECRET-CVV")
        for n in range(6)
    ]
    assert feed_and_restart_job(
        job, at(minutes=25), payment_attempts=attempts
    ).isEmpty()
    assert to_sorted_tuples(
        feed_and_restart_job(job, at(minutes=29)), "payment_id", "cards"
    ) == [(4, 5)]
    assert to_sorted_tuples(
        feed_and_restart_job(job, END_OF_INPUT), "payment_id", "cards"
    ) == [(4, 5), (5, 5)]
    stored_text = read_folder_text(folder.path)
    assert not [
        secret
        for secret in (*map(visa, range(6)), "SECRET-CVV")
        if secret in stored_text
    ]


def test_card_testing_rejects_restart_with_different_secret(spark, folder):
    feed_and_restart_job(CardTestingStream(folder), payment_attempts=[attempt(1)])
    with overriding(
        spark, {CARD_SECRET_SETTING: "made up for the test"}
    ), pytest.raises(ValueError, match="Secret"):
        feed_and_restart_job(CardTestingStream(folder))


def test_messages_are_deduplicated_regardless_of_redelivery_delay(spark, folder):
    job = MessageStream(folder, table(spark, "accounts", [account("u1")]))
    late_message = message("c", received_at=at(days=1))
    feed_and_restart_job(
        job,
        contact_messages=[
            message("a", "first"),
            message("b", uid="stranger"),
            late_message,
        ],
    )
    contacts = feed_and_restart_job(
        job,
        contact_messages=[
            message("a", "again", at(days=30)),
            message("c", "timely", at(days=30)),
        ],
    )
    assert to_mapping(contacts, "message_id", "message") == {
        "a": "first",
        "c": "timely",
    }
    assert to_sorted_tuples(
        read_table(job, "contacts").where("verdict = 'quarantined'"), "message_id"
    ) == [("b",)]
    assert to_sorted_tuples(read_table(job, "untimely_messages"), "message_id") == [
        ("c",)
    ]


def test_live_stream_resumes_from_open_backfill(spark, folder, tmp_path):
    history = write_site_tables(tmp_path / "input", payment_attempts=[attempt(1)])
    backfill.backfill(PaymentOutcomeStream(folder), history, close=False)

    live_job = PaymentOutcomeStream(folder, interval="100 milliseconds")
    inbox = Inbox(folder / "inbox", "payment_attempts")
    (query,) = live_job.start(inbox.stream())
    try:
        inbox.deliver(
            table(spark, "payment_attempts", [attempt(1), attempt(2, at(minutes=1))])
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(live_job.result()) == [(at(), "accepted", "visa", 2)]


def test_card_testing_requires_configured_secret_to_persist_fingerprints(
    spark, odd_site, folder
):
    with pytest.raises(ValueError, match=CARD_SECRET_SETTING):
        backfill.stream_card_testing(spark, odd_site, folder.path)


@pytest.mark.parametrize(
    "job",
    [
        backfill.stream_payment_outcomes,
        backfill.stream_messages,
        backfill.stream_signups,
        backfill.stream_checkout,
    ],
)
def test_completed_backfill_resumes_with_new_rows(
    spark, odd_site, folder, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(backfill, "MIN_DELIVERIES", 1)
    cutoff = at(days=41, hours=23, minutes=5)
    initial_tables = {
        name: [row for row in rows if row.get("received_at", cutoff) <= cutoff]
        for name, rows in generate_edge_case_tables(seed=1).items()
    }
    job(spark, write_site_tables(tmp_path / "first", **initial_tables), folder.path)
    assert_same_rows(
        job(spark, odd_site, folder.path), run_sql_definition(job.__name__, odd_site)
    )


def test_closed_job_raises_on_new_rows_instead_of_dropping_them(
    spark, folder, tmp_path
):
    backfill.stream_debounce(
        spark,
        write_site_tables(tmp_path / "first", page_requests=[request(1)]),
        folder.path,
    )
    extended_input = write_site_tables(
        tmp_path / "grown", page_requests=[request(1), request(2, ts=at(days=1))]
    )
    with pytest.raises(backfill.TooLate, match="page_requests"):
        backfill.stream_debounce(spark, extended_input, folder.path)


def test_checkout_buffers_form_until_page_request_and_signup_arrive(spark, folder):
    job = CheckoutStream(
        folder, table(spark, "profile_writes", []), table(spark, "accounts", [])
    )
    forms = [
        form(1, at(minutes=1), "new1"),
        form(2, request_id=99),
        form(3, received_at=at(minutes=11)),
    ]
    assert (
        to_sorted_tuples(feed_and_restart_job(job, passenger_forms=forms))
        == to_sorted_tuples(
            feed_and_restart_job(job, page_requests=[request(1, BOOKING_LINK)])
        )
        == []
    )
    profiles = feed_and_restart_job(
        job, at(hours=1), signup_deliveries=[signup_delivery(1, "new@example.com")]
    )
    assert to_sorted_tuples(profiles, "uid", "first_name", "email", "new_writes") == [
        ("new1", "Ada", "new@example.com", 2)
    ]
    assert to_sorted_tuples(read_table(job, "rejects"), "source_id", "reason") == [
        (2, "incomplete_selection"),
        (3, "late"),
    ]
    assert to_sorted_tuples(read_table(job, "new_accounts"), "uid", "created_at") == [
        ("new1", at())
    ]


def test_skewed_client_with_spaced_requests_is_balanced_across_tasks(spark, folder):
    timestamp_exprs = [
        f"timestamp_seconds({at().timestamp()} + id) AS {name}"
        for name in ("ts", "received_at")
    ]
    requests = spark.range(30_000).selectExpr(
        "id AS request_id",
        "IF(id % 3 = 0, 0, id % 999) AS client_id",
        *timestamp_exprs,
        "'' AS url",
    )
    job = DebounceStream(folder)
    job.inbox("page_requests").deliver(requests, END_OF_INPUT)
    large_input_conf = {
        session.SLICE_ROWS_SETTING: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, large_input_conf):
        job.run(job.inbox("page_requests").stream())
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in Path(folder.path, "bursts").rglob("*.parquet")
    ]
    assert sum(rows_per_file) == job.result().count() == 30_000 and max(
        rows_per_file
    ) <= 2 * sum(rows_per_file) / len(rows_per_file)


@pytest.mark.parametrize(
    "kind", [CartTotalStream, GateStream, MessageStream, BookingStream]
)
def test_small_batch_does_not_read_or_rewrite_history(spark, folder, kind):
    accounts = (
        [table(spark, "accounts", [account("u1")])]
        if kind in (MessageStream, BookingStream)
        else []
    )
    job = kind(folder, *accounts)

    def run_batch(ids: range, day: int) -> None:
        rows_by_log = {
            "profile_writes": [booking_write(n, f"u{n % 500}") for n in ids],
            "page_requests": [
                request(n, BOOKING_LINK, at(days=day), n % 500) for n in ids
            ],
            "auth_events": [
                auth_event(n, "sign_in", at(days=day), n % 500) for n in ids
            ],
            "contact_messages": [message(str(n), ts=at(days=day)) for n in ids],
            "passenger_forms": [form(n, at(days=day), request_id=n) for n in ids],
        }
        for log in job.logs:
            job.inbox(log).deliver(
                table(spark, log, rows_by_log[log]), at(days=day, hours=12)
            )
        job.run(*[job.inbox(log).stream() for log in job.logs])

    run_batch(range(500), day=0)
    history_files = set(Path(folder.path).rglob("*.parquet"))
    # Corrupt the existing files so any batch that reads them fails. Skip totals, which do not grow with history.
    for path in history_files:
        if pq.read_metadata(path).num_rows and "totals" not in path.parts:
            path.write_bytes(bytes(path.stat().st_size))
    run_batch(range(500, 502), day=1)
    assert (
        0
        < sum(
            pq.read_metadata(path).num_rows
            for path in set(Path(folder.path).rglob("*.parquet")) - history_files
        )
        < 40
    )
