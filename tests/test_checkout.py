"""Tests for the checkout jobs: business rules, persisted output, and idempotency across reruns and restarts."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from gangway.operators import confirmations, payments, profiles
from gangway.plans import checkout, support
from gangway.plans import payments as payment_jobs
from gangway.schemas import NEW_WRITE, TABLES
from gangway.sources.profile_store import ProfileStore
from gangway.sources.store import AppendTable
from gangway.sources.tables import read_table
from tests.builders import (
    AMEX,
    BOOKING_LINK,
    account,
    at,
    attempt,
    auth_event,
    booking_write,
    card,
    form,
    message,
    request,
    signup,
    table,
    visa,
    write,
    write_site_tables,
)
from tests.comparison import to_mapping, read_folder_text, to_sorted_tuples

PROFILE_COLUMNS = ("uid", "first_name", "email", "destination", "p1_city", "card_brand")


@pytest.fixture
def site(tmp_path):
    """Write input tables where u1 has a paid booking and repeats the checkout, and u2 has an account but no profile."""
    return write_site_tables(
        tmp_path / "input",
        accounts=[account("u1"), account("u2")],
        profile_writes=[
            booking_write(1, first_name="Ada", destination="Reef"),
            write(2, card_info=card()),
        ],
        signups=map(
            signup,
            [2, 3, 4, 5],
            ["new@example.com", "NEW@example.com", "U1@example.com", ""],
        ),
        auth_events=[
            auth_event(n, "sign_in", client_id=n, uid=uid)
            for n, uid in enumerate(["", "u1", "u2"])
        ],
        page_requests=[
            request(1, BOOKING_LINK),
            request(2, "dates.html?Fjord", at(minutes=2)),
            request(3, "dates.html?Isle", at(minutes=1)),
            request(4, "dates.html?Isle", client_id=2),
            request(5, "confirmation.html?u2", at(minutes=1)),
            request(6, "confirmation.html?u2"),
            request(7, "confirmation.html"),
            request(8, "dates.html?Isle", client_id=0),
        ],
        passenger_forms=[
            form(1, at(minutes=1), p1_city="Last"),
            form(2),
            form(3, uid="u2"),
            form(4, p1_city=""),
        ],
        payment_attempts=[
            attempt(1),
            attempt(2, card_number=AMEX),
            attempt(3, cvv=""),
            attempt(4, uid="u2"),
        ],
        contact_messages=[message("a", ""), message("b", ""), message("c", uid=None)],
    )


def read_profiles(folder):
    return profiles.flatten(ProfileStore(folder / "profiles").read())


def stored(folder, table_name: str):
    return folder.spark.read.parquet((folder / table_name).path)


def get_quarantined_statuses(folder, table_name: str, id_column: str) -> dict:
    return to_mapping(
        stored(folder, table_name).where("verdict = 'quarantined'"), id_column, "status"
    )


def run_twice(job, site, folder):
    job(folder.spark, site, folder.path)
    return job(folder.spark, site, folder.path)


def test_signup_creates_one_account_and_one_set_write_without_email(site, folder):
    run_twice(checkout.register_accounts, site, folder)
    assert to_sorted_tuples(stored(folder, "new_accounts"), "uid", "created_at") == [
        ("new2", at())
    ]
    assert to_sorted_tuples(
        stored(folder, "signup_writes"), "op", "patch.first_name", "patch.email"
    ) == [("set", "Ada", None)]
    assert get_quarantined_statuses(folder, "signups", "signup_id") == {
        3: "email_taken",
        4: "email_taken",
        5: "malformed_email",
    }


def test_email_uniqueness_is_enforced_across_runs(spark, site, folder, tmp_path):
    checkout.register_accounts(spark, site, folder.path)
    next_input = write_site_tables(
        tmp_path / "next", signups=[signup(9, "New@Example.com")]
    )
    assert (
        to_mapping(
            checkout.register_accounts(spark, next_input, folder.path),
            "signup_id",
            "status",
        )[9]
        == "email_taken"
    )


def test_seed_profiles_is_idempotent(site, folder):
    run_twice(checkout.seed_profiles, site, folder)
    assert sorted(
        to_mapping(stored(folder, "flat_profiles"), "record_id", "signup_id").values()
    ) == [2, 3, 4, 5]


def test_latest_booked_form_overwrites_only_booking_fields(site, folder):
    run_twice(checkout.take_bookings, site, folder)
    assert to_sorted_tuples(read_profiles(folder), *PROFILE_COLUMNS) == [
        ("u1", "Ada", "u1@example.com", "Isle", "Last", "visa"),
        ("u2", None, "u2@example.com", "Isle", "Porton", None),
    ]
    assert to_mapping(
        stored(folder, "booking_writes"), "source_id", "patch.passenger_two.zip"
    ) == {1: "", 2: "", 3: ""}
    assert get_quarantined_statuses(folder, "bookings", "form_id") == {
        4: "invalid_form"
    }


def test_latest_accepted_card_overwrites_stored_card(site, folder):
    run_twice(checkout.screen_payments, site, folder)
    assert to_sorted_tuples(read_profiles(folder), *PROFILE_COLUMNS) == [
        ("u1", "Ada", None, "Reef", "Porton", "amex"),
        ("u2", None, None, None, None, "visa"),
    ]
    assert get_quarantined_statuses(folder, "payments", "payment_id") == {
        3: "Wrong CVV"
    }


def test_latest_confirmation_number_is_stored(site, folder):
    issued_numbers = to_mapping(
        run_twice(checkout.assign_confirmations, site, folder),
        "request_id",
        "confirmation_number",
    )
    assert issued_numbers[5] != issued_numbers[6]
    assert to_mapping(read_profiles(folder), "uid", "confirmation_number") == {
        "u1": None,
        "u2": issued_numbers[5],
    }
    assert get_quarantined_statuses(folder, "confirmations", "request_id") == {
        7: "missing_uid"
    }


def test_destination_update_never_creates_profile(site, folder):
    run_twice(checkout.update_destinations, site, folder)
    assert to_sorted_tuples(read_profiles(folder), *PROFILE_COLUMNS) == [
        ("u1", "Ada", None, "Fjord", "Porton", "visa")
    ]
    assert to_mapping(
        stored(folder, "quarantined_picks"), "uid", "reason"
    ) == dict.fromkeys(["", "u2"], "unknown_profile")


def test_rerun_preserves_later_updates_and_writes_only_changed_profiles(
    spark, site, folder
):
    for job in (
        checkout.take_bookings,
        checkout.update_destinations,
        checkout.take_bookings,
    ):
        job(spark, site, folder.path)
    assert to_mapping(read_profiles(folder), "uid", "destination") == {
        "u1": "Fjord",
        "u2": "Isle",
    }
    assert to_sorted_tuples(stored(folder, "profiles/changes"), "version", "uid") == [
        (0, "u1"),
        (0, "u2"),
        (1, "u1"),
    ]


def test_checkout_ingests_new_log_records_and_late_arriving_events(
    spark, folder, tmp_path
):
    tables = {
        "accounts": [account("u1")],
        "page_requests": [request(1, BOOKING_LINK)],
        "passenger_forms": [form(1)],
    }
    checkout.run_checkout(
        spark,
        write_site_tables(
            tmp_path / "first", profile_writes=[write(5, first_name="Ada")], **tables
        ),
        folder.path,
    )
    tables["passenger_forms"].append(form(2, at(hours=-1), p1_city="Earlier"))
    next_input = write_site_tables(
        tmp_path / "grown",
        profile_writes=[write(5, first_name="Ada"), write(2, "u2")],
        **tables,
    )
    result_df = checkout.run_checkout(spark, next_input, folder.path)
    actual = to_sorted_tuples(result_df, "uid", "first_name", "p1_city", "new_writes")
    assert actual == [("u1", "Ada", "Porton", 2), ("u2", None, None, 0)]


def test_booking_is_charged_once_even_if_earlier_payment_arrives_late(
    spark, folder, tmp_path
):
    tables = {
        "accounts": [account("u1")],
        "profile_writes": [
            booking_write(1),
            write(2, card_info=card()),
            booking_write(3, "u2"),
            booking_write(4, "u3", room_price="ask"),
        ],
        "page_requests": [request(1, BOOKING_LINK)],
        "passenger_forms": [form(7, at(hours=1))],
    }
    uid_hours = [
        ("u1", 0),
        ("u1", 1),
        ("u1", 2),
        ("u2", 5),
        ("u3", 0),
        ("u4", 0),
        ("", 0),
    ]
    attempts = [
        attempt(n, at(hours=hour), uid) for n, (uid, hour) in enumerate(uid_hours)
    ] + [attempt(8, cvv="")]
    checkout.payment_ledger(
        spark,
        write_site_tables(tmp_path / "first", payment_attempts=attempts, **tables),
        folder.path,
    )
    next_input = write_site_tables(
        tmp_path / "grown", payment_attempts=[*attempts, attempt(9, uid="u2")], **tables
    )
    assert to_sorted_tuples(
        checkout.payment_ledger(spark, next_input, folder.path),
        "payment_id",
        "status",
        "form_id",
        "amount",
    ) == [
        (0, "duplicate", None, 0),
        (1, "charged", 7, 400),
        (2, "duplicate", 7, 0),
        (3, "charged", None, 400),
        (4, "unpriced", None, 0),
        (5, "no_cart", None, 0),
        (6, "no_cart", None, 0),
        (9, "duplicate", None, 0),
    ]
    assert sorted(get_quarantined_statuses(folder, "ledger", "payment_id")) == [
        0,
        2,
        4,
        5,
        6,
        9,
    ]


def test_payment_page_shows_cart_as_of_request_time(spark, folder, tmp_path):
    page_loads = [(1, 0), (1, 1), (2, 0), (2, 1), (3, 0)]
    site = write_site_tables(
        tmp_path / "input",
        accounts=[account("u1")],
        profile_writes=[booking_write(1, destination="Reef")],
        signups=[signup(2, "new@example.com", at(hours=1))],
        auth_events=[
            auth_event(1, "sign_in"),
            auth_event(2, "sign_in", client_id=2, uid="new2"),
        ],
        page_requests=[request(9, BOOKING_LINK)]
        + [
            request(n, "payment.html?u1", at(hours=hour), client_id)
            for n, (client_id, hour) in enumerate(page_loads)
        ],
        passenger_forms=[form(1, at(hours=1), request_id=9)],
    )
    displayed_carts_df = run_twice(checkout.serve_carts, site, folder)
    assert to_sorted_tuples(
        displayed_carts_df, "request_id", "status", "destination", "still_current"
    ) == [
        (0, "shown", "Reef", False),
        (1, "shown", "Isle", True),
        (2, "no_profile", None, None),
        (3, "no_booking", None, None),
        (4, "redirected", None, None),
    ]
    assert AppendTable(folder / "checkout_writes", NEW_WRITE).versions() == [0]
    assert to_sorted_tuples(stored(folder, "carts/version=1"), "uid", "room") == [
        ("u1", "Sea View 1")
    ]


def test_messages_with_identical_content_are_each_appended_once(site, folder):
    run_twice(support.append_messages, site, folder)
    appended = to_mapping(
        stored(folder, "contacts").where("verdict = 'accepted'"),
        "contact_key",
        "message_id",
    )
    assert sorted(appended.values()) == ["a", "b"]
    assert get_quarantined_statuses(folder, "contacts", "message_id") == {
        "c": "unknown_sender"
    }


@pytest.mark.parametrize(
    "job",
    [checkout.run_checkout, checkout.screen_payments, payment_jobs.standardize_cards],
)
def test_no_card_number_or_cvv_is_stored(spark, site, folder, job):
    job(spark, site, folder.path)
    output_text = read_folder_text(folder.path)
    assert (
        AMEX[-4:] in output_text
        and AMEX not in output_text
        and "'cvv'" not in output_text
    )


def test_payment_status_reports_first_validation_error(spark):
    attempts = [
        attempt(1, owner="Anna", card_number="1", cvv=""),
        attempt(2, owner="     ", card_number=None, cvv=""),
        attempt(3, owner="🌊🚢🐚", cvv="12"),
        attempt(4, cvv="1234", expiration_year="19"),
    ]
    statuses = to_mapping(
        payments.screen_payments(table(spark, "payment_attempts", attempts)),
        "payment_id",
        "status",
    )
    assert statuses == {
        1: "Wrong name",
        2: "Wrong card number",
        3: "Wrong CVV",
        4: "accepted",
    }


def test_card_testing_window_excludes_attempts_exactly_ten_minutes_old(spark):
    card_uses = [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (9, 1),
        (10, 4),
        (11, 5),
        (11, 5),
        (12, 3),
    ]
    attempts = [
        attempt(n, at(minutes=minute), card_number=visa(serial))
        for n, (minute, serial) in enumerate(card_uses)
    ]
    alerts_df = payments.card_testing_alerts(
        payments.extract_card_uses(table(spark, "payment_attempts", attempts))
    )
    assert to_sorted_tuples(alerts_df, "payment_id", "attempts", "cards") == [
        (6, 6, 5),
        (7, 6, 5),
    ]


def test_confirmation_numbers_are_uniform_and_deterministic_per_seed(spark):
    requests_df = spark.range(20_000).selectExpr(
        "id AS request_id", "'u1' AS uid", "timestamp_seconds(0) AS ts"
    )
    numbers = to_mapping(
        confirmations.assign_confirmations(requests_df),
        "request_id",
        "confirmation_number",
    )
    bucket_counts = Counter(
        (number - 1) * 10 // confirmations.MAX_CONFIRMATION_NUMBER
        for number in numbers.values()
    )
    assert sorted(bucket_counts) == list(range(10)) and all(
        1800 < count < 2200 for count in bucket_counts.values()
    )

    single_request_df = requests_df.where("request_id = 3")
    assert (
        confirmations.assign_confirmations(single_request_df)
        .first()
        .confirmation_number
        == numbers[3]
        == 3312339
    )
    assert (
        confirmations.assign_confirmations(single_request_df, seed=1)
        .first()
        .confirmation_number
        != numbers[3]
    )


def test_reissue_uses_all_available_numbers_and_raises_when_exhausted(spark):
    confirmations_df = spark.range(10).select(
        col("id").cast("string"), (col("id") % 3 + 1).cast("int"), "id"
    )
    confirmations_df = confirmations_df.toDF("uid", "old_number", "seq")
    reissued_df = confirmations.reissue_confirmations(confirmations_df, highest=10)
    assert to_sorted_tuples(reissued_df, "new_number") == [(n + 1,) for n in range(10)]
    with pytest.raises(confirmations.ConfirmationNumbersExhaustedError):
        confirmations.reissue_confirmations(confirmations_df, highest=9)
