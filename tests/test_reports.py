"""Reports on cases small enough to work out by hand, as a check on the jobs and their SQL alike."""

from datetime import date
from decimal import Decimal

import pytest

from gangway.plans import bookings, offers, passengers, payments, traffic
from tests.builders import (
    BOOKING_LINK,
    MENU,
    account,
    address,
    at,
    attempt,
    auth_event,
    booking_write,
    form,
    page,
    passenger,
    request,
    room_tile,
    write,
    write_site_tables,
)
from tests.comparison import (
    assert_same_rows,
    run_sql_definition,
    to_mapping,
    to_sorted_tuples,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_on(job, **tables):
        site = write_site_tables(tmp_path, menu_entries=MENU, **tables)
        result = job(spark, site).toArrow()
        assert_same_rows(result, run_sql_definition(job.__name__, site))
        return result

    return run_on


def test_bookings_are_audited_by_key_and_by_value(run):
    writes = [
        booking_write(1, "same", start_date="6/1/2024", room_price="$400"),
        booking_write(2, "forged", room_price="$4.00"),
        booking_write(3, "label", destination="Île"),
        booking_write(4, "unpriced", room_type="Hammock", room_price="free"),
    ]
    statuses = to_mapping(
        run(bookings.audit_bookings, profile_writes=writes), "uid", "status"
    )
    assert statuses == {
        "same": "ok",
        "forged": "price_mismatch",
        "label": "unknown_offer",
        "unpriced": "ok",
    }


def test_a_null_group_is_told_from_a_subtotal_by_its_level(run):
    writes = [
        booking_write(1, "pair", passenger_two=passenger()),
        booking_write(2, "lost", destination=None, room_price="free"),
    ]
    totals = run(bookings.cart_totals, profile_writes=writes)
    upper_levels = to_sorted_tuples(
        totals, "level", "destination", "passengers", "total_price"
    )[:3]
    assert upper_levels == [(0, None, 3, 400), (1, None, 1, 0), (1, "Isle", 2, 400)]


def test_a_slow_clock_cannot_close_a_booking_before_it_opens(run):
    writes = [
        booking_write(1, ts=at(days=2)),
        write(2, op="set", ts=at(days=1)),
        booking_write(3, "u2"),
    ]
    pace = to_sorted_tuples(
        run(bookings.booking_pace, profile_writes=writes),
        "day",
        "opened",
        "closed",
        "held",
        "held_value",
    )
    assert pace == [(date(2024, 4, 1), 1, 0, 1, 400), (date(2024, 4, 3), 1, 1, 1, 400)]


def test_back_to_back_trips_and_ones_own_account_are_no_double_booking(run):
    writes = [
        booking_write(1, "a", passenger_two=passenger()),
        booking_write(2, "b", start_date="6/08/2024", end_date="6/15/2024"),
        booking_write(
            3,
            "c",
            start_date="6/14/2024",
            end_date="6/16/2024",
            passenger_one=passenger(first_name=" ADA"),
        ),
    ]
    conflicts = run(passengers.double_booked_passengers, profile_writes=writes)
    assert to_mapping(conflicts, "uid", "first_other_uid") == {"b": "c", "c": "b"}


def test_a_link_is_held_against_the_price_shown_at_its_time(run):
    prices = ["$400.00", "ask", "$400", "$300", "$500"]
    pages = [
        page(day, room_tile(" Sea View 1 ", price), at(days=day))
        for day, price in enumerate(prices)
    ]
    history = to_sorted_tuples(
        run(offers.room_price_history, offer_pages=pages),
        "version",
        "price",
        "valid_to",
        "observations",
    )
    assert history == [
        (1, Decimal(400), at(days=3), 2),
        (2, Decimal(300), at(days=4), 1),
        (3, Decimal(500), None, 1),
    ]

    requests = [request(day, BOOKING_LINK, at(days=day)) for day in (-1, 2, 3, 4)]
    statuses = to_mapping(
        run(offers.price_tampering, offer_pages=pages, page_requests=requests),
        "request_id",
        "status",
    )
    assert statuses == {-1: "no_shown_price", 2: "ok", 3: "over", 4: "under"}


def test_saved_pages_are_held_against_the_menu(run):
    html = (
        room_tile("Sea View 1", "$400.00") * 2
        + room_tile("Sea View 1", "$1")
        + room_tile("Attic", "$2")
    )
    audited = run(offers.audit_offer_pages, offer_pages=[page(1, html)])
    assert to_sorted_tuples(audited, "status", "shown", "sightings") == [
        ("different", "$1", 1),
        ("not_on_menu", "$2", 1),
        ("ok", "$400.00", 2),
    ]


def test_a_selection_is_unfinished_until_a_form_follows(run):
    unfinished = run(
        offers.unfinished_selections,
        accounts=[account("u1"), account("u2")],
        auth_events=[
            auth_event(1, "sign_in"),
            auth_event(2, "sign_in", client_id=2, uid="u2"),
        ],
        page_requests=[
            request(1, "dates.html?Far Isle#top", at(minutes=2)),
            request(2, "room.html?&6/01/2024", at(minutes=3)),
            request(3, BOOKING_LINK, client_id=2),
        ],
        passenger_forms=[form(1, at(minutes=1)), form(2, at(minutes=1), uid="u2")],
    )
    assert to_mapping(unfinished, "email", "link") == {
        "u1@example.com": "dates.html?Far%20Isle"
    }


def test_a_redirect_is_recovered_by_a_sign_in_within_half_an_hour(run):
    requests = [request(minute, ts=at(minutes=minute)) for minute in (0, 1, 40)]
    recovery = run(
        traffic.redirect_recovery,
        page_requests=requests,
        auth_events=[auth_event(1, "sign_in", at(minutes=31))],
    )
    assert to_sorted_tuples(recovery) == [("index.html", 2, 1, 0.5)]


def test_a_payment_takes_the_last_billing_address_of_the_day_before(run):
    addresses = [address(1), address(2, at(hours=2), zip="")]
    attempts = [attempt(hour, at(hours=hour)) for hour in (1, 26, 27)]
    matched = run(
        payments.match_billing, billing_addresses=addresses, payment_attempts=attempts
    )
    assert to_sorted_tuples(matched, "payment_id", "status", "reasons") == [
        (1, "valid", ""),
        (26, "invalid", "missing_zip"),
        (27, "missing", None),
    ]


def test_a_success_or_half_an_hour_ends_a_series_of_tries(run):
    tries = {0: "", 29: "123", 30: "", 60: ""}
    attempts = [
        attempt(minute, at(minutes=minute), cvv=cvv) for minute, cvv in tries.items()
    ]
    series = to_sorted_tuples(
        run(payments.payment_retries, payment_attempts=attempts),
        "first_payment_id",
        "attempts",
    )
    assert series == [(0, 2), (30, 1), (60, 1)]
