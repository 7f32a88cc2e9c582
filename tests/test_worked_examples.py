"""Small cases with expected results computed by hand from the business rules, independently of the SQL definitions."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from gangway.cli import discover_jobs
from tests.builders import (
    AMEX,
    BOOKING_LINK,
    MENU,
    account,
    address,
    at,
    attempt,
    auth_event,
    booking_write,
    card,
    form,
    message,
    passenger,
    request,
    write,
    write_site_tables,
)
from tests.comparison import to_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables, duplicating the first row of each log, and return its sorted rows."""

    def run_job(job_name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        tables_with_duplicates = {
            name: rows if name == "accounts" else rows + rows[:1]
            for name, rows in tables.items()
        }
        return to_sorted_tuples(
            discover_jobs()[job_name](
                spark,
                write_site_tables(
                    tmp_path / job_name, menu_entries=MENU, **tables_with_duplicates
                ),
            ),
            *columns,
        )

    return run_job


def test_validate_billing_quarantines_invalid_addresses(spark, folder, tmp_path):
    addresses = [
        address(1, street="s" * 45, city="🌊" * 10, zip="1", uid=None),
        address(2, street="s" * 46, city="🌊" * 11, zip="123456", email="e" * 41),
        address(3, street=" ", city="", zip=None, email=""),
    ]
    site = write_site_tables(tmp_path / "input", billing_addresses=addresses * 2)
    too_long_reasons = "long_city,long_email,long_street,malformed_email,malformed_zip"
    missing_reasons = "missing_city,missing_email,missing_zip"
    for _ in range(2):
        result = discover_jobs()["validate_billing"](spark, site, folder.path)
        assert to_sorted_tuples(result) == [
            (1, None, True, ""),
            (2, "u1", False, too_long_reasons),
            (3, "u1", False, missing_reasons),
        ]
    stored = spark.read.parquet(f"{folder.path}/billing_addresses")
    assert to_sorted_tuples(stored, "address_id", "zip", "verdict", "reasons") == [
        (1, "1", "accepted", ""),
        (2, "123456", "quarantined", too_long_reasons),
        (3, None, "quarantined", missing_reasons),
    ]


def test_validate_passengers(run):
    forms = [
        form(1, p1_dob="soon", p1_city=" ", p2_email=""),
        form(2, p1_zip="", p1_email=None),
        form(3, p2_email="a@b-"),
    ]
    assert run(
        "validate_passengers", "form_id", "valid", "reasons", passenger_forms=forms
    ) == [
        (1, True, ""),
        (2, False, "missing_p1_email,missing_p1_zip"),
        (3, False, "malformed_p2_email"),
    ]


def test_build_links(run):
    urls = [
        "room.html?A b",
        "passenger.html?A&s&e&undefined",
        "dates.html?A&s&e&r 1&$2&x#y",
        "room.html?A&&e",
        "index.html?A",
    ]
    assert run("build_links", page_requests=list(map(request, range(5), urls))) == [
        (0, 1, "dates.html?A%20b"),
        (1, 3, "room.html?A&s&e"),
        (2, 5, "passenger.html?A&s&e&r%201&$2"),
        (3, 2, None),
    ]


def test_offer_grid(run):
    grid = run("offer_grid")
    assert len(set(grid)) == len(grid) == 4 * 3 * 3
    assert ("Reef", "6/05/2024", "Hammock", "Reef", None, None, "ask") in grid


def test_offer_demand(run):
    requests = [
        request(1, BOOKING_LINK),
        request(2, BOOKING_LINK.replace("400", "1"), client_id=None),
    ]
    requests += [
        request(3, BOOKING_LINK.replace("6/08", "6/09")),
        request(4, BOOKING_LINK.replace("passenger", "room")),
    ]
    forms = [form(1), form(2, p1_city="")]
    demand = run(
        "offer_demand",
        page_requests=requests,
        passenger_forms=forms,
        accounts=[account("u1")],
    )
    assert len(demand) == 36
    assert [row for row in demand if row[3:] != (0, 0, 0, None)] == [
        ("Isle", "6/01/2024", "Sea View 1", 2, 1, 1, 0.5)
    ]


def test_lookup_profiles(run):
    attempts = [
        attempt(n, uid=uid) for n, uid in enumerate(["u1", "u1", "bare", "U1", ""])
    ]
    writes = [write(1, card_info=card(last4="9999")), write(2, "bare"), write(3, "")]
    result = run(
        "lookup_profiles",
        "payment_id",
        "found",
        "card_last4",
        payment_attempts=attempts,
        profile_writes=writes,
    )
    assert result == [
        (0, True, "9999"),
        (1, True, "9999"),
        (2, True, None),
        (3, False, None),
        (4, False, None),
    ]


def test_card_brand_profile(run):
    attempts = [
        attempt(1),
        attempt(2, cvv=""),
        attempt(3, card_number="41"),
        attempt(4, uid="", card_number=AMEX),
    ]
    assert run(
        "card_brand_profile", payment_attempts=[*attempts, attempt(5, card_number=None)]
    ) == [
        ("amex", True, 1, 0),
        ("other", False, 1, 1),
        ("visa", False, 1, 1),
        ("visa", True, 2, 1),
    ]


def test_confirmation_collisions(run):
    confirmations = [("b", 7), ("a", 7), ("a", 7), ("b", 8), ("b", 8), ("", 8)]
    writes = [
        write(seq, uid, confirmation_number=number)
        for seq, (uid, number) in enumerate(confirmations)
    ]
    assert run("confirmation_collisions", profile_writes=writes) == [(7, 2, 3, "b", 1)]


def test_auth_sessions(run):
    actions = [
        "sign_out",
        "sign_in",
        "sign_in",
        "sign_in_failed",
        "sign_out",
        "sign_in",
    ]
    events = [
        auth_event(n, action, at(minutes=n), uid=f"u{n}")
        for n, action in enumerate(actions)
    ]
    assert run("auth_sessions", auth_events=events) == [
        (1, 1, "u1", at(minutes=1), at(minutes=4)),
        (5, 1, "u5", at(minutes=5), None),
    ]


def test_type_bookings(run):
    malformed_booking = booking_write(
        2,
        "u2",
        end_date="2/30/2024",
        room_type="Loft",
        room_price="$1.234",
        passenger_two={"zip": " "},
    )
    birth_date = date(1980, 2, 3)
    assert run(
        "type_bookings", profile_writes=[booking_write(1), malformed_booking]
    ) == [
        (
            "u1",
            "Isle",
            date(2024, 6, 1),
            date(2024, 6, 8),
            7,
            "Sea View 1",
            "Sea",
            400,
            birth_date,
            None,
            1,
        ),
        (
            "u2",
            "Isle",
            date(2024, 6, 1),
            None,
            None,
            "Loft",
            "Loft",
            None,
            birth_date,
            None,
            2,
        ),
    ]


def test_visit_sessions_and_page_transitions(run):
    hits = [
        ("dates.html?A", 0),
        ("dates.html?a", 29),
        ("confirmation.html", 58),
        ("admin.html", 88),
    ]
    requests = [
        request(n, url, at(minutes=minute)) for n, (url, minute) in enumerate(hits)
    ] + [request(9, client_id=None)]
    assert run("visit_sessions", page_requests=requests) == [
        (0, 1, at(), at(minutes=58), 3, "dates.html", "confirmation.html", 2, True),
        (3, 1, at(minutes=88), at(minutes=88), 1, "admin.html", "admin.html", 0, False),
    ]
    assert run("page_transitions", page_requests=requests) == [
        ("confirmation.html", "exit", 1, 1),
        ("dates.html", "confirmation.html", 1, 0.5),
        ("dates.html", "dates.html", 1, 0.5),
        ("other", "exit", 1, 1),
        ("start", "dates.html", 1, 0.5),
        ("start", "other", 1, 0.5),
    ]


def test_profile_change_feed(run):
    writes = [
        write(1, email="a", confirmation_number=7),
        write(2, email="a"),
        write(3, op="set", email=""),
    ]
    assert run(
        "profile_change_feed",
        "seq",
        "field",
        "old_value",
        "new_value",
        profile_writes=writes,
    ) == [
        (1, "confirmation_number", None, "7"),
        (1, "email", None, "a"),
        (3, "confirmation_number", "7", None),
        (3, "email", "a", ""),
    ]


def test_reconcile_accounts(run):
    writes = [
        write(1, "a", email="A@EXAMPLE.com"),
        write(2, "b", last_name="", email="x"),
        write(3, "d"),
    ]
    assert run(
        "reconcile_accounts", accounts=list(map(account, "abc")), profile_writes=writes
    ) == [
        ("a", "same", ""),
        ("b", "different", "email,last_name"),
        ("c", "no_profile", ""),
        ("d", "no_account", ""),
    ]


def test_rebooking_flows(run):
    writes = [
        booking_write(1),
        write(2, card_info=card()),
        booking_write(3, destination="Reef", room_price="$450.50"),
    ]
    writes += [
        booking_write(4, "u2"),
        booking_write(5, "u2", destination="Reef", room_price="$100"),
        booking_write(6, "u2", room_price="ask"),
    ]
    assert run("rebooking_flows", profile_writes=writes) == [
        ("Isle", "Reef", 2, 2, 1, 1, 1, Decimal("-249.50")),
        ("Reef", "Isle", 1, 1, 0, 0, 0, 0),
    ]


def test_account_cohorts(run):
    accounts = [
        account(uid, created_at=datetime(2024, 2, 29, 23, 59, tzinfo=UTC))
        for uid in ("u1", "u2")
    ]
    writes = [
        booking_write(1),
        booking_write(2),
        booking_write(3, "u2", ts=at(days=-70)),
        booking_write(4, "stranger"),
        write(5, "u2"),
    ]
    assert run("account_cohorts", accounts=accounts, profile_writes=writes) == [
        (date(2024, 2, 1), 2, 2, 1, 2, 0.5)
    ]


def test_top_home_cities(run):
    cities = ["f", "e", "d", "c", "b", "a", " ÉZE", "éze ", " "]
    writes = [
        booking_write(n, f"u{n}", passenger_one=passenger(city=city))
        for n, city in enumerate(cities)
    ]
    assert run(
        "top_home_cities",
        "place",
        "city",
        "state",
        "passengers",
        "share",
        profile_writes=writes,
    ) == [
        (1, "éze", "ps", 2, 0.25),
        *[(rank, city, "ps", 1, 0.125) for rank, city in enumerate("abcd", 2)],
    ]


def test_expiring_cards(run):
    cards = {
        month: card(expiration_month=month, expiration_year="24")
        for month in ("05", "06", "6")
    }
    writes = [
        booking_write(n, month, card_info=cards[month]) for n, month in enumerate(cards)
    ] + [booking_write(9)]
    assert run(
        "expiring_cards", "uid", "expires_on", "status", profile_writes=writes
    ) == [
        ("05", date(2024, 5, 31), "expired"),
        ("06", date(2024, 6, 30), "ok"),
        ("6", None, "unreadable"),
    ]


def test_audit_confirmations(run):
    page_loads = [("u1", 30, 1), ("u1", 31, 2), ("u2", 0, 1), ("", 0, 1)]
    tables = {
        "page_requests": [
            request(n, f"confirmation.html?{uid}", at(minutes=m), client)
            for n, (uid, m, client) in enumerate(page_loads)
        ],
        "auth_events": [auth_event(1, "sign_in")],
        "payment_attempts": [attempt(1), attempt(2), attempt(3, at(minutes=5), cvv="")],
    }
    result = run(
        "audit_confirmations", "request_id", "login", "payment_id", "paid", **tables
    )
    assert result == [
        (0, "own", 2, True),
        (1, "none", None, False),
        (2, "other", None, False),
    ]


def test_failed_login_streaks(run):
    actions = {"f": "sign_in_failed", "i": "sign_in", "o": "sign_out"}
    events = [
        auth_event(n, actions[code], at(days=n), uid=["a", "b", ""][min(n, 2)])
        for n, code in enumerate("fffiffoffff")
    ]
    assert run("failed_login_streaks", auth_events=events) == [
        (0, 1, at(), at(days=2), 3, 2, True),
        (7, 1, at(days=7), at(days=10), 4, 0, False),
    ]


def test_heavy_clients(run):
    client_ids = [-1] * 3 + [-2] * 5 + [None] * 50 + list(range(992))
    result = run(
        "heavy_clients",
        page_requests=[request(n, client_id=c) for n, c in enumerate(client_ids)],
    )
    assert result == [(-2, 5, 1000)]


def test_destination_rules(run):
    views = [
        (1, "Isle"),
        (1, "Reef"),
        (2, "Isle"),
        (2, "Reef"),
        (3, "Isle"),
        (3, "Fjord"),
        (4, "Fjord"),
        (5, "Nowhere"),
    ]
    requests = [
        request(n, f"dates.html?{destination}", client_id=client)
        for n, (client, destination) in enumerate(views)
    ]
    assert run("destination_rules", page_requests=requests) == [
        ("Isle", "Reef", 2, pytest.approx(2 / 3), pytest.approx(4 / 3)),
        ("Reef", "Isle", 2, 1, pytest.approx(4 / 3)),
    ]


def test_intake_quality(run):
    requests = [
        request(1, received_at=at(minutes=11)),
        request(2, client_id=None, received_at=at(minutes=10)),
    ]
    events = [
        auth_event(1, "sign_out", uid=None),
        auth_event(2, "sign_in", uid="", received_at=at(minutes=-11)),
    ]
    assert run("intake_quality", page_requests=requests, auth_events=events) == [
        ("auth_events", date(2024, 3, 31), 1, 1, 0, 1, 1),
        ("auth_events", date(2024, 4, 1), 2, 1, 0, 0, 0),
        ("page_requests", date(2024, 4, 1), 3, 2, 2, 0, 1),
    ]


def test_message_context_and_customer_overview(run):
    tables = {
        "accounts": [account("u1"), account("idle")],
        "contact_messages": [
            message("a", ts=at(days=1)),
            message("b", ts=at(days=1, seconds=1)),
            message("c", uid="x"),
        ],
        "passenger_forms": [form(1), form(2, p1_city=""), form(3, at(days=2))],
        "payment_attempts": [attempt(1), attempt(2, at(days=1, seconds=1), cvv="")],
        "profile_writes": [
            booking_write(1),
            booking_write(2, destination="Reef", confirmation_number=7),
        ],
        "auth_events": [
            auth_event(1, "sign_in"),
            auth_event(2, "sign_in", at(days=1)),
            auth_event(3, "sign_in_failed", at(days=2), 2),
        ],
    }
    assert run("message_context", **tables) == [
        ("a", "u1", at(days=1), 2, False, 1, "accepted"),
        ("b", "u1", at(days=1, seconds=1), None, None, 2, "Wrong CVV"),
    ]
    assert run("customer_overview", **tables) == [
        ("idle", "idle@example.com", None, None, 0, 0, 0, None, 0, 0, 0, 0),
        ("u1", "u1@example.com", "Reef", 7, 2, 2, 1, at(days=1), 3, 1, 1, 2),
    ]


def test_stream_destination_traffic(run):
    requests = [
        request(1, "dates.html?Isle"),
        request(2, "dates.html?Isle", at(minutes=15), None),
    ]
    requests += [
        request(3, "dates.html?Isle", received_at=at(minutes=11)),
        request(4, "dates.html?Nowhere"),
    ]
    counts_by_window = {-45: (1, 1), -30: (2, 1), -15: (2, 1), 0: (2, 1), 15: (1, 0)}
    expected = [
        (at(minutes=window_start), "Isle", *counts)
        for window_start, counts in counts_by_window.items()
    ]
    assert run("stream_destination_traffic", page_requests=requests) == expected
