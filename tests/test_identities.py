"""Tests for account linking and passenger entity resolution against brute-force pairwise comparison."""

from collections import defaultdict

import pytest

from gangway.operators.passengers import IDENTITY_RULES
from gangway.plans import passengers, payments
from tests import brute_force
from tests.builders import account, attempt, auth_event, visa, write_site_tables
from tests.comparison import run_sql_definition, to_records, run_sql, to_sorted_tuples


@pytest.fixture(params=["sample_site", "odd_site"])
def site(request):
    return request.getfixturevalue(request.param)


def build_account_graph(site: str) -> dict:
    link_keys = defaultdict(set)
    for uid, client_id in to_sorted_tuples(
        run_sql("SELECT uid, client_id FROM auth_events WHERE action = 'sign_in'", site)
    ):
        link_keys[uid].add(client_id)
    for row in to_records(run_sql_definition("checked_attempts", site)):
        if row["number_valid"]:
            link_keys[row["uid"]].add(row["number"])
    uids = [
        uid for (uid,) in to_sorted_tuples(run_sql("SELECT uid FROM accounts", site))
    ]
    return brute_force.build_adjacency(uids, lambda a, b: link_keys[a] & link_keys[b])


def test_linked_accounts_matches_brute_force(spark, site):
    assert to_sorted_tuples(
        payments.linked_accounts(spark, site)
    ) == brute_force.find_components(build_account_graph(site))


def test_risk_distance_matches_brute_force(spark, site):
    graph = build_account_graph(site)
    flagged_uids = {
        uid
        for (uid,) in to_sorted_tuples(
            run_sql_definition("card_testing_alerts", site), "uid"
        )
    } & graph.keys()
    assert flagged_uids
    assert to_sorted_tuples(payments.risk_distance(spark, site)) == brute_force.nearest(
        graph, flagged_uids
    )


def test_unknown_uids_invalid_cards_and_failed_logins_do_not_link_accounts(
    spark, tmp_path
):
    site = write_site_tables(
        tmp_path,
        accounts=map(account, "abcd"),
        auth_events=[
            auth_event(1, "sign_in", uid="a", client_id=1),
            auth_event(2, "sign_in", uid="stranger", client_id=1),
            auth_event(3, "sign_in", uid="stranger", client_id=2),
            auth_event(4, "sign_in", uid="b", client_id=2),
            auth_event(5, "sign_in_failed", uid="c", client_id=2),
        ],
        payment_attempts=[
            attempt(1, uid="a", card_number="1234"),
            attempt(2, uid="b", card_number="1234"),
            attempt(3, uid="c", card_number=visa(1), cvv=None),
            attempt(4, uid="d", card_number=f" {visa(1)}-"),
        ],
    )
    assert to_sorted_tuples(payments.linked_accounts(spark, site)) == [
        ("a", "a", 1),
        ("b", "b", 1),
        ("c", "c", 2),
        ("d", "c", 2),
    ]


def test_resolve_passengers_matches_brute_force(spark, site):
    records = {
        (row["form_id"], row["slot"]): row
        for row in to_records(run_sql_definition("passenger_records", site))
    }
    match_keys = {
        record_key: {
            (rule, *map(row.get, rule))
            for rule in IDENTITY_RULES
            if None not in map(row.get, rule)
        }
        for record_key, row in records.items()
    }
    graph = brute_force.build_adjacency(
        records, lambda a, b: match_keys[a] & match_keys[b]
    )
    expected = [
        (*record_key, *person_key, size)
        for record_key, person_key, size in brute_force.find_components(graph)
    ]
    assert to_sorted_tuples(passengers.resolve_passengers(spark, site)) == expected


def test_similar_passengers_matches_brute_force(spark, site):
    records = to_sorted_tuples(
        run_sql_definition("passenger_records", site),
        "birth_date",
        "first_name",
        "last_name",
    )
    names = [
        (birth_date, f"{first} {last}")
        for birth_date, first, last in records
        if birth_date and first and last
    ]
    expected = brute_force.find_near_pairs(names)
    assert expected
    assert to_sorted_tuples(passengers.similar_passengers(spark, site)) == expected
