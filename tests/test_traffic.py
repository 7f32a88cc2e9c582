"""Tests for requests, logins and saved pages: hand-computed cases and error bounds for approximate aggregates."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col

from gangway.functions.urls import BOOKING_STEPS, SITE_PAGES
from gangway.operators import audiences, logins, offers, visits
from gangway.plans import traffic
from tests.builders import (
    at,
    auth_event,
    page,
    request,
    room_tile,
    table,
    write_site_tables,
)
from tests.comparison import (
    run_sql_definition,
    to_mapping,
    to_records,
    to_sorted_tuples,
)


@pytest.fixture(params=["large_site", "odd_site"])
def site(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("immediate", "kept"), [(False, [300, 550, 900]), (True, [0, 550, 900])]
)
def test_every_event_extends_debounce_window(spark, immediate, kept):
    events = table(
        spark,
        "page_requests",
        [request(ms, ts=at(milliseconds=ms)) for ms in (0, 100, 300, 550, 900)],
    )
    debounced = visits.debounce_events(
        events, "client_id", "request_id", timedelta(milliseconds=250), immediate
    )
    assert to_sorted_tuples(debounced) == to_sorted_tuples(
        events.where(col("request_id").isin(kept))
    )


def test_only_protected_pages_redirect(spark):
    requests = [
        request(1, "payment.html"),
        request(2, "confirmation.html"),
        request(3, "payment.html", at(days=9)),
    ]
    events = [
        auth_event(1, "sign_out", at(days=1)),
        auth_event(2, "sign_in", at(days=1)),
        auth_event(3, "sign_in_failed", at(days=2)),
    ]
    decisions = logins.gate_requests(
        table(spark, "page_requests", requests), table(spark, "auth_events", events)
    )
    assert to_sorted_tuples(decisions, "request_id", "uid", "decision") == [
        (1, None, "redirected"),
        (2, None, "allowed"),
        (3, "u1", "allowed"),
    ]


def test_concurrent_logins_exclude_sessions_ending_at_start_of_hour(spark):
    intervals = [
        (at(), at(hours=1)),
        (at(minutes=5), None),
        (at(hours=1), at(hours=1)),
        (at(minutes=9), at(hours=3.5)),
    ]
    sessions = spark.createDataFrame(
        intervals, "started_at timestamp, ended_at timestamp"
    )
    hourly_counts = to_sorted_tuples(logins.count_concurrent_logins(sessions))
    assert hourly_counts == [
        (at(), 3, 0, 3),
        (at(hours=1), 1, 2, 2),
        (at(hours=3), 0, 1, 2),
    ]


def test_funnel_steps_count_only_in_order(spark):
    steps_by_client = {
        1: [0, 1, 0, 2, 3, 4, 5],
        2: [5, 4, 3, 2, 1, 0],
        3: [1, 2],
        4: [0, 2, 1, 3],
    }
    requests = [
        request(10 * client + n, BOOKING_STEPS[step], client_id=client)
        for client, steps in steps_by_client.items()
        for n, step in enumerate(steps)
    ]
    progress = visits.compute_funnel_progress(
        visits.build_page_timeline(table(spark, "page_requests", requests))
    )
    assert to_mapping(progress, "client_id", "done") == {1: 6, 2: 1, 3: 0, 4: 2}


def test_extract_offers_ignores_false_matches_and_handles_long_pages(spark):
    false_matches = f"""<a title='id="roomType"'>no</a><a data-id="roomType">no</a><!-- {room_tile("no", "no")} -->"""
    html = f"""{false_matches}<b title="a > b" id = 'roomType'> A &amp; B<i>no</i></b>{"<br>" * 100_000}<p id="roomPrice">$1"""
    pages = table(
        spark,
        "offer_pages",
        [page(1, html), page(2, '<i id="EndDate"></i>6/09/2024'), page(3, None)],
    )
    assert to_sorted_tuples(offers.extract_offers(pages)) == [
        (1, "room", 1, " A &amp; B", "$1"),
        (2, "sailing", 1, None, ""),
    ]


def test_reach_is_within_five_percent(spark, site):
    visitors = defaultdict(set)
    for page_name, ts, client_id in to_sorted_tuples(
        run_sql_definition("parsed_requests", site), "page", "ts", "client_id"
    ):
        if page_name in SITE_PAGES and client_id is not None:
            visitors[page_name, ts.date()].add(client_id)

    estimates = to_sorted_tuples(traffic.approx_reach(spark, site))
    assert [(page_name, day) for page_name, day, *_ in estimates] == sorted(visitors)
    for page_name, day, *approx_counts in estimates:
        week_visitors = set().union(
            *(visitors.get((page_name, day - timedelta(days=n)), ()) for n in range(7))
        )
        assert approx_counts == pytest.approx(
            [len(visitors[page_name, day]), len(week_visitors)], rel=0.05, abs=2
        )


def test_reach_merges_new_days_into_stored_sketches(spark, tmp_path, folder):
    for day, clients in enumerate([(1, 2), (2, 3)]):
        requests = [
            request(10 * day + client, ts=at(days=day), client_id=client)
            for client in clients
        ]
        reach = traffic.approx_reach(
            spark,
            write_site_tables(tmp_path / f"day{day}", page_requests=requests),
            folder.path,
        )
    assert to_sorted_tuples(reach, "day_visitors", "week_visitors") == [(2, 2), (2, 3)]


def test_audience_overlap_is_within_five_percent(spark, site):
    viewers = defaultdict(set)
    for destination, client_id in to_sorted_tuples(
        run_sql_definition("destination_views", site), "destination", "client_id"
    ):
        if client_id is not None:
            viewers[destination].add(client_id)

    estimates = to_sorted_tuples(traffic.audience_overlap(spark, site))
    assert [(a, b) for a, b, *_ in estimates] == list(combinations(sorted(viewers), 2))
    for a, b, *approx_counts in estimates:
        intersection_size = len(viewers[a] & viewers[b])
        union_size = len(viewers[a] | viewers[b])
        assert approx_counts == pytest.approx(
            [intersection_size, union_size], abs=max(2, 0.05 * union_size)
        )


def test_audience_overlap_is_accurate_beyond_sketch_capacity(spark):
    views = spark.range(600_000).selectExpr(
        "IF(id < 300000, 'a', 'b') AS destination", "id % 500000 AS client_id"
    )
    (row,) = to_records(audiences.estimate_audience_overlap(views))
    assert [row["saw_both"], row["saw_either"]] == pytest.approx(
        [100_000, 500_000], abs=25_000
    )


def test_dwell_quantiles_are_observed_values_within_rank_tolerance(spark, site):
    hits = to_sorted_tuples(
        run_sql_definition("visit_requests", site),
        "client_id",
        "visit",
        "ts",
        "request_id",
        "state",
    )
    dwell_times = defaultdict(list)
    for hit, next_hit in pairwise(hits):
        if hit[:2] == next_hit[:2]:
            dwell_times[hit[-1]].append((next_hit[2] - hit[2]).total_seconds())

    estimates = to_sorted_tuples(traffic.dwell_quantiles(spark, site))
    assert [(page_name, count) for page_name, count, *_ in estimates] == sorted(
        (page_name, len(dwell_times[page_name])) for page_name in dwell_times
    )
    for page_name, count, *values in estimates:
        sorted_times, rank_tolerance = sorted(dwell_times[page_name]), 0.002 * count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = range(
                bisect_left(sorted_times, value) + 1,
                bisect_right(sorted_times, value) + 1,
            )
            assert any(abs(rank - quantile * count) <= rank_tolerance for rank in ranks)
