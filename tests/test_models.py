"""Test that the models beat simple baselines on held-out data and produce deterministic results."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from string import ascii_lowercase
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gangway.functions.urls import BOOKING_STEPS, CONFIRMATION_PAGE, SITE_PAGES
from gangway.models import demand, payment_odds, routing, themes
from gangway.operators import audiences, payments
from gangway.plans import predictions
from gangway.plans.predictions import CUTOFF
from gangway.primitives import timeline
from gangway.session import overriding
from gangway.sources.tables import read_tables
from tests.builders import (
    MENU,
    at,
    attempt,
    auth_event,
    booking_write,
    form,
    message,
    request,
    table,
    write_site_tables,
)
from tests.comparison import (
    assert_same_rows,
    run_sql_definition,
    to_mapping,
    to_records,
    to_sorted_tuples,
)

MODEL_JOBS = [
    predictions.predict_payment,
    predictions.recommend_destinations,
    predictions.forecast_demand,
    predictions.segment_customers,
    predictions.route_messages,
    predictions.message_themes,
    predictions.detect_bots,
]


@pytest.mark.parametrize("site", ["sample_site", "odd_site"])
def test_conversion_probabilities_match_iterative_markov_chain_solution(
    spark, request, site
):
    site = request.getfixturevalue(site)
    transitions = to_sorted_tuples(
        run_sql_definition("page_transitions", site), "from_page", "to_page", "share"
    )
    probability, steps = Counter(), Counter()
    for _ in range(2000):
        prev_probability, prev_steps = probability, steps
        probability, steps = Counter({CONFIRMATION_PAGE: 1}), Counter()
        for source, target, share in transitions:
            if source != CONFIRMATION_PAGE:
                probability[source] += share * prev_probability[target]
                steps[source] += share * (1 + prev_steps[target])

    result_df = predictions.conversion_odds(spark, site)
    assert to_mapping(result_df, "page", "chance") == pytest.approx(dict(probability))
    assert to_mapping(result_df, "page", "expected_moves") == pytest.approx(
        {page: steps[page] for page in probability}
    )


def test_conversion_probability_is_zero_when_confirmation_is_unreachable(
    spark, tmp_path
):
    requests = [
        request(1),
        request(2, CONFIRMATION_PAGE),
        request(3, "contact.html"),
        request(4, "contact.html"),
    ]
    result_df = predictions.conversion_odds(
        spark, write_site_tables(tmp_path, page_requests=requests)
    )
    assert to_mapping(result_df, "page", "chance") == {
        "start": 1,
        "index.html": 1,
        CONFIRMATION_PAGE: 1,
        "contact.html": 0,
    }


def test_payment_scores_meet_auc_and_calibration_thresholds(spark, large_site):
    scored = predictions.predict_payment(spark, large_site).toArrow()
    carts = to_records(run_sql_definition("abandoned_carts", large_site))
    expected = {
        cart["form_id"]: cart["outcome"] == "paid"
        for cart in carts
        if cart["ts"] >= CUTOFF
    }
    assert to_mapping(scored, "form_id", "paid") == expected

    paid = scored["paid"].to_numpy()
    scores = scored["score"].to_numpy()
    assert (scores[paid][:, None] > scores[~paid]).mean() >= 0.7
    assert scores.mean() == pytest.approx(paid.mean(), abs=0.1)


def test_payment_features_do_not_leak_future_data(spark, odd_site):
    forms, attempts, requests, menu = read_tables(
        spark,
        odd_site,
        "passenger_forms",
        "payment_attempts",
        "page_requests",
        "menu_entries",
    )

    def build_features(forms, attempts):
        examples = payment_odds.build_payment_examples(
            forms, payments.get_payment_outcomes(attempts), requests, menu
        )
        return examples.where(col("ts") <= CUTOFF).select("form_id", "features")

    expected_df = build_features(
        forms.where(col("ts") <= CUTOFF), attempts.where(col("ts") < CUTOFF)
    )
    assert_same_rows(build_features(forms, attempts), expected_df)


def split_client_views_by_cutoff(site: str) -> tuple[dict, dict]:
    """Return the destinations each client viewed before the cutoff, and those viewed at or after it."""
    before, after = defaultdict(set), defaultdict(set)
    for view in to_records(run_sql_definition("destination_views", site)):
        if view["client_id"] is not None:
            (before if view["ts"] < CUTOFF else after)[view["client_id"]].add(
                view["destination"]
            )
    return before, after


def test_recommendations_beat_popularity_baseline(spark, large_site):
    seen, held_out = split_client_views_by_cutoff(large_site)
    recommended = to_sorted_tuples(
        predictions.recommend_destinations(spark, large_site),
        "client_id",
        "destination",
    )
    hits = {
        client
        for client, destination in recommended
        if destination in held_out[client] - seen[client]
    }

    viewer_counts = Counter(
        destination for destinations in seen.values() for destination in destinations
    )
    popular = sorted(
        viewer_counts,
        key=lambda destination: (-viewer_counts[destination], destination),
    )
    baseline_hits = [
        client
        for client in seen
        if held_out[client] & {*[d for d in popular if d not in seen[client]][:3]}
    ]
    assert len(hits) >= 1.2 * len(baseline_hits) > 0


def test_recommendations_are_limited_to_unseen_destinations(spark, odd_site):
    seen, _ = split_client_views_by_cutoff(odd_site)
    destinations = set().union(*seen.values())
    recommended = predictions.recommend_destinations(spark, odd_site)
    unseen = sorted(
        (client, destination)
        for client in seen
        for destination in destinations - seen[client]
    )
    ranks = sorted(
        (client, n + 1)
        for client in seen
        for n in range(len(destinations - seen[client]))
    )
    assert to_sorted_tuples(recommended, "client_id", "destination") == unseen
    assert to_sorted_tuples(recommended, "client_id", "place") == ranks


def test_forecast_beats_seasonal_naive_baseline(spark, large_site):
    views = Counter(
        (row["destination"], row["ts"].date())
        for row in to_records(run_sql_definition("destination_views", large_site))
    )
    forecasts = to_sorted_tuples(predictions.forecast_demand(spark, large_site))
    last_week = {
        day.weekday(): day
        for day in (CUTOFF.date() - timedelta(days=n) for n in range(1, 8))
    }
    assert len(forecasts) == 14 * len({destination for destination, _ in views})
    assert all(
        actual == views[destination, day] for destination, day, actual, _ in forecasts
    )
    error = sum(abs(actual - forecast) for *_, actual, forecast in forecasts)
    assert error < sum(
        abs(actual - views[name, last_week[day.weekday()]])
        for name, day, actual, _ in forecasts
    )


def test_views_after_cutoff_do_not_change_forecast(spark, odd_site):
    requests, menu = read_tables(spark, odd_site, "page_requests", "menu_entries")
    views = audiences.destination_views(requests, menu)
    full_df, truncated_df = (
        demand.forecast_demand(df, menu, CUTOFF.date())
        for df in (views, views.where(views.ts < CUTOFF))
    )
    assert_same_rows(full_df.drop("actual"), truncated_df.drop("actual"))
    assert all(
        0 <= forecast < 1000 for (forecast,) in to_sorted_tuples(full_df, "forecast")
    )


def test_days_without_views_lower_forecast(spark):
    menu = table(spark, "menu_entries", MENU)
    requests = table(
        spark,
        "page_requests",
        [request(n, "dates.html?Isle", at(days=n % 14)) for n in range(1400)],
    )

    def compute_mean_daily_forecast(from_day: int) -> float:
        forecasts = demand.forecast_demand(
            audiences.destination_views(requests, menu), menu, at(days=from_day).date()
        )
        return forecasts.agg(F.sum("forecast")).first()[0] / demand.HORIZON_DAYS

    assert (
        compute_mean_daily_forecast(from_day=14) == pytest.approx(100)
        and compute_mean_daily_forecast(from_day=28) < 50
    )


def test_segments_explain_booking_feature_variance(spark, sample_site):
    customers = predictions.segment_customers(spark, sample_site).toArrow()
    assert_same_rows(
        customers.drop_columns("segment"),
        run_sql_definition("booking_habits", sample_site),
    )

    features = [
        np.log(customers["bookings"]),
        *(customers[name] for name in ("paid_share", "pair_share", "mean_price")),
    ]
    points, segments = np.column_stack(features), customers["segment"].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = [points[segments == segment] for segment in range(5)]
    assert all(map(len, clusters))
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        <= 0.55 * (points**2).sum()
    )


def test_routing_meets_accuracy_threshold(spark, large_site):
    labelled = to_sorted_tuples(
        predictions.route_messages(spark, large_site).dropna(),
        "topic",
        "predicted_topic",
    )
    assert len(labelled) >= 400
    assert np.mean([topic == predicted for topic, predicted in labelled]) >= 0.8


def test_routing_ignores_case_and_handles_long_empty_and_null_text(spark):
    # These messages are synthetic test data.
    labelled = [
        message("1", "card refused", topic="payment"),
        message("2", "cabin window", topic="cabin"),
    ]
    texts = {
        "shouted": "MY CARD",
        "long": "filler " * 5000 + "window",
        "empty": "",
        "null": None,
    }
    messages = table(
        spark,
        "contact_messages",
        labelled + [message(*entry, at(days=1)) for entry in texts.items()],
    )
    routed = to_mapping(
        routing.route_messages(messages, at(days=1)), "message_id", "predicted_topic"
    )
    assert (routed["shouted"], routed["long"]) == ("payment", "cabin")
    assert routed["empty"] == routed["null"] in ("payment", "cabin")
    assert set(
        to_sorted_tuples(routing.route_messages(messages, at()), "predicted_topic")
    ) == {(None,)}


def test_routing_uses_rare_terms_in_large_vocabulary(spark):
    message_expr = "translate(string(id DIV 2), '0123456789', 'abcdefghij') AS message"
    exprs = [
        "string(id) AS message_id",
        "IF(id % 4 < 2, 'cabin', 'payment') AS topic",
        message_expr,
    ]
    messages = spark.range(60_000).selectExpr(
        *exprs, f"timestamp_seconds({at().timestamp()} - 1 + id % 2) AS ts"
    )
    assert (
        routing.route_messages(messages, at()).where("topic = predicted_topic").count()
        == 30_000
    )


def test_themes_group_rare_paraphrases_and_ignore_greetings(spark):
    # These messages are synthetic test data.
    rng, paraphrases = Random(0), [
        "Our luggage was lost at the pier",
        "Where is my luggage now",
        "I lost a suitcase",
    ]
    paraphrases += [
        "The luggage never left the pier",
        "A suitcase is lost from our luggage",
        "No suitcase or luggage at the pier",
    ]
    noise = [
        " ".join("".join(rng.choices(ascii_lowercase, k=9)) for _ in range(4))
        for _ in range(5994)
    ]
    texts = [
        f"{rng.choice(['Dear crew,', 'Good morning!'])} Sorry for the long note. {text}."
        for text in paraphrases + noise
    ]
    themes_df = themes.extract_message_themes(
        table(
            spark,
            "contact_messages",
            [message(str(n), text) for n, text in enumerate(texts)],
        )
    )
    assert to_sorted_tuples(themes_df, "theme", "typical_words", "messages") == [
        (themes.NO_THEME, "", 5994),
        ("luggage", "luggage, suitcase, lost, pier", 6),
    ]


def test_known_themes_are_extracted_and_counted_by_week(spark):
    # These messages are synthetic test data.
    luggage = "Our luggage was lost at the pier"
    refund = "The refund never arrived"
    texts = [(f"{luggage}! {refund}.", 0, "payment")] * 3 + [
        (f"{luggage}. {luggage}", 7, "cabin")
    ] * 2
    texts += [("Lovely sunset yesterday", 0, None), (None, 0, None)]
    messages = [
        message(str(n), text, at(days=day), topic=topic)
        for n, (text, day, topic) in enumerate(texts)
    ]
    themes_df = themes.extract_message_themes(
        table(spark, "contact_messages", messages)
    )
    assert to_sorted_tuples(
        themes_df, "typical_words", "week", "messages", "closest_topic", "topic_share"
    ) == [
        ("", at().date(), 2, None, None),
        ("luggage, lost, pier", at().date(), 3, "payment", 0.6),
        ("luggage, lost, pier", at(days=7).date(), 2, "payment", 0.6),
        ("refund, never, arrived", at().date(), 3, "payment", 1.0),
    ]


def test_bot_detection_flags_crawlers_but_not_high_volume_agency_or_double_click(
    spark, tmp_path, monkeypatch
):
    rng, requests = Random(7), []
    fast_crawler, slow_crawler, agency, double_click = range(4)

    def add_requests(client_id, urls, delay_fn):
        seconds = 0
        for url in urls:
            seconds += delay_fn()
            requests.append(request(len(requests), url, at(seconds=seconds), client_id))

    add_requests(
        fast_crawler,
        [f"{rng.choice(SITE_PAGES)}?victim{n}" for n in range(300)],
        lambda: 0.4,
    )
    add_requests(
        slow_crawler,
        [f"{rng.choice(SITE_PAGES)}?victim{n}" for n in range(300)],
        lambda: 20,
    )
    add_requests(
        agency,
        [f"{page}?u1" for page in BOOKING_STEPS] * 200,
        lambda: rng.lognormvariate(3, 1.2),
    )
    add_requests(double_click, ["index.html"] * 2, lambda: 0.1)
    site = write_site_tables(
        tmp_path,
        page_requests=requests,
        auth_events=[auth_event(1, "sign_in", client_id=agency)],
    )

    bot_flags = to_mapping(predictions.detect_bots(spark, site), "client_id", "is_bot")
    assert bot_flags == {
        fast_crawler: True,
        slow_crawler: True,
        agency: False,
        double_click: False,
    }
    monkeypatch.setattr(timeline, "find_cuts", Mock(wraps=timeline.find_cuts))
    assert (
        to_sorted_tuples(predictions.human_funnel(spark, site), "reached") == [(1,)] * 6
    )
    assert timeline.find_cuts.call_count == 1


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_model_output_is_independent_of_partitioning(spark, odd_site, job):
    expected = job(spark, odd_site).toArrow()
    partition_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, partition_conf):
        assert expected.num_rows and to_sorted_tuples(
            job(spark, odd_site)
        ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_model_handles_minimal_training_data(spark, tmp_path, job):
    # These messages are synthetic test data.
    messages = [message(str(n), "My card was refused", topic="") for n in range(3)]
    site = write_site_tables(
        tmp_path,
        menu_entries=MENU,
        profile_writes=[booking_write(1)],
        page_requests=[request(1, "dates.html?Isle")],
        passenger_forms=[form(1), form(2, uid="u2"), form(3, CUTOFF)],
        payment_attempts=[attempt(1)],
        contact_messages=[*messages, message("new", None, CUTOFF)],
    )
    values = [value for row in to_sorted_tuples(job(spark, site)) for value in row]
    assert (
        values
        and np.isfinite([value for value in values if isinstance(value, float)]).all()
    )
