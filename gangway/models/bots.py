"""Heuristic bot detection for clients.

There are no training labels, so the score combines four signals with fixed weights. Request volume
is deliberately excluded: a travel agency makes more requests than any crawler, but at a human pace.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    stddev,
)

from gangway.functions.urls import BOOKING_STEPS
from gangway.operators.confirmations import extract_confirmation_loads
from gangway.operators.visits import OTHER, extract_page_moves
from gangway.primitives.joins import lookup_join
from gangway.primitives.timeline import Timeline

BOT_THRESHOLD = 0.5

# Dwell times below this are too short for a human to read the page.
_SHORT_DWELL_SECONDS = 2.0
# Minimum standard deviation of log dwell time expected from a human.
_HUMAN_DWELL_SPREAD = 1.0
# Pseudo-count of normal transitions per client, so a double click alone does not flag it as a bot.
_SMOOTHING_COUNT = 5

_BASE_LOG_ODDS = -6.0
_SIGNAL_WEIGHTS = {"haste": 4.0, "regularity": 5.0, "wandering": 7.0, "probing": 3.0}


def _booking_step(page_col: str) -> Column:
    return array_position(lit(list(BOOKING_STEPS)), col(page_col))


def _compute_navigation_signals(page_timeline: Timeline) -> DataFrame:
    dwell = col("dwell")
    is_off_path = (col("to_page") == OTHER) | (
        _booking_step("to_page") > _booking_step("from_page") + 1
    )
    smoothed_count = count(dwell) + _SMOOTHING_COUNT
    dwell_regularity = greatest(
        lit(0.0), 1 - stddev(log1p(dwell)) / _HUMAN_DWELL_SPREAD
    )
    return (
        extract_page_moves(page_timeline)
        .groupBy("client_id")
        .agg(
            count("*").alias("requests"),
            (count_if(dwell < _SHORT_DWELL_SECONDS) / smoothed_count).alias("haste"),
            F.round(dwell_regularity * (count(dwell) - 1) / smoothed_count, 6).alias(
                "regularity"
            ),
            (count_if(dwell.isNotNull() & is_off_path) / smoothed_count).alias(
                "wandering"
            ),
        )
    )


def _count_probed_accounts(requests: DataFrame, auth_events: DataFrame) -> DataFrame:
    accessed_accounts = (
        extract_confirmation_loads(requests)
        .select("client_id", "uid")
        .dropna()
        .distinct()
    )
    signed_in_accounts = (
        auth_events.where("action = 'sign_in'").select("client_id", "uid").distinct()
    )
    probed_accounts = accessed_accounts.join(
        signed_in_accounts, ["client_id", "uid"], "left_anti"
    )
    return probed_accounts.groupBy("client_id").agg(count("*").alias("probed_accounts"))


def detect_bots(
    page_timeline: Timeline, requests: DataFrame, auth_events: DataFrame
) -> DataFrame:
    """Return four bot signals in [0, 1], their combined `score` and an `is_bot` flag for each client.

    `page_timeline` is the result of `build_page_timeline` for `requests`.

    `haste` is the fraction of very short dwell times and `regularity` measures how uniform they are.
    `wandering` is the fraction of transitions that skip a booking step or go to an unknown page.
    `probing` increases with the number of accounts whose confirmation link the client opened without
    ever signing in to them.
    """
    log_odds = sum(
        (weight * col(signal) for signal, weight in _SIGNAL_WEIGHTS.items()),
        lit(_BASE_LOG_ODDS),
    )
    return (
        _compute_navigation_signals(page_timeline)
        .join(_count_probed_accounts(requests, auth_events), "client_id", "left")
        .fillna({"probed_accounts": 0})
        .withColumn("probing", expr("probed_accounts / (probed_accounts + 2)"))
        .withColumn("score", 1 / (1 + exp(-log_odds)))
        .withColumn("is_bot", col("score") >= BOT_THRESHOLD)
    )


def exclude_bots(df: DataFrame, bot_scores: DataFrame) -> DataFrame:
    """Drop rows whose `client_id` is flagged `is_bot`, for reports on human traffic."""
    return lookup_join(
        df, bot_scores.where("is_bot").select("client_id"), "client_id", "left_anti"
    )
