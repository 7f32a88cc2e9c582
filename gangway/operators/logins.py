"""Login state and sessions derived from auth events, and authorization of page requests."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    isnotnull,
    when,
)

from gangway.functions.clock import HOUR, SECOND, floor_timestamp
from gangway.functions.urls import GATED_PAGES, page_of
from gangway.operators.profiles import WriteStage, to_writes
from gangway.operators.selections import filter_destination_requests
from gangway.primitives.joins import as_of_join
from gangway.primitives.timeline import Timeline
from gangway.sources.folders import materialize

MIN_FAILED_STREAK = 3


def filter_login_changes(auth_events: DataFrame) -> DataFrame:
    """Return the events that set a browser's login state: sign-ins and sign-outs."""
    changes = auth_events.where("action IN ('sign_in', 'sign_out')")
    return changes.select("auth_id", "client_id", "ts", "action", "uid")


def with_login_state(requests: DataFrame, auth_events: DataFrame) -> DataFrame:
    """Deduplicate requests and add the browser's `signed_in` and `login_uid` as of each request."""
    states = filter_login_changes(auth_events).selectExpr(
        "client_id", "ts", "auth_id", "struct(action, uid) AS state"
    )
    signed_in = col("state.action").eqNullSafe("sign_in")
    return (
        as_of_join(requests, states, "client_id", "request_id", "auth_id")
        .withColumns(
            {"signed_in": signed_in, "login_uid": when(signed_in, col("state.uid"))}
        )
        .drop("state")
    )


def parse_page_loads(requests: DataFrame) -> DataFrame:
    """Replace each request's URL with its `page`. Does not deduplicate. Supports streaming input."""
    return requests.select(
        "request_id", "client_id", "ts", page_of("url").alias("page")
    )


def authorize_page_loads(page_loads: DataFrame, auth_events: DataFrame) -> DataFrame:
    """Mark each page load as 'allowed' by the login check or 'redirected' to the login page."""
    is_redirected = col("page").isin(*GATED_PAGES) & ~col("signed_in")
    return (
        with_login_state(page_loads, auth_events)
        .withColumnRenamed("login_uid", "uid")
        .withColumn("decision", when(is_redirected, "redirected").otherwise("allowed"))
    )


def gate_requests(requests: DataFrame, auth_events: DataFrame) -> DataFrame:
    """Deduplicate requests and add the signed-in user and the login check's `decision`."""
    return authorize_page_loads(parse_page_loads(requests), auth_events)


def extract_destination_picks(requests: DataFrame, auth_events: DataFrame) -> DataFrame:
    """Return each destination picked by a signed-in customer, with their `uid`."""
    picks = materialize(filter_destination_requests(requests), "picks")
    picks = with_login_state(picks, auth_events).where(isnotnull("login_uid"))
    return picks.selectExpr("request_id", "login_uid AS uid", "ts", "destination")


def build_pick_patches(picks: DataFrame) -> DataFrame:
    """Convert each pick into a write that updates the customer's destination."""
    return to_writes(
        picks, "request_id", WriteStage.PICK, destination=col("destination")
    )


def summarize_picks(
    profiles_before: DataFrame, profiles_after: DataFrame, picks: DataFrame
) -> DataFrame:
    """Summarize how picks changed the stored destination, for each uid with a profile or a pick."""
    old_destinations = profiles_before.selectExpr(
        "uid", "destination AS old_destination", "true AS has_profile"
    )
    destinations = old_destinations.join(
        profiles_after.select("uid", "destination"), "uid"
    )
    return destinations.join(
        picks.groupBy("uid").agg(count("*").alias("picks")), "uid", "full"
    ).selectExpr(
        "uid",
        "CASE WHEN has_profile IS NULL THEN 'unknown_profile' WHEN picks IS NULL THEN 'untouched'"
        " ELSE 'updated' END AS status",
        "coalesce(picks, 0) AS picks",
        "old_destination",
        "destination",
    )


def _build_browser_timeline(auth_events: DataFrame) -> Timeline:
    return Timeline(
        auth_events.select("auth_id", "client_id", "ts", "action", "uid"),
        ["client_id"],
        ["ts", "auth_id"],
    )


def auth_sessions(auth_events: DataFrame) -> DataFrame:
    """Build login sessions per browser.

    A sign-in during an open session is ignored. `ended_at` is null for sessions that are still open.
    """
    is_sign_in = col("action") == "sign_in"
    return (
        _build_browser_timeline(filter_login_changes(auth_events))
        .scan(
            earlier={"was_signed_in": is_sign_in},
            later={"ended_at": when(~is_sign_in, col("ts"))},
        )
        .where(is_sign_in & expr("was_signed_in IS NOT TRUE"))
        .selectExpr("auth_id", "client_id", "uid", "ts AS started_at", "ended_at")
    )


def failed_login_streaks(
    auth_events: DataFrame, min_failures: int = MIN_FAILED_STREAK
) -> DataFrame:
    """Find runs of consecutive failed sign-ins per browser, flagging those ended by a successful sign-in."""
    attempted_uid = when(
        (col("action") == "sign_in_failed") & (col("uid") != ""), col("uid")
    )
    return (
        _build_browser_timeline(auth_events)
        .runs(
            col("previous.action") != col("action"),
            count_distinct(attempted_uid).alias("accounts"),
        )
        .where(
            (col("first_action") == "sign_in_failed") & (col("length") >= min_failures)
        )
        .selectExpr(
            "first_auth_id",
            "client_id",
            "first_ts AS started_at",
            "last_ts AS ended_at",
            "length AS failures",
            "accounts",
            "next_action <=> 'sign_in' AS got_in",
        )
    )


def _peak_since(window_spec: WindowSpec) -> Column:
    """Rebase a period's `peak` from its own starting session count to that of the window's first period."""
    net_change = col("opened") - col("closed")
    return (
        F.sum(net_change).over(window_spec.orderBy("start")) - net_change + col("peak")
    )


def _roll_up_periods(periods: DataFrame, width: timedelta) -> DataFrame:
    """Roll periods up into buckets of `width`. Each `peak` is relative to the session count just before its period."""
    # The count carried into a bucket is also a candidate peak, unless it changes exactly at the bucket's start.
    carryover_peak = when(F.min("start") > col("wide_start"), 0)
    return (
        periods.withColumn("wide_start", floor_timestamp("start", width))
        .withColumn("peak", _peak_since(Window.partitionBy("wide_start")))
        .groupBy("wide_start")
        .agg(F.sum("opened"), F.sum("closed"), greatest(F.max("peak"), carryover_peak))
        .toDF("start", "opened", "closed", "peak")
    )


def count_concurrent_logins(sessions: DataFrame) -> DataFrame:
    """Compute sessions opened, sessions closed and peak concurrency for each hour with a change.

    Timestamps are rolled up into seconds, then into hours. Regardless of traffic, window partition
    size is bounded by the microseconds in a second, the seconds in an hour or the hours in the log.
    """
    deltas = (
        sessions.selectExpr(
            "stack(2, started_at, 1, 0, ended_at, 0, 1) AS (start, opened, closed)"
        )
        .where(isnotnull("start"))
        .groupBy("start")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn("peak", col("opened") - col("closed"))
    )
    hourly = _roll_up_periods(_roll_up_periods(deltas, SECOND), HOUR)
    return hourly.withColumn(
        "peak", _peak_since(Window.partitionBy())
    ).withColumnRenamed("start", "hour_start")
