"""Booking funnel drop-off: abandoned selections and recovery after login redirects."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct

from gangway.functions.clock import shift_timestamp
from gangway.operators.logins import gate_requests, with_login_state
from gangway.operators.selections import (
    filter_selection_requests,
    with_resume_link,
    with_selection,
)
from gangway.primitives.joins import as_of_join
from gangway.sources.folders import materialize

LOGIN_RECOVERY_WINDOW = timedelta(minutes=30)


def find_unfinished_selections(
    requests: DataFrame, auth_events: DataFrame, forms: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the accounts that submitted no passenger form since their latest selection, with a `link` to resume it."""
    selections = with_resume_link(with_selection(filter_selection_requests(requests)))
    resume_links = materialize(
        selections.select("request_id", "client_id", "ts", "link"), "links"
    )
    latest_selections = (
        with_login_state(resume_links.where(isnotnull("link")), auth_events)
        .groupBy(col("login_uid").alias("uid"))
        .agg(F.max(struct("ts", "request_id", "link")).alias("last"))
    )
    latest_forms = forms.groupBy("uid").agg(F.max("ts").alias("submitted_at"))
    return (
        accounts.join(latest_selections, "uid")
        .join(latest_forms, "uid", "left")
        .where("submitted_at IS NULL OR submitted_at < last.ts")
        .select("uid", "email", "last.request_id", "last.ts", "last.link")
    )


def compute_redirect_recovery(
    requests: DataFrame,
    auth_events: DataFrame,
    recovery_window: timedelta = LOGIN_RECOVERY_WINDOW,
) -> DataFrame:
    """Compute per protected page how often a known browser signed in within `recovery_window` of a login redirect."""
    auth_decisions = gate_requests(requests.where(isnotnull("client_id")), auth_events)
    redirects = auth_decisions.where("decision = 'redirected'").select(
        "request_id", "client_id", "ts", "page"
    )
    sign_ins = auth_events.where("action = 'sign_in'").selectExpr(
        "client_id", "ts", "auth_id", "ts AS signed_in_at"
    )
    is_recovered = col("signed_in_at") <= shift_timestamp("ts", recovery_window)
    return (
        as_of_join(
            materialize(redirects, "redirects"),
            sign_ins,
            "client_id",
            "request_id",
            "auth_id",
            forwards=True,
        )
        .groupBy("page")
        .agg(count("*").alias("redirects"), count_if(is_recovered).alias("recovered"))
        .withColumn("recovery_rate", col("recovered") / col("redirects"))
    )
