"""Customer support datasets: contact messages, their context, and a per-customer overview."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    min_by,
    when,
)

from gangway.functions.clock import DAY, shift_timestamp
from gangway.functions.text import surrogate_key
from gangway.operators.history import booking_writes
from gangway.operators.profiles import replay_writes
from gangway.operators.validation import is_valid_form
from gangway.primitives.joins import as_of_join, lookup_join
from gangway.sources.folders import materialize


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by `message_id`, keeping the earliest delivery."""
    value_cols = [name for name in messages.columns if name != "message_id"]
    return messages.groupBy("message_id").agg(
        *[min_by(name, "received_at").alias(name) for name in value_cols]
    )


def append_messages(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Mark each distinct message as 'appended', with the sender's email and a surrogate key, or 'unknown_sender'."""
    is_known_sender = isnotnull("email")
    return lookup_join(
        deduplicate_messages(messages), accounts.select("uid", "email"), "uid"
    ).select(
        "message_id",
        "uid",
        "ts",
        when(is_known_sender, "appended").otherwise("unknown_sender").alias("status"),
        "email",
        "message",
        when(is_known_sender, surrogate_key("contact", "message_id")).alias(
            "contact_key"
        ),
    )


def message_context(
    contacts: DataFrame,
    forms: DataFrame,
    payment_outcomes: DataFrame,
    lookback: timedelta = DAY,
) -> DataFrame:
    """Join each appended message to the sender's latest form and payment attempt within the `lookback` window."""
    messages = materialize(
        contacts.where("status = 'appended'").select("message_id", "uid", "ts"),
        "messages",
    )
    # Both logs are unioned into one timeline, so prefix their ids to avoid collisions.
    form_events = forms.withColumn("valid", is_valid_form()).selectExpr(
        "uid",
        "ts",
        "array(0, form_id) AS id",
        "struct(form_id AS id, ts, valid) AS form",
    )
    payment_events = payment_outcomes.selectExpr(
        "uid",
        "ts",
        "array(1, payment_id) AS id",
        "struct(payment_id AS id, ts, status) AS payment",
    )

    def field_if_recent(event_col: str, field: str) -> Column:
        is_recent = shift_timestamp(f"{event_col}.ts", lookback) >= col("ts")
        return when(is_recent, col(f"{event_col}.{field}")).alias(
            f"{event_col}_{field}"
        )

    events = materialize(
        form_events.unionByName(payment_events, allowMissingColumns=True), "events"
    )
    return as_of_join(messages, events, "uid", "message_id", "id").select(
        *messages.columns,
        field_if_recent("form", "id"),
        field_if_recent("form", "valid"),
        field_if_recent("payment", "id"),
        field_if_recent("payment", "status"),
    )


def _aggregate_by_account(events: DataFrame, **aggregates: Column) -> DataFrame:
    return events.groupBy("uid").agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )


def customer_overview(
    accounts: DataFrame,
    writes: DataFrame,
    auth_events: DataFrame,
    forms: DataFrame,
    payment_outcomes: DataFrame,
    messages: DataFrame,
) -> DataFrame:
    """Return one row per account with its cart and activity. Each log is aggregated by uid before the joins."""
    is_accepted = col("status") == "accepted"
    carts = replay_writes(writes).select("uid", "destination", "confirmation_number")
    booking_counts = _aggregate_by_account(
        booking_writes(writes), bookings=count_distinct("seq")
    )
    login_stats = _aggregate_by_account(
        auth_events.where("action = 'sign_in'"),
        sign_ins=count_distinct("auth_id"),
        browsers=count_distinct("client_id"),
        last_sign_in=F.max("ts"),
    )
    form_counts = _aggregate_by_account(forms, forms=count_distinct("form_id"))
    payment_counts = _aggregate_by_account(
        payment_outcomes.distinct(),
        accepted_payments=count_if(is_accepted),
        failed_payments=count_if(~is_accepted),
    )
    message_counts = _aggregate_by_account(
        deduplicate_messages(messages), messages=count("*")
    )

    overview = accounts.select("uid", "email")
    for activity in (
        carts,
        booking_counts,
        login_stats,
        form_counts,
        payment_counts,
        message_counts,
    ):
        overview = overview.join(activity, "uid", "left")
    count_cols = [
        "bookings",
        "sign_ins",
        "browsers",
        "forms",
        "accepted_payments",
        "failed_payments",
        "messages",
    ]
    return overview.fillna(0, count_cols)
