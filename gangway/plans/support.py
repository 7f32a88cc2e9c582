"""Jobs for customer support."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gangway.operators import support
from gangway.plans.inputs import load_payment_outcomes
from gangway.sources.folders import resolve_output_folder
from gangway.sources.store import append_with_quarantine
from gangway.sources.tables import read_table, read_tables


def _load_contacts(spark: SparkSession, input_dir: str) -> DataFrame:
    return support.append_messages(
        *read_tables(spark, input_dir, "contact_messages", "accounts")
    )


def append_messages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each contact message to `contacts` with its sender's email, quarantining unknown senders.

    Returns one row per message ID, keeping the first arrival. Message text is not validated and may be empty.
    """
    folder = resolve_output_folder(spark, output_dir) / "contacts"
    return append_with_quarantine(
        folder,
        _load_contacts(spark, input_dir),
        "message_id",
        col("status") == "appended",
    )


def message_context(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each message with the sender's latest booking and payment attempts from the preceding 24 hours.

    Returns one row per message from a known sender, with the form's validity and the payment's outcome.
    """
    forms = read_table(spark, input_dir, "passenger_forms")
    return support.message_context(
        _load_contacts(spark, input_dir), forms, load_payment_outcomes(spark, input_dir)
    )


def customer_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a summary of each customer's activity.

    Returns one row per account, with the current trip and counts of bookings, logins, forms, payments and messages.
    """
    accounts, writes, auth_events, forms, messages = read_tables(
        spark,
        input_dir,
        "accounts",
        "profile_writes",
        "auth_events",
        "passenger_forms",
        "contact_messages",
    )
    outcomes = load_payment_outcomes(spark, input_dir)
    return support.customer_overview(
        accounts, writes, auth_events, forms, outcomes, messages
    )
