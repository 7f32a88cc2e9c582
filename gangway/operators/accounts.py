"""Signups and accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    equal_null,
    isnull,
    lit,
    min_by,
    months_between,
    struct,
    trunc,
    when,
)

from gangway.functions.clock import utc_day
from gangway.functions.text import (
    all_matching_rules,
    ascii_lower,
    first_matching_rule,
    surrogate_key,
    is_email,
)
from gangway.operators.history import booking_writes
from gangway.operators.profiles import WriteStage, to_writes
from gangway.primitives.joins import lookup_join

# Fields that start empty in a seeded profile and are populated by later steps.
_UNSELECTED_FIELDS = ("destination", "suite", "date", "confirmation_num")


def deduplicate_signups(deliveries: DataFrame) -> DataFrame:
    """Return the earliest received record for each `signup_id`."""
    earliest_record = min_by(struct(deliveries.columns), "received_at")
    return (
        deliveries.groupBy("signup_id")
        .agg(earliest_record.alias("first"))
        .select("first.*")
    )


def register_accounts(
    signups: DataFrame, accounts: DataFrame, order_by: Sequence[str] = ("signup_id",)
) -> DataFrame:
    """Deduplicate signups and add a `status`: 'malformed_email', 'email_taken' or 'created'.

    An existing account keeps its email. An unused email goes to the first signup for it, sorted by `order_by`.
    """
    attempts = signups.distinct().withColumn(
        "address", when(is_email("email"), ascii_lower("email"))
    )
    first_signups = (
        attempts.groupBy("address")
        .agg(min_by("signup_id", struct(*order_by)).alias("winner"))
        .join(
            accounts.select(ascii_lower("email").alias("address")).distinct(),
            "address",
            "left_anti",
        )
    )
    rules = {
        "malformed_email": isnull("address"),
        "created": col("winner") == col("signup_id"),
    }
    status = first_matching_rule(rules, otherwise="email_taken")
    return lookup_join(attempts, first_signups, "address").select(
        *signups.columns, status.alias("status")
    )


def build_new_accounts(registrations: DataFrame) -> DataFrame:
    """Return an account row for each successful signup, including its `signup_id`."""
    return registrations.where("status = 'created'").selectExpr(
        "signup_id", "uid", "email", "first_name", "last_name", "ts AS created_at"
    )


def add_accounts(accounts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Append new accounts to the account table. On a uid conflict, keep the existing account or the first signup."""
    first_account = min_by(struct(*accounts.columns), "signup_id")
    new_accounts = (
        build_new_accounts(registrations)
        .groupBy("uid")
        .agg(first_account.alias("account"))
    )
    return accounts.unionByName(
        new_accounts.join(accounts, "uid", "left_anti").select("account.*")
    )


def signup_writes(registrations: DataFrame) -> DataFrame:
    """Build the 'set' write that initializes each new account's profile. The email is only written on booking."""
    created = registrations.where("status = 'created'")
    return to_writes(
        created,
        "signup_id",
        WriteStage.SIGNUP,
        first_name=col("first_name"),
        last_name=col("last_name"),
    )


def seed_profiles(signups: DataFrame) -> DataFrame:
    """Build one flat, unvalidated initial profile per signup, with empty selection fields."""
    return signups.distinct().select(
        "signup_id",
        surrogate_key("profile", "signup_id").alias("record_id"),
        "first_name",
        "last_name",
        "email",
        *[lit("").alias(field) for field in _UNSELECTED_FIELDS],
    )


def reconcile_accounts(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Report for each uid whether both account and profile exist, and which fields differ."""
    account_fields = accounts.select(
        "uid", struct("first_name", "last_name", "email").alias("account")
    )
    profile_fields = profiles.select(
        "uid", struct("first_name", "last_name", "email").alias("profile")
    )
    differences = all_matching_rules(
        {
            "first_name": ~equal_null("account.first_name", "profile.first_name"),
            "last_name": ~equal_null("account.last_name", "profile.last_name"),
            "email": ascii_lower("account.email") != ascii_lower("profile.email"),
        }
    )
    rules = {
        "no_profile": isnull("profile"),
        "no_account": isnull("account"),
        "different": differences != "",
    }
    return account_fields.join(profile_fields, "uid", "full").select(
        "uid",
        first_matching_rule(rules, otherwise="same").alias("status"),
        when(isnull("profile") | isnull("account"), "")
        .otherwise(differences)
        .alias("differences"),
    )


def account_cohorts(accounts: DataFrame, writes: DataFrame) -> DataFrame:
    """Compute the share of each monthly signup cohort that booked, by months since signup."""
    account_cohorts = accounts.select(
        "uid", trunc(utc_day("created_at"), "month").alias("cohort")
    )
    cohort_sizes = account_cohorts.groupBy("cohort").agg(
        count("*").alias("cohort_size")
    )
    monthly_bookings = (
        booking_writes(writes)
        .groupBy("uid", trunc(utc_day("ts"), "month").alias("month"))
        .agg(count_distinct("seq").alias("bookings"))
    )
    return (
        monthly_bookings.join(account_cohorts, "uid")
        .where("month >= cohort")
        .groupBy(
            "cohort",
            months_between("month", "cohort").cast("int").alias("months_after"),
        )
        .agg(count("*").alias("bookers"), F.sum("bookings").alias("bookings"))
        .join(cohort_sizes, "cohort")
        .selectExpr(
            "cohort",
            "months_after",
            "cohort_size",
            "bookers",
            "bookings",
            "bookers / cohort_size AS share",
        )
    )
