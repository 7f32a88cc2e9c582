"""Derived inputs shared by jobs in several modules."""

from pyspark.sql import DataFrame, SparkSession

from gangway.operators import audiences, payments, profiles
from gangway.sources.tables import read_table, read_tables


def load_current_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the current nested profiles by replaying the write log."""
    return profiles.replay_writes(read_table(spark, input_dir, "profile_writes"))


def load_payment_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the status of each payment attempt, excluding all card details."""
    return payments.get_payment_outcomes(
        read_table(spark, input_dir, "payment_attempts")
    )


def destination_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the requests that select a destination listed on the menu."""
    return audiences.destination_views(
        *read_tables(spark, input_dir, "page_requests", "menu_entries")
    )
