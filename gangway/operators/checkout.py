"""Combine the results of the signup, booking, payment and confirmation stages, for both batch and streaming."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from gangway.operators import accounts, bookings, confirmations, payments, profiles


def build_accepted_writes(
    signup_results: DataFrame,
    booking_results: DataFrame,
    payment_results: DataFrame,
    confirmation_results: DataFrame,
) -> DataFrame:
    """Union the profile writes for the accepted records of all four stages, dropping those without a uid."""
    stage_writes = (
        accounts.signup_writes(signup_results),
        bookings.build_booking_patches(booking_results),
        payments.card_patches(payment_results),
        confirmations.confirmation_patches(confirmation_results),
    )
    return profiles.filter_writes_with_uid(reduce(DataFrame.unionByName, stage_writes))


def build_rejected_records(
    signup_results: DataFrame,
    booking_results: DataFrame,
    payment_results: DataFrame,
    confirmation_results: DataFrame,
) -> DataFrame:
    """Union the rejected records of all four stages, each with its `stage` and `reason`."""

    def select_rejected(
        stage: str, results: DataFrame, id_column: str, accepted_status: str
    ) -> DataFrame:
        return results.where(col("status") != accepted_status).selectExpr(
            f"'{stage}' AS stage",
            f"{id_column} AS source_id",
            "uid",
            "ts",
            "status AS reason",
        )

    stage_rejections = (
        select_rejected("signup", signup_results, "signup_id", "created"),
        select_rejected("booking", booking_results, "form_id", "booked"),
        select_rejected("payment", payment_results, "payment_id", "accepted"),
        select_rejected("confirmation", confirmation_results, "request_id", "issued"),
    )
    return reduce(DataFrame.unionByName, stage_rejections)


def build_checkout_result(profiles_with_counts: DataFrame) -> DataFrame:
    """Flatten profiles that have a `new_writes` count, and add a `has_confirmation` flag."""
    flattened = profiles.flatten(profiles_with_counts)
    has_confirmation = isnotnull("confirmation_number").alias("has_confirmation")
    return flattened.select(
        *flattened.drop("new_writes").columns, has_confirmation, "new_writes"
    ).fillna({"new_writes": 0})
