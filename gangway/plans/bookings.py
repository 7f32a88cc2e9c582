"""Reports on current and past bookings."""

from pyspark.sql import DataFrame, SparkSession

from gangway.operators import accounts, bookings, history
from gangway.plans.inputs import load_current_profiles
from gangway.sources.folders import resolve_output_folder
from gangway.sources.store import publish_snapshot
from gangway.sources.tables import read_table, read_tables


def type_bookings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the dates, prices and counts of the current bookings and write the result to `typed_bookings`.

    Returns one row per profile with a room. The site stores only strings; unparseable values become null.
    """
    typed_bookings = bookings.type_bookings(load_current_profiles(spark, input_dir))
    return publish_snapshot(
        resolve_output_folder(spark, output_dir) / "typed_bookings", typed_bookings
    )


def audit_bookings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each current booking against the menu, since the site stores URL values unchecked.

    Returns one row per booking: 'unknown_offer', 'price_mismatch' or 'ok', with the offer's label, port
    and price.
    """
    typed_bookings = bookings.type_bookings(load_current_profiles(spark, input_dir))
    return bookings.audit_bookings(
        typed_bookings, read_table(spark, input_dir, "menu_entries")
    )


def cart_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up the current bookings by destination, sailing and room.

    Returns one row per group at each `level`, from 3 (all three dimensions) down to 0 (grand total).
    A price is counted once per booking, regardless of the number of passengers.
    """
    return bookings.rollup_cart_totals(
        bookings.type_bookings(load_current_profiles(spark, input_dir))
    )


def booking_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each customer's full booking history; the profile keeps only the latest booking.

    Returns one row per customer and `version`. A booking is valid until the next booking or 'set', and
    counts as paid or confirmed only if a card or confirmation number was written in that interval.
    """
    return history.build_booking_history(read_table(spark, input_dir, "profile_writes"))


def booking_pace(spark: SparkSession, input_dir: str) -> DataFrame:
    """Track each sailing's booking count and revenue over time.

    Returns one row per destination, start date and day on which a booking was made or replaced, with
    the running totals at the end of that day.
    """
    return history.compute_booking_pace(booking_history(spark, input_dir))


def rebooking_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize which destinations customers rebook to, and whether they upgrade or downgrade.

    Returns one row per pair of old and new destination, which may be the same.
    """
    return history.rebooking_flows(
        history.build_booking_versions(read_table(spark, input_dir, "profile_writes"))
    )


def stale_checkouts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag carts whose card or confirmation number is left over from an earlier booking.

    Rebooking keeps both, so an unpaid trip can appear paid. Returns one row per cart, with each of the
    two marked 'none', 'stale' or 'current'.
    """
    return history.flag_stale_checkouts(read_table(spark, input_dir, "profile_writes"))


def confirmation_receipts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up the trip and card as of the time each confirmation number was issued, ignoring later bookings.

    Returns one row per confirmation number write. Trip or card is null if the profile had none at the time.
    """
    return history.build_confirmation_receipts(
        read_table(spark, input_dir, "profile_writes")
    )


def account_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count how many accounts in each monthly signup cohort book in each month.

    Returns one row per cohort and month with a booking, with months counted from the signup month.
    """
    return accounts.account_cohorts(
        *read_tables(spark, input_dir, "accounts", "profile_writes")
    )
