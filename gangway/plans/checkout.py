"""Checkout jobs from signup to confirmation, runnable as individual stages or end to end.

The stages share table names, so running several against one `output_dir` builds a single profile
table, in which each field takes its value from the latest record regardless of run order. Each stage
returns its results for all the records it has processed in that directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gangway.functions.urls import PAYMENT_PAGE, is_page
from gangway.operators import (
    accounts,
    bookings,
    checkout,
    confirmations,
    ledger,
    logins,
    payments,
    profiles,
    validation,
)
from gangway.schemas import NEW_WRITE
from gangway.sources.folders import Folder, materialize, resolve_output_folder
from gangway.sources.profile_store import (
    ProfileStore,
    build_log_input,
    build_table_inputs,
)
from gangway.sources.store import (
    AppendTable,
    append_unseen,
    append_with_quarantine,
    publish_snapshot,
)
from gangway.sources.tables import read_table, read_tables


def _read_write_log(input_dir: str, output: Folder) -> DataFrame:
    return read_table(output.spark, input_dir, "profile_writes")


def _update_profiles(
    input_dir: str,
    output: Folder,
    table: AppendTable,
    build_writes: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Incrementally merge the write log and `table` into the profile store, and return the stored profiles."""
    store = ProfileStore(output / "profiles")
    store.catch_up(
        build_log_input(_read_write_log(input_dir, output))
        | build_table_inputs(table, build_writes)
    )
    return store.read()


def _process_signups(input_dir: str, output: Folder) -> DataFrame:
    signups, existing_accounts = read_tables(
        output.spark, input_dir, "signups", "accounts"
    )
    # Accounts created by earlier runs may not be in the input yet.
    created_accounts = (
        AppendTable(output / "signups", "email string, status string")
        .read()
        .where("status = 'created'")
    )
    signup_results = accounts.register_accounts(
        signups,
        existing_accounts.select("email").union(created_accounts.select("email")),
    )
    return append_with_quarantine(
        output / "signups", signup_results, "signup_id", col("status") == "created"
    )


def _process_bookings(
    input_dir: str, output: Folder, known_accounts: DataFrame
) -> DataFrame:
    forms, requests = read_tables(
        output.spark, input_dir, "passenger_forms", "page_requests"
    )
    booking_results = bookings.assemble_bookings(forms, requests, known_accounts)
    return append_with_quarantine(
        output / "bookings", booking_results, "form_id", col("status") == "booked"
    )


def _process_payments(input_dir: str, output: Folder) -> DataFrame:
    payment_results = payments.screen_payments(
        read_table(output.spark, input_dir, "payment_attempts")
    )
    return append_with_quarantine(
        output / "payments", payment_results, "payment_id", col("status") == "accepted"
    )


def _process_confirmations(input_dir: str, output: Folder, seed: int) -> DataFrame:
    page_loads = confirmations.extract_confirmation_loads(
        read_table(output.spark, input_dir, "page_requests")
    )
    confirmation_results = confirmations.assign_confirmations(page_loads, seed)
    return append_with_quarantine(
        output / "confirmations",
        confirmation_results,
        "request_id",
        col("status") == "issued",
    )


def register_accounts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create an account and an initial profile write per signup, unless its email is malformed or taken.

    Returns one row per signup. Emails are compared case-insensitively (ASCII only), and among duplicates
    the lowest id wins.

    Writes `signups` (with quarantine), `new_accounts` and `signup_writes`.
    """
    output = resolve_output_folder(spark, output_dir)
    signup_results = _process_signups(input_dir, output)
    append_unseen(
        output / "new_accounts",
        accounts.build_new_accounts(signup_results),
        "signup_id",
    )
    append_unseen(
        output / "signup_writes", accounts.signup_writes(signup_results), "source_id"
    )
    return signup_results.drop("ts")


def seed_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a flat record for every signup in the secondary profile store, `flat_profiles`.

    Returns one unvalidated row per signup, with a deterministic generated id. Trip fields are left empty.
    """
    flat_profiles = accounts.seed_profiles(read_table(spark, input_dir, "signups"))
    return append_unseen(
        resolve_output_folder(spark, output_dir) / "flat_profiles",
        flat_profiles,
        "signup_id",
    )


def update_destinations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set each existing profile's destination to the customer's latest pick.

    Returns one row per uid with a profile or a pick: 'updated', 'untouched' or 'unknown_profile'. A pick
    is a signed-in load of the dates page, and `old_destination` is the value stored before this run.

    Writes `picks`, `quarantined_picks` for customers without a profile, and the changed `profiles`.
    """
    output = resolve_output_folder(spark, output_dir)
    picks = logins.extract_destination_picks(
        *read_tables(spark, input_dir, "page_requests", "auth_events")
    )
    picks = append_unseen(output / "picks", picks, "request_id")
    store = ProfileStore(output / "profiles")
    store.catch_up(build_log_input(_read_write_log(input_dir, output)))
    profiles_before = store.read()

    def build_accepted_patches(picks_batch: DataFrame) -> DataFrame:
        return profiles.split_by_profile_existence(
            profiles_before, logins.build_pick_patches(picks_batch)
        )[0]

    append_unseen(
        output / "quarantined_picks",
        profiles.split_by_profile_existence(
            profiles_before, logins.build_pick_patches(picks)
        )[1],
        "source_id",
    )
    store.catch_up(
        build_table_inputs(
            AppendTable(output / "picks", picks.schema), build_accepted_patches
        )
    )
    return logins.summarize_picks(profiles_before, store.read(), picks)


def validate_passengers(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the validation rules that each passenger form fails.

    Returns one row per form. All fields of the first passenger are required, and any email must be well formed.
    """
    return validation.validate_passengers(
        read_table(spark, input_dir, "passenger_forms")
    )


def take_bookings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a booking from each valid form and the selection in its URL, and merge the latest into the profile.

    Returns one row per form: 'invalid_form', 'incomplete_selection', 'unknown_account' or else 'booked'.
    A booking leaves the profile's names, card and confirmation number unchanged.

    Writes `bookings` (with quarantine), `booking_writes` and the changed `profiles`.
    """
    output = resolve_output_folder(spark, output_dir)
    booking_results = _process_bookings(
        input_dir, output, read_table(spark, input_dir, "accounts")
    )
    writes_table = AppendTable(output / "booking_writes", NEW_WRITE)
    writes_table.append_unseen(
        bookings.build_booking_patches(booking_results), "source_id"
    )
    _update_profiles(input_dir, output, writes_table)
    return booking_results.drop("reasons")


def validate_billing(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the validation rules that each billing address fails, and write `billing_addresses` (with quarantine).

    Returns one row per address. All four fields are required, and lengths are in UTF-16 code units, as in a browser.
    """
    validated = validation.validate_billing(
        read_table(spark, input_dir, "billing_addresses")
    )
    folder = resolve_output_folder(spark, output_dir) / "billing_addresses"
    stored = append_with_quarantine(folder, validated, "address_id", col("valid"))
    return stored.select("address_id", "uid", "valid", "reasons")


def screen_payments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or reject each payment attempt, and merge the latest accepted card into the profile.

    Returns one row per attempt, with the first error the page would show ('Wrong name', 'Wrong card
    number' or 'Wrong CVV') or else 'accepted'. Card numbers are masked to brand and last four digits.

    Writes `payments` (masked, with quarantine) and the changed `profiles`.
    """
    output = resolve_output_folder(spark, output_dir)
    payment_results = _process_payments(input_dir, output)
    _update_profiles(
        input_dir,
        output,
        AppendTable(output / "payments", payment_results.schema),
        payments.card_patches,
    )
    return payment_results


def assign_confirmations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = confirmations.DEFAULT_SEED,
) -> DataFrame:
    """Issue a confirmation number for each confirmation page load, and merge the latest into the profile.

    Returns one row per page load: 'issued', or 'missing_uid' if its URL has no uid. Like the site, this
    does not check login, payment or uniqueness; `audit_confirmations` and `reissue_confirmations` do.

    Writes `confirmations` (with quarantine) and the changed `profiles`.
    """
    output = resolve_output_folder(spark, output_dir)
    confirmation_results = _process_confirmations(input_dir, output, seed)
    table = AppendTable(output / "confirmations", confirmation_results.schema)
    _update_profiles(input_dir, output, table, confirmations.confirmation_patches)
    return confirmation_results


def run_checkout(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = confirmations.DEFAULT_SEED,
) -> DataFrame:
    """Run the signup, booking, payment and confirmation stages on all raw activity and update the profiles.

    Returns one row per resulting profile, with its count of `new_writes`. Writes are applied in timestamp
    order, with ties broken by stage. Accounts created here can book in the same run.

    Writes each stage's results, then `accounts`, `rejects`, `checkout_writes` (the log of all accepted
    writes) and finally the changed `profiles`. Later runs are incremental: they append and merge only new data.
    """
    output = resolve_output_folder(spark, output_dir)
    signup_results = _process_signups(input_dir, output)
    all_accounts = accounts.add_accounts(
        read_table(spark, input_dir, "accounts"), signup_results
    )
    stage_results = (
        signup_results,
        _process_bookings(
            input_dir, output, publish_snapshot(output / "accounts", all_accounts)
        ),
        _process_payments(input_dir, output),
        _process_confirmations(input_dir, output, seed),
    )
    append_unseen(
        output / "rejects",
        checkout.build_rejected_records(*stage_results),
        "stage",
        "source_id",
    )
    writes_table = AppendTable(output / "checkout_writes", NEW_WRITE)
    writes_table.append_unseen(
        checkout.build_accepted_writes(*stage_results), "stage", "source_id"
    )
    write_counts = (
        writes_table.read().groupBy("uid").agg(count("*").alias("new_writes"))
    )
    return checkout.build_checkout_result(
        _update_profiles(input_dir, output, writes_table).join(
            write_counts, "uid", "left"
        )
    )


def payment_ledger(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the checkout and charge each booking once, to the first payment accepted while it is in the cart.

    Returns one row per accepted payment: 'no_cart', 'unpriced', 'duplicate' if its booking was already paid,
    or else 'charged' with the cart's price as its `amount`. Rebooking counts as a new booking.

    Writes the append-only `ledger`, with uncharged payments quarantined. Entries are never updated.
    """
    output = resolve_output_folder(spark, output_dir)
    run_checkout(spark, input_dir, output.path)
    payment_results = AppendTable(
        output / "payments", "payment_id long, uid string, ts timestamp, status string"
    ).read()
    ledger_table = AppendTable(
        output / "ledger", "payment_id long, uid string, form_id long, status string"
    )
    new_entries = ledger.build_payment_ledger(
        ledger_table.unseen(
            payment_results.where("status = 'accepted'").drop("status"), "payment_id"
        ),
        _read_write_log(input_dir, output),
        AppendTable(output / "checkout_writes", NEW_WRITE).read(),
        ledger_table.read().where("status = 'charged'"),
    )
    return append_with_quarantine(
        ledger_table.folder, new_entries, "payment_id", col("status") == "charged"
    )


def serve_carts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the customer's cart as of each payment page load, using the stored checkout writes.

    Returns one row per page load: 'redirected' if not signed in, 'no_profile', 'no_booking', or else 'shown'
    with the cart and a `still_current` flag. Runs the checkout first if it has no stored writes.

    Writes every customer's current cart to `carts`.
    """
    output = resolve_output_folder(spark, output_dir)
    writes_table = AppendTable(output / "checkout_writes", NEW_WRITE)
    if not writes_table.versions():
        run_checkout(spark, input_dir, output.path)
    carts = publish_snapshot(
        output / "carts",
        profiles.build_cart_view(_update_profiles(input_dir, output, writes_table)),
    )

    requests, auth_events = read_tables(
        spark, input_dir, "page_requests", "auth_events"
    )
    page_loads = requests.where(is_page("url", PAYMENT_PAGE)).select(
        "request_id", "client_id", "ts"
    )
    page_loads = logins.with_login_state(page_loads, auth_events).selectExpr(
        "request_id", "ts", "signed_in", "login_uid AS uid"
    )
    return ledger.resolve_displayed_carts(
        materialize(page_loads, "loads"),
        _read_write_log(input_dir, output),
        writes_table.read(),
        carts,
    )
