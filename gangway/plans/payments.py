"""Jobs for payments, confirmation numbers and fraud detection."""

from pyspark.sql import DataFrame, SparkSession

from gangway.operators import bookings, confirmations, fraud, payments, profiles
from gangway.plans.inputs import load_current_profiles, load_payment_outcomes
from gangway.sources.folders import Folder, materialize, resolve_output_folder
from gangway.sources.profile_store import ProfileStore, build_log_input
from gangway.sources.store import append_unseen, publish_snapshot
from gangway.sources.tables import read_table, read_tables


def _read_payment_attempts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "payment_attempts")


def standardize_cards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the payment attempts to `shareable_payments` with the card number and CVV removed.

    Returns one row per attempt, accepted or not, with a masked `display` value such as '**** **** **** 1111'.
    """
    masked_attempts = payments.standardize_cards(
        _read_payment_attempts(spark, input_dir)
    )
    return publish_snapshot(
        resolve_output_folder(spark, output_dir) / "shareable_payments", masked_attempts
    )


def card_brand_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize payment attempts by card brand and card number validity.

    Returns one row per brand and validity. Invalid numbers are still assigned a brand by their prefix.
    """
    return payments.card_brand_profile(_read_payment_attempts(spark, input_dir))


def payment_retries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group payment attempts into retry sessions and report how each started and ended.

    Returns one row per session. A session ends with an accepted attempt or after 30 minutes of inactivity.
    """
    return payments.sessionize_payment_retries(load_payment_outcomes(spark, input_dir))


def abandoned_carts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each valid passenger form by its payment outcome within one hour of submission.

    Returns one row per customer form: 'paid' with the first accepted payment, 'failed' if every attempt
    was declined, or 'abandoned' if there were no attempts.
    """
    carts = materialize(
        payments.get_submitted_carts(read_table(spark, input_dir, "passenger_forms")),
        "carts",
    )
    return payments.abandoned_carts(carts, load_payment_outcomes(spark, input_dir))


def match_billing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag accepted payments that cannot be invoiced because they have no valid billing address.

    Returns one row per accepted payment, with the payer's latest address from the preceding 24 hours,
    marked 'missing', 'invalid' or 'valid'.
    """
    outcomes = load_payment_outcomes(spark, input_dir)
    return payments.match_billing(
        outcomes, read_table(spark, input_dir, "billing_addresses")
    )


def expiring_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag stored cards that expire before the trip starts.

    The payment page does not validate the expiry date. Returns one row per dated booking with a card,
    marked 'unreadable', 'expired' or 'ok'.
    """
    return bookings.expiring_cards(load_current_profiles(spark, input_dir))


def card_testing_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag attempts by accounts that use five or more distinct cards within ten minutes.

    This pattern is typical of testing stolen card numbers. Returns one row per flagged attempt, with
    the attempt and distinct card counts for the trailing ten-minute window.
    """
    return payments.card_testing_alerts(
        payments.extract_card_uses(_read_payment_attempts(spark, input_dir))
    )


def linked_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared browsers and cards.

    Returns one row per account, with its component's minimum uid and size. Small components tend to be
    households; large ones are agencies or fraud rings.
    """
    accounts, auth_events = read_tables(spark, input_dir, "accounts", "auth_events")
    return fraud.group_linked_accounts(
        accounts,
        fraud.extract_account_tokens(
            accounts, auth_events, _read_payment_attempts(spark, input_dir)
        ),
    )


def risk_distance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each account's shortest-path distance to a card tester via shared browsers and cards.

    Returns one row per account connected to a card tester, with the number of `hops` to the nearest one.
    """
    accounts, auth_events = read_tables(spark, input_dir, "accounts", "auth_events")
    tokens = fraud.extract_account_tokens(
        accounts, auth_events, _read_payment_attempts(spark, input_dir)
    )
    return fraud.compute_risk_distance(
        accounts, tokens, card_testing_alerts(spark, input_dir)
    )


def confirmation_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find confirmation numbers issued to multiple customers; the site does not enforce uniqueness.

    Returns one row per duplicated number, with its first holder and how many profiles still hold it.
    """
    return confirmations.confirmation_collisions(
        read_table(spark, input_dir, "profile_writes")
    )


def _store_reissues(
    write_log: DataFrame, output: Folder
) -> tuple[DataFrame, DataFrame]:
    """Write and return each holder's old and new number, and the profile writes that apply the changes."""
    holders = materialize(confirmations.get_confirmation_holders(write_log), "holders")
    reissued = publish_snapshot(
        output / "reissued_numbers", confirmations.reissue_confirmations(holders)
    )
    reissue_writes = materialize(
        confirmations.build_reissue_writes(reissued, write_log), "reissue-writes"
    )
    append_unseen(output / "reissue_writes", reissue_writes, "seq", "uid")
    return reissued, reissue_writes


def reissue_confirmations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a new confirmation number to each customer who shares one with an earlier holder.

    Returns one row per holder, with the old and new number. Fails before writing any output if the
    available numbers are exhausted.

    Writes `reissued_numbers`, plus the corresponding profile updates to `reissue_writes`, which continues
    the write log's sequence.
    """
    return _store_reissues(
        read_table(spark, input_dir, "profile_writes"),
        resolve_output_folder(spark, output_dir),
    )[0]


def apply_reissues(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reissue duplicate confirmation numbers and apply the new numbers to customer profiles.

    Returns one row per resulting profile, with its `old_number`, a `reissued` flag and the reissue write's `seq`.

    Writes the same outputs as `reissue_confirmations`, plus the updated `profiles`.
    """
    output = resolve_output_folder(spark, output_dir)
    write_log = read_table(spark, input_dir, "profile_writes")
    (reissued, reissue_writes), store = _store_reissues(
        write_log, output
    ), ProfileStore(output / "profiles")
    store.catch_up(build_log_input(reissue_writes) | build_log_input(write_log))
    changes = reissued.drop("new_number").join(
        reissue_writes.select("uid", "seq"), "uid", "left"
    )
    return (
        profiles.flatten(store.read())
        .join(changes, "uid", "left")
        .fillna({"reissued": False})
    )


def audit_confirmations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each confirmation for a matching login and payment, neither of which the site enforces.

    Returns one row per issued number. `login` is 'none', 'own' or 'other', and `paid` indicates whether
    the customer had an accepted payment in the preceding 30 minutes.
    """
    requests, auth_events = read_tables(
        spark, input_dir, "page_requests", "auth_events"
    )
    outcomes = load_payment_outcomes(spark, input_dir)
    return confirmations.audit_confirmations(
        confirmations.extract_confirmation_loads(requests), auth_events, outcomes
    )
