"""Payment attempt processing. `mask_and_validate` keeps full card numbers and CVVs out of downstream data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from gangway.functions.cards import (
    card_brand,
    normalize_card_number,
    card_fingerprint,
    is_valid_number,
    last_four,
    mask_card_number,
)
from gangway.functions.clock import DAY, HOUR, shift_timestamp
from gangway.functions.text import first_matching_rule, utf16_length
from gangway.operators.profiles import WriteStage, to_writes
from gangway.operators.validation import billing_validation_errors, is_valid_form
from gangway.primitives.joins import as_of_join
from gangway.primitives.timeline import Timeline
from gangway.schemas import CARD_FIELDS
from gangway.session import derive_card_key
from gangway.sources.folders import materialize

MIN_OWNER_LENGTH = 5
RETRY_GAP = timedelta(minutes=30)
PAYMENT_TIMEOUT = HOUR
CARD_TESTING_WINDOW = timedelta(minutes=10)
CARD_TESTING_MIN_CARDS = 5

# Sort order for events with equal timestamps: card uses enter and leave the trailing window before it is counted.
_ENTER, _LEAVE, _COUNT = range(3)


def mask_and_validate(attempts: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Mask each attempt and set `status` to its first validation error, or 'accepted'.

    The expiry date is not validated. Does not deduplicate. Supports streaming input.
    """
    number = col("number")
    # Keyed by the payment page's error messages, in the order the page runs its checks.
    validation_rules = {
        "Wrong name": isnull("owner") | (utf16_length("owner") < MIN_OWNER_LENGTH),
        "Wrong card number": ~is_valid_number(number),
        "Wrong CVV": isnull("cvv") | ~col("cvv").rlike(r"\A[0-9]{3,4}\z"),
    }
    return attempts.withColumn("number", normalize_card_number("card_number")).select(
        "payment_id",
        "uid",
        "ts",
        first_matching_rule(validation_rules, otherwise="accepted").alias("status"),
        "owner",
        card_brand(number).alias("brand"),
        last_four(number).alias("last4"),
        "expiration_month",
        "expiration_year",
        *extra_cols,
    )


def screen_payments(attempts: DataFrame) -> DataFrame:
    """Return deduplicated, masked attempts with their validation `status`."""
    return mask_and_validate(attempts).distinct()


def get_payment_outcomes(attempts: DataFrame) -> DataFrame:
    """Return each attempt's id, uid, timestamp and `status`, without card details. Does not deduplicate."""
    return mask_and_validate(attempts).select("payment_id", "uid", "ts", "status")


def card_patches(screened: DataFrame) -> DataFrame:
    """Convert each accepted attempt into a write that updates the customer's stored card."""
    accepted = screened.where("status = 'accepted'")
    return to_writes(
        accepted, "payment_id", WriteStage.PAYMENT, card_info=struct(*CARD_FIELDS)
    )


def standardize_cards(attempts: DataFrame) -> DataFrame:
    """Deduplicate attempts and replace the card number with its brand, last four digits and masked display."""
    number = col("number")
    return (
        attempts.withColumn("number", normalize_card_number("card_number"))
        .select(
            "payment_id",
            "uid",
            "ts",
            "owner",
            card_brand(number).alias("brand"),
            last_four(number).alias("last4"),
            mask_card_number(number).alias("display"),
            "expiration_month",
            "expiration_year",
        )
        .distinct()
    )


def card_brand_profile(attempts: DataFrame) -> DataFrame:
    """Count attempts and distinct customers by card brand and card number validity."""
    number = col("number")
    return (
        attempts.withColumn("number", normalize_card_number("card_number"))
        .groupBy(
            card_brand(number).alias("brand"),
            is_valid_number(number).alias("number_valid"),
            "uid",
        )
        .agg(count_distinct("payment_id").alias("attempts"))
        .groupBy("brand", "number_valid")
        .agg(
            F.sum("attempts").alias("attempts"),
            count_if(col("uid") != "").alias("users"),
        )
    )


def sessionize_payment_retries(
    outcomes: DataFrame, gap: timedelta = RETRY_GAP
) -> DataFrame:
    """Group each customer's attempts into sessions that end on success or after `gap` of inactivity."""
    is_new_session = (col("previous.status") == "accepted") | (
        shift_timestamp("previous.ts", gap) <= col("ts")
    )
    sessions = Timeline(
        outcomes.where("uid != ''"), ["uid"], ["ts", "payment_id"]
    ).runs(is_new_session)
    return sessions.selectExpr(
        "first_payment_id",
        "uid",
        "first_ts AS started_at",
        "last_ts AS ended_at",
        "length AS attempts",
        "first_status",
        "last_status",
    )


def fingerprint(spark: SparkSession) -> Column:
    """Build the `card` column: a keyed hash of the card number, valid or not, or null if there is none."""
    return card_fingerprint(
        normalize_card_number("card_number"), derive_card_key(spark)
    ).alias("card")


def extract_card_uses(attempts: DataFrame) -> DataFrame:
    """Return the attempts that have a card number, with its fingerprint as `card`. Does not deduplicate."""
    with_number = attempts.where(normalize_card_number("card_number") != "")
    return with_number.select(
        "payment_id", "uid", "ts", fingerprint(attempts.sparkSession)
    )


def card_testing_alerts(
    card_uses: DataFrame,
    window: timedelta = CARD_TESTING_WINDOW,
    min_cards: int = CARD_TESTING_MIN_CARDS,
) -> DataFrame:
    """Return the card uses whose customer tried at least `min_cards` distinct cards in the trailing `window`.

    Each use enters the window at its timestamp and leaves one `window` later, so running sums give
    exact counts without a self-join. The distinct card count increases when a use enters and its card
    is not already in the window, and decreases when a use leaves and no later use keeps the card there.
    """
    ts = col("ts")
    expires_at = shift_timestamp("ts", window)
    card_uses = Timeline(
        card_uses.where("uid != ''"), ["uid", "card"], ["ts", "payment_id"]
    ).scan(earlier={"held_until": expires_at}, later={"used_again_at": ts})
    card_uses = materialize(card_uses.drop("card"), "card-uses")
    cards_added = when(col("held_until") > ts, 0).otherwise(1)
    cards_removed = when(col("used_again_at") < expires_at, 0).otherwise(1)

    def build_event(
        phase: int, event_ts: Column, attempts_delta: int, cards_delta: Column | int
    ) -> Column:
        fields = {
            "phase": phase,
            "ts": event_ts,
            "attempts": attempts_delta,
            "cards": cards_delta,
        }
        return struct([lit(value).alias(name) for name, value in fields.items()])

    events = [
        build_event(_ENTER, ts, 1, cards_added),
        build_event(_LEAVE, expires_at, -1, -cards_removed),
        build_event(_COUNT, ts, 0, 0),
    ]
    deltas = card_uses.select("payment_id", "uid", inline(array(events)))
    return (
        Timeline(deltas, ["uid"], ["ts", "phase", "payment_id"], has_copies=False)
        .scan(totals={"attempts": col("attempts"), "cards": col("cards")})
        .where((col("phase") == _COUNT) & (col("cards") >= min_cards))
        .drop("phase")
    )


def get_submitted_carts(forms: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the valid forms that have a `uid`, passing through `extra_cols`. Does not deduplicate."""
    return forms.where((col("uid") != "") & is_valid_form()).select(
        "form_id", "uid", "ts", *extra_cols
    )


def abandoned_carts(
    carts: DataFrame, outcomes: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Classify each cart by the payment attempts within `timeout`: 'paid', 'failed', or 'abandoned' if none."""
    attempts = outcomes.selectExpr(
        "uid",
        "ts",
        "payment_id",
        "ts AS tried_at",
        "IF(status = 'accepted', struct(payment_id, ts), NULL) AS payment",
    )
    due_at = shift_timestamp("ts", timeout)
    is_paid = col("payment.ts") <= due_at
    outcome = first_matching_rule(
        {"paid": is_paid, "failed": col("tried_at") <= due_at}, otherwise="abandoned"
    )
    return as_of_join(
        carts, attempts, "uid", "form_id", "payment_id", forwards=True
    ).select(
        *carts.columns,
        outcome.alias("outcome"),
        when(is_paid, col("payment.payment_id")).alias("payment_id"),
        when(is_paid, col("payment.ts")).alias("paid_at"),
    )


def match_billing(
    outcomes: DataFrame, addresses: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Match each accepted payment to the payer's latest billing address within `lookback`.

    `status` is 'missing', 'invalid' (with the validation errors in `reasons`) or 'valid'.
    """
    accepted = outcomes.where("status = 'accepted' AND uid != ''").select(
        "payment_id", "uid", "ts"
    )
    address = struct(
        "address_id", "ts", billing_validation_errors().alias("reasons")
    ).alias("address")
    submitted_addresses = addresses.select("uid", "ts", "address_id", address)
    rules = {"missing": isnull("address"), "invalid": col("address.reasons") != ""}
    return (
        as_of_join(
            materialize(accepted, "payments"),
            submitted_addresses,
            "uid",
            "payment_id",
            "address_id",
        )
        .withColumn(
            "address",
            when(shift_timestamp("address.ts", lookback) >= col("ts"), col("address")),
        )
        .withColumn("status", first_matching_rule(rules, otherwise="valid"))
        .select(*accepted.columns, "address.address_id", "status", "address.reasons")
    )
