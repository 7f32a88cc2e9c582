"""Point-in-time cart lookups, used to charge payments and to reconstruct what the payment page showed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from gangway.functions.text import first_matching_rule
from gangway.functions.urls import decode_spaces
from gangway.functions.values import read_date, read_price
from gangway.operators import profiles
from gangway.operators.profiles import WriteStage
from gangway.primitives.joins import as_of_join, lookup_join
from gangway.schemas import SELECTION_FIELDS
from gangway.sources.folders import materialize


def with_cart(
    df: DataFrame, id_col: str, write_log: DataFrame, new_writes: DataFrame
) -> DataFrame:
    """Add each `uid`'s selection as of the row's `ts`, applying `new_writes` up to then on top of `write_log`.

    Also adds `has_profile`, the booking's `form_id` (new bookings only), and `paid_before`, which is
    true if the log shows the booking as paid. A new signup or booking replaces the whole selection,
    so only the latest one matters and profiles need not be rebuilt for each timestamp.
    """
    form_id = when(col("stage") == WriteStage.BOOKING.value, col("source_id")).alias(
        "form_id"
    )
    cart = struct(
        *[f"patch.{field}" for field in SELECTION_FIELDS],
        form_id,
        lit(False).alias("paid_before"),
    )
    events = profiles.filter_writes_with_uid(new_writes).select(
        "uid",
        "ts",
        struct("stage", "source_id").alias("write"),
        lit(True).alias("was_written"),
        when(
            col("stage").isin(WriteStage.SIGNUP.value, WriteStage.BOOKING.value), cart
        ).alias("new_cart"),
    )
    paid_before = expr("(card_info_seq >= room_type_seq) IS TRUE AS paid_before")
    logged_cart = struct(
        *SELECTION_FIELDS, lit(None).cast("long").alias("form_id"), paid_before
    )
    logged_carts = profiles.aggregate_writes(write_log).select(
        "uid", logged_cart.alias("logged_cart")
    )
    return (
        lookup_join(as_of_join(df, events, "uid", id_col, "write"), logged_carts, "uid")
        .withColumn("cart", coalesce("new_cart", "logged_cart"))
        .select(
            *df.columns,
            expr("was_written IS NOT NULL OR cart IS NOT NULL AS has_profile"),
            "cart.*",
        )
    )


def build_payment_ledger(
    accepted: DataFrame, write_log: DataFrame, new_writes: DataFrame, charged: DataFrame
) -> DataFrame:
    """Return each accepted payment with its cart, `status` and charged `amount`.

    Bookings are keyed by `uid` and `form_id`; `charged` holds those charged by an earlier run.
    """
    booking_key = struct("uid", "form_id").alias("booking")
    carts = materialize(
        with_cart(accepted, "payment_id", write_log, new_writes), "paid-carts"
    ).select("*", booking_key)
    first_payments = carts.groupBy("booking").agg(
        min_by("payment_id", struct("ts", "payment_id")).alias("first_payment")
    )
    uncharged_bookings = first_payments.join(
        charged.select(booking_key), "booking", "left_anti"
    )

    has_cart = isnotnull("room_type")
    typed_cols = {
        "destination": col("destination"),
        "start_date": read_date("start_date"),
        "room": decode_spaces("room_type"),
        "price": read_price("room_price"),
    }
    rules = {
        "no_cart": ~has_cart,
        "unpriced": typed_cols["price"].isNull(),
        "duplicate": col("paid_before") | ~equal_null("payment_id", "first_payment"),
    }
    ledger = lookup_join(carts, uncharged_bookings, "booking").select(
        *accepted.columns,
        first_matching_rule(rules, otherwise="charged").alias("status"),
        "form_id",
        *[when(has_cart, value).alias(name) for name, value in typed_cols.items()],
    )
    return ledger.withColumn(
        "amount", expr("CAST(IF(status = 'charged', price, 0) AS DECIMAL(10,2))")
    )


def resolve_displayed_carts(
    page_loads: DataFrame,
    write_log: DataFrame,
    new_writes: DataFrame,
    current_carts: DataFrame,
) -> DataFrame:
    """Return the cart shown on each payment page load and whether it is `still_current`.

    `page_loads` must include the `signed_in` and `uid` columns.
    """
    rules = {
        "redirected": ~col("signed_in"),
        "no_profile": ~col("has_profile"),
        "no_booking": isnull("room_type"),
    }
    is_shown = col("status") == "shown"
    current = current_carts.select(
        "uid", struct(current_carts.drop("uid").columns).alias("current")
    )
    return (
        lookup_join(
            with_cart(page_loads, "request_id", write_log, new_writes), current, "uid"
        )
        .withColumn("status", first_matching_rule(rules, otherwise="shown"))
        .withColumn("cart", when(is_shown, struct(profiles.cart_columns())))
        .withColumn("still_current", when(is_shown, equal_null("cart", "current")))
        .select("request_id", "ts", "uid", "status", "cart.*", "still_current")
    )
