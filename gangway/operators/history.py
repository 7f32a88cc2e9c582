"""Historical views of the write log, including bookings and values since overwritten in the profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gangway.functions.clock import utc_day
from gangway.functions.text import first_matching_rule
from gangway.functions.values import sum_amounts, read_price
from gangway.operators.profiles import filter_writes_with_uid, aggregate_writes
from gangway.primitives.timeline import Timeline
from gangway.schemas import SELECTION_FIELDS

AUDITED_FIELDS = (
    "first_name",
    "last_name",
    "email",
    *SELECTION_FIELDS,
    "confirmation_number",
)


def booking_writes(writes: DataFrame) -> DataFrame:
    """Return the writes that book a room for a customer."""
    return filter_writes_with_uid(writes).where(isnotnull("patch.room_type"))


def build_booking_versions(writes: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return every booking version with its status and details of the previous and next bookings.

    A booking is closed by the customer's next booking or 'set' operation. It is `paid` or `confirmed`
    if a card or confirmation number was written with it, or after it and before it was closed.
    `next_booking` is the selection that replaced it. `extra_cols` are additional columns to take
    from the booking's write.
    """
    events = (
        filter_writes_with_uid(writes)
        .withColumns(extra_cols)
        .selectExpr(
            "uid",
            "seq",
            "ts",
            *[f"patch.{field}" for field in SELECTION_FIELDS],
            "op = 'set' OR patch.room_type IS NOT NULL AS closes",
            "patch.card_info IS NOT NULL AS pays",
            "patch.confirmation_number IS NOT NULL AS confirms",
            *extra_cols,
        )
        .where("closes OR pays OR confirms")
    )
    is_booking = isnotnull("room_type")
    seq = col("seq")
    scanned = Timeline(events, ["uid"], ["seq"]).scan(
        earlier={"previous": when(is_booking, struct("destination"))},
        later={
            "next_booking": when(is_booking, struct("destination", "room_price")),
            "closing": when(col("closes"), struct("seq", "ts")),
            "next_payment": when(col("pays"), seq),
            "next_confirmation": when(col("confirms"), seq),
        },
        totals={"version": is_booking.cast("int")},
    )

    def occurs_before_close(seq_col: str) -> Column:
        return coalesce(col(seq_col) < col("closing.seq"), isnotnull(seq_col))

    return scanned.where(is_booking).select(
        "uid",
        "version",
        "seq",
        "ts",
        *SELECTION_FIELDS,
        col("previous.destination").alias("previous_destination"),
        col("closing.ts").alias("closed_at"),
        isnull("closing").alias("is_current"),
        (col("pays") | occurs_before_close("next_payment")).alias("paid"),
        (col("confirms") | occurs_before_close("next_confirmation")).alias("confirmed"),
        "next_booking",
        *extra_cols,
    )


def build_booking_history(writes: DataFrame) -> DataFrame:
    """Return every booking, versioned per customer, with `paid` and `confirmed` flags."""
    return build_booking_versions(writes).drop("next_booking")


def compute_booking_pace(history: DataFrame) -> DataFrame:
    """Count bookings opened, closed and still held, per sailing and day with a change."""
    opening_day = utc_day("ts")
    closing_day = when(~col("is_current"), greatest(opening_day, utc_day("closed_at")))
    changes = array(
        struct(opening_day.alias("day"), lit(1).alias("change")),
        struct(closing_day.alias("day"), lit(-1).alias("change")),
    )
    daily = (
        history.select(
            "destination",
            "start_date",
            read_price("room_price").alias("price"),
            inline(changes),
        )
        .dropna(subset=["destination", "start_date", "day"])
        .groupBy("destination", "start_date", "day")
        .agg(
            count_if(col("change") > 0).alias("opened"),
            count_if(col("change") < 0).alias("closed"),
            sum_amounts(col("change") * col("price")).alias("value_change"),
        )
    )
    cumulative_window = Window.partitionBy("destination", "start_date").orderBy("day")
    return daily.withColumns(
        {
            "held": F.sum(col("opened") - col("closed")).over(cumulative_window),
            "held_value": F.sum("value_change")
            .over(cumulative_window)
            .cast("decimal(20,2)"),
        }
    ).drop("value_change")


def rebooking_flows(versions: DataFrame) -> DataFrame:
    """Aggregate rebooking counts and price changes for each (from, to) pair of destinations."""
    rebookings = versions.select(
        col("destination").alias("from_destination"),
        col("next_booking.destination").alias("to_destination"),
        (read_price("next_booking.room_price") - read_price("room_price")).alias(
            "difference"
        ),
        "uid",
        "paid",
    )
    return (
        rebookings.dropna(subset=["from_destination", "to_destination"])
        .groupBy("from_destination", "to_destination")
        .agg(
            count("*").alias("rebookings"),
            count_distinct("uid").alias("accounts"),
            count_if("paid").alias("after_payment"),
            count_if(col("difference") > 0).alias("upgrades"),
            count_if(col("difference") < 0).alias("downgrades"),
            sum_amounts("difference").alias("price_change"),
        )
    )


def flag_stale_checkouts(writes: DataFrame) -> DataFrame:
    """Flag whether each cart's card and confirmation number are current or left from an earlier booking."""

    def classify_field_state(field: str) -> Column:
        field_seq = col(f"{field}_seq")
        rules = {"none": field_seq.isNull(), "stale": field_seq < col("room_type_seq")}
        return first_matching_rule(rules, otherwise="current")

    return (
        aggregate_writes(writes)
        .where(isnotnull("room_type_seq"))
        .select(
            "uid",
            col("room_type_seq").alias("booking_seq"),
            "destination",
            "confirmation_number",
            classify_field_state("card_info").alias("card_state"),
            classify_field_state("confirmation_number").alias("confirmation_state"),
        )
    )


def _written_value(field: str) -> Column:
    """Return the value written to a field, wrapped in an array, or null if the write does not touch it.

    The array distinguishes a cleared field (`[null]`) from an untouched one (null).
    """
    return expr(f"IF(resets OR {field} IS NOT NULL, array({field}), NULL)")


def build_confirmation_receipts(writes: DataFrame) -> DataFrame:
    """Return every confirmation with the profile's selection and card as of that write."""
    fields = (*SELECTION_FIELDS, "card_info")
    events = filter_writes_with_uid(writes).selectExpr(
        "uid",
        "seq",
        "ts",
        "op = 'set' AS resets",
        "patch.confirmation_number",
        *[f"patch.{name}" for name in fields],
    )
    scanned = Timeline(events, ["uid"], ["seq"]).scan(
        earlier={f"old_{name}": _written_value(name) for name in fields}
    )
    return (
        scanned.where(isnotnull("confirmation_number"))
        .withColumns(
            {name: coalesce(_written_value(name), f"old_{name}")[0] for name in fields}
        )
        .selectExpr(
            "seq",
            "uid",
            "ts",
            "confirmation_number",
            *SELECTION_FIELDS,
            "card_info.brand AS card_brand",
            "card_info.last4 AS card_last4",
        )
    )


def profile_change_feed(writes: DataFrame) -> DataFrame:
    """Return one row per audited field changed by each write, with the old and new values."""
    cast_exprs = [f"string(patch.{field}) AS {field}" for field in AUDITED_FIELDS]
    events = filter_writes_with_uid(writes).selectExpr(
        "uid", "seq", "ts", "op = 'set' AS resets", *cast_exprs
    )
    scanned = Timeline(events, ["uid"], ["seq"]).scan(
        earlier={f"old_{name}": _written_value(name) for name in AUDITED_FIELDS}
    )
    stack_args = ", ".join(
        f"'{field}', old_{field}[0], {field}" for field in AUDITED_FIELDS
    )
    return (
        scanned.selectExpr(
            "*",
            f"stack({len(AUDITED_FIELDS)}, {stack_args}) AS (field, old_value, new_value)",
        )
        .where(
            "(resets OR new_value IS NOT NULL) AND old_value IS DISTINCT FROM new_value"
        )
        .select("seq", "field", "uid", "ts", "old_value", "new_value")
    )
