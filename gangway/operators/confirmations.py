"""Confirmation numbers. The site issues one on every load of the confirmation page, without validation."""

from datetime import timedelta
from itertools import count
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count_distinct,
    isnotnull,
    lit,
    md5,
    min_by,
    nullif,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from gangway.functions.clock import shift_timestamp
from gangway.functions.text import first_matching_rule
from gangway.functions.urls import CONFIRMATION_PAGE, is_page, extract_query
from gangway.operators.logins import with_login_state
from gangway.operators.profiles import (
    WriteStage,
    filter_writes_with_uid,
    to_writes,
    aggregate_writes,
    build_patch,
    replay_writes,
)
from gangway.primitives.joins import as_of_join, lookup_join
from gangway.primitives.timeline import numbered
from gangway.sources.folders import materialize

MAX_CONFIRMATION_NUMBER = 10_000_000
DEFAULT_SEED = 42
PAYMENT_WINDOW = timedelta(minutes=30)

_INVERSE_GOLDEN_RATIO = 0.6180339887


class ConfirmationNumbersExhaustedError(RuntimeError):
    """Raised when more customers hold a confirmation than there are available numbers."""


def extract_confirmation_loads(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the confirmation page loads, with the `uid` from the query string, if any. Keeps duplicates."""
    return requests.where(is_page("url", CONFIRMATION_PAGE)).select(
        "request_id",
        "client_id",
        nullif(extract_query("url"), lit("")).alias("uid"),
        "ts",
        *extra_columns,
    )


def assign_confirmations(page_loads: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign a number to each page load that has a uid. It is a hash of the load, so reruns are deterministic."""
    digest = md5(concat_ws(":", lit(seed), "uid", "request_id"))
    hash_value = conv(substring(digest, 1, 15), 16, 10).cast("long")
    has_uid = isnotnull("uid")
    return (
        page_loads.select("request_id", "uid", "ts")
        .distinct()
        .withColumn("status", when(has_uid, "issued").otherwise("missing_uid"))
        .withColumn(
            "confirmation_number",
            when(has_uid, hash_value % MAX_CONFIRMATION_NUMBER + 1).cast("int"),
        )
    )


def confirmation_patches(assigned: DataFrame) -> DataFrame:
    """Build the profile update for each issued confirmation number."""
    issued = assigned.where("status = 'issued'")
    return to_writes(
        issued,
        "request_id",
        WriteStage.CONFIRMATION,
        confirmation_number=col("confirmation_number"),
    )


def confirmation_collisions(writes: DataFrame) -> DataFrame:
    """Return the numbers ever issued to more than one customer, with their count of current holders."""
    collisions = (
        filter_writes_with_uid(writes)
        .where(isnotnull("patch.confirmation_number"))
        .groupBy("patch.confirmation_number", "uid")
        .agg(count_distinct("seq").alias("issues"), F.min("seq").alias("first_seq"))
        .groupBy("confirmation_number")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("issues").alias("issues"),
            min_by("uid", "first_seq").alias("first_uid"),
        )
        .where("accounts > 1")
    )
    holder_counts = (
        replay_writes(writes)
        .groupBy("confirmation_number")
        .agg(F.count("*").alias("current_holders"))
    )
    return collisions.join(holder_counts, "confirmation_number", "left").fillna(
        {"current_holders": 0}
    )


def get_confirmation_holders(writes: DataFrame) -> DataFrame:
    """Return the profiles that hold a number, with that number as `old_number` and the `seq` of its write."""
    holders = aggregate_writes(writes, fields=["confirmation_number"]).where(
        isnotnull("confirmation_number")
    )
    return holders.selectExpr(
        "uid", "confirmation_number AS old_number", "confirmation_number_seq AS seq"
    )


def reissue_confirmations(
    holders: DataFrame, highest: int = MAX_CONFIRMATION_NUMBER
) -> DataFrame:
    """Resolve collisions by keeping each number with its earliest holder and assigning unused numbers to the rest.

    The nth displaced holder gets the nth unused number, so no retries are needed. Raises
    `ConfirmationNumbersExhaustedError` if there are too few numbers.
    """
    in_range = col("old_number").between(1, highest)
    used_numbers = holders.groupBy("old_number").agg(
        F.min("seq").alias("first_seq"), F.count("*").alias("holders")
    )
    required_count = (
        used_numbers.agg(F.sum(col("holders") - (~in_range).cast("int"))).first()[0]
        or 0
    )
    if required_count > highest:
        raise ConfirmationNumbersExhaustedError(
            f"{required_count} confirmation numbers are needed, but only {highest} exist"
        )

    # A stride coprime to the range size visits each number once and spreads the new ones across the range.
    stride = next(
        n for n in count(int(highest * _INVERSE_GOLDEN_RATIO)) if gcd(n, highest) == 1
    )
    unused_numbers = (
        holders.sparkSession.range(1, required_count + 1)
        .withColumn("free_number", (col("id") * stride % highest + 1).cast("int"))
        .join(used_numbers, col("free_number") == col("old_number"), "left_anti")
    )
    flagged_holders = lookup_join(holders, used_numbers, "old_number").withColumn(
        "reissued", col("seq") != col("first_seq")
    )
    displaced = numbered(flagged_holders.where("reissued"), ["seq"], "turn")
    reassigned = displaced.join(
        numbered(unused_numbers, ["id"], "turn"), "turn"
    ).selectExpr("uid", "old_number", "free_number AS new_number", "true AS reissued")
    unchanged = flagged_holders.where("NOT reissued").selectExpr(
        "uid", "old_number", "old_number AS new_number", "reissued"
    )
    return unchanged.unionByName(reassigned)


def build_reissue_writes(reissued: DataFrame, write_log: DataFrame) -> DataFrame:
    """Build the updates that give displaced holders their new numbers, to be appended to the write log.

    They take the next sequence numbers in uid order and the latest timestamp in the log, so the
    output is deterministic.
    """
    max_seq, max_ts_micros = write_log.agg(
        F.max("seq"), F.max(unix_micros("ts"))
    ).first()
    return numbered(reissued.where("reissued"), ["uid"], "turn").select(
        (col("turn") + (max_seq or 0)).alias("seq"),
        "uid",
        timestamp_micros(lit(max_ts_micros or 0)).alias("ts"),
        lit("update").alias("op"),
        build_patch(confirmation_number=col("new_number")).alias("patch"),
    )


def audit_confirmations(
    page_loads: DataFrame,
    auth_events: DataFrame,
    payment_results: DataFrame,
    payment_window: timedelta = PAYMENT_WINDOW,
) -> DataFrame:
    """Return each issued confirmation with its login state and latest prior accepted payment within `payment_window`."""
    rules = {"none": ~col("signed_in"), "own": col("login_uid") == col("uid")}
    login_status = first_matching_rule(rules, otherwise="other").alias("login")
    issued = materialize(page_loads.where(isnotnull("uid")), "loads")
    issued = materialize(
        with_login_state(issued, auth_events).select(
            "request_id", "uid", "ts", login_status
        ),
        "logins",
    )
    accepted_payments = payment_results.where("status = 'accepted'").selectExpr(
        "uid", "ts", "payment_id", "struct(payment_id, ts) AS payment"
    )
    is_within_window = shift_timestamp("payment.ts", payment_window) >= col("ts")
    return (
        as_of_join(issued, accepted_payments, "uid", "request_id", "payment_id")
        .select(
            *issued.columns,
            when(is_within_window, col("payment.payment_id")).alias("payment_id"),
        )
        .withColumn("paid", isnotnull("payment_id"))
    )
