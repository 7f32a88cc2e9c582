"""The profile store: one document per uid, materialized from a write log.

A write is `(seq, uid, ts, op, patch)`, ordered by `seq`. The 'set' op clears the profile first;
each non-null top-level field of the patch then overwrites the stored field, with no deep merge.
"""

from collections.abc import Sequence
from datetime import datetime
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.types import IntegerType, LongType, StructType, TimestampType

from gangway.functions.text import is_non_empty
from gangway.functions.urls import decode_spaces
from gangway.primitives.joins import lookup_join
from gangway.schemas import (
    CARD_FIELDS,
    PASSENGER_FIELDS,
    PATCH,
    PROFILE_FIELDS,
    SELECTION_FIELDS,
)

_FLAT_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    *SELECTION_FIELDS,
    *[f"passenger_one.{field} AS p1_{field}" for field in PASSENGER_FIELDS],
    *[f"passenger_two.{field} AS p2_{field}" for field in PASSENGER_FIELDS],
    *[f"card_info.{field} AS card_{field}" for field in CARD_FIELDS],
    "confirmation_number",
)

# The cart page decodes only this many spaces in a room name.
_CART_DECODED_SPACES = 2

# A composite `seq` that orders writes across sources. Dump and log writes have a null `ts` here, so they sort first.
POSITION = (
    StructType()
    .add("ts", TimestampType())
    .add("stage", IntegerType())
    .add("id", LongType())
)


class WriteStage(Enum):
    """The source of a write. Writes with the same timestamp are applied in this order."""

    DUMP, LOG, SIGNUP, PICK, BOOKING, PAYMENT, CONFIRMATION = range(7)


def build_patch(**fields: Column) -> Column:
    """Build a patch that sets the given fields and leaves all others unchanged."""
    return struct(*[fields.get(name, lit(None)) for name in PROFILE_FIELDS]).cast(PATCH)


def to_writes(
    records: DataFrame, id_col: str, stage: WriteStage, **fields: Column
) -> DataFrame:
    """Convert each record to a write, keeping its id as `source_id`. Only signups use the 'set' op."""
    return records.select(
        lit(stage.value).alias("stage"),
        col(id_col).alias("source_id"),
        "uid",
        "ts",
        lit("set" if stage is WriteStage.SIGNUP else "update").alias("op"),
        build_patch(**fields).alias("patch"),
    )


def _with_position(writes: DataFrame, position_sql: str) -> DataFrame:
    return writes.select(
        expr(f"struct({position_sql})").cast(POSITION).alias("seq"),
        "uid",
        "op",
        "patch",
    )


def sequence_by_time(writes: DataFrame) -> DataFrame:
    """Assign a `POSITION` as `seq` to the output of `to_writes`, so that it can be merged."""
    return _with_position(writes, "ts, stage, source_id")


def sequence_by_log_order(write_log: DataFrame) -> DataFrame:
    """Assign a `POSITION` as `seq` to the write log, ordering it before all writes from `sequence_by_time`."""
    return _with_position(write_log, f"NULL, {WriteStage.LOG.value}, seq")


def to_initial_writes(profiles: DataFrame) -> DataFrame:
    """Convert each dumped profile to a 'set' write, with a `POSITION` that sorts before the write log."""
    writes = profiles.select(
        "uid", lit("set").alias("op"), struct(*PROFILE_FIELDS).alias("patch")
    )
    return _with_position(writes, f"NULL, {WriteStage.DUMP.value}, 0")


def filter_writes_with_uid(writes: DataFrame) -> DataFrame:
    """Keep the writes that have a uid. A write with an empty uid would target the root of the store."""
    return writes.where(col("uid") != "")


def is_missing_uid() -> Column:
    """Return true if a write's uid is null or empty."""
    return ~is_non_empty("uid")


def find_writes_without_uid(writes: DataFrame) -> DataFrame:
    """Return the distinct writes with a null or empty uid, tagged with a `reason`."""
    return (
        writes.where(is_missing_uid()).distinct().withColumn("reason", lit("empty_uid"))
    )


def aggregate_writes(
    writes: DataFrame,
    keys: Sequence[str] = ("uid",),
    fields: Sequence[str] = PROFILE_FIELDS,
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate a write log into one row per profile, tracking which write set each field.

    `<field>_seq` identifies the write that set the field, `reset_seq` the last 'set', and `first_seq`
    and `last_seq` the first and last write. Only min and max are used, so arrival order and duplicates
    do not affect the result, hot uids are partially aggregated before the shuffle, and `writes` may be
    a stream. Each column has its own aggregate, so Spark can prune unused columns from both the scan
    and the aggregation. `extra_aggs` are additional aggregates.
    """
    latest_exprs, reset_exprs = [], []
    for field in fields:
        latest_exprs += [
            f"max(IF(patch.{field} IS NULL, NULL, struct(seq, patch.{field} AS value))) AS {field}",
            f"max(IF(patch.{field} IS NULL, NULL, seq)) AS {field}_seq",
        ]
        reset_exprs += [
            f"IF({field}.seq < reset_seq, NULL, {field}.value) AS {field}",
            f"IF({field}_seq < reset_seq, NULL, {field}_seq) AS {field}_seq",
        ]
    seq_exprs = [
        "min(seq) AS first_seq",
        "max(seq) AS last_seq",
        "max(IF(op = 'set', seq, NULL)) AS reset_seq",
    ]
    aggregates = [
        *map(expr, seq_exprs + latest_exprs),
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    ]
    aggregated = filter_writes_with_uid(writes).groupBy(*keys).agg(*aggregates)
    return aggregated.selectExpr(
        *keys, "first_seq", "last_seq", "reset_seq", *reset_exprs, *extra_aggs
    )


def _is_newer(*seq_cols: str) -> Column:
    """Return true if the first non-null of `seq_cols` is greater in `new` than in `old`, or only `new` has one."""
    new, old = (
        coalesce(*[f"{side}.{name}" for name in seq_cols]) for side in ("new", "old")
    )
    return coalesce(new > old, new.isNotNull())


def merge_changed_profiles(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two outputs of `aggregate_writes`, returning only the profiles that `updates` adds or changes.

    Conflicts are resolved per field by last-write-wins, comparing the write that set the field or else
    the 'set' that cleared it. A profile keeps the `first_seq` with which it was first stored.
    """
    newer_flags = {}
    merge_exprs = ["uid", "coalesce(old.first_seq, new.first_seq) AS first_seq"]
    for name in ("last_seq", "reset_seq"):
        newer_flags[f"newer_{name}"] = _is_newer(name)
        merge_exprs.append(f"IF(newer_{name}, new.{name}, old.{name}) AS {name}")
    for field in PROFILE_FIELDS:
        newer_flags[f"newer_{field}"] = _is_newer(f"{field}_seq", "reset_seq")
        merge_exprs += [
            f"IF(newer_{field}, new.{name}, old.{name}) AS {name}"
            for name in (f"{field}_seq", field)
        ]
    joined = updates.alias("new").join(stored.alias("old"), "uid", "left")
    return (
        joined.withColumns(newer_flags)
        .where(" OR ".join(newer_flags))
        .selectExpr(*merge_exprs)
    )


def replay_writes(writes: DataFrame) -> DataFrame:
    """Replay a write log to get the current profile of each uid."""
    return aggregate_writes(writes).select("uid", *PROFILE_FIELDS)


def profiles_as_of(writes: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return point-in-time profiles for each timestamp, in a single pass over the log.

    Writers' clocks are unreliable, so `ts` only filters the writes and `seq` still orders them.
    """
    visible_writes = writes.withColumn("as_of", explode(lit(list(timestamps)))).where(
        "ts <= as_of"
    )
    return aggregate_writes(visible_writes, keys=("as_of", "uid")).select(
        "as_of", "uid", "last_seq", *PROFILE_FIELDS
    )


def merge_patches(profiles: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert writes into profiles that predate all of them. The merge is idempotent."""
    merge_exprs = [
        f"coalesce(new.{field}, IF(new.reset_seq IS NULL, old.{field}, NULL)) AS {field}"
        for field in PROFILE_FIELDS
    ]
    return (
        profiles.alias("old")
        .join(aggregate_writes(writes).alias("new"), "uid", "full")
        .selectExpr("uid", *merge_exprs)
    )


def split_by_profile_existence(
    profiles: DataFrame, writes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split update-only writes into those that match an existing profile and those rejected as unmatched."""
    accepted, rejected = (
        lookup_join(writes, profiles.select("uid"), "uid", how)
        for how in ("left_semi", "left_anti")
    )
    return accepted, rejected.withColumn("reason", lit("unknown_profile"))


def lookup_profiles(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join each row to its profile on `uid`. Unmatched rows have `found` set to false."""
    return lookup_join(df, profiles.withColumn("found", lit(True)), "uid").fillna(
        {"found": False}
    )


def cart_columns() -> list[Column]:
    """Return a profile's selection columns, formatted as on the cart page."""
    return [
        col("destination"),
        decode_spaces("room_type", _CART_DECODED_SPACES).alias("room"),
        col("room_price").alias("price"),
        concat("start_date", lit(" to "), "end_date").alias("dates"),
    ]


def build_cart_view(profiles: DataFrame) -> DataFrame:
    """Build the cart page view for each customer who has selected a room."""
    return profiles.where(isnotnull("room_type")).select("uid", *cart_columns())


def compact_write_log(writes: DataFrame) -> DataFrame:
    """Drop superseded writes, keeping the rest intact with the `live_fields` that each still provides.

    Each uid's last write and last 'set' are also retained, so the profile still exists and older copies
    of the log can be merged with this one without restoring cleared values.
    """
    field_seqs_sql = ", ".join(f"{field}_seq" for field in PROFILE_FIELDS)
    live_fields_sql = ", ".join(
        f"IF({field}_seq = seq, '{field}', NULL)" for field in sorted(PROFILE_FIELDS)
    )
    retained_seqs = (
        aggregate_writes(writes)
        .withColumn(
            "seq",
            expr(
                f"explode(array_distinct(array(last_seq, reset_seq, {field_seqs_sql})))"
            ),
        )
        .selectExpr("seq", f"concat_ws(',', {live_fields_sql}) AS live_fields")
    )
    return writes.dropDuplicates(["seq"]).join(retained_seqs, "seq")


def flatten(profiles: DataFrame) -> DataFrame:
    """Flatten the passenger and card structs into `p1_`, `p2_` and `card_` columns. Non-profile columns come first."""
    other_cols = [name for name in profiles.columns if name not in PROFILE_FIELDS]
    return profiles.selectExpr(*other_cols, *_FLAT_COLUMNS)
