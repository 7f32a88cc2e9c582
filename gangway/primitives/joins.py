"""Skew-tolerant joins that stay parallel when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, xxhash64

from gangway.primitives.timeline import Timeline

_KEY_HASH = "_key_hash"
_SIDE = "_side"
_EVENT_ID = "_event_id"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a many-to-one join against a lookup table that has one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. An aggregation on the same key before
    or after the join breaks these conditions. Adding the key's hash to the join keys restores them.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = xxhash64(*keys)
    df = df.withColumn(_KEY_HASH, key_hash)
    lookup_df = lookup_df.withColumn(_KEY_HASH, key_hash)
    return df.join(lookup_df, [*keys, _KEY_HASH], how).drop(_KEY_HASH)


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_id_col: str,
    event_id_col: str,
    *,
    forwards: bool = False
) -> DataFrame:
    """Join each row to the latest event with the same key at or before its `ts`.

    With `forwards`, use the earliest event at or after `ts`. Events with equal timestamps are ordered by
    `event_id_col`. Every other column of `events` is looked up independently, ignoring nulls, so wrap
    values that must come from the same event in a struct. Duplicates are dropped, and null keys never
    match. Both sides are unioned and sorted into one timeline, so no row-event pairs are generated.
    """
    value_cols = {
        name: col(name)
        for name in events.columns
        if name not in (key, "ts", event_id_col)
    }
    # On equal timestamps, sort rows after events (before them with `forwards`) so that the match is inclusive.
    row_side = -1 if forwards else 1
    events = (
        events.where(isnotnull(key))
        .withColumnRenamed(event_id_col, _EVENT_ID)
        .withColumn(_SIDE, lit(0))
    )
    combined = df.withColumn(_SIDE, lit(row_side)).unionByName(
        events, allowMissingColumns=True
    )
    timeline = Timeline(combined, [key], ["ts", _SIDE, _EVENT_ID, row_id_col])
    filled = (
        timeline.scan(later=value_cols)
        if forwards
        else timeline.scan(earlier=value_cols)
    )
    return filled.where(col(_SIDE) == row_side).drop(_SIDE, _EVENT_ID)
