"""Helpers for carrying state across micro-batches without scanning all previously stored data."""

import json
import zlib
from collections.abc import Sequence
from datetime import timedelta
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    from_json,
    isnotnull,
    lit,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from gangway.functions.clock import JSON_TIMESTAMP_OPTIONS, to_micros
from gangway.sources.folders import Folder
from gangway.sources.store import AppendTable

# Part of the checkpoint format: changing it would cause keys to be looked up in the wrong bucket.
_STATE_BUCKETS = 4096


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key. Deduplicates within each input partition first, so a hot key does not cause skew."""
    return (
        stream.withColumn("salt", spark_partition_id())
        .dropDuplicates([*keys, "salt"])
        .dropDuplicates(keys)
        .drop("salt")
    )


def keep_first_arrivals(stream: DataFrame, key: str) -> DataFrame:
    """Emit the row with the earliest `received_at` exactly once per key. Requires a sink in update mode.

    All rows of a micro-batch share the same current timestamp, even if the batch is retried, so a key
    is new if all of its rows have the same one.
    """
    first_arrival = min_by(struct(stream.columns), "received_at").alias("first")
    grouped = (
        stream.where(isnotnull(key))
        .withColumn("seen_at", current_timestamp())
        .groupBy(key)
    )
    return (
        grouped.agg(
            first_arrival, (F.min("seen_at") == F.max("seen_at")).alias("is_new")
        )
        .where("is_new")
        .select("first.*")
    )


def with_previous_value(updates: DataFrame, key: str) -> DataFrame:
    """Add each key's prior value as `previous` to a stream of `key`, `batch` and struct `value` rows.

    A null value reads the state without updating it. The state store holds one value per key. The input
    must be pre-aggregated to one row per key and batch, which keeps a hot key from overloading its task.

    Passing a group and its state to Python takes milliseconds regardless of size. State is therefore
    grouped into hash buckets, so a micro-batch pays that overhead once per bucket that it touches.
    """
    value_type = updates.schema["value"].dataType
    serialized = updates.select(
        pmod(xxhash64(key), _STATE_BUCKETS).cast("int").alias("bucket"),
        # Serialize the key, since pandas loses precision on long columns that contain nulls.
        to_json(array(key), JSON_TIMESTAMP_OPTIONS).alias("key"),
        "batch",
        to_json("value", JSON_TIMESTAMP_OPTIONS).alias("value"),
    )

    def process_bucket(_, pdf_iter, state):
        latest_values = (
            json.loads(zlib.decompress(state.get[0])) if state.exists else {}
        )
        bucket_updates = (
            update
            for pdf in pdf_iter
            for update in zip(pdf["batch"], pdf["key"], pdf["value"])
        )
        rows, has_changed = [], False
        for batch_id, state_key, value in sorted(bucket_updates, key=itemgetter(0)):
            previous = latest_values.get(state_key)
            rows.append((batch_id, value, previous))
            if isinstance(value, str) and value != previous:
                latest_values[state_key], has_changed = value, True
        if has_changed:
            state.update(
                (zlib.compress(json.dumps(latest_values).encode(), zlib.Z_BEST_SPEED),)
            )
        yield pd.DataFrame(rows, columns=["batch", "value", "previous"])

    with_previous = serialized.groupBy("bucket").applyInPandasWithState(
        process_bucket,
        "batch long, value string, previous string",
        "last binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return with_previous.withColumns(
        {
            name: from_json(name, value_type, JSON_TIMESTAMP_OPTIONS)
            for name in ("value", "previous")
        }
    )


class RecentRows:
    """An append-only table with one version per micro-batch, of which only recent versions are read.

    The `ends` folder has one marker per non-empty version, named after its batch ID and the maximum
    value of `time_column`. Timestamps are in epoch microseconds.
    """

    def __init__(self, folder: Folder, schema: StructType | str, time_column: str):
        self.table = AppendTable(folder / "rows", schema)
        self._ends = folder / "ends"
        self._clock = time_column

    def append(
        self, df: DataFrame, batch_id: int, looks_back: Column
    ) -> tuple[DataFrame, int | None, int | None]:
        """Store a batch and return the stored rows, the minimum of `looks_back` and the latest timestamp."""
        stored = self.table.append(df, batch_id)
        start_micros, end_micros = stored.agg(
            F.min(unix_micros(looks_back)), F.max(unix_micros(self._clock))
        ).first()
        if end_micros is not None:
            (self._ends / f"{batch_id}_{end_micros}").create()
        return stored, start_micros, end_micros

    def since(
        self, start_micros: int | None, lookback: timedelta, batch_id: int
    ) -> DataFrame:
        """Read the rows of batches up to `batch_id` that are at most `lookback` older than `start_micros`.

        Returns an empty DataFrame if `start_micros` is None.
        """
        if start_micros is None:
            return self.table.empty()
        markers = (map(int, name.split("_")) for name in self._ends.names())
        cutoff_micros = start_micros - to_micros(lookback)
        df = self.table.read_versions(
            [
                version
                for version, end_micros in markers
                if version <= batch_id and end_micros >= cutoff_micros
            ]
        )
        return df.where(col(self._clock) >= timestamp_micros(lit(cutoff_micros)))
