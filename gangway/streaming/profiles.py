"""Streaming jobs on the write log. Late writes are never dropped, so state is retained for every uid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from gangway.functions.values import sum_amounts, read_date, read_price
from gangway.operators import bookings, profiles
from gangway.schemas import PATCH, PROFILE
from gangway.sources.folders import Folder
from gangway.sources.store import AppendTable, SnapshotTable, UpsertTable
from gangway.streaming.job import StreamJob, drain_if_stored
from gangway.streaming.memory import with_previous_value, deduplicate_stream

_PROFILE_SCHEMA = StructType(
    [PROFILE["uid"], StructField("last_seq", LongType()), *PATCH.fields]
)
_CART_FIELDS = (
    "passenger_one",
    "passenger_two",
    "destination",
    "start_date",
    "room_type",
    "room_price",
)
_TOTAL_SCHEMA = "destination string, start_date date, bookings long, passengers long, total_price decimal(20,2)"


def _empty_cart() -> Column:
    """Return a cart that adds zero to the totals. A null would leave the previous cart in the state."""
    return expr(f"CAST(struct(NULL, NULL, 0, 0, 0) AS struct<{_TOTAL_SCHEMA}>)")


class ProfileStream(StreamJob):
    """Upserts each changed profile into `profiles`; writes without a uid go to `quarantined_writes`."""

    logs = ("profile_writes",)

    def __init__(self, folder: Folder, interval: str | None = None):
        super().__init__(folder, interval)
        self.profiles = UpsertTable(folder / "profiles", _PROFILE_SCHEMA, ["uid"])

    def start(self, writes: DataFrame) -> list[StreamingQuery]:
        rejected = deduplicate_stream(writes.where(profiles.is_missing_uid()), ["seq"])
        return [
            self._upsert_into(
                "profiles", profiles.aggregate_writes(writes), self.profiles
            ),
            self._append_to(
                "quarantined_writes", rejected.withColumn("reason", lit("empty_uid"))
            ),
        ]

    def result(self) -> DataFrame:
        return profiles.flatten(self.profiles.read())


class CartTotalStream(StreamJob):
    """Incrementally maintains `totals` per sailing, and appends each changed customer's contribution to `carts`.

    A downstream query streams from `carts`. It retracts each customer's previous contribution, held
    in the state store, and adds the new one, so unchanged carts are never read.
    """

    logs = ("profile_writes",)

    def __init__(self, folder: Folder, interval: str | None = None):
        super().__init__(folder, interval)
        self.carts = AppendTable(
            folder / "carts", f"uid string, batch long, value struct<{_TOTAL_SCHEMA}>"
        )
        self.totals = SnapshotTable(folder / "totals", _TOTAL_SCHEMA)

    def start(self, writes: DataFrame) -> list[StreamingQuery]:
        updated_profiles = profiles.aggregate_writes(writes, fields=_CART_FIELDS)
        cart = struct(
            "destination",
            read_date("start_date").alias("start_date"),
            lit(1).cast("long").alias("bookings"),
            bookings.passenger_count().cast("long").alias("passengers"),
            read_price("room_price").cast("decimal(20,2)").alias("total_price"),
        )
        carts = updated_profiles.select(
            "uid",
            when(isnotnull("room_type"), cart).otherwise(_empty_cart()).alias("value"),
        )
        return [
            self._for_each_batch("carts", carts, self._store_carts, mode="update"),
            *self._live_followers(),
        ]

    def _store_carts(self, carts: DataFrame, batch_id: int) -> None:
        drain_if_stored(carts, batch_id, self.carts)
        self.carts.append(
            carts.withColumn("batch", lit(batch_id).cast("long")), batch_id
        )

    def _start_followers(self) -> list[StreamingQuery]:
        return [
            self._for_each_batch(
                "totals",
                with_previous_value(self.carts.stream(), "uid"),
                self._update_totals,
            )
        ]

    def _update_totals(self, carts: DataFrame, batch_id: int) -> None:
        drain_if_stored(carts, batch_id, self.totals)
        signed_carts = carts.selectExpr(
            "stack(2, 1, value, -1, previous) AS (sign, cart)"
        ).select("sign", "cart.*")
        deltas = signed_carts.withColumns(
            {
                name: col("sign") * col(name)
                for name in ("bookings", "passengers", "total_price")
            }
        )
        totals = (
            self.totals.read(before=batch_id)
            .unionByName(deltas.drop("sign"))
            .groupBy("destination", "start_date")
            .agg(
                F.sum("bookings").alias("bookings"),
                F.sum("passengers").alias("passengers"),
                sum_amounts("total_price").alias("total_price"),
            )
        )
        self.totals.publish(totals.where("bookings > 0"), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()
