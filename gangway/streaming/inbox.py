"""File-based log ingestion. Each log has its own folder, and each delivery is published to it atomically."""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from gangway.operators import payments
from gangway.primitives.joins import lookup_join
from gangway.schemas import ID_COLUMNS, TABLES
from gangway.sources.folders import Folder
from gangway.sources.store import AppendTable, get_next_version, format_version_name

END_OF_INPUT = datetime(9999, 1, 1, tzinfo=UTC)

_DELIVERY = "delivery"


class Inbox:
    """Landing zone for deliveries of one of the site's logs.

    Payment attempts are validated and masked on ingestion, so card numbers and CVVs are never stored.
    If `fingerprints` is set, a keyed hash of the card number is added as the `card` column.
    """

    def __init__(self, folder: Folder, log_name: str, fingerprints: bool = False):
        self.log = log_name
        self._spark = folder.spark
        self._fingerprints = fingerprints
        self._deliveries = AppendTable(
            folder / log_name,
            self._admitted(self._spark.createDataFrame([], TABLES[log_name])).schema,
        )
        self.is_ordered = "received_at" in TABLES[log_name].names
        # The write log has no arrival time. Its writer timestamps stand in only to split it into deliveries.
        self.arrival = "received_at" if self.is_ordered else "ts"

    def _admitted(self, df: DataFrame) -> DataFrame:
        if self.log != "payment_attempts":
            return df
        return payments.mask_and_validate(
            df,
            "received_at",
            *([payments.fingerprint(self._spark)] if self._fingerprints else []),
        )

    def _with_heartbeat(
        self, df: DataFrame, complete_until: datetime | None
    ) -> DataFrame:
        if complete_until is None or not self.is_ordered:
            return df
        timestamp_cols = dict.fromkeys(("ts", "received_at"), lit(complete_until))
        return df.unionByName(
            self._spark.range(1, numPartitions=1)
            .withColumns(timestamp_cols)
            .drop("id"),
            allowMissingColumns=True,
        )

    def deliver(
        self, df: DataFrame | None = None, complete_until: datetime | None = None
    ) -> None:
        """Publish a delivery. Its rows must have arrived after those of all earlier deliveries.

        `complete_until` adds a heartbeat so that jobs can emit results while the log is idle;
        `END_OF_INPUT` flushes all buffered results. The write log does not need heartbeats.
        """
        df = self._deliveries.empty() if df is None else self._admitted(df)
        self._deliveries.append(self._with_heartbeat(df, complete_until))

    def stage(
        self, df: DataFrame, index_col: Column, complete_until: datetime | None = None
    ) -> Callable[[int], None]:
        """Stage deliveries in one pass, partitioned by `index_col`, and return a function that publishes one by index."""
        inbox_folder = self._deliveries.folder
        staging_folder = inbox_folder / f"_staged-{uuid.uuid4().hex}"
        indexed_df = self._with_heartbeat(
            self._admitted(df), complete_until
        ).withColumn(_DELIVERY, index_col)
        indexed_df.write.partitionBy(_DELIVERY).parquet(staging_folder.path)

        def publish(delivery_index: int) -> None:
            if (
                partition_folder := staging_folder / f"{_DELIVERY}={delivery_index}"
            ).exists():
                with inbox_folder.publishing(
                    format_version_name(get_next_version(inbox_folder))
                ) as temp_folder:
                    partition_folder.rename(temp_folder)

        return publish

    def latest_arrival(self) -> int | None:
        """Return the latest arrival time of any record or heartbeat in microseconds, or None if the inbox is empty."""
        if not self._deliveries.versions():
            return None
        return self._deliveries.read().agg(F.max(unix_micros(self.arrival))).first()[0]

    def undelivered(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` not yet in the inbox, however old, matching on record id and arrival time."""
        if not self._deliveries.versions():
            return df
        join_keys = [ID_COLUMNS[self.log], self.arrival]
        delivered_keys = self._deliveries.read().select(join_keys).distinct()
        return lookup_join(df, delivered_keys, join_keys, "left_anti").select(
            df.columns
        )

    def stream(self) -> DataFrame:
        """Read the log as a stream with its declared schema."""
        return self._deliveries.stream()
