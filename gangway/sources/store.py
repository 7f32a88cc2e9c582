"""Versioned Parquet tables with idempotent writes, so jobs can safely retry after a failure.

A table is a folder of `version=<n>` subfolders, which any Parquet reader sees as partitions. Each
version is published atomically and is immutable; writing an existing version is a no-op. A table
supports only one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, struct, when
from pyspark.sql.types import StructType

from gangway.sources.folders import Folder

_VERSION = "version"


def format_version_name(version: int) -> str:
    """Return the folder name for a version."""
    return f"{_VERSION}={version}"


def list_versions(folder: Folder, before: int | None = None) -> list[int]:
    """List a folder's published versions in ascending order, optionally only those below `before`."""
    name_parts = (name.partition("=") for name in folder.names())
    versions = sorted(
        int(number) for prefix, _, number in name_parts if prefix == _VERSION
    )
    return [version for version in versions if before is None or version < before]


def get_next_version(folder: Folder) -> int:
    """Return the folder's latest version plus one, or 0 if it has no versions."""
    return max(list_versions(folder), default=-1) + 1


class Table:
    """Base class for versioned tables with a declared schema. Subclasses define how versions are combined."""

    def __init__(
        self, folder: Folder, schema: StructType | str, partition_by: Sequence[str] = ()
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by

    def versions(self, before: int | None = None) -> list[int]:
        """List the published versions in ascending order, optionally only those below `before`."""
        return list_versions(self.folder, before)

    def has(self, version: int) -> bool:
        """Return True if the version has been published."""
        return (self.folder / format_version_name(version)).exists()

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema. `limit(0)` tells the optimizer it is empty."""
        return self.folder.spark.createDataFrame([], self.schema).limit(0)

    def _write(self, df: DataFrame, version: int | None) -> DataFrame:
        version = get_next_version(self.folder) if version is None else version
        if not self.has(version):
            with self.folder.publishing(format_version_name(version)) as temp_folder:
                df.select(self.schema.names).write.partitionBy(
                    *self.partition_by
                ).parquet(temp_folder.path)
        return self._read_version(version)

    def _with_version(self, versions: Sequence[int]) -> DataFrame:
        paths = [
            (self.folder / format_version_name(version)).path for version in versions
        ]
        return (
            self.folder.spark.read.schema(self.schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _read_version(self, version: int) -> DataFrame:
        return (
            (self.folder / format_version_name(version))
            .read(self.schema)
            .select(self.schema.names)
        )


class SnapshotTable(Table):
    """A table in which each version is a full snapshot. Older versions remain readable."""

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write `df` as a full snapshot at the given or next version and return the stored rows."""
        return self._write(df, version)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally below version `before`. The result is empty if none exists."""
        versions = self.versions(before)
        return self._read_version(versions[-1]) if versions else self.empty()


class AppendTable(Table):
    """An append-only table in which each version adds rows."""

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append `df` as the given or next version and return that version's stored rows."""
        return self._write(df, version)

    def unseen(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows of `df` whose key is not yet in the table."""
        if not self.versions():
            return df
        # Semi-join the stored keys first to avoid shuffling a large table when the input is small.
        existing_keys = (
            self.read().select(*keys).join(df.select(*keys), list(keys), "left_semi")
        )
        return df.join(existing_keys, list(keys), "left_anti")

    def append_unseen(self, df: DataFrame, *keys: str) -> DataFrame:
        """Append the rows whose key is not yet in the table and return the full table."""
        self._write(self.unseen(df, *keys), None)
        return self.read()

    def read(self) -> DataFrame:
        """Read all rows across all versions."""
        return (
            self.folder.read(self.schema).select(self.schema.names)
            if self.versions()
            else self.empty()
        )

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the rows of the given versions."""
        return (
            self._with_version(versions).select(self.schema.names)
            if versions
            else self.empty()
        )

    def stream(self) -> DataFrame:
        """Read an unpartitioned table as a stream. A version is never split across micro-batches."""
        reader = self.folder.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.folder.create().path)


class UpsertTable(Table):
    """A merge-on-read table with one row per key. Versions under `changes` hold only the changed rows.

    Every `compact_after` versions, the table is compacted into a full snapshot under `snapshots`,
    which bounds the number of versions a read has to merge.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 32,
    ):
        super().__init__(folder / "changes", schema)
        self.keys = list(keys)
        self.compact_after = compact_after
        self.snapshots = SnapshotTable(folder / "snapshots", self.schema)

    def upsert(self, df: DataFrame, version: int) -> DataFrame:
        """Upsert `df`, which must have one row per key, as the given version and return that version's rows."""
        stored_df = self._write(df, version)
        if len(self._since_snapshot(before=version + 1)) >= self.compact_after:
            self.snapshots.publish(self.read(before=version + 1), version)
        return stored_df

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally limited to versions below `before` or keys in `matching`."""
        df = self.snapshots.read(before)
        if change_versions := self._since_snapshot(before):
            df = self._with_version(change_versions).unionByName(
                df.withColumn(_VERSION, lit(-1))
            )
        if matching is not None:
            df = df.join(matching.select(self.keys).distinct(), self.keys, "left_semi")
        if not change_versions or len(self.versions(before)) == 1:
            return df.select(self.schema.names)
        latest_row = max_by(struct(self.schema.names), _VERSION)
        return df.groupBy(self.keys).agg(latest_row.alias("row")).select("row.*")

    def _since_snapshot(self, before: int | None) -> list[int]:
        snapshot_version = max(self.snapshots.versions(before), default=-1)
        return [
            version for version in self.versions(before) if version > snapshot_version
        ]


def publish_snapshot(
    folder: Folder, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as the latest snapshot in `folder` and return the stored rows."""
    return SnapshotTable(folder, df.schema, partition_by).publish(df)


def append_unseen(folder: Folder, df: DataFrame, *keys: str) -> DataFrame:
    """Append the rows whose key is not yet in the table at `folder` and return the full table."""
    return AppendTable(folder, df.schema).append_unseen(df, *keys)


def with_verdict(df: DataFrame, accepted: Column) -> DataFrame:
    """Add the `verdict` partition column, which separates accepted from quarantined rows."""
    return df.withColumn("verdict", when(accepted, "accepted").otherwise("quarantined"))


def append_with_quarantine(
    folder: Folder, df: DataFrame, key: str, accepted: Column
) -> DataFrame:
    """Append rows with new keys under `verdict=accepted` or `verdict=quarantined` and return the full table.

    Both partitions are written in one pass and published atomically, so each record lands in
    exactly one of them. The input rows are expected to carry their own rejection reason.
    """
    labeled_df = with_verdict(df, accepted)
    table = AppendTable(folder, labeled_df.schema, partition_by=["verdict"])
    return table.append_unseen(labeled_df, key).drop("verdict")
