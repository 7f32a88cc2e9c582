"""Test that writes to versioned tables are atomic and idempotent."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from gangway.sources import folders
from gangway.sources.store import (
    AppendTable,
    SnapshotTable,
    UpsertTable,
    append_with_quarantine,
)
from tests.comparison import to_mapping, to_sorted_tuples

SCHEMA = "key long, value string"


def rows(spark, value: str, *keys: int):
    return (
        spark.range(max(keys) + 1)
        .where(col("id").isin(*keys))
        .select("id", lit(value))
        .toDF("key", "value")
    )


def test_failed_write_preserves_previous_snapshot(spark, folder):
    table = SnapshotTable(folder, SCHEMA)
    assert to_sorted_tuples(table.read()) == []
    table.publish(rows(spark, "old", 1))
    with pytest.raises(PySparkException, match="lost"):
        table.publish(
            rows(spark, "new", 1, 9).where("IF(key = 9, raise_error('lost'), true)")
        )
    assert to_sorted_tuples(table.read()) == [(1, "old")]

    table.publish(rows(spark, "new", 2))
    assert to_sorted_tuples(table.read()) == [(2, "new")]
    assert to_sorted_tuples(table.read(before=1)) == [(1, "old")]


def test_appending_existing_version_is_noop(spark, folder):
    table = AppendTable(folder, SCHEMA)
    table.append(rows(spark, "first", 1), version=4)
    assert (
        to_sorted_tuples(table.append(rows(spark, "second", 2), version=4))
        == to_sorted_tuples(table.read())
        == [(1, "first")]
    )


def test_concurrent_writer_cannot_overwrite_published_version(spark, folder):
    with pytest.raises(OSError, match="another job"), folder.publishing(
        "version=0"
    ) as staging_folder:
        rows(spark, "slow", 1).write.parquet(staging_folder.path)
        SnapshotTable(folder, SCHEMA).publish(rows(spark, "quick", 1))
    assert to_sorted_tuples(AppendTable(folder, SCHEMA).read()) == [(1, "quick")]


def test_reingested_record_keeps_original_quarantine_status(spark, folder):
    append_with_quarantine(
        folder, rows(spark, "first", 1, 2), "key", accepted=col("key") == 1
    )
    stored_df = append_with_quarantine(
        folder, rows(spark, "second", 2, 3), "key", accepted=lit(True)
    )
    assert to_sorted_tuples(stored_df) == [(1, "first"), (2, "first"), (3, "second")]
    statuses = to_mapping(spark.read.parquet(folder.path), "key", "verdict")
    assert statuses == {1: "accepted", 2: "quarantined", 3: "accepted"}


def test_upserts_are_preserved_across_compaction_and_version_gaps(spark, folder):
    table = UpsertTable(folder, SCHEMA, ["key"], compact_after=2)
    expected = {}
    for version in (1, 3, 4, 7, 8):
        assert to_mapping(table.read(), "key", "value") == expected
        table.upsert(rows(spark, f"v{version}", 0, version), version)
        assert to_mapping(table.read(before=version), "key", "value") == expected
        expected |= dict.fromkeys((0, version), f"v{version}")
    assert table.snapshots.versions() == [3, 7]
    assert to_sorted_tuples(table.read(matching=rows(spark, "", 0, 1, 2))) == [
        (0, "v8"),
        (1, "v1"),
    ]


def test_materialize_truncates_lineage_using_shared_checkpoint_dir(spark):
    materialized_df, count = folders.materialize_with_count(spark.range(5), "numbers")
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert count == materialized_df.count() == 5
    assert all(path.startswith(checkpoint_uri) for path in materialized_df.inputFiles())


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.create_scratch_folder(spark, "anything")
