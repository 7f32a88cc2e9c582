"""SparkSession creation and configuration helpers for the jobs."""

import secrets
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import SparkSession

CARD_SECRET_SETTING = "spark.gangway.cardSecret"
SLICE_ROWS_SETTING = "spark.gangway.sliceRows"

_DEFAULT_SLICE_ROWS = 50_000
_EPHEMERAL_SECRET = secrets.token_hex()

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Unlike Spark's default (INT96), this type has Parquet statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Redacts the card key from the query plans that Spark prints and logs.
    "spark.sql.redaction.string.regex": "[0-9A-Fa-f]{64,}",
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job can generate more classes than the default cache size of 100, forcing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Streaming state grows with customer count and traffic, so clusters keep it off-heap in RocksDB.
_CLUSTER_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk, Spark's default checkpoint file manager spawns several shell processes per rename.
_LOCAL_STREAM_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}

_override_lock = threading.RLock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured for the jobs. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("gangway").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return True if the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings while holding a lock. Streams started in the block keep the overrides."""
    with _override_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming settings that are not already set on the session."""
    defaults = _LOCAL_STREAM_SETTINGS if is_local(spark) else _CLUSTER_STREAM_SETTINGS
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which a key is not worth splitting across tasks."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


def has_card_secret(spark: SparkSession) -> bool:
    """Return True if a card secret is configured, which makes fingerprints reproducible across sessions."""
    return spark.conf.get(CARD_SECRET_SETTING, None) is not None


def derive_card_key(spark: SparkSession) -> str:
    """Derive the card fingerprint key (64 hex digits) from the card secret.

    If no secret is configured, the key is stable only for the lifetime of the process,
    which is sufficient for jobs that do not persist fingerprints between runs.
    """
    return sha256(
        spark.conf.get(CARD_SECRET_SETTING, _EPHEMERAL_SECRET).encode()
    ).hexdigest()
