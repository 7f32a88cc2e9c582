"""Jobs for replaying, importing, exporting, auditing and compacting the profile store."""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, percentile_approx

from gangway.operators import accounts, history, profiles
from gangway.plans.inputs import load_current_profiles
from gangway.schemas import PROFILE, PROFILE_FIELDS, SELECTION_FIELDS
from gangway.sources import profile_tree
from gangway.sources.folders import materialize, resolve_output_folder
from gangway.sources.profile_store import ProfileStore
from gangway.sources.store import (
    AppendTable,
    append_unseen,
    append_with_quarantine,
    get_next_version,
    publish_snapshot,
    format_version_name,
)
from gangway.sources.tables import read_table, read_tables

RESTORE_POINTS = (datetime(2024, 2, 1, tzinfo=UTC), datetime(2024, 3, 1, tzinfo=UTC))
MERGE_BATCHES = 3


def _load_imported_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    shards = read_table(spark, input_dir, "profile_exports")
    return profile_tree.get_latest_profiles(profile_tree.parse_profile_tree(shards))


def cart_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each customer's current cart as the payment page would display it.

    Returns one row per profile with a room. Values are not validated: the price is the raw text from
    the link and, as on the page, only the first two encoded spaces in the room name are decoded.
    """
    return profiles.build_cart_view(load_current_profiles(spark, input_dir))


def replay_writes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay the write log to build the current profiles.

    Returns one row per uid, with passengers and card flattened into `p1_`, `p2_` and `card_` columns.
    Conflicts are resolved by log sequence number, never by the writer's timestamp.
    """
    return profiles.flatten(load_current_profiles(spark, input_dir))


def profiles_as_of(
    spark: SparkSession, input_dir: str, instants: Sequence[datetime] = RESTORE_POINTS
) -> DataFrame:
    """Replay the write log to build point-in-time profile snapshots.

    Returns one row per instant and uid with a write by that time, for audits and for rolling back a bad release.
    """
    return profiles.flatten(
        profiles.profiles_as_of(
            read_table(spark, input_dir, "profile_writes"), instants
        )
    )


def lookup_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join each payment attempt to the payer's profile.

    Returns one row per attempt. `found` is false if the payer has no profile.
    """
    attempts = (
        read_table(spark, input_dir, "payment_attempts")
        .select("payment_id", "uid")
        .distinct()
    )
    return profiles.flatten(
        profiles.lookup_profiles(attempts, load_current_profiles(spark, input_dir))
    ).select(
        "payment_id",
        "uid",
        "found",
        "first_name",
        "last_name",
        "email",
        *SELECTION_FIELDS,
        "card_brand",
        "card_last4",
        "confirmation_number",
    )


def profile_change_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a change feed of profile fields, with their old and new values.

    Returns one row per write and changed field. Tracks names, email, selection and confirmation number.
    Rewriting the same value is not a change; a value cleared by a 'set' is.
    """
    return history.profile_change_feed(read_table(spark, input_dir, "profile_writes"))


def compact_write_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the write log into `compacted_writes`, retaining only writes the current profiles depend on.

    Returns one row per retained write, with the `live_fields` it still supplies. The input log is not modified.
    """
    writes = read_table(spark, input_dir, "profile_writes")
    folder = resolve_output_folder(spark, output_dir) / "compacted_writes"
    compacted = publish_snapshot(
        folder, profiles.compact_write_log(writes).select(writes.columns)
    )
    return profiles.compact_write_log(compacted).drop("patch")


def import_profile_tree(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a JSON dump of the profile store and report the status of each line and document.

    Returns one row per child node of each line, or a single row for an unparseable line. If several shards
    have a document for a uid, the one from the highest shard is 'loaded' and the others are 'superseded'.

    Writes `documents` (masked, with invalid records quarantined) and `imported_profiles`.
    """
    output = resolve_output_folder(spark, output_dir)
    documents = profile_tree.parse_profile_tree(
        read_table(spark, input_dir, "profile_exports")
    )
    documents = append_with_quarantine(
        output / "documents", documents, "shard_id", isnull("fault")
    )
    publish_snapshot(
        output / "imported_profiles", profile_tree.get_latest_profiles(documents)
    )
    return profiles.flatten(profile_tree.build_import_report(documents))


def export_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the current profiles as Parquet and JSON Lines, then read both exports back.

    Returns one row per `file_format` and uid, so an export can be validated against `replay_writes`
    before use.

    Both formats are published together as one new version of `exports`.
    """
    exports = resolve_output_folder(spark, output_dir) / "exports"
    version = format_version_name(get_next_version(exports))
    with exports.publishing(version) as staging:
        load_current_profiles(spark, input_dir).write.parquet(
            (staging / "parquet").path
        )
        profile_tree.write_profile_tree(
            (staging / "parquet").read(PROFILE), (staging / "json").path
        )

    parquet_profiles = (
        (exports / version / "parquet")
        .read(PROFILE)
        .selectExpr("'parquet' AS file_format", "*")
    )
    documents = profile_tree.read_profile_tree(spark, (exports / version / "json").path)
    json_profiles = documents.selectExpr("'json' AS file_format", "uid", "profile.*")
    return profiles.flatten(parquet_profiles.unionByName(json_profiles))


def _compute_batch_bounds(writes: DataFrame, batches: int) -> list[int]:
    """Return the batch boundaries: the minimum `seq` minus one, followed by the last `seq` of each batch."""
    quantiles = percentile_approx(
        "seq", [n / batches for n in range(1, batches + 1)], accuracy=100 * batches
    )
    min_seq, bounds, max_seq = writes.agg(F.min("seq"), quantiles, F.max("seq")).first()
    return (
        []
        if min_seq is None
        else sorted(
            {
                min_seq - 1,
                *[bound for bound in bounds if min_seq <= bound < max_seq],
                max_seq,
            }
        )
    )


def merge_patches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = MERGE_BATCHES,
) -> DataFrame:
    """Incrementally merge the write log into an imported dump, one batch at a time.

    Returns one row per uid, with an `origin` indicating whether it appears in the dump ('base'), the
    'log' or 'both'.

    The dump is the first version of `merged_profiles`, and each batch upserts the profiles it changes.
    `merged_writes` records the processed sequence numbers, so later runs apply only unprocessed writes,
    including late arrivals with a lower `seq`. Writes without a uid go to `quarantined_writes`.
    """
    output = resolve_output_folder(spark, output_dir)
    writes = read_table(spark, input_dir, "profile_writes")
    append_unseen(
        output / "quarantined_writes", profiles.find_writes_without_uid(writes), "seq"
    )

    store = ProfileStore(output / "merged_profiles")
    processed = AppendTable(output / "merged_writes", "seq long")
    store.catch_up(
        {
            "dump": lambda: profiles.to_initial_writes(
                _load_imported_profiles(spark, input_dir)
            )
        }
    )
    pending = (
        materialize(processed.unseen(writes, "seq"), "pending-writes")
        if processed.versions()
        else writes
    )
    for prev_end_seq, end_seq in pairwise(_compute_batch_bounds(pending, batches)):
        batch = pending.where(col("seq").between(prev_end_seq + 1, end_seq))
        store.merge(profiles.sequence_by_log_order(batch))
        processed.append(batch)

    dump_stage = profiles.WriteStage.DUMP.value
    origin_expr = f"CASE WHEN last_seq.stage = {dump_stage} THEN 'base' WHEN first_seq.stage = {dump_stage} THEN 'both' ELSE 'log' END"
    return profiles.flatten(
        store.table.read().selectExpr(
            "uid", f"{origin_expr} AS origin", *PROFILE_FIELDS
        )
    )


def reconcile_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the login service's accounts with the profiles built from the dump and the write log.

    Signup writes to two systems, and either write can fail. Returns one row per uid in either system,
    marked 'no_profile', 'no_account', 'same', or 'different' with the mismatched fields.
    """
    login_accounts, writes = read_tables(spark, input_dir, "accounts", "profile_writes")
    merged_profiles = profiles.merge_patches(
        _load_imported_profiles(spark, input_dir), writes
    )
    return accounts.reconcile_accounts(login_accounts, merged_profiles)
