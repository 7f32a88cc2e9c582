"""Job for processing customer data erasure (right to be forgotten) requests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from gangway.functions.text import is_non_empty
from gangway.operators import erasure, profiles
from gangway.sources import profile_tree
from gangway.sources.folders import resolve_output_folder, workspace
from gangway.sources.store import append_unseen, get_next_version, format_version_name
from gangway.sources.tables import read_table

PERSONAL_TABLES = (
    "accounts",
    "profile_exports",
    "profile_writes",
    "signups",
    "signup_deliveries",
    "page_requests",
    "auth_events",
    "passenger_forms",
    "payment_attempts",
    "billing_addresses",
    "contact_messages",
)


class IncompleteErasureError(RuntimeError):
    """Raised when the rewritten tables still contain data of a customer who requested erasure."""


def _read_personal_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in PERSONAL_TABLES}


def _union_removals(results: dict[str, erasure.ErasureResult]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            result.removed.withColumn("source", lit(name))
            for name, result in results.items()
        ),
    )


def _build_erasure_report(
    customers: DataFrame, removals: DataFrame, cleaned_tables: dict[str, DataFrame]
) -> DataFrame:
    row_counts = [
        struct(lit(name).alias("source"), lit(df.count()).alias("rows_left"))
        for name, df in cleaned_tables.items()
    ]
    return (
        customers.select("*", inline(array(row_counts)))
        .join(removals.groupBy("uid", "source").count(), ["uid", "source"], "left")
        .selectExpr(
            "uid",
            "source",
            "requested_at",
            "coalesce(count, 0) AS removed",
            "bigint(rows_left) AS rows_left",
        )
    )


def erase_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite all tables containing personal data, removing the customers who requested erasure.

    Returns one row per erased customer and table, with the number of rows `removed` or modified and the
    table's `rows_left`. Erasure covers rows with the customer's uid, their documents in the dump, and
    page requests that they made while signed in or whose URL identifies them.

    Each version of `erased` is a drop-in replacement for the input tables, so other customers' payment
    attempts keep their card fields. It also contains the merged `profiles` and the `report`, and is
    published only after a second erasure pass finds nothing to remove. Requests without a uid are
    written to `quarantined_erasures`.
    """
    output = resolve_output_folder(spark, output_dir)
    requests = read_table(spark, input_dir, "erasure_requests")
    invalid_requests = (
        requests.where(~is_non_empty("uid"))
        .distinct()
        .withColumn("reason", lit("missing_uid"))
    )
    append_unseen(output / "quarantined_erasures", invalid_requests, "erasure_id")

    version = format_version_name(get_next_version(output / "erased"))
    source_tables = _read_personal_tables(spark, input_dir)
    with workspace(spark, "erasure") as scratch, (output / "erased").publishing(
        version
    ) as staging:
        customers = scratch.store(erasure.get_customers_to_erase(requests), "customers")
        results = erasure.erase_from_tables(scratch, source_tables, customers)
        for name, result in results.items():
            result.left.select(source_tables[name].columns).write.parquet(
                (staging / f"{name}.parquet").path
            )

        cleaned_tables = _read_personal_tables(spark, staging.path)
        if (
            failed_table := _union_removals(
                erasure.erase_from_tables(scratch, cleaned_tables, customers)
            )
            .agg(F.min("source"))
            .first()[0]
        ):
            raise IncompleteErasureError(
                f"{failed_table} still has rows that are due for erasure"
            )

        base_profiles = profile_tree.get_latest_profiles(
            profile_tree.parse_profile_tree(cleaned_tables["profile_exports"])
        )
        profiles.merge_patches(
            base_profiles, cleaned_tables["profile_writes"]
        ).write.parquet((staging / "profiles").path)
        report = _build_erasure_report(
            customers, _union_removals(results), cleaned_tables
        )
        report.write.parquet((staging / "report").path)
    return (output / "erased" / version / "report").read(report.schema)
