"""Customer data erasure: identify each customer's rows in every table and remove them."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    split,
    when,
)

from gangway.functions.text import is_non_empty
from gangway.functions.urls import selection_from_url
from gangway.operators.logins import with_login_state
from gangway.primitives.joins import lookup_join
from gangway.sources.folders import Workspace
from gangway.sources.profile_tree import child_names, drop_children


@dataclass(frozen=True)
class ErasureResult:
    """A table after erasure: `left` holds the remaining rows, `removed` one `uid` row per record erased for a customer."""

    left: DataFrame
    removed: DataFrame


def get_customers_to_erase(erasure_requests: DataFrame) -> DataFrame:
    """Return each `uid` that requested erasure, with its earliest `requested_at`."""
    return (
        erasure_requests.where(is_non_empty("uid"))
        .groupBy("uid")
        .agg(F.min("requested_at").alias("requested_at"))
    )


def _from_own_rows(df: DataFrame, customers: DataFrame) -> ErasureResult:
    return ErasureResult(
        lookup_join(df, customers, "uid", "left_anti"),
        lookup_join(df.select("uid"), customers, "uid", "left_semi"),
    )


def _erase_from_requests(
    ws: Workspace, requests: DataFrame, auth_events: DataFrame, customers: DataFrame
) -> ErasureResult:
    """Erase the requests that a customer made while signed in, or whose URL contains their uid."""
    # Login state only needs to be computed for the browsers that these customers signed in on.
    browsers = (
        lookup_join(auth_events, customers, "uid", "left_semi")
        .select("client_id")
        .distinct()
    )
    browser_requests, browser_auth_events = (
        ws.store(lookup_join(events, browsers, "client_id", "left_semi"), "on-browsers")
        for events in (requests.select("request_id", "client_id", "ts"), auth_events)
    )
    url_uids = requests.select(
        "request_id", selection_from_url("url", "destination").alias("uid")
    )
    request_owners = url_uids.union(
        with_login_state(browser_requests, browser_auth_events).select(
            "request_id", "login_uid"
        )
    )
    requests_to_erase = ws.store(
        lookup_join(request_owners, customers, "uid", "left_semi").distinct(),
        "due-requests",
    )
    return ErasureResult(
        lookup_join(requests, requests_to_erase, "request_id", "left_anti"),
        lookup_join(
            requests.select("request_id"), requests_to_erase, "request_id", "inner"
        ).select("uid"),
    )


def _erase_from_dump(
    ws: Workspace, shards: DataFrame, customers: DataFrame
) -> ErasureResult:
    """Remove the customers' documents from each line. Drop malformed lines that contain a customer's quoted uid."""
    is_malformed = isnull("children")
    # Malformed lines are split on double quotes, so a uid that contains one is matched by its first segment.
    shard_keys = shards.withColumn("children", child_names("line")).select(
        "shard_id",
        is_malformed.alias("is_malformed"),
        explode(coalesce("children", array_distinct(split("line", '"')))).alias("part"),
    )
    customer_keys = customers.selectExpr(
        "uid",
        """stack(2, false, uid, true, substring_index(uid, '"', 1)) AS (is_malformed, part)""",
    )
    matches = lookup_join(
        shard_keys, customer_keys, ["is_malformed", "part"], "inner"
    ).groupBy("shard_id", "is_malformed")
    matches = ws.store(matches.agg(collect_list("uid").alias("uids")), "due-shards")

    verified_uids_expr = """filter(uids, uid -> NOT is_malformed OR contains(line, concat('"', uid, '"')))"""
    shards_with_uids = shards.join(matches, "shard_id", "left").withColumn(
        "uids", expr(verified_uids_expr)
    )
    remaining_shards = shards_with_uids.where(
        "(is_malformed AND array_size(uids) > 0) IS NOT TRUE"
    )
    redacted_line = when(~col("is_malformed"), drop_children("line", "uids")).otherwise(
        col("line")
    )
    return ErasureResult(
        remaining_shards.select("shard_id", redacted_line.alias("line")),
        shards_with_uids.select(explode("uids").alias("uid")),
    )


def erase_from_tables(
    ws: Workspace, tables: Mapping[str, DataFrame], customers: DataFrame
) -> dict[str, ErasureResult]:
    """Erase `customers` from the site's `tables`, keyed by name. All other rows are kept, including duplicates."""
    customers = customers.select("uid")
    return {
        **{
            name: _from_own_rows(df, customers)
            for name, df in tables.items()
            if "uid" in df.columns
        },
        "page_requests": _erase_from_requests(
            ws, tables["page_requests"], tables["auth_events"], customers
        ),
        "profile_exports": _erase_from_dump(ws, tables["profile_exports"], customers),
    }
