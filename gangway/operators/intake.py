"""Data quality metrics for incoming activity logs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, expr, lit

from gangway.functions.clock import is_early, is_late, utc_day
from gangway.schemas import ID_COLUMNS

_NO_UID = "coalesce(uid, '') = ''"

# Maps each log to a SQL predicate matching rows that lack their user or client id.
ACTIVITY_LOGS = {
    "page_requests": "client_id IS NULL",
    "auth_events": f"action = 'sign_in' AND {_NO_UID}",
    "passenger_forms": _NO_UID,
    "payment_attempts": _NO_UID,
    "contact_messages": _NO_UID,
}


def _compute_daily_quality(log_name: str, df: DataFrame) -> DataFrame:
    return df.groupBy(
        lit(log_name).alias("source"), utc_day("received_at").alias("day")
    ).agg(
        count("*").alias("deliveries"),
        count_distinct(ID_COLUMNS[log_name]).alias("records"),
        count_if(is_late()).alias("late"),
        count_if(is_early()).alias("early"),
        count_if(expr(ACTIVITY_LOGS[log_name])).alias("ownerless"),
    )


def intake_quality(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count total, distinct, late, early and unattributed rows per log and arrival day."""
    return reduce(
        DataFrame.unionByName,
        (_compute_daily_quality(log_name, df) for log_name, df in logs.items()),
    )
