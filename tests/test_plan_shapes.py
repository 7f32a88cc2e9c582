"""Test the physical plan properties that keep the jobs efficient at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from gangway.operators import menu
from gangway.operators.payments import extract_card_uses
from gangway.plans import bookings, offers, payments, profiles, traffic
from gangway.primitives.cuts import MAX_SPLIT_POINTS, SplitPoints
from gangway.primitives.joins import lookup_join
from gangway.session import derive_card_key, overriding
from gangway.sources.tables import read_table


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        profiles.cart_view,
        profiles.profiles_as_of,
        profiles.profile_change_feed,
        bookings.booking_history,
        offers.parse_selections,
        payments.abandoned_carts,
        payments.payment_retries,
        traffic.gate_requests,
        traffic.auth_sessions,
        traffic.debounce_requests,
        traffic.visit_sessions,
    ],
)
def test_plan_without_hot_keys_has_one_shuffle_and_no_python_udfs_or_joins(
    spark, sample_site, job
):
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_query_plan(job(spark, sample_site)), re.MULTILINE
    )
    assert operators.count("Exchange") == 1
    assert not [
        name for name in operators if re.search("Python|Pandas|Arrow|Join", name)
    ]


def test_cart_view_prunes_unused_columns(spark, sample_site):
    (schema,) = re.findall(
        "ReadSchema: (.*)", get_query_plan(profiles.cart_view(spark, sample_site))
    )
    assert (
        "room_price" in schema
        and "passenger" not in schema
        and "card_info" not in schema
    )


def test_page_filter_is_pushed_down_to_scan(spark, sample_site):
    assert "StringContains(url,passenger.html)" in get_query_plan(
        offers.offer_demand(spark, sample_site)
    )


def test_card_key_is_redacted_in_query_plan(spark, sample_site):
    plan = get_query_plan(
        extract_card_uses(read_table(spark, sample_site, "payment_attempts"))
    )
    assert "redacted" in plan and derive_card_key(spark) not in plan.lower()


def test_lookup_join_uses_skew_join_between_two_aggregations(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    with overriding(spark, skew_join_conf):
        result_df = (
            lookup_join(df, df.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("value"), F.max("count"))
        )
        result_df.toArrow()
    assert "skew=true" in get_query_plan(result_df)


def test_offer_grid_handles_large_menu(spark):
    kind_expr = "CASE WHEN id < 2 THEN 'destination' WHEN id < 5 THEN 'room' ELSE 'sailing' END AS kind"
    detail_exprs = [
        f"'' AS {name}" for name in ("label", "port", "end_date", "room_price")
    ]
    assert (
        menu.offer_grid(
            spark.range(30_005).selectExpr(
                "string(id) AS choice", kind_expr, *detail_exprs
            )
        ).count()
        == 180_000
    )


def test_each_split_point_appears_once_in_query_plan(spark):
    points = [f'{{"id": {1_000_000 + 2 * n}}}' for n in range(MAX_SPLIT_POINTS)]
    sliced_df = SplitPoints(lit(True), struct("id"), points).with_slice(
        spark.range(999_999, 1_040_000), "slice"
    )
    assert get_query_plan(sliced_df).count("[1000002]") == 1
    assert sliced_df.where(
        f"slice != least((id - 999998) DIV 2, {MAX_SPLIT_POINTS})"
    ).isEmpty()
