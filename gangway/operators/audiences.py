"""Audience analytics: page reach, and association rules and audience overlap between destinations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from gangway.functions.clock import utc_day
from gangway.functions.urls import SITE_PAGES, page_of
from gangway.operators import menu
from gangway.operators.selections import filter_destination_requests
from gangway.sources.folders import materialize

RULE_MIN_BASKETS = 2
RULE_MIN_SUPPORT = 0.002
RULE_MIN_CONFIDENCE = 0.25

# Sketches of 2**14 entries have a standard error below 1%.
_SKETCH_LG_K = 14
_SKETCH_MERGE_GROUPS = 256
_WEEK_DAYS = 7


def destination_views(requests: DataFrame, menu_entries: DataFrame) -> DataFrame:
    """Return the requests that select a `destination` on the menu. Keeps duplicates and supports streaming."""
    offered_destinations = menu.get_destinations(menu_entries).select("destination")
    return filter_destination_requests(requests).join(
        offered_destinations, "destination"
    )


def build_baskets(views: DataFrame) -> DataFrame:
    """Collect each browser's viewed destinations into a sorted `basket`, whose size is bounded by the menu."""
    return (
        views.where(isnotnull("client_id"))
        .groupBy("client_id")
        .agg(sort_array(collect_set("destination")).alias("basket"))
    )


def _count_itemsets(client_baskets: DataFrame, max_size: int) -> DataFrame:
    """Count the baskets containing each itemset of up to `max_size` destinations, including the empty set.

    Identical baskets are aggregated before their subsets are enumerated, so the cost scales with the
    number of distinct baskets that the menu allows rather than the number of browsers.
    """
    itemsets = (
        client_baskets.groupBy("basket")
        .count()
        .selectExpr("count", "basket AS rest", "array() AS items")
    )
    for _ in range(max_size):
        # Position 0 finalizes the itemset; any other appends that item and keeps only the later ones as candidates.
        itemsets = itemsets.selectExpr(
            "*", "explode(sequence(0, size(rest))) AS place"
        ).selectExpr(
            "count",
            "IF(place = 0, items, concat(items, slice(rest, place, 1))) AS items",
            "IF(place = 0, array(), slice(rest, place + 1, size(rest))) AS rest",
        )
    return itemsets.groupBy("items").agg(F.sum("count").alias("baskets"))


def destination_rules(views: DataFrame) -> DataFrame:
    """Mine association rules that suggest a destination given one or two other viewed destinations."""
    itemset_counts = materialize(
        _count_itemsets(build_baskets(views), max_size=3), "itemsets"
    )
    total_baskets = itemset_counts.where(size("items") == 0).select("baskets").scalar()
    candidates = (
        itemset_counts.withColumn("total", total_baskets)
        .where((size("items") > 1) & (col("baskets") >= RULE_MIN_BASKETS))
        .where(col("baskets") / col("total") >= RULE_MIN_SUPPORT)
        .withColumn("suggested", explode("items"))
        .selectExpr(
            "array_remove(items, suggested) AS given",
            "array(suggested) AS suggested",
            "baskets",
            "total",
        )
    )
    return (
        candidates.join(itemset_counts.toDF("given", "given_baskets"), "given")
        .join(itemset_counts.toDF("suggested", "suggested_baskets"), "suggested")
        .withColumn("confidence", col("baskets") / col("given_baskets"))
        .where(col("confidence") >= RULE_MIN_CONFIDENCE)
        .selectExpr(
            "array_join(given, '&') AS given",
            "suggested[0] AS suggested",
            "baskets",
            "confidence",
            "confidence / (suggested_baskets / total) AS lift",
        )
    )


def _build_audience_sketches(views: DataFrame) -> DataFrame:
    """Build one Theta sketch per destination. Every input task emits its own, so they are merged in two stages."""
    merge_group = spark_partition_id() % _SKETCH_MERGE_GROUPS
    return (
        views.where(isnotnull("client_id"))
        .select("destination", "client_id", merge_group.alias("merger"))
        .groupBy("destination", "merger")
        .agg(theta_sketch_agg("client_id", _SKETCH_LG_K).alias("audience"))
        .groupBy("destination")
        .agg(theta_union_agg("audience", _SKETCH_LG_K).alias("audience"))
    )


def estimate_audience_overlap(views: DataFrame) -> DataFrame:
    """Estimate, for each pair of viewed destinations, how many browsers viewed both and how many viewed either.

    The log is reduced to one Theta sketch per destination, so only the sketches are self-joined.
    """
    audiences = materialize(_build_audience_sketches(views), "audiences")
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", _SKETCH_LG_K)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience_a", "audience_b")
    )
    left, right = (
        audiences.toDF(f"destination_{side}", f"audience_{side}") for side in "ab"
    )
    return left.join(right, col("destination_a") < col("destination_b")).select(
        "destination_a",
        "destination_b",
        least(intersection_size, union_size).alias("saw_both"),
        union_size.alias("saw_either"),
    )


def build_visitor_sketches(requests: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog sketch of the distinct browsers per site page and day."""
    return (
        requests.select(
            page_of("url").alias("page"), utc_day("ts").alias("day"), "client_id"
        )
        .where(isnotnull("client_id") & col("page").isin(*SITE_PAGES))
        .groupBy("page", "day")
        .agg(hll_sketch_agg("client_id", _SKETCH_LG_K).alias("visitors"))
    )


def merge_sketches(stored_sketches: DataFrame, new_sketches: DataFrame) -> DataFrame:
    """Merge two sets of visitor sketches by page and day. A browser present in both is counted once."""
    return (
        stored_sketches.unionByName(new_sketches)
        .groupBy("page", "day")
        .agg(hll_union_agg("visitors").alias("visitors"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day unique visitors for each page and day that has a sketch."""
    return (
        sketches.withColumn("days_ago", explode(lit(list(range(_WEEK_DAYS)))))
        .groupBy("page", date_add("day", "days_ago").alias("day"))
        .agg(
            F.max(when(col("days_ago") == 0, hll_sketch_estimate("visitors"))).alias(
                "day_visitors"
            ),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("week_visitors"),
        )
        .where(isnotnull("day_visitors"))
    )
