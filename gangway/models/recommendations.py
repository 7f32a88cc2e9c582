"""Destination recommendations using item-based collaborative filtering on co-views."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, row_number

from gangway.operators import menu
from gangway.operators.audiences import build_baskets
from gangway.primitives.joins import lookup_join
from gangway.sources.folders import materialize

NUM_RECOMMENDATIONS = 3

# Shrinkage term added to a destination's viewer count, to down-weight scores based on few viewers.
_PRIOR_WEIGHT = 5.0


def _compute_co_view_votes(basket_counts: DataFrame) -> DataFrame:
    """Return the weighted co-view count (`votes`) for each (`seen`, `destination`) pair.

    Each client's contribution is divided by its basket size, so crawlers that view everything
    carry little weight.
    """
    return (
        basket_counts.selectExpr(
            "basket",
            "CAST(count / size(basket) AS DECIMAL(28,6)) AS votes",
            "explode(basket) AS seen",
        )
        .selectExpr("seen", "votes", "explode(basket) AS destination")
        .groupBy("seen", "destination")
        .agg(F.sum("votes").alias("votes"))
    )


def recommend_destinations(
    views: DataFrame, menu_entries: DataFrame, top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the `top_n` unseen destinations for each client with a view, ranked by co-view score.

    Ties are broken by popularity, then by name. Each distinct basket is scored once. Its candidates
    are the co-viewed destinations, plus enough of the most popular ones to backfill the list.
    """
    client_baskets = materialize(build_baskets(views), "baskets")
    basket_counts = client_baskets.groupBy("basket").count()
    votes = materialize(_compute_co_view_votes(basket_counts), "votes")

    vote_share = col("votes").cast("double") / (
        F.sum("votes").over(Window.partitionBy("seen")) + _PRIOR_WEIGHT
    )
    affinities = votes.select(
        "seen", "destination", vote_share.cast("decimal(18,15)").alias("pull")
    )
    popularity = votes.groupBy("destination").agg(F.sum("votes").alias("popularity"))
    popularity_ranks = menu.get_destinations(menu_entries).join(
        popularity, "destination", "left"
    )
    popularity_ranks = popularity_ranks.select(
        "destination",
        row_number()
        .over(Window.orderBy(desc("popularity"), "destination"))
        .alias("rank"),
    )

    basket_items = basket_counts.select("basket", explode("basket").alias("seen"))
    co_view_candidates = basket_items.join(
        affinities.join(popularity_ranks, "destination"), "seen"
    )
    fallback_candidates = basket_counts.selectExpr(
        "basket", f"explode(sequence(1, size(basket) + {top_n})) AS rank", "0 AS pull"
    )
    recommendations = (
        co_view_candidates.drop("seen")
        .unionByName(fallback_candidates.join(popularity_ranks, "rank"))
        .where("NOT array_contains(basket, destination)")
        .groupBy("basket", "destination", "rank")
        .agg(F.sum("pull").alias("pull"))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("basket").orderBy(desc("pull"), "rank")
            ),
        )
        .where(col("place") <= top_n)
    )
    return lookup_join(client_baskets, recommendations, "basket", "inner").select(
        "client_id", "place", "destination"
    )
