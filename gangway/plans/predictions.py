"""Machine learning jobs on the logs. Jobs with a `cutoff` train on earlier data and predict from the cutoff onward."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gangway.models import (
    bots,
    conversion,
    demand,
    payment_odds,
    recommendations,
    routing,
    segments,
    themes,
)
from gangway.operators import support, visits
from gangway.plans.inputs import destination_views, load_payment_outcomes
from gangway.plans.traffic import page_transitions
from gangway.sources.tables import read_table, read_tables

CUTOFF = datetime(2024, 5, 13, tzinfo=UTC)


def conversion_odds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the probability that a visitor on each page goes on to a confirmation.

    Returns one row per page, with the expected number of transitions until confirmation or exit.
    Navigation is modeled as a first-order Markov chain.
    """
    return conversion.compute_conversion_probabilities(
        page_transitions(spark, input_dir)
    )


def predict_payment(
    spark: SparkSession, input_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the payment probability of each submitted cart, alongside the actual outcome.

    Returns one row per cart from the cutoff onward. Scores use only data available at form submission.
    """
    forms, requests, menu_entries = read_tables(
        spark, input_dir, "passenger_forms", "page_requests", "menu_entries"
    )
    examples = payment_odds.build_payment_examples(
        forms, load_payment_outcomes(spark, input_dir), requests, menu_entries
    )
    return payment_odds.predict_payment(examples, cutoff)


def recommend_destinations(
    spark: SparkSession, input_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend three unseen destinations to each browser that has viewed at least one.

    Returns one row per browser and rank (`place`), best first, based on other browsers' co-views.
    """
    views = destination_views(spark, input_dir).where(col("ts") < cutoff)
    return recommendations.recommend_destinations(
        views, read_table(spark, input_dir, "menu_entries")
    )


def forecast_demand(
    spark: SparkSession, input_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast two weeks of daily views for each destination, alongside the actual views.

    Returns one row per menu destination and day from the cutoff onward.
    """
    views = destination_views(spark, input_dir)
    menu_entries = read_table(spark, input_dir, "menu_entries")
    return demand.forecast_demand(views, menu_entries, cutoff.astimezone(UTC).date())


def segment_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster customers into five segments by booking behavior.

    Returns one row per customer who booked a priced room, with features for booking frequency, price
    level, two-passenger bookings and paid bookings.
    """
    writes, menu_entries = read_tables(
        spark, input_dir, "profile_writes", "menu_entries"
    )
    return segments.segment_customers(segments.booking_habits(writes, menu_entries))


def route_messages(
    spark: SparkSession, input_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the support topic of each new contact message.

    Returns one row per message from the cutoff onward, alongside the staff-assigned label, if any.
    """
    return routing.route_messages(
        support.deduplicate_messages(read_table(spark, input_dir, "contact_messages")),
        cutoff,
    )


def message_themes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract recurring themes from contact messages and count them by week.

    Returns one row per theme and week, with its top terms and the closest support topic. A low
    `topic_share` indicates a theme that spans several topics. Messages without a theme are counted
    under '(other)'.
    """
    return themes.extract_message_themes(
        support.deduplicate_messages(read_table(spark, input_dir, "contact_messages"))
    )


def detect_bots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each browser as a bot or a human, with the supporting signals.

    Returns one row per browser, with a `score` from 0 to 1 based on its request rate, its navigation
    paths and its requests for other customers' confirmation links.
    """
    requests, auth_events = read_tables(
        spark, input_dir, "page_requests", "auth_events"
    )
    return bots.detect_bots(visits.build_page_timeline(requests), requests, auth_events)


def human_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the booking funnel excluding bots, which eventually reach every step by crawling.

    Returns one row per step, as in `booking_funnel`, for the browsers that `detect_bots` does not flag.
    """
    requests, auth_events = read_tables(
        spark, input_dir, "page_requests", "auth_events"
    )
    timeline = visits.build_page_timeline(requests)
    bot_scores = bots.detect_bots(timeline, requests, auth_events)
    return visits.booking_funnel(
        bots.exclude_bots(visits.compute_funnel_progress(timeline), bot_scores)
    )
