"""Jobs for offers, advertised prices and booking links."""

from pyspark.sql import DataFrame, SparkSession

from gangway.operators import bookings, dropouts, menu, offers, selections
from gangway.sources.tables import read_table, read_tables


def offer_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expand the menu into all bookable offers.

    Returns one row per destination, sailing and room. The price depends only on the room.
    """
    return menu.offer_grid(read_table(spark, input_dir, "menu_entries"))


def extract_offers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the room and sailing tiles from each saved page.

    Returns one row per page and tile, with the tile's two raw text values: a room and its price, or
    a start and an end date. Commented-out tiles are ignored.
    """
    return offers.extract_offers(read_table(spark, input_dir, "offer_pages"))


def audit_offer_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the offers hard-coded in the saved pages' markup against the menu.

    Returns one row per distinct tile, with how often and when it was seen and a status of
    'not_on_menu', 'different' or 'ok'.
    """
    return offers.audit_offer_pages(
        *read_tables(spark, input_dir, "offer_pages", "menu_entries")
    )


def room_price_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the history of each room's advertised price.

    Returns one row per room and price validity interval. `valid_to` is null for the latest price.
    """
    return offers.build_room_price_history(
        offers.extract_price_observations(read_table(spark, input_dir, "offer_pages"))
    )


def price_tampering(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect booking links whose price differs from the advertised price, which the site does not check.

    Returns one row per complete link to the passenger page, marked 'unreadable', 'no_shown_price',
    'under', 'over' or 'ok'. Each link is compared with the price advertised at request time, so
    discounts are not flagged as tampering.
    """
    requests, pages = read_tables(spark, input_dir, "page_requests", "offer_pages")
    return offers.detect_price_tampering(
        requests, offers.extract_price_observations(pages)
    )


def parse_selections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the page and the booking selections from each logged URL.

    Returns one row per request. Selections are positional; missing, empty or 'undefined' values become null.
    """
    return selections.parse_selections(read_table(spark, input_dir, "page_requests"))


def build_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a link that resumes the booking from each logged selection.

    Returns one row per load of the dates, room or passenger page. `link` is null if the selection has gaps.
    """
    return selections.build_links(read_table(spark, input_dir, "page_requests"))


def unfinished_selections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find customers who selected a trip but never submitted the form, with their email and a resume link.

    Returns one row per account with no passenger form after its latest resumable selection made while
    signed in.
    """
    tables = read_tables(
        spark, input_dir, "page_requests", "auth_events", "passenger_forms", "accounts"
    )
    return dropouts.find_unfinished_selections(*tables)


def offer_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the views and bookings of each offer.

    Returns one row per offer in the grid, with zero counts for offers with no activity.
    """
    menu_entries, requests, forms, accounts = read_tables(
        spark, input_dir, "menu_entries", "page_requests", "passenger_forms", "accounts"
    )
    assembled_bookings = bookings.assemble_bookings(forms, requests, accounts)
    return offers.offer_demand(
        menu.offer_grid(menu_entries), requests, assembled_bookings
    )
