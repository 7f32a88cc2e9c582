"""Offers displayed on the site: tile extraction from saved pages, price history and demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    btrim,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    inline,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    struct,
    try_divide,
)

from gangway.functions.text import first_matching_rule
from gangway.functions.urls import PASSENGER_PAGE, decode_spaces, is_page
from gangway.functions.values import read_price
from gangway.operators.selections import has_selection_fields, with_selection
from gangway.primitives.joins import as_of_join
from gangway.primitives.timeline import Timeline
from gangway.schemas import SELECTION_FIELDS
from gangway.sources.folders import materialize

# Maps each tile kind to the ids of the two HTML elements that hold its values.
TILE_ELEMENTS = {"room": ("roomType", "roomPrice"), "sailing": ("StartDate", "EndDate")}

# Possessive quantifiers keep matching linear and free of recursion on pages of any length.
_COMMENT = r"<!--(?s:.*?)(?:-->|\z)"
_TAG_NAME = r"[A-Za-z][^\s<>/]*+"
_ATTRIBUTE = r"""[^\s<>/=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s<>]*+))?+"""
_ATTRIBUTE_SEPARATOR = r"[\s/]*+"
_ASCII_WHITE_SPACE = " \t\n\v\f\r"

_OFFER_KEYS = ["destination", "start_date", "end_date", "room_type"]


def _normalize_tags(html_col: str) -> Column:
    """Reduce opening tags of tile elements to `<id>`, and other opening tags and comments to `<>`."""
    element_ids = "|".join(
        element_id for pair in TILE_ELEMENTS.values() for element_id in pair
    )
    attrs_before_id = rf"(?:{_ATTRIBUTE_SEPARATOR}(?!id\s*+=){_ATTRIBUTE})*+"
    tile_id = rf"""(?:{_ATTRIBUTE_SEPARATOR}id\s*+=\s*+(["'])({element_ids})\1)?+"""
    opening_tag = rf"<{_TAG_NAME}{attrs_before_id}{tile_id}(?:{_ATTRIBUTE_SEPARATOR}{_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}>"
    return regexp_replace(html_col, f"{_COMMENT}|{opening_tag}", "<$2>")


def extract_offers(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract one row per tile from each saved page, passing through the page's `extra_cols`.

    The two elements of a tile are paired by their position on the page.
    """

    def extract_texts(element_id: str) -> Column:
        return regexp_extract_all("outline", lit(f"<{element_id}>([^<]*)"))

    texts_by_kind = [
        struct(
            lit(kind).alias("kind"),
            extract_texts(first_id).alias("firsts"),
            extract_texts(second_id).alias("seconds"),
        )
        for kind, (first_id, second_id) in TILE_ELEMENTS.items()
    ]
    return (
        pages.select("page_id", *extra_cols, _normalize_tags("html").alias("outline"))
        .select("page_id", *extra_cols, inline(array(*texts_by_kind)))
        .select(
            "page_id", *extra_cols, "kind", posexplode(arrays_zip("firsts", "seconds"))
        )
        .selectExpr(
            "page_id",
            "kind",
            "pos + 1 AS tile",
            "col.firsts AS first_text",
            "col.seconds AS second_text",
            *extra_cols,
        )
    )


def _trim_whitespace(text_col: str) -> Column:
    return btrim(text_col, lit(_ASCII_WHITE_SPACE))


def audit_offer_pages(pages: DataFrame, menu_entries: DataFrame) -> DataFrame:
    """Compare each distinct tile's `shown` price or end date with the value `listed` on the menu.

    `status` is 'not_on_menu', 'different' or 'ok'. Values are compared as strings, without parsing.
    """
    tiles = (
        extract_offers(pages, "fetched_at")
        .groupBy(
            "kind",
            _trim_whitespace("first_text").alias("choice"),
            _trim_whitespace("second_text").alias("shown"),
        )
        .agg(
            count("*").alias("sightings"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    entries = menu_entries.selectExpr(
        "kind",
        "choice",
        "IF(kind = 'room', room_price, end_date) AS listed",
        "true AS on_menu",
    )
    rules = {
        "not_on_menu": isnull("on_menu"),
        "different": ~equal_null("shown", "listed"),
    }
    status = first_matching_rule(rules, otherwise="ok").alias("status")
    return tiles.join(entries, ["kind", "choice"], "left").select(
        "kind",
        "choice",
        "shown",
        "listed",
        status,
        "sightings",
        "first_seen",
        "last_seen",
    )


def extract_price_observations(pages: DataFrame) -> DataFrame:
    """Return one observation per room tile with a non-empty `room` and a parseable `price`."""
    return (
        extract_offers(pages, "fetched_at")
        .where("kind = 'room'")
        .select(
            _trim_whitespace("first_text").alias("room"),
            "fetched_at",
            "page_id",
            "tile",
            read_price("second_text").alias("price"),
        )
        .where("room != '' AND price IS NOT NULL")
    )


def build_room_price_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with one version per room and period of constant price."""
    observations = materialize(observations, "prices")
    timeline = Timeline(
        observations, ["room"], ["fetched_at", "page_id", "tile"], has_copies=False
    )
    return timeline.runs(col("previous.price") != col("price")).selectExpr(
        "room",
        "run AS version",
        "first_price AS price",
        "first_fetched_at AS valid_from",
        "next_fetched_at AS valid_to",
        "length AS observations",
    )


def _parse_offer_requests(requests: DataFrame) -> DataFrame:
    return (
        with_selection(requests.where(is_page("url", PASSENGER_PAGE)))
        .select("request_id", "client_id", "ts", *SELECTION_FIELDS)
        .withColumn("room_type", decode_spaces("room_type"))
    )


def detect_price_tampering(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare the price in each complete booking link with the latest price observed on the site at that time."""
    offer_requests = materialize(_parse_offer_requests(requests), "links")
    observations = materialize(observations, "prices")
    links = (
        offer_requests.where(has_selection_fields())
        .withColumn("link_price", read_price("room_price"))
        .selectExpr("request_id", "client_id", "ts", "room_type AS room", "link_price")
    )
    shown_prices = observations.selectExpr(
        "room",
        "fetched_at AS ts",
        "struct(page_id, tile) AS place",
        "price AS shown_price",
    )
    link_price = col("link_price")
    shown_price = col("shown_price")
    rules = {
        "unreadable": link_price.isNull(),
        "no_shown_price": shown_price.isNull(),
        "under": link_price < shown_price,
        "over": link_price > shown_price,
    }
    return as_of_join(links, shown_prices, "room", "request_id", "place").withColumn(
        "status", first_matching_rule(rules, "ok")
    )


def offer_demand(
    offers: DataFrame, requests: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Count views, viewers and bookings for every offer in the grid, including those with no activity."""
    view_counts = (
        _parse_offer_requests(requests)
        .groupBy(*_OFFER_KEYS, "client_id")
        .agg(count_distinct("request_id").alias("views"))
        .groupBy(_OFFER_KEYS)
        .agg(F.sum("views").alias("views"), count("client_id").alias("viewers"))
    )
    booking_counts = (
        bookings.withColumn("room_type", decode_spaces("room_type"))
        .groupBy(_OFFER_KEYS)
        .agg(count_if(col("status") == "booked").alias("bookings"))
    )
    return (
        offers.join(view_counts, _OFFER_KEYS, "left")
        .join(booking_counts, _OFFER_KEYS, "left")
        .fillna(0, ["views", "viewers", "bookings"])
        .select(
            "destination", "start_date", "room_type", "views", "viewers", "bookings"
        )
        .withColumn("booking_rate", try_divide("bookings", "views"))
    )
