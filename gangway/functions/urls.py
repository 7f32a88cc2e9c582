"""Site page names, and parsing of the positional query parameters that pass a selection between booking steps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    contains,
    get,
    lit,
    regexp_extract,
    replace,
    split,
    substring_index,
    when,
)

from gangway.schemas import SELECTION_FIELDS

# Page names as they appear in the request log.
HOME_PAGE = "index.html"
LOGIN_PAGE = "login.html"
SIGNUP_PAGE = "signup.html"
CONTACT_PAGE = "contact.html"
DESTINATION_PAGE = "destination_departure.html"
DATES_PAGE = "dates.html"
ROOM_PAGE = "room.html"
PASSENGER_PAGE = "passenger.html"
PAYMENT_PAGE = "payment.html"
CONFIRMATION_PAGE = "confirmation.html"

BOOKING_STEPS = (
    DESTINATION_PAGE,
    DATES_PAGE,
    ROOM_PAGE,
    PASSENGER_PAGE,
    PAYMENT_PAGE,
    CONFIRMATION_PAGE,
)
SITE_PAGES = (HOME_PAGE, LOGIN_PAGE, SIGNUP_PAGE, CONTACT_PAGE, *BOOKING_STEPS)
GATED_PAGES = (
    HOME_PAGE,
    DESTINATION_PAGE,
    DATES_PAGE,
    ROOM_PAGE,
    PASSENGER_PAGE,
    PAYMENT_PAGE,
)

# Placeholder values that appear in a URL when a field was not selected.
_UNSELECTED_VALUES = ("", "undefined")
_ENCODED_SPACE = "%20"


def page_of(url: Column | str) -> Column:
    """Return the last path segment of a URL, which may be empty."""
    path = substring_index(substring_index(url, "#", 1), "?", 1)
    return substring_index(path, "/", -1)


def is_page(url: Column | str, page: str) -> Column:
    """Return true if the URL points to `page`. The redundant `contains` check enables predicate pushdown."""
    return contains(url, lit(page)) & (page_of(url) == page)


def extract_query(url: Column | str) -> Column:
    """Return the raw query string between a URL's first '?' and its fragment; empty if there is none."""
    return regexp_extract(url, r"\A[^?#]*+\?([^#]*+)", 1)


def extract_query_tokens(url: Column | str) -> Column:
    """Split a URL's raw query string into positional tokens. Anything after the selection fields is left unsplit."""
    return split(extract_query(url), "&", len(SELECTION_FIELDS) + 1)


def selection_from_tokens(tokens: Column | str, field: str) -> Column:
    """Extract a selection field from a URL's query tokens; null if it was not selected."""
    token = get(tokens, SELECTION_FIELDS.index(field))
    return when(~token.isin(*_UNSELECTED_VALUES), token)


def selection_from_url(url: Column | str, field: str) -> Column:
    """Extract a selection field from a URL; null if it was not selected."""
    return selection_from_tokens(extract_query_tokens(url), field)


def decode_spaces(text: Column | str, limit: int | None = None) -> Column:
    """Decode percent-encoded spaces: all of them, or only the first `limit`."""
    if limit is None:
        return replace(text, lit(_ENCODED_SPACE), lit(" "))
    return array_join(split(text, _ENCODED_SPACE, limit + 1), " ")


def encode_spaces(text: Column | str) -> Column:
    """Percent-encode spaces, leaving all other characters unchanged."""
    return replace(text, lit(" "), lit(_ENCODED_SPACE))
