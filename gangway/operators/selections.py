"""Parse selections from request log URLs and serialize them back into links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, concat_ws, expr, isnotnull, lit

from gangway.functions.text import first_matching_rule
from gangway.functions.urls import (
    DATES_PAGE,
    PASSENGER_PAGE,
    ROOM_PAGE,
    selection_from_tokens,
    selection_from_url,
    encode_spaces,
    is_page,
    page_of,
    extract_query_tokens,
)
from gangway.schemas import SELECTION_FIELDS

# The next page in the booking flow, keyed by the number of selection fields set so far.
_NEXT_PAGE = {1: DATES_PAGE, 3: ROOM_PAGE, 5: PASSENGER_PAGE}


def has_selection_fields(count: int = len(SELECTION_FIELDS)) -> Column:
    """Return true if the first `count` selection fields (by default, all of them) are non-null."""
    return expr(
        " AND ".join(f"{field} IS NOT NULL" for field in SELECTION_FIELDS[:count])
    )


def with_selection(df: DataFrame) -> DataFrame:
    """Add the five selection fields parsed from `url`, which is tokenized only once."""
    selection_cols = {
        field: selection_from_tokens("tokens", field) for field in SELECTION_FIELDS
    }
    return (
        df.withColumn("tokens", extract_query_tokens("url"))
        .withColumns(selection_cols)
        .drop("tokens")
    )


def parse_selections(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and return each one's page, selection and `complete` flag."""
    return with_selection(requests.select("request_id", "url").distinct()).select(
        "request_id",
        page_of("url").alias("page"),
        *SELECTION_FIELDS,
        has_selection_fields().alias("complete"),
    )


def filter_selection_requests(requests: DataFrame) -> DataFrame:
    """Keep the requests for pages whose URLs contain a selection."""
    return requests.where(page_of("url").isin(*_NEXT_PAGE.values()))


def with_resume_link(selections: DataFrame) -> DataFrame:
    """Add `token_count` and a canonical `link` to the next step. The link is null if the selection has gaps."""
    token_count = sum(isnotnull(field).cast("int") for field in SELECTION_FIELDS)
    next_page = first_matching_rule(
        {
            page: (token_count == count) & has_selection_fields(count)
            for count, page in _NEXT_PAGE.items()
        }
    )
    link = concat(next_page, lit("?"), encode_spaces(concat_ws("&", *SELECTION_FIELDS)))
    return selections.withColumns({"token_count": token_count, "link": link})


def build_links(requests: DataFrame) -> DataFrame:
    """Build a canonical resume link for each selection page request, or null if it cannot be resumed."""
    return with_resume_link(
        parse_selections(filter_selection_requests(requests))
    ).select("request_id", "token_count", "link")


def filter_destination_requests(requests: DataFrame) -> DataFrame:
    """Keep the requests that select a `destination`, whether or not it is on the menu. Does not deduplicate."""
    return (
        requests.where(is_page("url", DATES_PAGE))
        .select(
            "request_id",
            "client_id",
            "ts",
            selection_from_url("url", "destination").alias("destination"),
        )
        .where(isnotnull("destination"))
    )
