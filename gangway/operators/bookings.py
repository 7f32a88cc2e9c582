"""Build bookings from submitted passenger forms, and typed reports from stored bookings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    datediff,
    equal_null,
    expr,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    substring_index,
    when,
)

from gangway.functions.text import first_matching_rule
from gangway.functions.urls import decode_spaces
from gangway.functions.values import (
    has_passenger_data,
    sum_amounts,
    read_date,
    read_expiry,
    read_price,
)
from gangway.operators import menu
from gangway.operators.profiles import WriteStage, to_writes
from gangway.operators.selections import has_selection_fields, with_selection
from gangway.operators.validation import passenger_validation_errors
from gangway.primitives.joins import lookup_join
from gangway.schemas import FORM_FIELDS, PASSENGER_FIELDS, SELECTION_FIELDS

_ROLLUP_COLUMNS = ("destination", "start_date", "room")


def passenger_struct(slot: int) -> Column:
    """Return the fields of a form's first or second passenger as a struct."""
    return expr(
        "struct({})".format(
            ", ".join(f"p{slot}_{field} AS {field}" for field in PASSENGER_FIELDS)
        )
    )


def filter_requests_with_query(requests: DataFrame) -> DataFrame:
    """Keep the requests whose URL has a query string; only these can carry a selection for a booking."""
    return requests.where(col("url").contains("?"))


def validate_forms(forms: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the selection and a `status` to each form. Requires the page `url` and account `email` columns.

    `reasons` lists the validation rules that the form failed. The offer and its price are not verified.
    """
    validated = with_selection(forms).withColumn(
        "reasons", passenger_validation_errors()
    )
    rules = {
        "invalid_form": col("reasons") != "",
        "incomplete_selection": ~has_selection_fields(),
        "unknown_account": isnull("email"),
    }
    return validated.withColumn(
        "status", first_matching_rule(rules, otherwise="booked")
    ).selectExpr(
        "form_id",
        "uid",
        "ts",
        "status",
        "email",
        *SELECTION_FIELDS,
        *[f"coalesce({field}, '') AS {field}" for field in FORM_FIELDS],
        "reasons",
        *extra_columns,
    )


def validate_bookings(forms: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each form to its account's email and validate it. Requires a `url` column on `forms`."""
    return validate_forms(lookup_join(forms, accounts.select("uid", "email"), "uid"))


def add_request_url(forms: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the `url` of the page that each form was submitted from, or null if it has no query string."""
    # Few requests lead to a form. The semi-join drops the rest by reusing the deduplication shuffle,
    # and if the forms are small enough to broadcast, Spark applies it before that shuffle.
    urls = (
        filter_requests_with_query(requests)
        .select("request_id", "url")
        .dropDuplicates(["request_id"])
    )
    form_urls = urls.join(
        forms.select("request_id").distinct(), "request_id", "left_semi"
    )
    return lookup_join(forms, form_urls, "request_id")


def assemble_bookings(
    forms: DataFrame, requests: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Deduplicate forms and enrich each with its request's selection, its account's email and a `status`."""
    return validate_bookings(add_request_url(forms.distinct(), requests), accounts)


def build_booking_patches(bookings: DataFrame) -> DataFrame:
    """Build the profile update for each booked form: both passengers, the selection and the email."""
    return to_writes(
        bookings.where("status = 'booked'"),
        "form_id",
        WriteStage.BOOKING,
        passenger_one=passenger_struct(1),
        passenger_two=passenger_struct(2),
        **{field: col(field) for field in (*SELECTION_FIELDS, "email")},
    )


def passenger_count() -> Column:
    """Return the number of non-empty passenger slots in a profile."""
    return has_passenger_data("passenger_one").cast("int") + has_passenger_data(
        "passenger_two"
    ).cast("int")


def type_bookings(profiles: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the current bookings with typed dates, prices and counts, plus the profile's `extra_columns`."""
    start_date = read_date("start_date")
    end_date = read_date("end_date")
    room = decode_spaces("room_type")
    return profiles.where(isnotnull("room_type")).select(
        "uid",
        "destination",
        start_date.alias("start_date"),
        end_date.alias("end_date"),
        datediff(end_date, start_date).alias("nights"),
        room.alias("room"),
        substring_index(room, " ", 1).alias("tier"),
        read_price("room_price").alias("price"),
        read_date("passenger_one.dob").alias("p1_birth_date"),
        read_date("passenger_two.dob").alias("p2_birth_date"),
        passenger_count().alias("passengers"),
        *extra_columns,
    )


def audit_bookings(bookings: DataFrame, menu_entries: DataFrame) -> DataFrame:
    """Check each typed booking against the menu and mark it 'unknown_offer', 'price_mismatch' or 'ok'.

    Destination, sailing and room are independent, so each is looked up separately, avoiding a cross join.
    """
    match_flag = lit(True)
    destinations = menu.get_destinations(menu_entries).withColumn(
        "has_destination", match_flag
    )
    sailings = menu.get_sailings(menu_entries).select(
        read_date("start_date").alias("start_date"),
        read_date("end_date").alias("end_date"),
        match_flag.alias("has_sailing"),
    )
    rooms = menu.get_room_prices(menu_entries).withColumn("has_room", match_flag)
    is_offered = expr("(has_destination AND has_sailing AND has_room) IS TRUE")
    rules = {
        "unknown_offer": ~is_offered,
        "price_mismatch": ~equal_null("price", "list_price"),
    }
    return (
        bookings.join(destinations, "destination", "left")
        .join(sailings.distinct(), ["start_date", "end_date"], "left")
        .join(rooms, "room", "left")
        .select(
            "uid",
            "destination",
            "start_date",
            "end_date",
            "room",
            "price",
            *[
                when(is_offered, col(name)).alias(name)
                for name in ("label", "port", "list_price")
            ],
            first_matching_rule(rules, otherwise="ok").alias("status"),
        )
    )


def rollup_cart_totals(bookings: DataFrame) -> DataFrame:
    """Roll up typed bookings by destination, sailing and room. `level` is the number of grouping columns."""
    return (
        bookings.rollup(*_ROLLUP_COLUMNS)
        .agg(
            (len(_ROLLUP_COLUMNS) - bit_count(grouping_id())).alias("level"),
            count("*").alias("bookings"),
            F.sum("passengers").alias("passengers"),
            sum_amounts("price").alias("total_price"),
            count_if(isnull("price")).alias("unpriced"),
        )
        .select(
            "level",
            *_ROLLUP_COLUMNS,
            "bookings",
            "passengers",
            "total_price",
            "unpriced",
        )
    )


def expiring_cards(profiles: DataFrame) -> DataFrame:
    """For each booking with a start date and a stored card, check whether the card is still valid at departure."""
    expires_on = read_expiry(
        col("card_info.expiration_month"), col("card_info.expiration_year")
    )
    rules = {
        "unreadable": expires_on.isNull(),
        "expired": expires_on < col("start_date"),
    }
    return (
        type_bookings(profiles, "card_info")
        .where("start_date IS NOT NULL AND card_info IS NOT NULL")
        .select(
            "uid",
            "start_date",
            col("card_info.brand").alias("card_brand"),
            col("card_info.last4").alias("card_last4"),
            expires_on.alias("expires_on"),
            first_matching_rule(rules, otherwise="ok").alias("status"),
        )
    )
