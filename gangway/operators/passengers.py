"""Passenger manifests, home city rankings, double-booking detection and entity resolution."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    regexp_replace,
    row_number,
    struct,
    to_json,
    when,
)

from gangway.functions.text import match_form
from gangway.functions.values import age_on, has_passenger_data, read_date
from gangway.operators import menu
from gangway.operators.bookings import passenger_struct, type_bookings
from gangway.primitives.graph import assign_components
from gangway.primitives.overlaps import find_overlapping_ranges
from gangway.primitives.spelling import find_near_matches
from gangway.sources.folders import materialize

TOP_CITIES = 5
MIN_PHONE_DIGITS = 7

# Two records refer to the same person if they match on every field of any one rule.
IDENTITY_RULES = (
    ("first_name", "last_name", "birth_date"),
    ("first_name", "email"),
    ("birth_date", "phone"),
)


def _explode_passengers(df: DataFrame) -> DataFrame:
    """Unpivot the two passenger structs into one `passenger` row per occupied `slot`."""
    return (
        df.selectExpr(
            "*", "stack(2, 1, passenger_one, 2, passenger_two) AS (slot, passenger)"
        )
        .where(has_passenger_data("passenger"))
        .withColumn("birth_date", read_date("passenger.dob"))
    )


def extract_booked_seats(profiles: DataFrame) -> DataFrame:
    """Return one row per passenger of each current booking, with the parsed booking fields."""
    return _explode_passengers(
        type_bookings(profiles, "passenger_one", "passenger_two", "confirmation_number")
    )


def passenger_records(forms: DataFrame) -> DataFrame:
    """Return one row per passenger on each form, with normalized identity fields. Does not deduplicate."""
    slots = forms.select(
        "form_id",
        passenger_struct(1).alias("passenger_one"),
        passenger_struct(2).alias("passenger_two"),
    )
    phone_digits = regexp_replace("passenger.phone_number", "[^0-9]+", "")
    return _explode_passengers(slots).select(
        "form_id",
        "slot",
        *[
            match_form(f"passenger.{field}").alias(field)
            for field in ("first_name", "last_name", "email")
        ],
        "birth_date",
        when(length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits).alias("phone"),
    )


def build_passenger_manifest(seats: DataFrame, menu_entries: DataFrame) -> DataFrame:
    """List every booked passenger with port, age at departure and confirmation number."""
    return seats.join(
        menu.get_destinations(menu_entries), "destination", "left"
    ).select(
        "uid",
        "slot",
        "destination",
        "start_date",
        "end_date",
        "room",
        "port",
        "passenger.first_name",
        "passenger.last_name",
        "birth_date",
        age_on(col("start_date"), col("birth_date")).alias("age"),
        "confirmation_number",
    )


def top_home_cities(seats: DataFrame, top_n: int = TOP_CITIES) -> DataFrame:
    """Return the `top_n` home cities by passenger count for each destination."""
    city_counts = (
        seats.select(
            "destination",
            *[
                match_form(f"passenger.{field}").alias(field)
                for field in ("city", "state")
            ],
        )
        .dropna()
        .groupBy("destination", "city", "state")
        .agg(count("*").alias("passengers"))
    )
    totals = city_counts.groupBy("destination").agg(F.sum("passengers").alias("total"))
    # Spark also applies the rank limit before the shuffle, so no task receives all of a destination's rows.
    rank_window = Window.partitionBy("destination").orderBy(
        desc("passengers"), "city", "state"
    )
    return (
        city_counts.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .join(totals, "destination")
        .selectExpr(
            "destination",
            "place",
            "city",
            "state",
            "passengers",
            "passengers / total AS share",
        )
    )


def find_double_booked_passengers(seats: DataFrame) -> DataFrame:
    """Find seats whose passenger is also booked on an overlapping sailing under another account."""
    name_cols = [
        match_form(f"passenger.{field}").alias(field)
        for field in ("first_name", "last_name")
    ]
    person_key = struct(*name_cols, "birth_date")
    date_ranges = (
        seats.where("start_date < end_date")
        .select(
            person_key.alias("group"),
            col("uid").alias("member"),
            "slot",
            "start_date",
            "end_date",
        )
        .dropna(subset=["group.first_name", "group.last_name", "group.birth_date"])
    )
    date_ranges = materialize(date_ranges, "seats")
    return date_ranges.join(
        find_overlapping_ranges(date_ranges.drop("slot").distinct()),
        ["group", "member"],
    ).selectExpr(
        "member AS uid",
        "slot",
        "group.birth_date",
        "start_date",
        "end_date",
        "others AS other_accounts",
        "first_other AS first_other_uid",
    )


def _match_key(rule_index: int) -> Column:
    """Build a record's match key for one identity rule, or null if any of the rule's fields is null."""
    values = array(
        lit(str(rule_index)),
        *[col(field).cast("string") for field in IDENTITY_RULES[rule_index]],
    )
    return when(
        reduce(and_, map(isnotnull, IDENTITY_RULES[rule_index])), to_json(values)
    )


def resolve_passengers(records: DataFrame) -> DataFrame:
    """Cluster records into people by transitive matching, identifying each person by their first record."""
    match_keys = array(
        [_match_key(rule_index) for rule_index in range(len(IDENTITY_RULES))]
    )
    keyed = records.distinct().select(
        struct("form_id", "slot").alias("node"), match_keys.alias("tokens")
    )
    keyed = materialize(keyed, "records")
    memberships = keyed.select("node", explode("tokens").alias("token")).where(
        isnotnull("token")
    )
    return assign_components(keyed.select("node"), memberships).selectExpr(
        "node.*",
        "first.form_id AS person_form_id",
        "first.slot AS person_slot",
        "size AS records",
    )


def find_similar_passengers(records: DataFrame) -> DataFrame:
    """Find pairs of names with the same birth date and an edit distance of 1 or 2."""
    names = records.selectExpr(
        "birth_date AS group", "concat(first_name, ' ', last_name) AS text"
    )
    return find_near_matches(names.dropna()).toDF(
        "birth_date", "name_a", "name_b", "distance"
    )
