"""Parse the site's string fields into typed values. Unparseable input becomes null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    dayofmonth,
    last_day,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    when,
)

from gangway.schemas import PASSENGER_FIELDS

_MONTH_FIRST_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_PRICE_PATTERN = r"\A\$([0-9]{1,8}(?:\.[0-9]{1,2})?)\z"


def read_date(text: Column | str) -> Column:
    """Parse a month/day/year string into a date."""
    iso_text = regexp_replace(text, _MONTH_FIRST_DATE_PATTERN, "$3-$1-$2")
    return when(rlike(text, lit(_MONTH_FIRST_DATE_PATTERN)), iso_text.try_cast("date"))


def read_price(text: Column | str) -> Column:
    """Parse a price such as '$429.00' into a decimal."""
    return regexp_extract(text, _PRICE_PATTERN, 1).try_cast("decimal(10,2)")


def read_expiry(month: Column, year: Column) -> Column:
    """Parse a card's two-digit expiry month and year into the last date on which it is valid."""
    is_well_formed = month.rlike(r"\A[0-9]{2}\z") & year.rlike(r"\A[0-9]{2}\z")
    return when(
        is_well_formed,
        last_day(concat(lit("20"), year, lit("-"), month).try_cast("date")),
    )


def age_on(as_of: Column, birth_date: Column) -> Column:
    """Return the age in whole years on `as_of`. A leap-day birthday falls on 1 March in non-leap years."""

    def to_yyyymmdd(date: Column) -> Column:
        return F.year(date) * 10_000 + F.month(date) * 100 + dayofmonth(date)

    return when(
        birth_date <= as_of,
        ((to_yyyymmdd(as_of) - to_yyyymmdd(birth_date)) / 10_000).cast("int"),
    )


def sum_amounts(amount: Column | str) -> Column:
    """Return an aggregate expression that sums the amounts, defaulting to 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast("decimal(20,2)")


def has_passenger_data(passenger_col: str) -> Column:
    """Return true if any field of the given passenger struct column is non-empty. Never null."""
    return (
        concat_ws("", *[f"{passenger_col}.{field}" for field in PASSENGER_FIELDS]) != ""
    )
