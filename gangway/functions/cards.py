"""Payment card validation and masking. Functions expect a number already normalized by `normalize_card_number`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    lpad,
    regexp_replace,
    replace,
    rtrim,
    sha2,
    substring,
    unhex,
    when,
)

from gangway.functions.text import first_matching_rule

# Prefix pattern and valid number lengths for each brand.
_BRANDS = {
    "visa": ("4", (13, 16, 19)),
    "amex": ("3[47]", (15,)),
    "mastercard": (
        "5[1-5]|222[1-9]|22[3-9][0-9]|2[3-6][0-9][0-9]|27[01][0-9]|2720",
        (16,),
    ),
}
_OTHER_BRAND = "other"


def normalize_card_number(card_number: Column | str) -> Column:
    """Strip spaces and hyphens from a user-entered card number."""
    return replace(replace(card_number, lit(" ")), lit("-"))


def _matches_brand_prefix(number: Column, brand: str) -> Column:
    return number.rlike(rf"\A(?:{_BRANDS[brand][0]})")


def card_brand(number: Column) -> Column:
    """Return the card brand based on the number's prefix, whether or not the number is valid."""
    return first_matching_rule(
        {brand: _matches_brand_prefix(number, brand) for brand in _BRANDS}, _OTHER_BRAND
    )


def _build_card_number_pattern() -> str:
    """Build a regex matching numbers of a valid length for their brand, or 12 to 19 digits for unknown brands."""
    patterns = [
        f"(?={prefix})[0-9]{{{length}}}"
        for prefix, lengths in _BRANDS.values()
        for length in lengths
    ]
    known_prefixes = "|".join(prefix for prefix, _ in _BRANDS.values())
    return r"\A(?:{})\z".format(
        "|".join([*patterns, f"(?!{known_prefixes})[0-9]{{12,19}}"])
    )


def is_valid_number(number: Column) -> Column:
    """Return true if the number has a valid length and passes the Luhn check. Never null."""
    return when(
        number.rlike(_build_card_number_pattern()), call_function("luhn_check", number)
    ).otherwise(False)


def last_four(number: Column) -> Column:
    """Return the last four digits, or null unless the number consists of at least four digits."""
    return when(number.rlike(r"\A[0-9]{4,}\z"), substring(number, -4, 4))


def mask_card_number(number: Column) -> Column:
    """Mask all but the last four digits with asterisks, grouped as printed on the card."""
    masked = lpad(last_four(number), F.length(number), "*")
    amex_groups = regexp_replace(masked, r"\A(.{4})(.{0,6})", "$1 $2 ")
    groups_of_four = regexp_replace(masked, "(.{4})", "$1 ")
    return rtrim(
        when(_matches_brand_prefix(number, "amex"), amex_groups).otherwise(
            groups_of_four
        )
    )


def card_fingerprint(number: Column, key: str) -> Column:
    """Return a keyed hash that identifies a card without exposing its number; null for a null or empty number.

    The space of card numbers is small enough to brute-force, so the hash needs a secret `key`.
    """
    return when(number != "", unhex(sha2(concat(lit(key), number), 256)))
