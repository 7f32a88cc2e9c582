"""The column rules at their edges. Card numbers and addresses are made up for the tests."""

from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql.functions import array, col, lit

from gangway.functions import cards, clock, text, urls, values
from gangway.schemas import SELECTION_FIELDS
from tests.builders import AMEX, MASTERCARD, VISA, with_check_digit
from tests.comparison import to_records


def assert_function_outputs(
    spark, column_fn, expected: dict, schema: str = "value string"
):
    """Assert that `column_fn` maps each key of `expected`, loaded as a row of `schema`, to its value."""
    input_df = spark.createDataFrame(
        [key if isinstance(key, tuple) else (key,) for key in expected], schema
    )
    results = to_records(
        input_df.select(column_fn(*map(col, input_df.columns)).alias("result"))
    )
    assert dict(zip(expected, (row["result"] for row in results))) == expected


def test_email_validation_follows_html_standard(spark):
    valid = [
        "a@b",
        "A.b+c/d@x-y.example.com",
        ".@1",
        f"a@{'x' * 63}.com",
        "a@" + "b." * 20_000 + "c",
    ]
    invalid = [
        None,
        "",
        "a",
        "a@",
        "@b",
        " a@b",
        "a@b\n",
        "a@-b",
        "a@b-",
        "a@b.",
        "a@b..c",
        "é@b",
        f"a@{'x' * 64}",
    ]
    assert_function_outputs(
        spark, text.is_email, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )


def test_utf16_length_counts_code_units(spark):
    assert_function_outputs(
        spark,
        text.utf16_length,
        {"": 0, "é": 1, "リ": 1, "🌊": 2, " a🌊🚢": 6, None: None},
    )


def test_ascii_lower_lowercases_only_ascii_letters(spark):
    assert_function_outputs(
        spark, text.ascii_lower, {"AbZ": "abz", "É\N{KELVIN SIGN}": "É\N{KELVIN SIGN}"}
    )


def test_name_normalization_trims_spaces_and_lowercases(spark):
    assert_function_outputs(
        spark,
        text.match_form,
        {"  ÉVA ": "éva", "\tA": "\ta", " ": None, "": None, None: None},
    )


def test_page_is_last_path_segment(spark):
    pages = {
        "https://x/a/room.html?b/c#d": "room.html",
        "a#b/c?d": "a",
        "https://x/": "",
        "": "",
        None: None,
    }
    assert_function_outputs(spark, urls.page_of, pages)


def test_selection_fields_are_parsed_by_position(spark):
    all_null = [None] * 5
    selections = {
        "p?a&b&c&d%20e&$1&f&g": ["a", "b", "c", "d%20e", "$1"],
        "p?&b&undefined&Undefined": [None, "b", None, "Undefined", None],
        "p?a?b\n& #c&d": ["a?b\n", " ", None, None, None],
        **dict.fromkeys(["p#a?b", "p", "p?", None], all_null),
    }
    assert_function_outputs(
        spark,
        lambda url: array(
            [urls.selection_from_url(url, field) for field in SELECTION_FIELDS]
        ),
        selections,
    )


def test_date_parsing_requires_valid_month_first_date(spark):
    valid = {
        "6/01/2024": date(2024, 6, 1),
        "2/29/2000": date(2000, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid = [
        "2/29/1900",
        "13/1/2024",
        "0/1/2024",
        "1/1/0000",
        "1/1/24",
        " 1/1/2024",
        "1/1/2024\n",
        "１/1/2024",
        "",
        None,
    ]
    assert_function_outputs(spark, values.read_date, valid | dict.fromkeys(invalid))


def test_price_must_have_dollar_sign_and_fit_decimal_type(spark):
    valid = {
        "$429.00": Decimal(429),
        "$0.5": Decimal("0.5"),
        "$99999999.99": Decimal("99999999.99"),
    }
    invalid = [
        "429",
        "$",
        "$1.",
        "$.5",
        "$1.234",
        "$-1",
        "$1,000",
        "$100000000",
        "$1 ",
        "free",
        None,
    ]
    assert_function_outputs(spark, values.read_price, valid | dict.fromkeys(invalid))


def test_card_expiry_is_last_day_of_month(spark):
    invalid = [("13", "24"), ("00", "24"), ("2", "24"), ("02", "2024"), (None, "24")]
    expiries = {
        ("02", "24"): date(2024, 2, 29),
        ("12", "00"): date(2000, 12, 31),
        **dict.fromkeys(invalid),
    }
    assert_function_outputs(
        spark, values.read_expiry, expiries, "month string, year string"
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    birth_date = date(2000, 2, 29)
    ages = {
        date(2023, 2, 28): 22,
        date(2023, 3, 1): 23,
        birth_date: 0,
        date(2000, 1, 1): None,
    }
    assert_function_outputs(
        spark, lambda day: values.age_on(day, lit(birth_date)), ages, "day date"
    )


def test_card_brand_is_derived_from_prefix(spark):
    brands = {
        "4": "visa",
        **dict.fromkeys(["34", "37x"], "amex"),
        **dict.fromkeys(["51", "55", "2221", "2299", "2500", "2720"], "mastercard"),
        **dict.fromkeys(["35", "50", "56", "2220", "2721", "222", "", None], "other"),
    }
    assert_function_outputs(spark, cards.card_brand, brands)


def test_card_number_length_must_match_brand(spark):
    lengths_by_prefix = {
        "4": {13, 16, 19},
        "37": {15},
        "2221": {16},
        "6": set(range(12, 20)),
    }
    expected = {
        with_check_digit(prefix.ljust(length - 1, "0")): length in allowed_lengths
        for prefix, allowed_lengths in lengths_by_prefix.items()
        for length in range(11, 21)
    }
    assert_function_outputs(
        spark,
        cards.is_valid_number,
        expected | dict.fromkeys([None, "", "４" + VISA[1:], VISA + "\n"], False),
    )


def test_luhn_check_detects_any_single_digit_error(spark):
    variants = {
        MASTERCARD[:index] + digit + MASTERCARD[index + 1 :]
        for index in range(16)
        for digit in "0123456789"
    }
    assert_function_outputs(
        spark,
        cards.is_valid_number,
        {number: number == MASTERCARD for number in variants},
    )


def test_masking_shows_only_last_four_digits(spark):
    expected = {
        "4111-1111 1111 1111": "**** **** **** 1111",
        AMEX: "**** ****** *0005",
        "412345": "**23 45",
        "3412": "3412",
        "3412345": "***2 345",
        **dict.fromkeys(["411", "4111x", "", None]),
    }
    assert_function_outputs(
        spark,
        lambda raw_number: cards.mask_card_number(
            cards.normalize_card_number(raw_number)
        ),
        expected,
    )


def test_card_fingerprint_depends_on_key(spark):
    def fingerprints_match(number):
        return cards.card_fingerprint(number, "one") == cards.card_fingerprint(
            number, "another"
        )

    assert_function_outputs(
        spark, fingerprints_match, {VISA: False, "": None, None: None}
    )


def test_pre_epoch_timestamps_floor_to_utc_day_and_hour(spark):
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    assert_function_outputs(
        spark, clock.utc_day, {pre_epoch_ts: date(1969, 12, 31)}, "ts timestamp"
    )
    expected_hours = {pre_epoch_ts: datetime(1969, 12, 31, 23, tzinfo=UTC)}
    assert_function_outputs(
        spark,
        lambda ts: clock.floor_timestamp(ts, clock.HOUR),
        expected_hours,
        "ts timestamp",
    )
