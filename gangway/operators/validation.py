"""Validation rules for the site's forms. Values are not trimmed, and every failed rule is reported."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gangway.functions.text import (
    all_matching_rules,
    is_email,
    is_non_empty,
    utf16_length,
)
from gangway.schemas import PASSENGER_FIELDS

# The billing form's required fields, and the maximum length of each free-text field.
_BILLING_FIELDS = ("street", "city", "zip", "email")
_BILLING_MAX_LENGTHS = {"street": 45, "city": 20, "email": 40}
_ZIP_CODE = r"\A[0-9]{1,5}\z"


def _is_malformed_email(field: str) -> Column:
    return is_non_empty(field) & ~is_email(field)


def passenger_validation_errors() -> Column:
    """Return the rules that a passenger form fails. Passenger one is required; passenger two is optional."""
    required_rules = {
        f"missing_p1_{field}": ~is_non_empty(f"p1_{field}")
        for field in PASSENGER_FIELDS
    }
    email_rules = {
        f"malformed_{field}": _is_malformed_email(field)
        for field in ("p1_email", "p2_email")
    }
    return all_matching_rules(required_rules | email_rules)


def is_valid_form() -> Column:
    """Return true if a passenger form passes all validation rules."""
    return passenger_validation_errors() == ""


def billing_validation_errors() -> Column:
    """Return the rules that a billing address fails. A missing field is reported only as missing."""
    return all_matching_rules(
        {
            **{f"missing_{field}": ~is_non_empty(field) for field in _BILLING_FIELDS},
            **{
                f"long_{field}": utf16_length(field) > max_length
                for field, max_length in _BILLING_MAX_LENGTHS.items()
            },
            "malformed_zip": is_non_empty("zip") & ~col("zip").rlike(_ZIP_CODE),
            "malformed_email": _is_malformed_email("email"),
        }
    )


def validate_passengers(forms: DataFrame) -> DataFrame:
    """Return one row per passenger form, with a `valid` flag and the failure `reasons`."""
    validated = forms.select(
        "form_id", "uid", passenger_validation_errors().alias("reasons")
    ).distinct()
    return validated.selectExpr("form_id", "uid", "reasons = '' AS valid", "reasons")


def validate_billing(addresses: DataFrame) -> DataFrame:
    """Deduplicate billing addresses and add a `valid` flag and the failure `reasons`."""
    validated = addresses.distinct().withColumn("reasons", billing_validation_errors())
    return validated.withColumn("valid", col("reasons") == "")
