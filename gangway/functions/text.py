"""Text validation and normalization, matching how browsers handle form fields."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract_all,
    sha2,
    translate,
    trim,
    when,
)

# A valid email address, as the HTML standard defines it for forms.
_HOST_LABEL_PATTERN = "[A-Za-z0-9][A-Za-z0-9-]{0,62}+(?<!-)"
_EMAIL_PATTERN = (
    r"\A[A-Za-z0-9.!#$%&'*+/=?^_`{|}~-]++@"
    + _HOST_LABEL_PATTERN
    + r"(?:\."
    + _HOST_LABEL_PATTERN
    + r")*+\z"
)


def is_non_empty(text: Column | str) -> Column:
    """Return true unless the text is null or empty; whitespace counts as non-empty. Never null."""
    return coalesce(text, lit("")) != ""


def is_email(text: Column | str) -> Column:
    """Return true if the untrimmed text is a well-formed email address. Never null."""
    return coalesce(text, lit("")).rlike(_EMAIL_PATTERN)


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units, as browsers do: non-BMP characters such as emoji count twice."""
    return length(text) + regexp_count(text, lit(r"[\x{10000}-\x{10FFFF}]"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z, so that non-ASCII letters are never mapped to ASCII ones."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def match_form(text: Column | str) -> Column:
    """Normalize a user-entered name for matching: trim and lowercase it, returning null if the result is empty."""
    return lower(nullif(trim(text), lit("")))


def extract_words(text: Column | str, min_letters: int = 1) -> Column:
    """Tokenize text into lowercase runs of Unicode letters. Null input returns an empty array."""
    lowercased = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowercased, lit(rf"\p{{L}}{{{min_letters},}}+"), 0)


def surrogate_key(namespace: str, record_id: Column | str) -> Column:
    """Hash the namespace and record id into a deterministic surrogate key that is stable across reruns."""
    return sha2(concat_ws(":", lit(namespace), record_id), 256)


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of all matching rules, or an empty string if none match."""
    return concat_ws(",", *[when(rules[name], name) for name in sorted(rules)])


def first_matching_rule(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first matching rule, or `otherwise` if none match."""
    (name, condition), *remaining_rules = rules.items()
    case_expr = when(condition, name)
    for name, condition in remaining_rules:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)
