"""Explicit schemas for the site's tables. No job uses schema inference."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_ID = LongType()
_TIME = TimestampType()


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _string_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, _TEXT)


SELECTION_FIELDS = ("destination", "start_date", "end_date", "room_type", "room_price")
PASSENGER_FIELDS = (
    "first_name",
    "last_name",
    "dob",
    "city",
    "state",
    "zip",
    "email",
    "phone_number",
)
CARD_FIELDS = ("owner", "brand", "last4", "expiration_month", "expiration_year")
FORM_FIELDS = tuple(f"p{slot}_{field}" for slot in (1, 2) for field in PASSENGER_FIELDS)

PASSENGER = _struct_type(**_string_fields(*PASSENGER_FIELDS))
CARD = _struct_type(**_string_fields(*CARD_FIELDS))

# A patch is a partial profile update; a null field means "unchanged".
PATCH = _struct_type(
    **_string_fields("first_name", "last_name"),
    passenger_one=PASSENGER,
    passenger_two=PASSENGER,
    **_string_fields(*SELECTION_FIELDS, "email"),
    card_info=CARD,
    confirmation_number=IntegerType(),
)
PROFILE_FIELDS = tuple(PATCH.names)
PROFILE = StructType([StructField("uid", _TEXT), *PATCH.fields])
# A profile write produced by checkout. Writes are ordered by timestamp, stage and source record ID.
NEW_WRITE = _struct_type(
    stage=IntegerType(), source_id=_ID, uid=_TEXT, ts=_TIME, op=_TEXT, patch=PATCH
)

TABLES = {
    "menu_entries": _struct_type(
        **_string_fields("choice", "kind", "label", "port", "end_date", "room_price")
    ),
    "accounts": _struct_type(
        **_string_fields("uid", "email", "first_name", "last_name"), created_at=_TIME
    ),
    "profile_exports": _struct_type(shard_id=_ID, line=_TEXT),
    "profile_writes": _struct_type(seq=_ID, uid=_TEXT, ts=_TIME, op=_TEXT, patch=PATCH),
    "signups": _struct_type(
        signup_id=_ID,
        ts=_TIME,
        **_string_fields("uid", "email", "first_name", "last_name"),
    ),
    "page_requests": _struct_type(
        request_id=_ID, client_id=_ID, ts=_TIME, received_at=_TIME, url=_TEXT
    ),
    "auth_events": _struct_type(
        auth_id=_ID, client_id=_ID, ts=_TIME, received_at=_TIME, action=_TEXT, uid=_TEXT
    ),
    "passenger_forms": _struct_type(
        form_id=_ID,
        uid=_TEXT,
        request_id=_ID,
        ts=_TIME,
        received_at=_TIME,
        **_string_fields(*FORM_FIELDS),
    ),
    "payment_attempts": _struct_type(
        payment_id=_ID,
        uid=_TEXT,
        ts=_TIME,
        received_at=_TIME,
        **_string_fields(
            "owner", "card_number", "cvv", "expiration_month", "expiration_year"
        ),
    ),
    "billing_addresses": _struct_type(
        address_id=_ID,
        uid=_TEXT,
        ts=_TIME,
        **_string_fields("street", "city", "zip", "email"),
    ),
    "contact_messages": _struct_type(
        message_id=_TEXT,
        uid=_TEXT,
        ts=_TIME,
        received_at=_TIME,
        message=_TEXT,
        topic=_TEXT,
    ),
    "offer_pages": _struct_type(page_id=_ID, fetched_at=_TIME, url=_TEXT, html=_TEXT),
    "signup_deliveries": _struct_type(
        signup_id=_ID,
        ts=_TIME,
        received_at=_TIME,
        **_string_fields("uid", "email", "first_name", "last_name"),
    ),
    "erasure_requests": _struct_type(erasure_id=_ID, uid=_TEXT, requested_at=_TIME),
}

# The record ID column of each table.
ID_COLUMNS = {table: schema.names[0] for table, schema in TABLES.items()}
