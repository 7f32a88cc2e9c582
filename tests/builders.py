"""Row builders for the site's tables, with valid defaults so that a test only sets the relevant fields.

All people, addresses and card numbers here are synthetic test data.
"""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gangway.schemas import TABLES

START = datetime(2024, 4, 1, tzinfo=UTC)
VISA = "4111111111111111"
AMEX = "378282246310005"
MASTERCARD = "5555555555554444"
BOOKING_LINK = "passenger.html?Isle&6/01/2024&6/08/2024&Sea%20View%201&$400.00"


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def with_check_digit(digits: str) -> str:
    """Append the Luhn check digit to a string of digits."""
    weighted_digits = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return digits + str(-sum(sum(divmod(value, 10)) for value in weighted_digits) % 10)


def visa(serial: int) -> str:
    return with_check_digit(f"4{serial:014}")


def _with_received_at(**row) -> dict:
    return {"received_at": row["ts"], **row}


def account(uid, **fields) -> dict:
    return {
        "uid": uid,
        "email": f"{uid}@example.com",
        "created_at": at(days=-100),
        **fields,
    }


def signup(signup_id, email, ts=START, **fields) -> dict:
    names = {"first_name": "Ada", "last_name": "Tide"}
    return {
        "signup_id": signup_id,
        "ts": ts,
        "uid": f"new{signup_id}",
        "email": email,
        **names,
        **fields,
    }


def signup_delivery(signup_id, email, received_at=START, **fields) -> dict:
    return signup(signup_id, email, received_at=received_at, **fields)


def erasure_request(erasure_id, uid, requested_at=START) -> dict:
    return {"erasure_id": erasure_id, "uid": uid, "requested_at": requested_at}


def passenger(**fields) -> dict:
    return {
        "first_name": "Ada",
        "last_name": "Tide",
        "dob": "2/03/1980",
        "city": "Porton",
        "state": "PS",
        "zip": "12345",
        "email": "ada@example.com",
        "phone_number": "555-0100",
        **fields,
    }


def card(**fields) -> dict:
    expiry = {"expiration_month": "01", "expiration_year": "29"}
    return {"owner": "Ada Tide", "brand": "visa", "last4": "1111", **expiry, **fields}


def write(seq, uid="u1", op="update", ts=START, **patch) -> dict:
    return {"seq": seq, "uid": uid, "ts": ts, "op": op, "patch": patch}


def booking_write(seq, uid="u1", **fields) -> dict:
    sailing = {
        "destination": "Isle",
        "start_date": "6/01/2024",
        "end_date": "6/08/2024",
    }
    room = {"room_type": "Sea%20View%201", "room_price": "$400.00"}
    return write(
        seq, uid, **{"passenger_one": passenger(), **sailing, **room, **fields}
    )


def request(request_id, url="index.html", ts=START, client_id=1, **fields) -> dict:
    return _with_received_at(
        request_id=request_id, client_id=client_id, ts=ts, url=url, **fields
    )


def auth_event(auth_id, action, ts=START, client_id=1, uid="u1", **fields) -> dict:
    return _with_received_at(
        auth_id=auth_id, client_id=client_id, ts=ts, action=action, uid=uid, **fields
    )


def form(form_id, ts=START, uid="u1", request_id=1, **fields) -> dict:
    first_passenger = {f"p1_{name}": value for name, value in passenger().items()}
    return _with_received_at(
        form_id=form_id,
        uid=uid,
        request_id=request_id,
        ts=ts,
        **first_passenger | fields,
    )


def attempt(payment_id, ts=START, uid="u1", **fields) -> dict:
    defaults = {
        "owner": "Ada Tide",
        "card_number": VISA,
        "cvv": "123",
        "expiration_month": "01",
        "expiration_year": "29",
    }
    return _with_received_at(payment_id=payment_id, uid=uid, ts=ts, **defaults | fields)


def address(address_id, ts=START, uid="u1", **fields) -> dict:
    defaults = {
        "street": "1 Quay Road",
        "city": "Porton",
        "zip": "12345",
        "email": "ada@example.com",
    }
    return {"address_id": address_id, "uid": uid, "ts": ts, **defaults, **fields}


def message(message_id, text="Hello", ts=START, uid="u1", **fields) -> dict:
    return _with_received_at(
        message_id=message_id, uid=uid, ts=ts, message=text, **fields
    )


def page(page_id, html, fetched_at=START) -> dict:
    return {
        "page_id": page_id,
        "fetched_at": fetched_at,
        "url": "room.html",
        "html": html,
    }


def room_tile(room, price) -> str:
    return f'<div><h3 id="roomType">{room}</h3><p class="price" id=\'roomPrice\'>{price}</p></div>'


MENU = [
    {"kind": "destination", "choice": "Isle", "label": "Île", "port": "Porton"},
    {"kind": "destination", "choice": "Reef", "label": "Reef"},
    {"kind": "destination", "choice": "Fjord", "label": "Fjord", "port": "Northport"},
    {"kind": "destination", "choice": "Ås", "label": "Ås", "port": "Northport"},
    {"kind": "sailing", "choice": "6/01/2024", "end_date": "6/08/2024"},
    {"kind": "sailing", "choice": "6/1/2024", "end_date": "6/8/2024"},
    {"kind": "sailing", "choice": "6/05/2024", "end_date": None},
    {"kind": "room", "choice": "Sea View 1", "room_price": "$400.00"},
    {"kind": "room", "choice": "Top Deck Sky Loft", "room_price": "$999.5"},
    {"kind": "room", "choice": "Hammock", "room_price": "ask"},
    {"kind": "Room", "choice": "Galley", "room_price": "$1"},
]


def _build_arrow_table(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    """Create a DataFrame from rows, using the schema of the named site table."""
    return spark.createDataFrame(_build_arrow_table(name, rows), TABLES[name])


def write_site_tables(folder: Path, **tables) -> str:
    """Write all input tables to a folder as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            _build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
