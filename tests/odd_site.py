"""Randomly generated edge-case tables. All values are synthetic, and many are deliberately malformed.

Values are drawn from small pools and timestamps from a coarse grid, so ties and exact boundary values
are common within and across tables. The data is skewed: one client and one account own a third of the
rows. Every log contains duplicates, including one heavily duplicated row.
"""

import json
from datetime import UTC, datetime, timedelta
from random import Random

from gangway.functions.urls import SITE_PAGES
from gangway.schemas import PASSENGER_FIELDS
from tests import builders
from tests.builders import AMEX, MASTERCARD, MENU, visa, with_check_digit

_ACCOUNTS = ["agency", "", "U1", "ü2", *[f"u{n}" for n in range(1, 25)]]
_UIDS = [*_ACCOUNTS, *["agency"] * 14, "stranger", "new3"]
_CLIENTS = [*range(-2, 22), *[7] * 12]

_MICROSECOND = timedelta(microseconds=1)
_TOLERANCE = timedelta(minutes=10)
_JITTERS = [
    timedelta(microseconds=n)
    for n in (0, 0, 0, 0, 1, -1, 249_999, 250_000, 400_000, 61_000_000)
]
_DELAYS = [
    *[timedelta(0)] * 5,
    _TOLERANCE,
    -_TOLERANCE,
    _TOLERANCE + _MICROSECOND,
    -_TOLERANCE - _MICROSECOND,
]

_DESTINATIONS = ["Isle", "Isle", "Reef", "Fjord", "Ås", "isle", "Nowhere"]
_DATES = [
    "6/01/2024",
    "6/01/2024",
    "6/1/2024",
    "6/05/2024",
    "6/08/2024",
    "6/08/2024",
    "7/01/2024",
    "2/30/2024",
    "soon",
]
_DATES += ["1/1/0001", "12/31/9999"]
_BIRTH_DATES = [
    "2/03/1980",
    "2/3/1980",
    "2/29/2000",
    "6/01/2024",
    "1/1/0001",
    "10/10/1582",
    "1/1/0000",
    "２/3/1980",
]
_ROOMS = [
    "Sea%20View%201",
    "Sea%20View%201",
    "Sea View 1",
    "Top%20Deck%20Sky%20Loft",
    "Hammock",
    "Galley",
    "%20",
]
_PRICES = [
    "$400.00",
    "$400.00",
    "$400",
    "$999.5",
    "$0.01",
    "$99999999.99",
    "$100000000",
    "$1.234",
    "400",
    "$4\n",
]
_NAMES = [
    "Ada",
    "ada ",
    " ADA",
    "Adam",
    "Eva",
    "Éva",
    "Tide",
    "Tyde",
    "リユ",
    "🌊",
    " ",
    'O"Ne\\il\n',
]
_EMAILS = [
    "ada@example.com",
    "ADA@example.com",
    "u1@example.com",
    "a@b",
    "a@-b.c",
    "a@b..c",
    "é@b.c",
    "a@b.c\n",
]
_NUMBERS = [
    *map(visa, range(8)),
    *(
        AMEX,
        MASTERCARD,
        with_check_digit("272000000000000"),
        with_check_digit("60000000000"),
    ),
    *(
        "4111 1111-1111 1111",
        "4111111111111112",
        "411",
        "34123",
        "4111x11111111111",
        "４１１１",
        " - ",
    ),
]


class _RandomDataGenerator(Random):
    def pick(self, pool, odd: float = 0.1):
        """Return a random value from the pool or, with probability `odd`, None or an empty string."""
        return self.choice([None, ""] if self.random() < odd else pool)

    def instant(self) -> datetime:
        start = datetime(2024, 5, self.choice([11, 12, 12]), 21, tzinfo=UTC)
        return start + self.randrange(36) * _TOLERANCE + self.choice(_JITTERS)

    def times(self, ts: datetime | None = None) -> dict:
        ts = ts or self.instant()
        return {"ts": ts, "received_at": ts + self.choice(_DELAYS)}

    def log(self, count: int, make_row) -> list[dict]:
        rows = [
            make_row(record_id)
            for record_id in self.sample(range(-5, 2 * count), count)
        ]
        rows += self.choices(rows, k=count // 10) + [rows[0]] * (count // 3)
        self.shuffle(rows)
        return rows

    def url(self) -> str | None:
        tokens = [
            self.choice(pool)
            for pool in (_DESTINATIONS, _DATES, _DATES, _ROOMS, _PRICES)
        ]
        if self.random() < 0.3:
            tokens = ["Isle", "6/01/2024", "6/08/2024", *tokens[3:]]
        tokens = [
            self.choice(["", "undefined"]) if self.random() < 0.04 else token
            for token in [*tokens, "extra"]
        ]
        page = self.choice(
            [*SITE_PAGES, *["dates.html", "passenger.html"] * 4, "Index.html", ""]
        )
        expected_token_count = {
            "dates.html": 1,
            "room.html": 3,
            "passenger.html": 5,
        }.get(page, 0)
        query = "&".join(tokens[: self.choice([expected_token_count] * 5 + [2, 6])])
        if page == "confirmation.html":
            query = self.choice(_UIDS) if self.random() < 0.8 else ""
        base_url, fragment = self.choice(["", "https://sea.example/a/"]), self.choice(
            [""] * 4 + ["#top", "#a/b?c&d"]
        )
        return self.pick(
            [f"{base_url}{page}{'?' if query else ''}{query}{fragment}"], odd=0.04
        )

    def passenger(self, odd: float) -> dict:
        pools = {
            **dict.fromkeys(("first_name", "last_name", "city"), _NAMES),
            "dob": _BIRTH_DATES,
            "email": _EMAILS + [f"guest{n}@example.com" for n in range(40)],
            "phone_number": [
                "555-0100",
                "(555) 0100",
                "555010",
                *[f"555-02{n:02}" for n in range(20)],
            ],
        }
        return {
            field: self.pick(pools.get(field, ["PS", "ps "]), odd)
            for field in PASSENGER_FIELDS
        }

    def companion(self) -> dict:
        return self.choice(
            [
                self.passenger(0.3),
                dict.fromkeys(PASSENGER_FIELDS, ""),
                dict.fromkeys(PASSENGER_FIELDS),
            ]
        )

    def patch(self) -> dict | None:
        booking = {
            "passenger_one": self.choice([self.passenger(0.05), builders.passenger()]),
            "passenger_two": self.companion(),
            "destination": self.pick(_DESTINATIONS),
            "start_date": self.pick(_DATES + _DATES[:4]),
            "end_date": self.pick(_DATES + _DATES[4:7]),
            "room_type": self.pick(_ROOMS),
            "room_price": self.pick(_PRICES),
            "email": self.pick(_EMAILS),
        }
        month = self.pick(["05", "06", "12", "13", "00", "6"])
        year = self.pick(["24", "24", "29", "2024", "２４"])
        patches = [
            *[booking] * 4,
            {"first_name": self.pick(_NAMES), "last_name": self.pick(_NAMES)},
            {"card_info": builders.card(expiration_month=month, expiration_year=year)},
            {"card_info": {}},
            {"confirmation_number": self.randrange(6)},
            {"destination": self.choice(_DESTINATIONS)},
            {},
        ]
        return (
            self.choice(patches) | self.choice(patches[4:])
            if self.random() < 0.95
            else None
        )

    def write(self, seq: int) -> dict:
        ts = datetime(
            2024, self.randint(1, 3), self.choice([1, 1, 20]), tzinfo=UTC
        ) + self.choice(_JITTERS)
        op = self.choice(["set", "SET", *["update"] * 8])
        return {
            "seq": seq,
            "uid": self.choice(_UIDS),
            "ts": ts,
            "op": op,
            "patch": self.patch(),
        }

    def document(self):
        card_number = self.pick(_NUMBERS)
        fields = {
            "firstName": self.pick(_NAMES),
            "email": self.pick(_EMAILS),
            "roomType": self.pick(_ROOMS),
            "passengerOne": self.choice(
                [{"DOB": "2/03/1980", "Zip": "", "dob": "ignored"}, {}, None]
            ),
            "cardInfo": self.choice(
                [
                    {"cardNumber": card_number, "cvv": "123"},
                    {"brand": "visa", "last4": "0000"},
                    {},
                ]
            ),
            "confirmationNumber": self.randrange(9),
            "unknown": [1, {"a": 2}],
        }
        return self.choice(
            [dict(self.sample(sorted(fields.items()), self.randrange(7)))] * 12
            + [7, "text", [], None]
        )

    def line(self) -> str | None:
        tree = {
            "Users": {
                uid: self.document() for uid in self.sample(_UIDS, self.randrange(5))
            }
        }
        line = json.dumps(tree, ensure_ascii=self.random() < 0.5)
        return self.pick(
            [line] * 16
            + [line[:-1], line + "}", '{"Users": []}', '{"users": {}}', "[]", "null"]
        )

    def form(self, form_id: int, requests: list[dict]) -> dict:
        source_request = self.choice(
            [row for row in requests if "passenger" in (row["url"] or "")]
            + requests[:20]
        )
        ts = (
            source_request["ts"]
            + self.choice([0, 1, 1, 6, 12]) * _TOLERANCE
            + self.choice(_JITTERS)
        )
        fields = {f"p1_{name}": value for name, value in self.passenger(0.01).items()}
        fields |= {f"p2_{name}": value for name, value in self.companion().items()}
        request_id = self.choice([source_request["request_id"]] * 12 + [None, -99])
        return builders.form(
            form_id,
            uid=self.pick(_UIDS, 0.04),
            request_id=request_id,
            **self.times(ts),
            **fields,
        )

    def attempt(self, payment_id: int) -> dict:
        in_burst = self.random() < 0.25
        burst_time = (
            datetime(2024, 5, 12, 23, tzinfo=UTC)
            + self.randrange(6) * _TOLERANCE / 2
            + self.choice(_JITTERS)
        )
        return builders.attempt(
            payment_id,
            uid=self.choice(["agency", "u1"]) if in_burst else self.pick(_UIDS, 0.04),
            owner=self.pick(
                ["Ada Tide"] * 9 + ["Anna", "     ", "🌊🚢", "🌊🚢🐚"], 0.04
            ),
            card_number=self.pick(_NUMBERS, 0.04),
            cvv=self.pick(["123"] * 9 + ["1234", "12", "１２３", "123\n"], 0.04),
            **self.times(burst_time if in_burst else None),
        )

    def address(self, address_id: int) -> dict:
        return builders.address(
            address_id,
            self.instant(),
            self.pick(_UIDS),
            street=self.pick(["s" * 45, "s" * 46, "🌊" * 23, " "]),
            city=self.pick(["É" * 20, "É" * 21, "🌊" * 10]),
            zip=self.pick(["1", "12345", "12345", "123456", "1a", "１"]),
            email=self.pick([*_EMAILS, "a" * 36 + "@b.c", "a" * 37 + "@b.c", "a" * 41]),
        )

    def page(self, page_id: int) -> dict:
        rooms = [
            "Sea View 1",
            "Sea View 1",
            " Sea View 1\n",
            "Top Deck Sky Loft",
            "sea view 1",
            "A &amp; B",
            " ",
        ]
        room_tiles = [
            builders.room_tile(self.choice(rooms), self.choice(_PRICES))
            for _ in range(self.randrange(5))
        ]
        edge_case_snippets = [
            f"<!-- {builders.room_tile('Hammock', '$5')} -->",
            '<b data-id="roomType">Galley</b>',
            '<b id="roomtype">Galley</b>',
            '<b id="roomPrice">$7</b>',
            '<i id="StartDate">6/01/2024</i><i id="EndDate">6/08/2024</i> 6/09/2024',
            '<i id="StartDate">6/05/2024',
        ]
        return builders.page(
            page_id,
            self.pick(["".join(room_tiles + self.sample(edge_case_snippets, 2))]),
            self.instant(),
        )

    def messages(self, count: int) -> list[dict]:
        texts = [
            "My card keeps being refused.",
            "Please change the date!",
            "Hello\r\nthere",
            "…",
            "word " * 5000,
        ]
        topics = ["payment", "rebooking", None]
        rows = [
            builders.message(
                f"m{self.randrange(count)}",
                self.pick(texts),
                uid=self.pick(_UIDS),
                topic=self.choice(topics),
                **self.times(),
            )
            for _ in range(count)
        ]
        deliveries = list(
            {(row["message_id"], row["received_at"]): row for row in rows}.values()
        )
        return deliveries + self.choices(deliveries, k=count // 5)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all site tables. The only guarantee is that rows sharing a key are exact duplicates."""
    rng = _RandomDataGenerator(seed)

    def make_account(uid: str) -> dict:
        created_at = datetime(2024, rng.randint(1, 3), 1, tzinfo=UTC) + rng.choice(
            _JITTERS
        )
        return builders.account(
            uid,
            created_at=created_at,
            first_name=rng.pick(_NAMES),
            last_name=rng.pick(_NAMES),
        )

    def make_signup(signup_id: int) -> dict:
        email = rng.pick(_EMAILS + [f"New{n}@example.com" for n in range(12)])
        return builders.signup(
            signup_id,
            email,
            rng.instant(),
            uid=rng.choice(["new1", "new2", "new3", "u1", ""]),
        )

    def make_request(request_id: int) -> dict:
        return builders.request(
            request_id,
            rng.url(),
            client_id=rng.choice([*_CLIENTS, None, None]),
            **rng.times(),
        )

    def make_auth_event(auth_id: int) -> dict:
        action = rng.choice(
            [*["sign_in", "sign_in_failed"] * 4, "sign_out", "sign_out", "SIGN_IN"]
        )
        return builders.auth_event(
            auth_id,
            action,
            client_id=rng.choice(_CLIENTS),
            uid=rng.pick(_UIDS),
            **rng.times(),
        )

    def make_signup_deliveries() -> list[dict]:
        rows = [
            make_signup(rng.randrange(40))
            | {"uid": rng.choice(["new3", "stranger", "u1", ""])}
            for _ in range(60)
        ]
        rows = [row | {"received_at": rng.instant()} for row in rows]
        deliveries = list(
            {(row["signup_id"], row["received_at"]): row for row in rows}.values()
        )
        return deliveries + rng.choices(deliveries, k=10)

    def make_erasure_request(erasure_id: int) -> dict:
        return builders.erasure_request(
            erasure_id,
            rng.pick(["agency", "ü2", "u3", "U4", " u5", "new3", "Reef"], 0.2),
            rng.instant(),
        )

    requests = rng.log(900, make_request)
    return {
        "menu_entries": MENU,
        "accounts": list(map(make_account, _ACCOUNTS)),
        "profile_exports": [
            {"shard_id": n, "line": rng.line()} for n in rng.sample(range(-5, 99), 40)
        ],
        "profile_writes": rng.log(300, rng.write),
        "signups": rng.log(40, make_signup),
        "page_requests": requests,
        "auth_events": rng.log(300, make_auth_event),
        "passenger_forms": rng.log(150, lambda form_id: rng.form(form_id, requests)),
        "payment_attempts": rng.log(300, rng.attempt),
        "billing_addresses": rng.log(90, rng.address),
        "contact_messages": rng.messages(90),
        "offer_pages": [rng.page(n) for n in rng.sample(range(200), 80)],
        "signup_deliveries": make_signup_deliveries(),
        "erasure_requests": rng.log(24, make_erasure_request),
    }
