"""Generate small random tables with frequent ties, nulls, orphans, duplicates and hot keys.

All data is synthetic, and the malformed payloads are intentional.
"""

import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from slopeledger.schema import BRANDS, CATEGORIES
from tests.support import tables as t

# Dates on or adjacent to season boundaries and model cutoffs.
BOUNDARY_DATES = [
    date(2022, 12, 1),
    date(2023, 2, 1),
    date(2023, 5, 31),
    date(2023, 12, 1),
    date(2024, 3, 1),
    date(2024, 5, 31),
]
EMAILS = [
    "ana@x.example",
    "ANA@x.example ",
    "Ána@X.example",
    " ana@x.example",
    "a.na@x.example",
]
REVIEWS = [
    None,
    "",
    "?!",
    "Good, GOOD skis",
    "café-bar's dull",
    "bad\nboots 42",
    "Хорошо",
]
CHANGE_TYPES = [
    *["SET_PRICE"] * 3,
    *["DELETE_LINE"] * 3,
    "SET_MANAGER",
    "DELETE_CUSTOMER",
    "DELETE_EQUIPMENT",
    "DELETE_STORE",
    "DELETE_EMPLOYEE",
    "DELETE_RENTAL",
    "REKEY_RENTAL",
    "REKEY_EMPLOYEE",
]
PAYMENT_AMOUNTS = [
    "21.125",
    "-40.005",
    "99999999.994",
    "99999999.995",
    100_000_000,
    "1,5",
    "+1",
    "",
    None,
]
PAYLOAD_VALUES = {
    "category": (["SKIS", "ski boots  "], [" SKIS", "SLED", "", None]),
    "brand": (["HEAD", "Atomic "], ["ACME", 7, None]),
    "size": (["M", " 41", 'a "b"'], ["é" * 50, "é" * 51, None]),
    "price_per_day": ([12.25, "8.90", 7], PAYMENT_AMOUNTS),
    "stock": (
        [5, "6"],
        [-1, 4_294_967_295, 4_294_967_296, "1.0", "9" * 30, "many", None],
    ),
    "rating": ([0, 5, "3"], [6, -1, "4.0", "five", True, None]),
    "review": (["fine", "a\\b\n"], ["😀" * 100, "z" * 101, None]),
    "amount": ([12.25, "-3"], PAYMENT_AMOUNTS),
    "payment_date": (
        ["2024-02-29", "2024-11-24 08:32:15"],
        ["2023-02-29", "2024-1-2", "2024-11-24T08:32:15", "2024-11-24 24:00:00", None],
    ),
}


class _RandomDataGenerator(Random):
    def mostly(self, default, *edge_cases, rate=0.1):
        return self.choice(edge_cases) if self.random() < rate else default

    def key(self, count: int) -> int:
        """Return a skewed ID: the hot key 1 a third of the time, and occasionally an orphan key."""
        return 1 if self.random() < 1 / 3 else self.randint(-2, count + 1)

    def day(self) -> date:
        return self.choice(BOUNDARY_DATES) + timedelta(
            self.choice([-28, -3, -1, 0, 0, 1, 2, 7, 28])
        )

    def moment(self) -> datetime:
        return datetime.combine(
            self.day(), self.choice([time(0), time(0), time(23, 59, 59)])
        )

    def rental(self, rental_id: int) -> dict:
        start = self.day()
        end = start + timedelta(self.mostly(self.randint(1, 4), 0, -2, 200, rate=0.3))
        return t.rental(rental_id, start, end, self.key(40), self.key(24))

    def email(self) -> str:
        return self.mostly(
            f"guest{self.randint(1, 60)}@x.example", *EMAILS, "", "@x", rate=0.4
        )

    def payload(self) -> str | None:
        values = {
            name: self.mostly(self.choice(typical_values), *edge_cases, rate=0.2)
            for name, (typical_values, edge_cases) in PAYLOAD_VALUES.items()
            if self.random() < 0.95
        }
        text = json.dumps(values)
        return self.mostly(
            text, text[:-1], f"{text} x", f"[{text}]", f" {text}\n", "{}", "", None
        )

    def delivered(self, id_column: str, rows: list[dict]) -> list[dict]:
        """Assign non-contiguous IDs, duplicate some rows to simulate redelivery, and shuffle."""
        rows_with_ids = [
            {id_column: 3 * index - 5, **row} for index, row in enumerate(rows)
        ]
        rows_with_ids += self.choices(rows_with_ids, k=len(rows) // 8)
        self.shuffle(rows_with_ids)
        return rows_with_ids


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    return _generate_stored_tables(rng) | _generate_incoming_tables(rng)


def _generate_stored_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    line_keys = sorted({(rng.randint(-2, 124), rng.key(20)) for _ in range(380)})
    rating_keys = sorted({(rng.randint(-2, 124), rng.key(24)) for _ in range(80)})
    return dict(
        shops=[
            t.make_shop(
                n,
                rng.choice(["A", "B", None]),
                rng.choice([0, 0, 50, None]),
                rng.key(30),
            )
            for n in range(7)
        ],
        employees=[
            t.make_employee(
                n, rng.mostly(rng.key(4), None), rng.mostly(rng.randint(0, 26), None)
            )
            for n in range(24)
        ],
        renters=[
            t.make_renter(
                n,
                rng.email(),
                rng.mostly(f"+0 {rng.randint(1, 50)}", None, "00", "n/a"),
            )
            for n in range(-1, 40)
        ],
        equipment=[
            t.item(
                n,
                rng.choice(["0.00", "1.00", "1.00", "2.55", "19.99"]),
                rng.choice([None, 0, 2, 5, 12, 40]),
                rng.choice(CATEGORIES),
                rng.choice(BRANDS[:2]),
                rng.choice([None, " ", "m", "M", "148 cm", "148CM"]),
            )
            for n in range(-1, 20)
        ],
        rentals=[rng.rental(n) for n in range(-1, 120)],
        rental_lines=[
            t.line(*key, rng.randint(0, 3), rng.moment()) for key in line_keys
        ],
        ratings=[
            t.rating(
                rental_id,
                rng.mostly(rng.randint(0, 5), None, 9),
                employee_id,
                rng.choice(REVIEWS),
            )
            for rental_id, employee_id in rating_keys
        ],
        rental_log=[
            t.make_event(
                7 * n,
                rng.mostly(rng.randint(-2, 124), None),
                rng.moment(),
                rng.mostly("RETURN", "RENTAL", "PAYMENT", "return"),
            )
            for n in range(150)
        ],
    )


def _generate_incoming_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def inject_nulls(values: dict, rate: float = 0.04) -> dict:
        return {
            name: rng.mostly(value, None, rate=rate) for name, value in values.items()
        }

    def make_feed_row(index: int) -> dict:
        values = rng.rental(rng.mostly(rng.randint(100, 220), 130)) | dict(
            equipment_id=rng.key(20),
            quantity=rng.mostly(rng.randint(0, 4), -1, 90_000_000, 2**32 - 1, 2**32),
            time_stamp=rng.moment(),
        )
        row_type = rng.mostly(
            rng.choice(["RENTAL", "LINE", "LINE", "RETURN"]), "line", rate=0.02
        )
        envelope = dict(
            batch_no=index // 200, received_at=rng.moment(), row_type=row_type
        )
        return envelope | inject_nulls(values)

    def make_signup() -> dict:
        values = dict(
            first_name=rng.mostly("Kim", "", "😀" * 25, "x" * 26, rate=0.2),
            last_name=rng.mostly("Sample", "y" * 25 + " "),
            email=rng.mostly(rng.email(), "e" * 101),
            phone_number=rng.mostly("+0 1", "1" * 16),
        )
        return dict(received_at=rng.moment()) | inject_nulls(values)

    def make_import_row() -> dict:
        ids = dict(
            equipment_id=rng.key(60), rental_id=rng.key(124), employee_id=rng.key(24)
        )
        row_type = rng.choice(["EQUIPMENT", "RATING", "PAYMENT"])
        envelope = dict(
            received_at=rng.moment(), row_type=row_type, payload=rng.payload()
        )
        return envelope | inject_nulls(ids)

    def make_change_request() -> dict:
        values = dict(
            customer_id=rng.key(40),
            equipment_id=rng.key(20),
            store_id=rng.key(7),
            employee_id=rng.key(24),
            rental_id=rng.randint(-2, 124),
            new_rental_id=rng.randint(110, 170),
            new_employee_id=rng.randint(20, 45),
            new_price=Decimal(rng.choice(["1.00", "2.55", "7.10"])),
        )
        envelope = dict(requested_at=rng.moment(), change_type=rng.choice(CHANGE_TYPES))
        return envelope | inject_nulls(values, rate=0.1)

    def make_rekey_request() -> dict:
        key_counts = dict(customer_id=40, equipment_id=20, store_id=7)
        values = {name: rng.key(count) for name, count in key_counts.items()}
        values |= {
            f"new_{name}": rng.randint(n - 3, 2 * n) for name, n in key_counts.items()
        }
        change_types = [
            "REKEY_CUSTOMER",
            "REKEY_EQUIPMENT",
            "REKEY_STORE",
            "rekey_store",
        ]
        return dict(
            requested_at=rng.moment(), change_type=rng.choice(change_types)
        ) | inject_nulls(values)

    return dict(
        desk_feed=rng.delivered(
            "feed_id", [make_feed_row(index) for index in range(500)]
        ),
        signups=rng.delivered("signup_id", [make_signup() for _ in range(90)]),
        import_rows=rng.delivered("import_id", [make_import_row() for _ in range(600)]),
        change_requests=rng.delivered(
            "change_id", [make_change_request() for _ in range(500)]
        ),
        rekey_requests=rng.delivered(
            "request_id", [make_rekey_request() for _ in range(120)]
        ),
    )
