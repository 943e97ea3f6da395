"""Tests for the load jobs. Sign-ups and payloads are synthetic; some are intentionally invalid."""

from datetime import datetime
from decimal import Decimal

from slopeledger.plans import loads
from slopeledger.plans.database import load_updated_tables
from tests.support import tables as t
from tests.support.tables import NOON, collect_sorted_rows


def make_signup(signup_id: int, email: str, first_name: str = "Kim") -> dict:
    return dict(signup_id=signup_id, received_at=NOON) | t.make_renter(
        0, email, first_name=first_name
    )


def test_customer_load_assigns_sequential_ids_and_is_idempotent(
    spark, source_of, output
):
    source = source_of(
        renters=[t.make_renter(7, "rene@post.example")],
        signups=[
            make_signup(40, " RENE@post.example"),
            make_signup(10, "new@post.example", first_name="x" * 26),
            make_signup(20, "Néw@post.example "),
            make_signup(30, "new@post.example"),
            make_signup(50, "RENÉ@post.example  "),
        ],
    )

    loads.load_customers(spark, source, output.path)
    quarantine_df = output.latest().read("quarantine")
    loads.load_customers(
        spark, load_updated_tables(spark, source, output.path), output.path
    )

    assert collect_sorted_rows(
        output.latest().read("renters"), "customer_id", "email"
    ) == [
        (7, "rene@post.example"),
        (8, "Néw@post.example "),
        (9, " RENE@post.example"),
    ]
    expected_rejects = [(10, "too_long"), (30, "duplicate"), (50, "duplicate")]
    assert collect_sorted_rows(quarantine_df, "signup_id", "status") == expected_rejects


def test_equipment_load_normalizes_values_and_quarantines_rejected_payloads(
    spark, source_of, output
):
    valid_payload = '{"category": "ski boots ", "brand": "head", "price_per_day": 21.125, "colour": 1}'
    source = source_of(
        equipment=[t.item(1)],
        import_rows=t.make_uploads(
            "EQUIPMENT",
            dict(equipment_id=2, payload=valid_payload[:-1]),
            dict(equipment_id=2, payload=valid_payload.replace("21.125", "2e1")),
            dict(equipment_id=2, payload=valid_payload),
            dict(equipment_id=1, payload=valid_payload),
        ),
    )

    loads.load_equipment(spark, source, output.path)

    inserted_rows = collect_sorted_rows(output.latest().read("equipment"))[1:]
    assert inserted_rows == [(2, "SKI BOOTS", "HEAD", None, Decimal("21.13"), None)]
    assert collect_sorted_rows(
        output.latest().read("quarantine"), "import_id", "status", "payload"
    ) == [
        (1, "malformed", valid_payload[:-1]),
        (2, "bad_value", valid_payload.replace("21.125", "2e1")),
        (4, "duplicate", valid_payload),
    ]


def test_ratings_are_appended_with_review_text_unchanged(spark, source_of, output):
    ids = dict(rental_id=1, employee_id=2)
    source = source_of(
        employees=[t.make_employee(1), t.make_employee(2)],
        rentals=[t.rental(1)],
        ratings=[t.rating(1, 5)],
        import_rows=t.make_uploads(
            "RATING",
            dict(payload='{"rating": 4.0}', **ids),
            dict(
                payload='{"rating": "4", "review": " Caf\\u00e9 12.50, \\"ok\\" "}',
                **ids
            ),
        ),
    )

    loads.load_ratings(spark, source, output.path)

    ratings = collect_sorted_rows(output.latest().read("ratings"))
    assert ratings == [(1, 1, 5, None), (1, 2, 4, ' Café 12.50, "ok" ')]


def test_manual_payments_continue_id_sequence_and_are_logged(spark, source_of, output):
    source = source_of(
        rentals=[t.rental(1)],
        payments=[t.make_payment(40, 1, "9.00")],
        rental_log=[t.make_event(70, 1)],
        import_rows=t.make_uploads(
            "PAYMENT",
            dict(rental_id=1, payload='{"amount": "-40.005"}'),
            dict(rental_id=1, payload='{"amount": 1, "payment_date": null}'),
            dict(
                rental_id=1,
                payload='{"amount": 12345678.9, "payment_date": "2024-02-29"}',
            ),
        ),
    )

    loads.load_manual_payments(spark, source, output.path)

    updated_db = load_updated_tables(spark, source, output.path)
    leap_day = datetime(2024, 2, 29)
    assert collect_sorted_rows(updated_db["payments"])[1:] == [
        (41, 1, NOON, Decimal("-40.01"), "EXTRA", 1),
        (42, 1, leap_day, Decimal("12345678.90"), "EXTRA", 3),
    ]
    new_events = collect_sorted_rows(updated_db["rental_log"])[1:]
    assert new_events == [(71, NOON, 1, "PAYMENT"), (72, leap_day, 1, "PAYMENT")]


def test_stores_get_generated_ids_and_staff_are_remapped_or_quarantined(
    spark, source_of, output
):
    source = source_of(
        shops=[t.make_shop(30, None), t.make_shop(20, manager_id=99)]
        + [t.make_shop(10, "é" * 51), t.make_shop(5, costs=-1)],
        employees=[
            t.make_employee(1, 30),
            t.make_employee(2, 10),
            t.make_employee(3, None),
        ]
        + [t.make_employee(4, 77) | dict(last_name="x" * 26)],
    )

    loads.load_stores_and_staff(spark, source, output.path)

    version = output.latest()
    assert collect_sorted_rows(version.read("shops")) == [
        (1, "Shop", 99, 0),
        (2, None, None, 0),
    ]
    assert collect_sorted_rows(
        version.read("employees"), "employee_id", "store_id"
    ) == [(1, 2), (3, None)]
    assert collect_sorted_rows(version.read("quarantine"), "given_id", "status") == [
        (2, "orphan"),
        (4, "too_long"),
        (5, "range"),
        (10, "too_long"),
    ]
