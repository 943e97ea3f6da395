"""Tests for the data quality checks, using synthetic rows with known violations."""

import pytest

from slopeledger.plans import checks
from tests.support import tables as t
from tests.support.tables import (
    NOON,
    collect_sorted_rows,
    make_feed_line,
    make_feed_rental,
    make_feed_return,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    emails = ["GÜEST1@post.example ", "new@post.example", "NEW@post.example"]
    signups = zip(["Kim", None, "K" * 26], emails)
    nested_payload = '{"category": {"a" : [1.50, "]"]}, "price_per_day": 100000000}'
    equipment_imports = t.make_uploads(
        "EQUIPMENT",
        dict(
            equipment_id=1,
            payload='{"category": "skis ", "brand": " HEAD", "stock": -1}',
        ),
        dict(equipment_id=5, payload=nested_payload),
    )
    rating_imports = [
        dict(
            import_id=import_id,
            received_at=NOON,
            row_type="RATING",
            payload=f'{{"rating": {text}}}',
        )
        for import_id, text in enumerate(["[4, 5]", '"5"', "["], 3)
    ]
    feed_rows = [
        make_feed_rental(1),
        make_feed_rental(2, end=None, customer_id=9),
        make_feed_return(8, None),
    ]
    return t.write_source(
        tmp_path_factory.mktemp("faulty"),
        shops=[t.make_shop(1), t.make_shop(2)],
        employees=[t.make_employee(1)],
        renters=[t.make_renter(1)],
        equipment=[t.item(1)],
        rentals=[t.rental(1)],
        rental_lines=[t.line(1, 1)],
        desk_feed=t.make_feed(
            [*feed_rows, make_feed_line(2, 1), make_feed_line(2, 1, 2**32)]
        )
        * 2,
        signups=[
            dict(
                signup_id=n,
                received_at=NOON,
                first_name=name,
                last_name="",
                email=email,
            )
            for n, (name, email) in enumerate(signups, 1)
        ],
        import_rows=equipment_imports + rating_imports,
        change_requests=t.make_change_requests(
            *(("DELETE_STORE", dict(store_id=n)) for n in (1, 2, 3))
        ),
    )


EXPECTED = {
    checks.check_required_values: [
        ("desk_feed", 2, "return_date"),
        ("desk_feed", 3, "time_stamp"),
        ("signups", 2, "first_name"),
    ],
    checks.check_primary_keys: [
        ("EQUIPMENT", 1, 1, True),
        ("LINE", 4, 2, False),
        ("LINE", 5, 2, False),
        ("RENTAL", 1, 1, True),
    ],
    checks.check_unique_emails: [
        (1, "GÜEST1@post.example ", 1, 1, 1),
        (2, "new@post.example", None, 2, 2),
        (3, "NEW@post.example", None, 2, 2),
    ],
    checks.check_value_domains: [
        (1, "brand", " HEAD"),
        (2, "category", '{"a" : [1.50, "]"]}'),
        (3, "rating", "[4, 5]"),
    ],
    checks.check_type_bounds: [
        ("desk_feed", 5, "quantity", "out_of_range"),
        ("import_rows", 1, "stock", "out_of_range"),
        ("import_rows", 2, "price_per_day", "overflow"),
        ("signups", 3, "first_name", "too_long"),
    ],
    checks.check_foreign_keys: [
        ("rental_log", "rental_id", 8, 1),
        ("rentals", "customer_id", 9, 1),
    ],
    checks.check_delete_restrict: [
        ("DELETE_STORE", 1, "blocked", 1),
        ("DELETE_STORE", 2, "allowed", 0),
        ("DELETE_STORE", 3, "not_found", 0),
    ],
}


@pytest.mark.parametrize("check", EXPECTED)
def test_check_reports_exactly_the_expected_violations(spark, source, check):
    assert collect_sorted_rows(check(spark, source)) == EXPECTED[check]


def test_audit_includes_empty_tables(spark, source):
    row_counts = dict(
        collect_sorted_rows(
            checks.check_stored_tables(spark, source), "table_name", "row_count"
        )
    )

    assert len(row_counts) == 8 and (row_counts["shops"], row_counts["ratings"]) == (
        2,
        0,
    )
