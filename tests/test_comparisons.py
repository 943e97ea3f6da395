"""Tests for the store, customer and catalogue reports against hand-computed results."""

from datetime import date, datetime

import pytest

from slopeledger.plans import catalogue, checks, customers, stores
from tests.support import tables as t
from tests.support.tables import to_multiset

JAN = {day: date(2023, 1, day) for day in range(1, 6)}
NEXT_SEASON = date(2024, 1, 1)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Store 1 bills 44, 10 and 4 in the first season. Store 2 has a same-day rental in the next."""
    return t.write_source(
        tmp_path_factory.mktemp("comparisons"),
        shops=[t.make_shop(1, costs=8), t.make_shop(2, costs=None, manager_id=9)],
        employees=[t.make_employee(1), t.make_employee(2, store_id=2)],
        equipment=[
            t.item(1, stock=2, size="148 cm"),
            t.item(2, "2.00", None, "HELMET"),
        ],
        rentals=[
            t.rental(1, JAN[1], JAN[3]),
            t.rental(2, JAN[4], JAN[5]),
            t.rental(3, JAN[2], JAN[3], customer_id=2),
            t.rental(4, NEXT_SEASON, NEXT_SEASON, employee_id=2),
        ],
        rental_lines=[t.line(1, 1, 2), t.line(1, 2), t.line(2, 1), t.line(3, 2, 2)],
        ratings=[t.rating(1, 5), t.rating(4, 2)],
        rental_log=[t.make_event(n, 1, datetime(2023, 1, 3, 9)) for n in (1, 2)],
    )


EXPECTED = {
    stores.store_season_scorecard: [
        (1, 2022, 3, 2, 58, 50, 5.0, 1),
        (1, 2023, 0, 0, 0, -8, 2.0, 1),
        (2, 2022, 0, 0, 0, None, None, None),
        (2, 2023, 1, 1, 0, None, None, None),
    ],
    stores.daily_earned_revenue: [
        (1, JAN[1], 1, 22, 22),
        (1, JAN[2], 2, 26, 48),
        (1, JAN[3], 0, 0, 48),
        (1, JAN[4], 1, 10, 58),
    ],
    stores.store_peak_units_out: [(1, "HELMET", 3, JAN[2]), (1, "SKIS", 2, JAN[1])],
    stores.kit_attach_rates: [(1, "SKIS", 2, 0.0, 0.5, 0.0, 0.0)],
    stores.top_equipment_per_store: [
        (1, "HELMET", 1, 2, 3, 1.0),
        (1, "SKIS", 1, 1, 3, 1.0),
    ],
    customers.customer_retention: [(1, 2, 1, 0, 0.5)],
    customers.customer_value_ranking: [
        (1, 2, 54, JAN[4], 1, 1, 54),
        (2, 1, 4, JAN[2], 2, 6, 58),
    ],
    customers.customer_stays: [
        (1, 1, JAN[1], JAN[5], 2),
        (1, 2, NEXT_SEASON, NEXT_SEASON, 1),
        (2, 1, JAN[2], JAN[3], 1),
    ],
    catalogue.equipment_utilisation: [
        (1, 2022, 5, 2, 5 / (2 * 182)),
        (1, 2023, 0, 0, 0.0),
        (2, 2022, 4, 3, None),
        (2, 2023, 0, 0, None),
    ],
    catalogue.size_demand_mix: [
        ("HELMET", "UNKNOWN", 1, 0, 3, None, 1.0),
        ("SKIS", "148CM", 1, 2, 3, 1.0, 1.0),
    ],
    checks.check_undeclared_rules: [
        ("no_lines", 4),
        ("other_employee_rated", 4),
        ("returned_twice", 1),
        ("unknown_store_manager", 2),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_hand_computed_results(spark, source, job):
    assert to_multiset(job(spark, source).collect()) == to_multiset(EXPECTED[job])
