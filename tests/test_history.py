"""Tests for rental and stock history, checked against manually calculated values."""

from datetime import date, datetime

import pytest

from slopeledger.plans import catalogue, changes, customers, history, stock
from tests.support import tables as t
from tests.support.tables import get_physical_plan, collect_sorted_rows

MAY_1, MAY_4, MAY_6 = (date(2024, 5, day) for day in (1, 4, 6))
EARLY = datetime(2024, 5, 3, 23, 59)
MONTHS_LATE = datetime(2024, 12, 4)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write source tables with four rentals.

    Rental 29 is returned months late, 7 is returned early and again later, 30 is never
    returned, and 31 has no lines.
    """
    return t.write_source(
        tmp_path_factory.mktemp("history"),
        renters=[t.make_renter(1), t.make_renter(2)],
        equipment=[t.item(1, "20.00", 4), t.item(2, "5.50", None)],
        rentals=[
            t.rental(29, MAY_1, MAY_4),
            t.rental(7, MAY_1, MAY_4),
            t.rental(30, MAY_4, MAY_6),
            t.rental(31, MAY_4, MAY_6, customer_id=2),
        ],
        rental_lines=[t.line(29, 1, 3), t.line(7, 1), t.line(7, 2, 2), t.line(30, 1)],
        rental_log=[
            t.make_event(1, 29, MONTHS_LATE),
            t.make_event(2, 7, MONTHS_LATE),
            t.make_event(5, 7, EARLY),
        ],
        change_requests=t.make_change_requests(
            ("DELETE_LINE", dict(rental_id=7, equipment_id=1)),
            ("DELETE_LINE", dict(rental_id=29)),
            ("DELETE_CUSTOMER", dict(customer_id=1)),
        ),
    )


def test_days_late_uses_earliest_return(spark, source):
    assert collect_sorted_rows(history.return_status(spark, source)) == [
        (7, MAY_4, EARLY, "RETURNED", -1),
        (29, MAY_4, MONTHS_LATE, "RETURNED", 214),
        (30, MAY_6, None, "OUT", None),
        (31, MAY_6, None, "OUT", None),
    ]


def test_customer_history_numbers_rentals_by_date_and_adds_no_late_fee(spark, source):
    history_df = customers.customer_rental_history(spark, source)

    assert collect_sorted_rows(
        history_df, "customer_id", "rental_no", "rental_id", "amount"
    ) == [
        (1, 1, 7, 93),
        (1, 2, 29, 180),
        (1, 3, 30, 40),
        (2, 1, 31, None),
    ]


def test_stock_decreases_on_start_date_and_increases_on_every_return(spark, source):
    assert collect_sorted_rows(stock.stock_timeline(spark, source)) == [
        (1, MAY_1, -4, 0),
        (1, EARLY.date(), 1, 1),
        (1, MAY_4, -1, 0),
        (1, MONTHS_LATE.date(), 4, 4),
        (2, MAY_1, -2, None),
        (2, EARLY.date(), 2, None),
        (2, MONTHS_LATE.date(), 2, None),
    ]
    assert collect_sorted_rows(stock.stockout_periods(spark, source)) == [
        (1, MAY_1, EARLY.date(), 0),
        (1, MAY_4, MONTHS_LATE.date(), 0),
    ]


def test_audit_log_appends_one_event_per_rental_and_per_line(spark, source):
    log = collect_sorted_rows(history.audit_log(spark, source))

    may_1 = datetime(2024, 5, 1)
    may_4 = datetime(2024, 5, 4)
    assert [row[0] for row in log] == [1, 2, *range(5, 14)]
    assert [row[1:] for row in log[3:]] == [
        *((may_1, 7, "RENTAL"), (may_1, 7, "PAYMENT"), (may_1, 7, "PAYMENT")),
        *((may_1, 29, "RENTAL"), (may_1, 29, "PAYMENT")),
        *((may_4, 30, "RENTAL"), (may_4, 30, "PAYMENT"), (may_4, 31, "RENTAL")),
    ]


def test_line_deletion_requires_full_composite_key(spark, source):
    remaining_df = changes.delete_rental_lines(spark, source)

    assert collect_sorted_rows(remaining_df, "rental_id", "equipment_id") == [
        (7, 2),
        (29, 1),
        (30, 1),
    ]


def test_pair_lift_is_ratio_of_observed_to_expected_cooccurrence(spark, source):
    assert collect_sorted_rows(catalogue.equipment_pairs(spark, source, 1)) == [
        (1, 2, 1, 3, 1, 1.0)
    ]


@pytest.mark.parametrize(
    "job, expected",
    [
        (history.overdue_rentals, [(30, 1, "guest1@post.example", None, 25, 1)]),
        (changes.erase_customers, [(1, 3, 4, 0, 3)]),
    ],
)
def test_selective_reports_semi_join_lines_before_aggregating(
    spark, source, job, expected
):
    report_df = job(spark, source)

    plan_nodes = get_physical_plan(report_df).splitlines()
    scan_index = next(
        i
        for i, node in enumerate(plan_nodes)
        if "FileScan" in node and "rental_lines" in node
    )
    downstream_node = next(
        node
        for node in reversed(plan_nodes[:scan_index])
        if "Join" in node or "Aggregate" in node
    )
    assert "LeftSemi" in downstream_node
    assert collect_sorted_rows(report_df)[-1:] == expected
