from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from slopeledger.functions.seasons import Season
from slopeledger.plans import reports
from tests.support import tables as t
from tests.support.tables import collect_sorted_rows

# Two seasons of rentals across three stores. Each row is (store_id, days, daily_rate, rating).
FIRST_SEASON = [
    (1, 5, "106.00", 5),
    (3, 6, "77.00", 4),
    (2, 6, "215.00", 3),
    (3, 5, "93.00", 4),
    (1, 7, "276.00", 5),
    (1, 4, "154.00", 2),
    (3, 4, "92.50", 5),
    (2, 6, "103.00", None),
    (2, 6, "100.00", 3),
    (2, 7, "82.50", 4),
    (1, 5, "384.00", 5),
    (2, 4, "108.00", 3),
    (1, 3, "66.00", 4),
    (3, 8, "176.00", 5),
]
SECOND_SEASON = [
    (3, 6, "97.00", 4),
    (3, 6, "70.00", None),
    (1, 5, "75.00", 3),
    (2, 5, "140.50", 5),
    (2, 6, "210.00", 4),
    (1, 5, "131.00", 5),
    (3, 5, "93.00", 3),
    (1, 7, "207.00", 4),
    (2, 6, "138.00", 5),
    (3, 5, "184.00", 4),
    (1, 5, "85.50", 5),
    (2, 4, "166.00", 3),
    (3, 5, "115.00", 5),
    (1, 6, "63.50", None),
    (2, 3, "220.00", 5),
    (3, 2, "93.00", 3),
]


@pytest.fixture(scope="module")
def two_seasons(tmp_path_factory):
    rental_specs = [(date(2023, 1, 10), *row) for row in FIRST_SEASON]
    rental_specs += [(date(2024, 1, 10), *row) for row in SECOND_SEASON]
    tables = dict(equipment=[], rentals=[], rental_lines=[], ratings=[])
    for n, (start, store_id, days, daily_rate, rating) in enumerate(rental_specs, 1):
        tables["equipment"].append(
            t.item(n, daily_rate, category="SKIS" if n % 3 else "HELMET")
        )
        tables["rentals"].append(
            t.rental(n, start, start + timedelta(days), employee_id=store_id)
        )
        tables["rental_lines"].append(t.line(n, n))
        tables["ratings"].append(t.rating(n, rating, employee_id=store_id))
    return t.write_source(
        tmp_path_factory.mktemp("seasons"),
        shops=[
            t.make_shop(1, "Valley", 6000),
            t.make_shop(2, "Ridge", 9500),
            t.make_shop(3, "Pass", 1200),
        ],
        employees=[t.make_employee(n, store_id=n) for n in (1, 2, 3)],
        **tables,
    )


def test_business_report_matches_manually_calculated_values(spark, two_seasons):
    assert reports.business_report(spark, two_seasons).first().asDict() == {
        "best_rated_store_id": 1,
        "average_rating": Decimal("4.2222"),
        "top_category": "SKIS",
        "total_rented": 20,
        "avg_rental_duration": Decimal("5.2333"),
        "avg_payment_amount": Decimal("732.283333"),
        "most_profitable_store_id": 3,
        "profit": Decimal("3453.00"),
        "percentage_increase": Decimal("-7.61"),
    }


def test_rankings_return_all_stores_in_order_when_k_is_none(spark, two_seasons):
    ratings = reports.best_rated_store(spark, two_seasons, k=None).collect()
    profits = reports.most_profitable_store(spark, two_seasons, k=None).collect()

    assert [str(row.average_rating) for row in ratings] == [
        "4.2222",
        "4.1111",
        "3.8889",
    ]
    assert [str(row.total_revenue) for row in profits] == [
        "3453.00",
        "-3516.50",
        "-11368.00",
    ]


def test_seasons_and_season_count_are_configurable(spark, two_seasons):
    reversed_seasons_df = reports.season_revenue_change(
        spark, two_seasons, Season.starting(2023), Season.starting(2022)
    )
    without_costs_df = reports.most_profitable_store(spark, two_seasons, seasons=0)

    assert collect_sorted_rows(reversed_seasons_df) == [
        (Decimal("10550.00"), Decimal("11418.50"), Decimal("8.23"))
    ]
    assert collect_sorted_rows(without_costs_df) == [(1, "Valley", Decimal("8483.50"))]


def test_tied_stores_with_same_name_stay_distinct_and_null_ratings_rank_last(
    spark, source_of
):
    scores = {1: [None], 2: [1, 1, 3, None], 3: [1, 1, 3]}
    source = source_of(
        shops=[t.make_shop(n, "Twin") for n in (1, 2, 3, 4)],
        employees=[t.make_employee(n, store_id=n) for n in scores],
        ratings=[
            t.rating(n, score, employee_id)
            for employee_id in scores
            for n, score in enumerate(scores[employee_id])
        ],
    )

    ranking = reports.best_rated_store(spark, source, k=None).collect()

    mean_rating = Decimal("1.6667")
    assert ranking == [
        (2, "Twin", mean_rating),
        (3, "Twin", mean_rating),
        (1, "Twin", None),
    ]


def test_season_revenue_excludes_stored_payments_after_start_of_last_day(
    spark, source_of
):
    source = source_of(
        shops=[t.make_shop(1)],
        employees=[t.make_employee(1)],
        rentals=[t.rental(1)],
        payments=[
            t.make_payment(1, 1, "10.00", datetime(2024, 5, 31, 0)),
            t.make_payment(2, 1, "500.00", datetime(2024, 5, 31, 9)),
        ],
    )

    assert collect_sorted_rows(reports.season_revenue_change(spark, source)) == [
        (0, 10, None)
    ]
    assert collect_sorted_rows(
        reports.most_profitable_store(spark, source), "total_revenue"
    ) == [(510,)]
