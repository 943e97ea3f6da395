from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from slopeledger import open_database
from slopeledger.operators.billing import bills
from slopeledger.operators.staffing import with_store_id
from slopeledger.plans import estimates
from tests.support import tables as t
from tests.support.tables import query, collect_sorted_rows


@pytest.fixture(params=["messy", "largest"])
def source(request, messy, data_dir) -> str:
    return messy if request.param == "messy" else str(data_dir / "sf0.1")


def test_distinct_customers_are_within_five_percent_at_every_grouping_level(
    spark, source
):
    exact_counts = query(
        source,
        """
        SELECT store_id, date_trunc('month', start_date)::DATE AS month, count(DISTINCT customer_id)
        FROM rentals JOIN employees USING (employee_id)
        WHERE store_id IS NOT NULL GROUP BY CUBE (store_id, month)
        """,
    ).fetchall()
    grouping_levels = {
        (0, 0): "store_month",
        (0, 1): "store",
        (1, 0): "month",
        (1, 1): "all",
    }

    approx_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            estimates.approx_distinct_customers(spark, source)
        )
    }

    assert len(approx_counts) == len(exact_counts)
    for store, month, customer_count in exact_counts:
        estimate = approx_counts[
            grouping_levels[store is None, month is None], store, month
        ]
        assert estimate == pytest.approx(customer_count, rel=0.05, abs=2)


def test_percentiles_are_actual_bill_amounts_within_rank_tolerance(spark, source):
    db = open_database(spark, source)
    amounts_by_store = defaultdict(list)
    for store, amount in collect_sorted_rows(
        with_store_id(bills(db), db), "store_id", "amount"
    ):
        amounts_by_store[store].append(amount)

    percentile_rows = estimates.approx_bill_percentiles(spark, source).collect()

    assert {row.store_id: row.bills for row in percentile_rows} == {
        s: len(b) for s, b in amounts_by_store.items()
    }
    for row in percentile_rows:
        amounts = amounts_by_store[row.store_id]
        for name, quantile in estimates.PERCENTILES.items():
            assert row[name] in amounts
            assert bisect_left(amounts, row[name]) <= (quantile + 0.002) * row.bills
            assert bisect_right(amounts, row[name]) >= (quantile - 0.002) * row.bills


def test_percentiles_preserve_decimal_precision_for_large_bills(spark, source_of):
    source = source_of(
        employees=[t.make_employee(1), t.make_employee(2, store_id=2)],
        equipment=[t.item(1, "99999.99"), t.item(2, "0.01")],
        rentals=[t.rental(1), t.rental(2), t.rental(3, employee_id=2)],
        rental_lines=[
            *(t.line(n, 1, 2**32 - 3) for n in (1, 2)),
            t.line(2, 2),
            t.line(3, 2),
        ],
    )
    large_amount = Decimal("2147483431751635.35")
    small_amount = Decimal("0.05")

    assert collect_sorted_rows(estimates.approx_bill_percentiles(spark, source)) == [
        (1, 2, large_amount, large_amount + small_amount, large_amount + small_amount),
        (2, 1, small_amount, small_amount, small_amount),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_finds_heavy_hitters_when_rare_items_overflow_the_sketch(spark, partitions):
    # Item -2 is on exactly 0.1% of the lines and comes first, so every pruning step decrements it.
    lines_df = spark.range(0, 300_000, 1, partitions).selectExpr(
        """CASE WHEN id < 300 THEN -2 WHEN id >= 299851 THEN -3 WHEN id % 3 = 0 THEN -1 ELSE id END
           AS equipment_id"""
    )
    exact_counts = dict(
        lines_df.filter("equipment_id < 0").groupBy("equipment_id").count().collect()
    )

    approx_counts = dict(
        estimates.approx_heavy_equipment(spark, {"rental_lines": lines_df}).collect()
    )

    assert approx_counts.keys() == {-1, -2}
    assert all(
        0 <= estimate - exact_counts[item] <= 75
        for item, estimate in approx_counts.items()
    )
