import json
from decimal import Decimal
from pathlib import Path

import pytest

from slopeledger.plans import invoices, payments
from slopeledger.plans.database import load_updated_tables
from tests.support import tables as t
from tests.support.tables import END_DATE, START_DATE, collect_sorted_rows


@pytest.fixture
def tables():
    return dict(
        renters=[t.make_renter(1, first_name="Zoë", last_name="Тест ")],
        equipment=[t.item(1, "20.50"), t.item(2, "0.01", size='4"\n')],
        rentals=[
            t.rental(1),
            t.rental(2, START_DATE, START_DATE),
            t.rental(3, END_DATE, START_DATE),
            t.rental(4),
        ],
        rental_lines=[
            t.line(1, 2, 3),
            t.line(1, 1, 2),
            t.line(2, 1),
            t.line(3, 2),
            t.line(4, 99),
        ],
    )


def test_invoice_views_are_queryable_with_sql(spark, source_of, tables):
    source = source_of(**tables)
    invoices.invoice_header(spark, source)
    invoices.invoice_details(spark, source)

    totals_df = spark.sql("SELECT rental_id, total_amount FROM invoice_header")
    prices_df = spark.sql("SELECT total_price FROM invoice_details WHERE rental_id = 1")

    assert collect_sorted_rows(totals_df) == [
        (1, "205.15€"),
        (2, "0.00€"),
        (3, "-0.05€"),
    ]
    assert collect_sorted_rows(prices_df) == [(Decimal("0.15"),), (Decimal("205.00"),)]


def test_lookup_pushes_filter_down_to_all_rental_and_line_scans(
    spark, source_of, tables, capsys
):
    invoice_df = invoices.invoice_lookup(spark, source_of(**tables), rental_id=3)
    invoice_df.explain("formatted")

    pushed_filters = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert sum("EqualTo(rental_id,3)" in line for line in pushed_filters) == 4
    assert collect_sorted_rows(invoice_df) == [
        (3, 2, "Zoë Тест ", "-0.05€", "SKIS", 1, Decimal("-0.05"))
    ]


def test_publish_is_idempotent_and_preserves_text_nulls_and_decimal_scale(
    spark, source_of, tables, output
):
    source = source_of(**tables)
    for _ in range(2):
        invoices.publish_invoices(spark, source, output.path)

    files = Path(output.latest().path, "invoices.jsonl").glob("*.json")
    lines = [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]
    documents = [json.loads(line, parse_float=str) for line in lines]
    (invoice,) = (document for document in documents if document["rental_id"] == 1)

    assert len(documents) == 3
    assert (invoice["customer_name"], invoice["customer_phone"]) == ("Zoë Тест ", None)
    assert [
        (line["size"], line["price_per_day"]) for line in invoice["invoice_lines"]
    ] == [
        (None, "20.50"),
        ('4"\n', "0.01"),
    ]


def test_payment_amount_overflow_is_quarantined(spark, source_of, output):
    overflow_quantity = 2 * 10**9
    source = source_of(
        equipment=[t.item(1, "0.01")],
        rentals=[t.rental(1), t.rental(2), t.rental(3, END_DATE, START_DATE)],
        rental_lines=[
            t.line(1, 1, overflow_quantity - 1),
            t.line(2, 1, overflow_quantity),
            t.line(3, 1, overflow_quantity),
        ],
    )

    payments_df = payments.derive_payments(spark, source, output.path)

    assert collect_sorted_rows(payments_df, "rental_id", "amount") == [
        (1, Decimal("99999999.95"))
    ]
    assert collect_sorted_rows(output.latest().read("quarantine"), "rental_id") == [
        (2,),
        (3,),
    ]


def test_only_rentals_with_new_lines_are_rebilled_at_new_prices(
    spark, source_of, tables, output
):
    source = source_of(
        change_requests=t.make_change_requests(
            ("SET_PRICE", dict(equipment_id=2, new_price=Decimal(1)))
        ),
        desk_feed=t.make_feed(
            [
                t.make_feed_line(3, 1),
                t.make_feed_line(3, 1, 9),
                t.make_feed_line(1, 1, 9),
            ]
        ),
        **tables,
    )

    payments.rebill_touched_rentals(spark, source, output.path)

    before, after = (
        collect_sorted_rows(
            output.latest().read(name), "rental_id", "payment_id", "amount"
        )
        for name in ("payments_before", "payments")
    )
    assert after == [*before[:2], (3, 4, Decimal("-107.50"))]
    rerun_df = payments.rebill_touched_rentals(
        spark, load_updated_tables(spark, source, output.path)
    )
    assert rerun_df.filter("rebilled OR amount != old_amount").isEmpty()
