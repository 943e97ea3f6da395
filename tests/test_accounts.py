"""Test that billed amounts are preserved when later jobs run."""

from decimal import Decimal

import pytest

from slopeledger.plans import (
    accounts,
    changes,
    invoices,
    loads,
    payments,
    prices,
    reports,
)
from slopeledger.plans.database import load_updated_tables
from tests.support import tables as t
from tests.support.tables import collect_sorted_rows

HUGE_AMOUNT = (2**32 - 1) * Decimal("99999999.99") * 5


@pytest.fixture
def tables():
    return dict(
        shops=[t.make_shop(1)],
        employees=[t.make_employee(1)],
        renters=[t.make_renter(1)],
        equipment=[t.item(1), t.item(2, "99999999.99")],
        rentals=[t.rental(1), t.rental(2), t.rental(3)],
        rental_lines=[t.line(1, 1), t.line(2, 1, 2)],
        change_requests=t.make_change_requests(
            ("SET_PRICE", dict(equipment_id=1, new_price=Decimal(3))),
            ("DELETE_LINE", dict(rental_id=2, equipment_id=1)),
            ("DELETE_LINE", dict(rental_id=3, equipment_id=2)),
            ("DELETE_RENTAL", dict(rental_id=3)),
        ),
        import_rows=t.make_uploads(
            "PAYMENT", dict(rental_id=1, payload='{"amount": 7}')
        ),
    )


def test_price_changes_line_deletes_and_extra_payments_do_not_alter_or_duplicate_invoices(
    spark, source_of, tables, tmp_path
):
    db = source_of(**tables)
    jobs = (
        changes.delete_rental_lines,
        prices.apply_price_changes,
        loads.load_manual_payments,
    )
    for job in jobs:
        job(spark, db, str(tmp_path / job.__name__))
        db = load_updated_tables(spark, db, str(tmp_path / job.__name__))

    for job in (invoices.invoice_header, invoices.publish_invoices):
        totals = collect_sorted_rows(job(spark, db), "rental_id", "total_amount")
        assert totals == [(1, "50.00€"), (2, "100.00€")]
    invoice_df = invoices.invoice_lookup(spark, db, 1)
    assert collect_sorted_rows(invoice_df, "total_amount", "total_price") == [
        ("50.00€", 15)
    ]
    assert collect_sorted_rows(reports.rental_averages(spark, db)) == [(5, 75)]
    assert collect_sorted_rows(
        reports.most_profitable_store(spark, db), "total_revenue"
    ) == [(157,)]


def test_accounts_separate_bills_from_extra_payments_and_are_idempotent(
    spark, source_of, tables, output
):
    tables["rental_lines"].append(t.line(3, 2, 2**32 - 1))
    source = source_of(**tables)
    repriced_source = source_of(
        **tables | dict(equipment=[t.item(1, "11.00"), tables["equipment"][1]])
    )

    for run_source in (source, repriced_source):
        accounts.rental_accounts(spark, run_source, output.path)
    accounts_df = accounts.rental_accounts(
        spark, load_updated_tables(spark, source, output.path), output.path
    )

    assert collect_sorted_rows(accounts_df) == [
        (1, 50, 1, 57, 15, "50.00€"),
        (2, 100, 0, 100, None, "100.00€"),
        (3, None, 0, 0, None, None),
    ]
    stored_payments = collect_sorted_rows(
        output.latest().read("payments"), "payment_id", "kind"
    )
    assert stored_payments == [(1, "BILL"), (2, "BILL"), (3, "EXTRA")]


def test_overflowing_bill_is_quarantined_or_deleted_without_failing_jobs(
    spark, source_of, tables, output
):
    tables["rental_lines"].append(t.line(3, 2, 2**32 - 1))
    source = source_of(**tables)

    payments_df = payments.derive_payments(spark, source, output.path)

    assert collect_sorted_rows(payments_df, "payment_id", "amount") == [
        (1, 50),
        (2, 100),
    ]
    assert collect_sorted_rows(
        output.latest().read("quarantine"), "rental_id", "amount"
    ) == [(3, HUGE_AMOUNT)]
    assert collect_sorted_rows(changes.delete_rentals_cascade(spark, source)) == [
        (3, "deleted", 0, 1)
    ]


def test_rebilling_keeps_old_bill_on_rejection_and_preserves_extra_payments(
    spark, source_of, tables, output
):
    extra_payment = t.make_payment(3, 1, "7.00") | dict(kind="EXTRA")
    source = source_of(
        payments=[
            t.make_payment(1, 1, "50.00"),
            t.make_payment(2, 2, "100.00"),
            extra_payment,
        ],
        desk_feed=t.make_feed(
            [t.make_feed_line(1, 2, 0), t.make_feed_line(2, 2, 2**32 - 1)]
        ),
        **tables,
    )

    report_df = payments.rebill_touched_rentals(spark, source, output.path)

    assert collect_sorted_rows(report_df) == [
        (1, 50, 15, True, False),
        (2, 100, 100, False, True),
    ]
    assert collect_sorted_rows(output.latest().read("payments"), "amount") == [
        (7,),
        (15,),
        (100,),
    ]
    assert collect_sorted_rows(
        output.latest().read("new_rental_lines"), "rental_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        output.latest().read("quarantine"), "feed_id", "amount"
    ) == [(2, HUGE_AMOUNT + 30)]
