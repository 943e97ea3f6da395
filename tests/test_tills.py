from datetime import datetime
from random import Random

import pytest

from slopeledger import open_database
from slopeledger.operators.batches import BatchRejectedError, apply_batch
from slopeledger.operators.integrity import check_database
from slopeledger.plans import tills
from slopeledger.plans.database import load_updated_tables
from slopeledger.sources import files
from tests.support import by_hand
from tests.support import tables as t
from tests.support.tables import (
    NOON,
    collect_sorted_rows,
    make_feed_line,
    make_feed_rental,
    make_feed_return,
)

MIDNIGHT = datetime(2023, 1, 10)


@pytest.fixture
def shop():
    return dict(
        shops=[t.make_shop(1)],
        employees=[t.make_employee(1)],
        renters=[t.make_renter(1)],
        equipment=[
            t.item(11, "20.00", 20),
            t.item(22, "18.00", 15),
            t.item(31, "40.00", 30),
            t.item(43, "28.00", None),
        ],
        rentals=[t.rental(1)],
        rental_lines=[t.line(1, 11, 2)],
        rental_log=[t.make_event(100, None)],
    )


def get_stock_levels(db) -> list[int | None]:
    return [
        stock
        for _, stock in collect_sorted_rows(db["equipment"], "equipment_id", "stock")
    ]


def test_checkout_bills_logs_and_decrements_stock_and_return_restocks(
    spark, source_of, shop
):
    db = open_database(spark, source_of(**shop))
    lines = [t.line(31, equipment_id) for equipment_id in (11, 22, 31, 43)]

    after_checkout = apply_batch(
        db, spark.createDataFrame([t.rental(31)]), spark.createDataFrame(lines)
    )
    after_return = apply_batch(
        after_checkout, returns=spark.createDataFrame([t.make_event(0, 31)])
    )

    assert get_stock_levels(after_checkout) == [19, 14, 29, None]
    assert get_stock_levels(after_return) == [20, 15, 30, None]
    assert collect_sorted_rows(after_return["payments"], "rental_id", "amount") == [
        (1, 200),
        (31, 530),
    ]
    assert collect_sorted_rows(after_return["rental_log"])[1:] == [
        (101, MIDNIGHT, 31, "RENTAL"),
        *((log_id, MIDNIGHT, 31, "PAYMENT") for log_id in range(102, 106)),
        (106, NOON, 31, "RETURN"),
    ]


def test_return_in_same_batch_does_not_offset_oversell(spark, source_of, shop):
    db = open_database(spark, source_of(**shop))
    batch = ([t.rental(2)], [t.line(2, 11, 21), t.line(2, 22)], [t.make_event(0, 1)])

    with pytest.raises(BatchRejectedError, match="oversold") as exc_info:
        apply_batch(db, *map(spark.createDataFrame, batch))

    assert collect_sorted_rows(
        exc_info.value.violations, "equipment_id", "problem"
    ) == [(11, "oversold")]


def test_violation_rejects_entire_batch_and_later_batches_see_only_accepted_rows(
    spark, source_of, shop, output
):
    feed = t.make_feed(
        [make_feed_line(2, 11, 20), make_feed_rental(2), make_feed_return(None)],
        [make_feed_rental(3), make_feed_line(3, 22, -1)],
        [make_feed_rental(4), make_feed_line(2, 11), make_feed_line(4, 99)],
        [make_feed_line(3, 22)],
        [make_feed_line(2, 43, 10**6), make_feed_line(2, 22, 99)],
        [
            make_feed_return(2),
            make_feed_return(2),
            make_feed_line(2, 22),
            make_feed_rental(4),
            make_feed_line(1, 22),
        ],
    )
    source = source_of(desk_feed=feed + feed[:2], **shop)

    receipts_df = tills.apply_batches(spark, source, output.path)

    assert collect_sorted_rows(receipts_df) == [
        (1, "accepted", 2000, 45),
        (2, "invalid", 0, 45),
        (3, "duplicate", 0, 45),
        (4, "orphan", 0, 45),
        (5, "overflow", 0, 45),
        (6, "accepted", 2090 + 290, 85),
    ]
    updated_db = load_updated_tables(spark, source, output.path)
    assert collect_sorted_rows(updated_db["rentals"], "rental_id") == [(1,), (2,), (4,)]
    assert collect_sorted_rows(updated_db["payments"], "rental_id", "amount") == [
        (1, 290),
        (2, 2090),
    ]
    assert updated_db["rental_log"].count() == 1 + 8
    assert get_stock_levels(updated_db) == [40, 15, 30, None]
    assert check_database(updated_db).isEmpty()
    assert collect_sorted_rows(
        output.versions()[0].read("violations"), "feed_id", "problem"
    ) == [
        (5, "invalid"),
        (7, "duplicate"),
        (7, "oversold"),
        (8, "orphan"),
    ]


def test_random_batches_resume_after_failure_and_apply_exactly_once(
    spark, source_of, shop, output, monkeypatch
):
    rng = Random(5)
    unused_items_by_rental = {
        rental_id: rng.sample([11, 22, 31, 43], 4) for rental_id in range(2, 11)
    }

    def make_random_batch(new_rental_id: int) -> list[dict]:
        rental_ids = [
            r
            for r in range(2, new_rental_id + 1)
            if unused_items_by_rental[r] and rng.random() < 0.7
        ]
        rows = [
            make_feed_line(r, unused_items_by_rental[r].pop(), rng.randint(0, 3))
            for r in rental_ids
        ]
        rows += [
            make_feed_rental(new_rental_id),
            *(make_feed_return(rng.randint(1, new_rental_id)) for _ in range(2)),
        ]
        return rng.sample(rows, len(rows))

    batches = [make_random_batch(rental_id) for rental_id in unused_items_by_rental]
    batches.insert(4, [make_feed_line(1, 31, 1000)])
    source = source_of(desk_feed=t.make_feed(*batches), **shop)
    create_marker = files.create_marker

    def fail_on_second_publish(session, path):
        if output.versions():
            raise OSError("stopped")
        create_marker(session, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "create_marker", fail_on_second_publish)
        tills.apply_batches(spark, source, output.path)
    resumed_receipts = collect_sorted_rows(
        tills.apply_batches(spark, source, output.path)
    )
    rerun_receipts = collect_sorted_rows(
        tills.apply_batches(spark, source, output.path)
    )

    assert resumed_receipts == rerun_receipts == by_hand.batch_receipts(source)
    assert [status for _, status, _, _ in resumed_receipts].count("accepted") == 9
    log_ids = collect_sorted_rows(
        load_updated_tables(spark, source, output.path)["rental_log"], "log_id"
    )
    assert len(log_ids) == len(set(log_ids)) == sum(map(len, batches))


def test_checkouts_are_either_written_or_quarantined(spark, source_of, shop, output):
    rows = [
        *(
            make_feed_line(2, 11, 2),
            make_feed_rental(2),
            make_feed_line(2, 43),
            make_feed_rental(5),
        ),
        *(
            make_feed_rental(3),
            make_feed_line(3, 11),
            make_feed_line(3, 22, 16),
            make_feed_line(4, 11),
        ),
    ]
    source = source_of(desk_feed=t.make_feed(rows), **shop)

    tills.checkout_rentals(spark, source, output.path)
    updated_db = load_updated_tables(spark, source, output.path)
    quarantine_df = output.latest().read("quarantine")
    rerun_df = tills.checkout_rentals(spark, updated_db)

    assert collect_sorted_rows(updated_db["rentals"], "rental_id") == [(1,), (2,), (5,)]
    assert collect_sorted_rows(updated_db["rental_lines"])[1:] == [
        (2, 11, 2, NOON),
        (2, 43, 1, NOON),
    ]
    assert collect_sorted_rows(updated_db["payments"].drop("payment_id"))[1:] == [
        (2, MIDNIGHT, 340, "BILL", None)
    ]
    events = [row[2:] for row in collect_sorted_rows(updated_db["rental_log"])[1:]]
    assert events == [(2, "RENTAL"), (5, "RENTAL"), (2, "PAYMENT"), (2, "PAYMENT")]
    assert get_stock_levels(updated_db) == [18, 15, 30, None]
    assert collect_sorted_rows(quarantine_df, "feed_id", "status") == [
        (feed_id, "oversold") for feed_id in (5, 6, 7)
    ]
    assert rerun_df.filter("status = 'accepted'").isEmpty()


def test_record_returns_logs_and_restocks_idempotently(spark, source_of, shop, output):
    invalid_returns = [make_feed_return(7), make_feed_return(1, None)]
    rows = [
        make_feed_return(1),
        make_feed_line(1, 22, 4),
        make_feed_return(1),
        *invalid_returns,
    ]
    source = source_of(desk_feed=t.make_feed(rows) * 2, **shop)

    for _ in range(2):
        tills.record_returns(spark, source, output.path)

    updated_db = load_updated_tables(spark, source, output.path)
    assert get_stock_levels(updated_db) == [24, 19, 30, None]
    assert collect_sorted_rows(updated_db["rental_log"], "log_id", "rental_id") == [
        (100, None),
        (101, 1),
        (102, 1),
    ]
    quarantine_df = output.latest().read("quarantine")
    assert collect_sorted_rows(quarantine_df, "feed_id", "status") == [
        (4, "orphan"),
        (5, "missing"),
    ]


def test_incremental_weekly_runs_match_single_run(spark, source_of, shop, tmp_path):
    feed = t.make_feed(
        [make_feed_rental(2), make_feed_line(2, 22), make_feed_line(2, 11)],
        [make_feed_line(2, 31), make_feed_return(1)],
    )
    single_run_path = str(tmp_path / "at once")
    weekly_path = str(tmp_path / "weekly")
    source = source_of(desk_feed=feed, **shop)

    tills.apply_batches(spark, source, single_run_path)
    for rows in (feed[:3], feed[3:]):
        tills.apply_batches(spark, source_of(desk_feed=rows, **shop), weekly_path)

    expected_db, actual_db = (
        load_updated_tables(spark, source, path)
        for path in (single_run_path, weekly_path)
    )
    assert collect_sorted_rows(actual_db["payments"], "rental_id", "amount") == [
        (1, 200),
        (2, 390),
    ]
    for table in ("rental_lines", "rental_log", "payments", "equipment"):
        assert collect_sorted_rows(actual_db[table]) == collect_sorted_rows(
            expected_db[table]
        )


def test_completed_batches_are_not_reprocessed(
    spark, source_of, shop, output, written_plans
):
    source = source_of(desk_feed=t.make_feed([make_feed_return(1)]), **shop)
    rerun_session = spark.newSession()

    receipts = [
        tills.apply_batches(session, source, output.path)
        for session in (spark, rerun_session)
    ]

    assert (
        collect_sorted_rows(receipts[0]) == collect_sorted_rows(receipts[1])
        and not written_plans[rerun_session]
    )


def test_rentals_without_ids_are_assigned_next_available_ids(spark, source_of, shop):
    db = open_database(spark, source_of(**shop))
    rentals_without_ids_df = spark.createDataFrame([t.rental(0)] * 2).drop("rental_id")

    updated_db = apply_batch(
        db, rentals_without_ids_df, spark.createDataFrame([t.line(3, 22)])
    )

    assert collect_sorted_rows(updated_db["rentals"], "rental_id") == [(1,), (2,), (3,)]
    assert collect_sorted_rows(updated_db["payments"], "rental_id", "amount") == [
        (1, 200),
        (3, 90),
    ]
