import pytest

from slopeledger import open_database
from slopeledger.operators import batches, invoices
from slopeledger.plans.bookings import book_rentals
from slopeledger.sources import catalog
from tests.support import tables as t
from tests.support.tables import (
    collect_sorted_rows,
    make_feed_line,
    make_feed_rental,
    make_feed_return,
)

CHECKOUTS = [
    *(make_feed_line(900, item) for item in (11, 22, 31, 43)),
    *(
        make_feed_rental(900),
        make_feed_rental(31),
        make_feed_rental(901),
        make_feed_line(901, 22, 16),
    ),
]


@pytest.fixture
def shop():
    prices = {
        11: ("20.00", 20),
        22: ("18.00", 15),
        31: ("40.00", 30),
        43: ("28.00", None),
    }
    return dict(
        employees=[t.make_employee(1)],
        renters=[t.make_renter(1)],
        equipment=[t.item(item, *details) for item, details in prices.items()],
        rentals=[t.rental(1)],
        rental_lines=[t.line(1, 11, 2)],
        rental_log=[t.make_event(100, 30)],
    )


def test_a_later_session_sees_a_checkout_and_then_its_return(
    spark, source_of, shop, output
):
    def sql(statement: str) -> list[tuple]:
        return collect_sorted_rows(spark.newSession().sql(statement))

    stock = "SELECT equipment_id, stock FROM desk.equipment"
    first = book_rentals(
        spark, source_of(desk_feed=t.make_feed(CHECKOUTS), **shop), output.path, "desk"
    )

    assert collect_sorted_rows(first) == [
        (31, 32, 0, None, 1),
        (900, 31, 4, "530.00€", 5),
    ]
    assert sql(stock) == [(11, 19), (22, 14), (31, 29), (43, None)]

    later = t.make_feed(
        CHECKOUTS, [make_feed_return(900), make_feed_line(31, 11), make_feed_rental(32)]
    )
    only_feed = {
        "desk_feed": open_database(spark, source_of(desk_feed=later))["desk_feed"]
    }
    second = book_rentals(spark, only_feed, output.path, "desk")

    assert collect_sorted_rows(second) == [
        (31, 32, 0, None, 1),
        (32, 33, 0, None, 1),
        (900, 31, 4, "530.00€", 6),
    ]
    assert sql(stock) == [(11, 20), (22, 15), (31, 30), (43, None)]
    assert sql("SELECT rental_id, amount FROM desk.payments") == [(1, 200), (31, 530)]
    assert sql("SELECT count(*), count(DISTINCT log_id) FROM desk.rental_log") == [
        (9, 9)
    ]
    quarantine = collect_sorted_rows(
        output.latest().read("quarantine"), "feed_id", "status"
    )
    assert quarantine == [(7, "oversold"), (8, "oversold"), (10, "surplus")]
    for view in (invoices.invoice_header, invoices.invoice_details):
        computed = collect_sorted_rows(view(catalog.open_catalog(spark, "desk")))
        assert sql(f"SELECT * FROM desk.{view.__name__}") == computed


def test_a_run_that_stops_between_two_inserts_is_finished_by_the_next(
    spark, source_of, shop, monkeypatch
):
    source = source_of(desk_feed=t.make_feed(CHECKOUTS), **shop)
    insert_select = catalog.insert_select

    def lose_the_payments(target, rows):
        if target.endswith("payments"):
            raise OSError("stopped")
        insert_select(target, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(catalog, "insert_select", lose_the_payments)
        book_rentals(spark, source, database="stopped")
    resumed = book_rentals(spark, source, database="stopped")

    assert collect_sorted_rows(resumed) == [
        (31, 32, 0, None, 1),
        (900, 31, 4, "530.00€", 5),
    ]
    assert collect_sorted_rows(spark.table("stopped.equipment"), "stock") == [
        (None,),
        (14,),
        (19,),
        (29,),
    ]


def test_new_bookings_move_stock_without_reading_stored_lines(
    spark, source_of, shop, written_plans
):
    session = spark.newSession()
    source = source_of(
        desk_feed=t.make_feed(CHECKOUTS, [make_feed_return(900)]), **shop
    )

    book_rentals(session, source, database="fresh")

    plans = "".join(written_plans[session])
    assert "fresh.equipment" in plans
    assert "fresh.rental_lines" not in plans
    assert collect_sorted_rows(session.table("fresh.equipment"), "stock") == [
        (None,),
        (15,),
        (20,),
        (30,),
    ]


def test_repeated_and_incomplete_till_rows(spark, source_of, shop, output):
    sound = [
        make_feed_rental(900),
        make_feed_line(900, 11, 2),
        make_feed_return(900),
        make_feed_return(900),
    ]
    odd = [
        make_feed_return(900, None),
        make_feed_return(None),
        make_feed_line(None, 11),
        dict(rental_id=900),
    ]
    source = source_of(
        desk_feed=t.make_feed(sound, odd, [make_feed_return(1)]) * 2, **shop
    )

    booked = book_rentals(spark, source, output.path, "untidy")

    assert collect_sorted_rows(booked) == [(900, 31, 1, "200.00€", 4)]
    assert collect_sorted_rows(
        spark.table("untidy.equipment").filter("equipment_id = 11"), "stock"
    ) == [(22,)]
    quarantine = collect_sorted_rows(output.latest().read("quarantine"), "feed_id")
    assert quarantine == [(5,), (6,), (7,), (8,), (9,)]


@pytest.mark.parametrize(
    ("rentals", "lines", "log", "expected"),
    [
        ([5, 5, None], [2], [None], 6),
        ([5], [9, None], [7], 10),
        ([-5], [-9], [], -4),
        ([None], [], [-3], -2),
        ([], [], [], 1),
    ],
)
def test_the_next_rental_id_is_above_all_in_use(
    spark, source_of, rentals, lines, log, expected
):
    source = source_of(
        rentals=[t.rental(rental_id) for rental_id in rentals],
        rental_lines=[t.line(rental_id, 1) for rental_id in lines],
        rental_log=[t.make_event(1, rental_id) for rental_id in log],
    )

    assert batches.next_rental_id(open_database(spark, source)) == expected
