from random import Random

import pytest

from slopeledger import open_database
from slopeledger.operators import serving
from slopeledger.operators.grouping import union_all
from slopeledger.operators.stock import (
    match_returns,
    stock_after_rentals,
    stock_after_returns,
)
from slopeledger.plans import stock
from slopeledger.sources.incoming import select_feed_rows
from tests.support import by_hand
from tests.support import tables as t
from tests.support.tables import collect_sorted_rows, make_feed_line, make_feed_return


def test_returning_every_rental_once_restores_all_stock(spark, messy):
    db = open_database(spark, messy)
    rental_ids_df = db["rental_lines"].select("rental_id").distinct()
    log_df = rental_ids_df.selectExpr(
        "*",
        "localtimestamp() AS time_stamp",
        "explode(array('RETURN', 'PAYMENT')) AS event_type",
    )

    decremented_df = stock_after_rentals(db["equipment"], db["rental_lines"])
    restored_df = stock_after_returns(db.with_tables(equipment=decremented_df), log_df)

    assert (
        collect_sorted_rows(restored_df)
        == collect_sorted_rows(db["equipment"])
        != collect_sorted_rows(decremented_df)
    )


def test_current_stock_preserves_other_columns_and_reports_negative_stock(
    spark, source_of, output
):
    source = source_of(
        equipment=[
            t.item(1, stock=1, size="M"),
            t.item(2, stock=1),
            t.item(3, stock=None),
        ],
        rental_lines=[t.line(1, 1, 3), t.line(2, 2), t.line(2, 3)],
        rental_log=[t.make_event(1, 2), t.make_event(2, 2), t.make_event(3, None)],
    )

    stock.current_stock(spark, source, output.path)

    expected = [
        t.item(1, stock=-2, size="M"),
        t.item(2, stock=2),
        t.item(3, stock=None),
    ]
    assert collect_sorted_rows(output.latest().read("equipment")) == [
        tuple(row.values()) for row in expected
    ]
    assert collect_sorted_rows(
        output.latest().read("negative_stock"), "equipment_id"
    ) == [(1,)]


def test_rejected_line_does_not_change_stock_on_rental_or_return(spark, source_of):
    feed_rows = [
        *(make_feed_line(1, 1, 4), make_feed_line(2, 1, 3), make_feed_line(3, 1, 1)),
        *(
            make_feed_return(2),
            make_feed_return(3),
            make_feed_return(3),
            make_feed_line(4, 1, 2),
        ),
    ]
    source = source_of(equipment=[t.item(1, stock=5)], desk_feed=t.make_feed(feed_rows))

    result_df = stock.refuse_oversold_lines(spark, source)

    assert collect_sorted_rows(result_df, "rental_id", "served", "stock_after") == [
        (1, True, 1),
        (2, False, 1),
        (3, True, 0),
        (4, True, 0),
    ]


@pytest.fixture
def busy_rentals(source_of):
    """Build a source with two hot rentals whose lines and returns are randomly interleaved.

    Each has dozens of lines and about a hundred returns.
    """
    rng = Random(4)
    feed_rows = []
    for n in range(400):
        rental_id = rng.choice([-1, -2, n])
        feed_rows.append(
            make_feed_line(
                rental_id, rng.choice([0, rng.randrange(50)]), rng.randint(0, 6)
            )
        )
        feed_rows.append(make_feed_return(rng.choice([-1, -2, n - 9, n - 20])))
    return source_of(
        equipment=[t.item(n, stock=n % 7) for n in range(50)],
        rental_lines=[t.line(-1, n) for n in range(1, 50, 5)],
        desk_feed=t.make_feed(feed_rows),
    )


def test_allocation_for_hot_rentals_matches_reference_implementation(
    spark, busy_rentals
):
    result_df = stock.refuse_oversold_lines(spark, busy_rentals)

    assert collect_sorted_rows(result_df) == by_hand.served_lines(busy_rentals)


def test_each_return_of_hot_rental_restocks_preceding_lines(spread_out, busy_rentals):
    db = open_database(spread_out, busy_rentals)
    returns_df = select_feed_rows(db["desk_feed"], "RETURN")
    lines_df = union_all(
        [select_feed_rows(db["desk_feed"], "LINE"), db["rental_lines"]]
    )
    joined_df = lines_df.withColumnRenamed("feed_id", "entered").join(
        returns_df, "rental_id"
    )
    returned_lines_df = joined_df.filter("entered IS NULL OR entered < feed_id")

    for matched_df, key in zip(
        match_returns(lines_df, returns_df), ["feed_id", "equipment_id"]
    ):
        units_df = matched_df.filter("units_back > 0").groupBy(key).sum("units_back")
        assert collect_sorted_rows(units_df) == collect_sorted_rows(
            returned_lines_df.filter("quantity > 0").groupBy(key).sum("quantity")
        )


@pytest.fixture
def replayed(monkeypatch) -> list[int]:
    """Record the equipment ID of every stock movement passed to the Python replay."""
    equipment_ids = []
    original_replay = serving._replay

    def replay_spy(movements_df):
        equipment_ids.extend(row.equipment_id for row in movements_df.collect())
        return original_replay(movements_df)

    monkeypatch.setattr(serving, "_replay", replay_spy)
    return equipment_ids


@pytest.mark.parametrize("partitions", [4, 32])
def test_replay_runs_once_and_only_for_item_with_frequent_stockouts(
    spark, source_of, replayed, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    feed_rows = []
    for n in range(1500):
        feed_rows += [
            *(make_feed_line(n, item, 1 + n % 3) for item in (1, 2, 3)),
            make_feed_return(n - 7),
        ]
    items = [t.item(1, stock=5), t.item(2, stock=30), t.item(3, stock=None)]
    source = source_of(equipment=items, desk_feed=t.make_feed(feed_rows))

    result_df = stock.refuse_oversold_lines(session, source, slice_rows=1000)

    assert collect_sorted_rows(result_df) == by_hand.served_lines(source)
    assert set(replayed) == {1} and len(replayed) <= 3000


@pytest.mark.parametrize("opening_stock", [12, 10_000, 10**9, None])
def test_allocation_across_slices_matches_sequential_processing(
    spread_out, source_of, opening_stock
):
    rng = Random(3)
    feed_rows = []
    for n in range(600):
        feed_rows.append(
            make_feed_line(
                n, rng.choice([2, 2, 2, 1, 3]), rng.choice([0, 1, 2, 3, 5, 10**6])
            )
        )
        feed_rows.append(make_feed_return(n - rng.randint(0, 120)))
    source = source_of(
        equipment=[
            t.item(1, stock=4),
            t.item(2, stock=opening_stock),
            t.item(3, stock=0),
        ],
        rental_lines=[t.line(-5, 2, 2), t.line(-9, 3, 6)],
        desk_feed=t.make_feed(feed_rows),
    )

    result_df = stock.refuse_oversold_lines(spread_out, source, slice_rows=180)

    assert collect_sorted_rows(result_df) == by_hand.served_lines(source)


@pytest.fixture
def rows_per_task(monkeypatch) -> list[int]:
    """Record the number of rows each task writes during stock allocation."""
    row_counts = []
    original_materialize = serving.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        rows_per_file_df = materialized_df.groupBy("_metadata.file_name").count()
        row_counts.extend(count for _, count in rows_per_file_df.collect())
        return materialized_df

    monkeypatch.setattr(serving, "materialize", materialize_spy)
    return row_counts


@pytest.mark.parametrize("busy_items, quiet_items", [(1, 1100), (12, 0)])
def test_first_slices_of_all_items_are_distributed_across_tasks(
    spread_out, source_of, rows_per_task, busy_items, quiet_items
):
    items = range(busy_items + quiet_items)
    requested_items = [*items[:busy_items]] * 100 + [*items[busy_items:]]
    feed_rows = []
    for n, item in enumerate(requested_items):
        feed_rows += [make_feed_line(n, item, 1 + n % 5), make_feed_return(n - 30)]
    source = source_of(
        equipment=[t.item(n, stock=4) for n in items], desk_feed=t.make_feed(feed_rows)
    )

    result_df = stock.refuse_oversold_lines(spread_out, source, slice_rows=130)

    assert collect_sorted_rows(result_df) == by_hand.served_lines(source)
    assert max(rows_per_task) < len(feed_rows) / 3
