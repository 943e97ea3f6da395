from decimal import Decimal
from random import Random

from pyspark.sql import functions as F

from slopeledger.operators import queue
from slopeledger.plans.back_office import apply_change_requests
from tests.support import by_hand
from tests.support import tables as t
from tests.support.tables import to_multiset, collect_sorted_rows


def make_isolated_stores(count: int) -> dict:
    """Build stores that each share one ID with their own employee, customer, item and rental."""
    ids = range(0, 10 * count, 10)
    return dict(
        shops=[t.make_shop(n) for n in ids],
        employees=[t.make_employee(n, store_id=n) for n in ids],
        renters=[t.make_renter(n) for n in ids],
        equipment=[t.item(n) for n in ids],
        rentals=[
            t.rental(n, customer_id=n, employee_id=n + (n % 70 == 10)) for n in ids
        ],
        rental_lines=[t.line(n, n) for n in ids]
        + [t.line(n + 1, n) for n in ids[1::3]],
        ratings=[t.rating(n, 3, n) for n in ids[2::5]],
        rental_log=[t.make_event(n, n) for n in ids],
    )


def test_interdependent_requests_match_sequential_execution(spark, source_of, output):
    rng, requests = Random(2), []
    for _ in range(3000):
        n = rng.randrange(0, 400, 10)
        rekey_columns = ("rental_id", "employee_id", "new_rental_id", "new_employee_id")
        values = {
            name: rng.choice([n, n, n + 1, n + 1, n + 2, None])
            for name in rekey_columns
        }
        values |= dict(customer_id=n, equipment_id=n, store_id=n)
        values["new_price"] = rng.choice([None, Decimal(rng.randrange(9))])
        requests.append(
            (rng.choice([*by_hand.REQUEST_TARGET_TABLES, "set_price"]), values)
        )
    source = source_of(
        change_requests=t.make_change_requests(*requests) * 2,
        **make_isolated_stores(40),
    )
    expected, expected_tables = by_hand.apply_changes_sequentially(source)

    assert (
        collect_sorted_rows(apply_change_requests(spark, source, output.path))
        == expected
    )

    snapshot = output.latest()
    assert len({row[1] for row in expected if row[2] == "applied"}) == 10
    for name, rows in expected_tables.items():
        assert to_multiset(snapshot.read(name).collect()) == to_multiset(rows), name
    payments = collect_sorted_rows(snapshot.read("payments"), "rental_id", "amount")
    assert payments == sorted(
        (rental["rental_id"], 50) for rental in expected_tables["rentals"]
    )
    assert snapshot.read("quarantine").count() == sum(
        row[2] != "applied" for row in expected
    )


def test_hot_keys_do_not_create_large_components(spark, source_of, monkeypatch):
    rekeys = [dict(rental_id=0, new_rental_id=-n) for n in range(1, 300)]
    rekeys += [dict(rental_id=n, new_rental_id=5) for n in range(10, 3000, 10)]
    requests = t.make_change_requests(*(("REKEY_RENTAL", rekey) for rekey in rekeys))
    source = source_of(change_requests=requests, **make_isolated_stores(300))
    original_replay = queue._replay
    max_component_sizes = []

    def spy_replay(df):
        max_component_sizes.append(
            df.groupBy("component").count().agg(F.max("count")).first()[0]
        )
        return original_replay(df)

    monkeypatch.setattr(queue, "_replay", spy_replay)

    assert (
        collect_sorted_rows(apply_change_requests(spark, source))
        == by_hand.apply_changes_sequentially(source)[0]
    )
    assert max_component_sizes[0] <= 4


def test_child_tables_are_not_rescanned_for_every_step(spark, source_of, written_plans):
    requests = t.make_change_requests(
        ("REKEY_RENTAL", dict(rental_id=0, new_rental_id=5))
    )
    source = source_of(change_requests=requests, **make_isolated_stores(3))
    session = spark.newSession()

    apply_change_requests(session, source)

    plans = "".join(written_plans[session])
    # One scan per foreign key and one for the next version. Billing also scans rental_lines.
    expected = {"rental_log": 2, "ratings": 3, "rental_lines": 4}
    assert {
        name: plans.count(f"{source}/{name}.parquet") for name in expected
    } == expected


def test_restrict_and_cascade_apply_to_duplicate_rows_and_null_keys(spark, source_of):
    cases = [
        ("REKEY_RENTAL", dict(rental_id=1, new_rental_id=7), "taken", 0),
        ("REKEY_RENTAL", dict(rental_id=1, new_rental_id=5), "applied", 8),
        ("DELETE_LINE", dict(rental_id=5, equipment_id=1), "applied", 0),
        ("DELETE_LINE", dict(rental_id=5), "not_found", 0),
        ("REKEY_RENTAL", dict(rental_id=5, new_rental_id=6), "applied", 6),
        ("DELETE_RENTAL", dict(rental_id=3), "blocked", 0),
        ("DELETE_RENTAL", {}, "not_found", 0),
        ("REKEY_EMPLOYEE", dict(employee_id=1, new_employee_id=2), "applied", 7),
        ("DELETE_RENTAL", dict(rental_id=2), "applied", 2),
        ("REKEY_EMPLOYEE", dict(employee_id=2, new_employee_id=3), "applied", 5),
        (None, dict(rental_id=3), "invalid", 0),
    ]
    line_keys = [(1, 1), (1, 1), (1, 2), (1, None), (3, None), (None, 1)]
    source = source_of(
        change_requests=t.make_change_requests(*(case[:2] for case in cases)) * 2,
        employees=[t.make_employee(1), t.make_employee(None)],
        equipment=[t.item(1)],
        rentals=[t.rental(rental_id) for rental_id in (1, 2, 2, 3, None)],
        rental_lines=[t.line(*key) for key in line_keys],
        ratings=[t.rating(1, 3), t.rating(1, 3), t.rating(None, 3, None)],
        rental_log=[t.make_event(1, rental_id) for rental_id in (1, 1, 2, 2, 7, None)],
    )

    assert collect_sorted_rows(apply_change_requests(spark, source)) == [
        (change_id, change_type, status, cascaded_count)
        for change_id, (change_type, _, status, cascaded_count) in enumerate(cases, 1)
    ]
