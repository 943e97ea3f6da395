from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from slopeledger import open_database
from slopeledger.operators.cascades import (
    DuplicateKeyError,
    delete_cascade,
    update_key_cascade,
)
from slopeledger.operators.changes import append_rows, apply_defaults, upsert_by_key
from slopeledger.operators.integrity import check_foreign_keys
from slopeledger.plans import changes, prices
from slopeledger.plans.database import load_updated_tables
from slopeledger.schema import EMPLOYEES, PAYMENTS
from tests.support import tables as t
from tests.support.tables import NOON, collect_sorted_rows


@pytest.fixture
def stored():
    return dict(
        shops=[t.make_shop(1, manager_id=1), t.make_shop(2)],
        employees=[t.make_employee(1), t.make_employee(2, manager_id=1)],
        renters=[t.make_renter(1), t.make_renter(2)],
        equipment=[t.item(1)],
        rentals=[t.rental(1), t.rental(2), t.rental(3, customer_id=2, employee_id=2)],
        rental_lines=[t.line(1, 1), t.line(2, 1), t.line(3, 1)],
        ratings=[t.rating(2, 4)],
        rental_log=[t.make_event(1, 1), t.make_event(2, 2), t.make_event(3, None)],
        payments=[t.make_payment(n, n, "50.00") for n in (1, 2, 3)],
    )


@pytest.fixture
def run(spark, source_of, stored, output):
    """Provide a function that runs a job on change requests and returns the updated tables."""

    def run_job(job, *requests):
        source = source_of(change_requests=t.make_change_requests(*requests), **stored)
        job(spark, source, output.path)
        return load_updated_tables(spark, source, output.path)

    return run_job


def column(df, name: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, name)]


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    name_only_df = spark.sql("SELECT 'Sam' AS first_name")
    no_date_df = spark.sql("SELECT 1 AS rental_id, '2.50' AS amount")
    null_date_df = no_date_df.withColumn("payment_date", lit(None))
    now = lit(NOON.isoformat())

    assert collect_sorted_rows(apply_defaults(name_only_df, EMPLOYEES)) == [
        (0, "Sam", None, None, None)
    ]
    payments = collect_sorted_rows(apply_defaults(no_date_df, PAYMENTS, now))
    assert payments == [(None, 1, NOON, Decimal("2.50"), "BILL", None)]
    assert column(apply_defaults(null_date_df, PAYMENTS, now), "payment_date") == [None]
    assert column(apply_defaults(no_date_df, PAYMENTS), "payment_date") != [None]


def test_append_and_upsert_match_columns_by_name_and_cast_to_target_schema(spark):
    target_df = spark.sql(
        "SELECT id, DATE '2023-01-01' AS day, 'x' AS note FROM range(2)"
    )
    updates_df = spark.sql("SELECT '2024-02-29' AS day, 1 AS id, true AS unknown")
    new_row = (1, date(2024, 2, 29), None)

    assert append_rows(target_df, updates_df).dtypes == target_df.dtypes
    assert collect_sorted_rows(append_rows(target_df, updates_df)) == [
        *collect_sorted_rows(target_df),
        new_row,
    ]
    assert collect_sorted_rows(upsert_by_key(target_df, updates_df, ["id"])) == [
        collect_sorted_rows(target_df)[0],
        new_row,
    ]


def test_null_employee_id_clears_store_manager(run):
    updated_db = run(
        changes.assign_store_managers,
        ("SET_MANAGER", dict(store_id=1, employee_id=2)),
        ("SET_MANAGER", dict(store_id=1)),
        ("SET_MANAGER", dict(store_id=2, employee_id=99)),
    )

    assert collect_sorted_rows(updated_db["shops"]) == [
        (1, "Shop", None, 0),
        (2, "Shop", 99, 0),
    ]


def test_request_without_price_is_quarantined(run, output):
    updated_db = run(
        prices.apply_price_changes,
        ("SET_PRICE", dict(equipment_id=1, new_price=Decimal("7.25"))),
        ("SET_PRICE", dict(equipment_id=1)),
    )

    assert collect_sorted_rows(updated_db["equipment"]) == [
        tuple(t.item(1, "7.25").values())
    ]
    assert column(output.latest().read("quarantine"), "change_id") == [2]


def test_rental_delete_cascades_to_log_and_payments_unless_restricted(run):
    updated_db = run(
        changes.delete_rentals_cascade,
        *(("DELETE_RENTAL", dict(rental_id=n)) for n in (1, 2, 3)),
        *(("DELETE_LINE", dict(rental_id=n, equipment_id=1)) for n in (1, 2)),
    )

    assert (
        column(updated_db["rentals"], "rental_id")
        == column(updated_db["payments"], "rental_id")
        == [2, 3]
    )
    assert column(updated_db["rental_lines"], "rental_id") == [3]
    assert column(updated_db["rental_log"], "rental_id") == [None, 2]


def test_deletes_store_with_its_last_employee_but_keeps_referenced_records(run, stored):
    stored["employees"].append(t.make_employee(3, store_id=2))

    updated_db = run(
        changes.delete_unused_records,
        *(("DELETE_STORE", dict(store_id=n)) for n in (1, 2)),
        *(("DELETE_EMPLOYEE", dict(employee_id=n)) for n in (2, 3)),
        ("DELETE_EQUIPMENT", dict(equipment_id=1)),
    )

    assert (
        column(updated_db["shops"], "store_id")
        == column(updated_db["equipment"], "equipment_id")
        == [1]
    )
    assert column(updated_db["employees"], "employee_id") == [1, 2]


def test_customer_erasure_deletes_all_dependent_rows(run):
    updated_db = run(changes.erase_customers, ("DELETE_CUSTOMER", dict(customer_id=1)))

    assert column(updated_db["renters"], "customer_id") == [2]
    for table in ("rentals", "rental_lines", "payments"):
        assert column(updated_db[table], "rental_id") == [3]
    assert column(updated_db["rental_log"], "rental_id") == [None]
    assert updated_db["ratings"].isEmpty()


def test_rental_rekey_cascades_to_child_tables_without_chaining(run, output):
    updated_db = run(
        changes.rekey_rentals_cascade,
        ("REKEY_RENTAL", dict(rental_id=2, new_rental_id=20)),
        ("REKEY_RENTAL", dict(rental_id=1, new_rental_id=2)),
        ("REKEY_RENTAL", dict(rental_id=9, new_rental_id=20)),
    )

    for table in ("rentals", "rental_lines", "payments"):
        assert column(updated_db[table], "rental_id") == [1, 3, 20]
    assert column(updated_db["rental_log"], "rental_id") == [None, 1, 20]
    assert column(updated_db["ratings"], "rental_id") == [20]
    assert column(output.latest().read("quarantine"), "status") == [
        "not_found",
        "taken",
    ]


def test_employee_rekey_cascades_to_rentals_and_ratings_but_not_manager_id(run):
    updated_db = run(
        changes.rekey_employees_cascade,
        ("REKEY_EMPLOYEE", dict(employee_id=1, new_employee_id=7)),
    )

    assert collect_sorted_rows(
        updated_db["employees"], "employee_id", "manager_id"
    ) == [(2, 1), (7, None)]
    assert column(updated_db["rentals"], "employee_id") == [2, 7, 7]
    assert column(updated_db["ratings"], "employee_id") == [7]


def test_cascade_operators_support_stores_customers_and_equipment(
    spark, source_of, stored
):
    db = open_database(spark, source_of(**stored))
    for table in ("shops", "renters", "equipment"):
        db = update_key_cascade(
            db, table, spark.sql("SELECT 1L AS old_id, 5L AS new_id")
        )

    updated_db, status_df = delete_cascade(db, "shops", db["shops"])

    assert collect_sorted_rows(status_df) == [(2, "allowed", 0), (5, "blocked", 2)]
    assert column(updated_db["shops"], "store_id") == [5]
    assert check_foreign_keys(updated_db).isEmpty()


def test_rekey_to_existing_key_raises_duplicate_key_error(spark, source_of, stored):
    db = open_database(spark, source_of(**stored))

    with pytest.raises(DuplicateKeyError, match="rental_id 2"):
        update_key_cascade(
            db, "rentals", spark.sql("SELECT 1L AS old_id, 2L AS new_id")
        )


def test_equipment_customers_and_stores_are_rekeyed_independently(
    spark, source_of, stored, output
):
    rekeys = [
        dict(change_type="REKEY_EQUIPMENT", equipment_id=1, new_equipment_id=7),
        dict(change_type="REKEY_CUSTOMER", customer_id=1, new_customer_id=7),
        dict(change_type="REKEY_CUSTOMER", customer_id=2, new_customer_id=1),
        *(dict(change_type="REKEY_STORE", store_id=n, new_store_id=9) for n in (1, 2)),
    ]
    requests = [
        dict(request_id=n, requested_at=NOON, **rekey) for n, rekey in enumerate(rekeys)
    ]
    source = source_of(rekey_requests=requests, **stored)

    changes.rekey_equipment_cascade(spark, source, output.path)

    updated_db = load_updated_tables(spark, source, output.path)
    assert column(updated_db["rental_lines"], "equipment_id") == [7, 7, 7]
    assert column(updated_db["rentals"], "customer_id") == [2, 7, 7]
    assert column(output.latest().read("quarantine"), "status") == [
        *["contested"] * 2,
        "taken",
    ]
    assert check_foreign_keys(updated_db).isEmpty()
