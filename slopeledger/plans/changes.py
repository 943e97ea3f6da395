"""Apply requested updates, deletes and key changes.

Each job publishes a new version of every table it changes, including ``payments`` if the source
has that table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, zeroifnull

from slopeledger.functions.rules import is_accepted
from slopeledger.operators import billing
from slopeledger.operators.cascades import (
    delete_cascade,
    validate_key_changes,
    get_referencing_foreign_keys,
    update_key_cascade,
)
from slopeledger.operators.changes import delete_by_key, update_by_key
from slopeledger.operators.grouping import (
    last_per_key,
    filter_by_keys,
    union_all,
    with_exists_flag,
)
from slopeledger.schema import RENTAL_LINES, TABLES
from slopeledger.sources.database import Database, Source, open_database
from slopeledger.sources.incoming import DELETE_TARGET_TABLES, read_change_requests
from slopeledger.sources.outputs import publishing
from slopeledger.sources.scratch import materialize

DELETION_REPORT_COLUMNS = ("table_name", "target_id", "status", "blocking_rows")

# Table -> column that, together with the rental id, identifies a row in the rental rekey report.
SECONDARY_ID_COLUMNS = {
    "rentals": "customer_id",
    "rental_lines": "equipment_id",
    "ratings": "employee_id",
    "rental_log": "log_id",
    "payments": "payment_id",
}

# Change type in ``rekey_requests`` -> (parent table whose key changes, child table that references
# it, column that identifies a child row in the report).
REKEY_TARGETS = {
    "REKEY_EQUIPMENT": ("equipment", "rental_lines", "rental_id"),
    "REKEY_CUSTOMER": ("renters", "rentals", "rental_id"),
    "REKEY_STORE": ("shops", "employees", "employee_id"),
}


def assign_store_managers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Set each store's manager from its latest request; a null value clears ``manager_id``."""
    db = open_database(spark, source)
    requests = read_change_requests(
        db, "SET_MANAGER", "change_id", "store_id", "employee_id"
    )
    managers = last_per_key(requests, ["store_id"], "change_id").select(
        "store_id", col("employee_id").alias("manager_id")
    )
    shops = update_by_key(db["shops"], managers, ["store_id"], flag="updated")
    with publishing(spark, output_dir) as out:
        out.write("shops", shops.drop("updated"))
    return shops


def _get_remaining_lines(db: Database) -> DataFrame:
    keys_to_delete = read_change_requests(
        db, "DELETE_LINE", *RENTAL_LINES.key
    ).distinct()
    return delete_by_key(db["rental_lines"], keys_to_delete, RENTAL_LINES.key)


def delete_rental_lines(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested lines and return the rest. Nothing is restocked, billed or logged."""
    with publishing(spark, output_dir) as out:
        return out.write(
            "rental_lines", _get_remaining_lines(open_database(spark, source))
        )


def _with_row_counts(parent_df: DataFrame, key: str, **tables: DataFrame) -> DataFrame:
    """Add one column per entry in ``tables`` with the count of its rows that match on ``key``."""
    tagged = union_all(
        df.select(key, lit(name).alias("table")) for name, df in tables.items()
    )
    counts = tagged.groupBy(key).agg(
        *(count_if(col("table") == name).alias(name) for name in tables)
    )
    return parent_df.join(counts, key, "left").fillna(0, list(tables))


def delete_rentals_cascade(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested rentals with their log rows and payments, and report on each.

    Requested lines are deleted first. A rental that still has lines or ratings is ``blocked``,
    which does not prevent the other deletes.
    """
    db = open_database(spark, source)
    with publishing(spark, output_dir) as out:
        lines = out.write("rental_lines", _get_remaining_lines(db))
        db_before = db.with_tables(rental_lines=lines, payments=billing.payments(db))
        keys_to_delete = read_change_requests(db, "DELETE_RENTAL", "rental_id")
        db_after, results = delete_cascade(db_before, "rentals", keys_to_delete)
        out.write_all(
            **{name: db_after[name] for name in ("rentals", "rental_log", "payments")}
        )

    deleted = results.filter(col("status") == "allowed")
    return _with_row_counts(
        results.select("rental_id", "status").replace("allowed", "deleted", "status"),
        "rental_id",
        log_rows_deleted=db_before["rental_log"].join(
            deleted, "rental_id", "left_semi"
        ),
        payments_deleted=db_before["payments"].join(deleted, "rental_id", "left_semi"),
    )


def delete_unused_records(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested customers, items, employees and stores that no row references.

    Each target is reported as ``deleted``, ``not_found``, or ``blocked`` with a blocking row count.
    Employees are deleted before stores, so one run can delete a store and its remaining staff.
    """
    db = open_database(spark, source)
    table_names, reports = [], []
    for change_type in (
        "DELETE_CUSTOMER",
        "DELETE_EQUIPMENT",
        "DELETE_EMPLOYEE",
        "DELETE_STORE",
    ):
        table = TABLES[DELETE_TARGET_TABLES[change_type]]
        db, results = delete_cascade(
            db, table.name, read_change_requests(db, change_type, *table.key)
        )
        table_names.append(table.name)
        reports.append(
            results.select(lit(table.name), "*").toDF(*DELETION_REPORT_COLUMNS)
        )
    with publishing(spark, output_dir) as out:
        out.write_all(**{name: db[name] for name in table_names})
    return union_all(reports).replace("allowed", "deleted", "status")


def erase_customers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested customers and all dependent rows, and return row counts per customer.

    Stock is unchanged. The source and earlier versions are not modified, so they retain the
    customers' data until they are purged.
    """
    db = open_database(spark, source)
    requested_ids = read_change_requests(
        db, "DELETE_CUSTOMER", "customer_id"
    ).distinct()
    erased_ids = materialize(
        requested_ids.join(db["renters"], "customer_id", "left_semi")
    )
    rentals = materialize(
        db["rentals"]
        .join(erased_ids, "customer_id", "left_semi")
        .select("rental_id", "customer_id")
    )

    rental_tables = [
        "rentals",
        *(fk.child for fk in get_referencing_foreign_keys(db, "rentals")),
    ]
    with publishing(spark, output_dir) as out:
        out.write_all(
            renters=delete_by_key(db["renters"], erased_ids, ["customer_id"]),
            **{
                name: delete_by_key(db[name], rentals, ["rental_id"])
                for name in rental_tables
            },
        )

    # Pre-aggregate per rental to reduce the data before joining it to customer ids.
    per_rental = _with_row_counts(
        rentals.withColumn("rentals_deleted", lit(1)),
        "rental_id",
        lines_deleted=filter_by_keys(db["rental_lines"], rentals, "rental_id"),
        ratings_deleted=filter_by_keys(db["ratings"], rentals, "rental_id"),
        log_rows_deleted=filter_by_keys(db["rental_log"], rentals, "rental_id"),
    )
    count_columns = per_rental.drop(*rentals.columns).columns
    per_customer = union_all([erased_ids, per_rental]).groupBy("customer_id")
    return per_customer.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    )


def _rekey(
    db: Database, table: str, change_type: str, output_dir: str | None
) -> DataFrame:
    """Apply the latest request per id, publish the tables, and return the accepted id mapping."""
    (key,) = TABLES[table].key
    requests = read_change_requests(db, change_type, "change_id", key, f"new_{key}")
    latest_requests = last_per_key(
        requests.toDF("change_id", "old_id", "new_id"), ["old_id"], "change_id"
    )
    with publishing(requests.sparkSession, output_dir) as out:
        results = out.write(
            "verdicts", validate_key_changes(db, table, latest_requests)
        )
        id_mapping = results.filter(is_accepted()).select("old_id", "new_id")
        updated_db = update_key_cascade(db, table, id_mapping)
        changed_tables = [
            table,
            *(fk.child for fk in get_referencing_foreign_keys(db, table)),
        ]
        out.write_all(
            quarantine=results.filter(~is_accepted()),
            **{name: updated_db[name] for name in changed_tables},
        )
    return id_mapping


def rekey_rentals_cascade(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Cascade the requested rental id changes to every table, and return each changed row.

    A request goes to ``quarantine`` if its new id is null, in use, or requested more than once.
    """
    db = open_database(spark, source)
    id_mapping = _rekey(db, "rentals", "REKEY_RENTAL", output_dir)
    rows = union_all(
        db[name].select(
            lit(name).alias("table_name"),
            col("rental_id").alias("old_rental_id"),
            col(secondary_id_column).alias("other_id"),
        )
        for name, secondary_id_column in SECONDARY_ID_COLUMNS.items()
        if name in db
    )
    changed_rows = rows.join(
        id_mapping.toDF("old_rental_id", "rental_id"), "old_rental_id"
    )
    return changed_rows.select(*rows.columns, "rental_id")


def rekey_employees_cascade(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Cascade the requested employee id changes to every table, and report on each employee.

    ``manager_id`` is not a foreign key, so changes do not cascade to it; ``manager_stale`` flags
    rows where it still holds a replaced id. Rejected requests go to ``quarantine``.
    """
    db = open_database(spark, source)
    id_mapping = _rekey(db, "employees", "REKEY_EMPLOYEE", output_dir).toDF(
        "employee_id", "new_id"
    )
    employees = _with_row_counts(
        db["employees"].join(id_mapping, "employee_id", "left"),
        "employee_id",
        rentals_moved=db["rentals"].join(id_mapping, "employee_id", "left_semi"),
        ratings_moved=db["ratings"].join(id_mapping, "employee_id", "left_semi"),
    )
    stale_ids = id_mapping.withColumnRenamed("employee_id", "manager_id")
    return with_exists_flag(
        employees, stale_ids, ["manager_id"], "manager_stale"
    ).select(
        col("employee_id").alias("old_employee_id"),
        coalesce("new_id", "employee_id").alias("employee_id"),
        "manager_id",
        "manager_stale",
        "rentals_moved",
        "ratings_moved",
    )


def rekey_equipment_cascade(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply the requested item, customer and store id changes, and return each changed row.

    Changes cascade to lines, rentals and employees. Only the latest request per id is used, and it
    goes to ``quarantine`` if its new id is null, in use, or requested more than once.
    """
    db = open_database(spark, source)

    def validate_requests(change_type: str, table: str) -> DataFrame:
        (key,) = TABLES[table].key
        requests = db["rekey_requests"].filter(col("change_type") == change_type)
        key_changes = requests.selectExpr(
            "change_type", "request_id", f"{key} old_id", f"new_{key} new_id"
        )
        return validate_key_changes(
            db, table, last_per_key(key_changes, ["old_id"], "request_id")
        )

    updated_tables, changed_rows = {}, []
    with publishing(spark, output_dir) as out:
        results = union_all(
            validate_requests(change_type, table)
            for change_type, (table, *_) in REKEY_TARGETS.items()
        )
        results = out.write("verdicts", results)
        for change_type, (table, child_table, child_id_column) in REKEY_TARGETS.items():
            (key,) = TABLES[table].key
            id_mapping = results.filter(
                is_accepted() & (col("change_type") == change_type)
            )
            updated_db = update_key_cascade(db, table, id_mapping)
            for name, id_column in ((table, key), (child_table, child_id_column)):
                updated_tables[name] = updated_db[name]
                rows = db[name].select(lit(name), id_column, key)
                rows = rows.toDF("table_name", "row_id", "old_id")
                changed_rows.append(
                    rows.join(id_mapping, "old_id").select(*rows.columns, "new_id")
                )
        out.write_all(quarantine=results.filter(~is_accepted()), **updated_tables)
    return union_all(changed_rows)
