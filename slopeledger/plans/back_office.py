"""Process the full queue of change requests in order.

A request's outcome depends only on requests for its own table and for the tables that reference
it. Tables are therefore processed child-first: rentals with their lines, then employees, then
customers, items and stores. Each step uses earlier results to find when a blocking row is deleted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from slopeledger.operators import billing
from slopeledger.operators.cascades import (
    get_referencing_foreign_keys,
    update_key_cascade,
)
from slopeledger.operators.changes import delete_by_key, update_by_key
from slopeledger.operators.grouping import last_per_key, filter_by_keys, union_all
from slopeledger.operators.ordering import RunningTotal, with_running_values
from slopeledger.operators.queue import (
    APPLIED,
    holders,
    is_applied,
    validate_ordered_requests,
    validate_unordered_requests,
)
from slopeledger.schema import RENTAL_LINES, STORED_TABLES, TABLES
from slopeledger.sources.database import Database, Source, open_database
from slopeledger.sources.incoming import DELETE_TARGET_TABLES
from slopeledger.sources.outputs import publishing
from slopeledger.sources.scratch import materialize, materialize_all, temporary_steps

# Request type -> (target table, action, required column).
REQUEST_TYPES = {
    **{
        change_type: (table, "delete", None)
        for change_type, table in DELETE_TARGET_TABLES.items()
    },
    "DELETE_LINE": ("rentals", "delete_part", None),
    "REKEY_RENTAL": ("rentals", "rekey", "new_rental_id"),
    "REKEY_EMPLOYEE": ("employees", "rekey", "new_employee_id"),
    "SET_PRICE": ("equipment", "update", "new_price"),
    "SET_MANAGER": ("shops", "update", None),
}

# Table -> (column to update, request column that holds the new value).
UPDATE_COLUMNS = {
    "equipment": ("price_per_day", "new_price"),
    "shops": ("manager_id", "employee_id"),
}


def apply_change_requests(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply all updates, deletes and key changes in order, so each sees the effect of earlier ones.

    Returns each request's ``status`` and ``rows_cascaded``, the number of referencing rows it
    updated or deleted, excluding payments. Publishes all nine tables and writes rejected requests
    to ``quarantine``. Rentals are billed before the first request; requests never trigger billing,
    restocking or logging.
    """
    db = open_database(spark, source)
    with temporary_steps(spark), publishing(spark, output_dir) as out:
        db = db.with_tables(payments=billing.payments(db))
        requests = materialize(_with_queue_columns(db["change_requests"].distinct()))
        results, references_by_table = {}, {}

        def get_validation_inputs(table: str) -> tuple[DataFrame, DataFrame, DataFrame]:
            keys = db[table].select(*TABLES[table].key).toDF("id")
            return (
                requests.filter(col("table") == table),
                keys,
                _find_referencing_rows(db, table, results),
            )

        # Materialize the references to rentals and employees, since several steps reuse them.
        table_requests, keys, references = get_validation_inputs("rentals")
        keys, references_by_table["rentals"] = _materialize_requested_keys(
            table_requests, keys, references
        )
        results["rentals"] = validate_ordered_requests(
            table_requests, keys, references_by_table["rentals"]
        )
        table_requests, keys, references = get_validation_inputs("employees")
        references_by_table["employees"] = _materialize_reference_counts(references)
        results["employees"] = validate_ordered_requests(
            table_requests, keys, references_by_table["employees"]
        )
        unordered_results = {}
        for table in ("renters", "equipment", "shops"):
            table_requests, keys, references = get_validation_inputs(table)
            unordered_results[table] = validate_unordered_requests(
                table_requests, holders(keys, references)
            )
        results |= materialize_all(**unordered_results)

        invalid = requests.filter(isnull("table")).withColumn("status", lit("invalid"))
        all_results = union_all([*results.values(), invalid])
        report = all_results.join(
            _count_cascaded_rows(references_by_table, results), "change_id", "left"
        ).select(
            "change_id",
            "change_type",
            "status",
            zeroifnull("following").alias("rows_cascaded"),
        )
        rejected = all_results.filter(col("status") != APPLIED)
        updated_db = _apply_requests(db, results)
        return out.write_all(
            verdicts=report,
            quarantine=rejected.select(*db["change_requests"].columns, "status"),
            **{table.name: updated_db[table.name] for table in STORED_TABLES},
        )["verdicts"]


def _with_queue_columns(requests: DataFrame) -> DataFrame:
    """Add ``table`` and the columns required by ``operators.queue``; null for invalid requests."""

    def build_request_struct(
        table: str, action: str, required_column: str | None
    ) -> Column:
        target_id = col(*TABLES[table].key)
        new_id = lit(None).cast("long")
        effective_action = lit(action)
        if action == "rekey":
            # A rekey whose new id is null or unchanged is treated as a no-op update.
            new_id = col(required_column)
            effective_action = when(new_id != target_id, "rekey").otherwise("update")
        return struct(
            lit(table).alias("table"),
            effective_action.alias("action"),
            target_id.alias("id"),
            new_id.alias("new_id"),
            col("equipment_id").alias("part"),
            (isnotnull(required_column) if required_column else lit(True)).alias(
                "complete"
            ),
        )

    cases = (
        when(col("change_type") == change_type, build_request_struct(*spec))
        for change_type, spec in REQUEST_TYPES.items()
    )
    return requests.select("*", inline(array(coalesce(*cases))))


def _find_referencing_rows(
    db: Database, table: str, results: dict[str, DataFrame]
) -> DataFrame:
    """Return the stored rows that reference ``table``, with ``gone_at`` from ``results`` so far."""
    references = []
    for fk in get_referencing_foreign_keys(db, table):
        child_rows = db[fk.child]
        deleted_keys = _get_deleted_keys(fk.child, results)
        if deleted_keys is None:
            child_rows = child_rows.withColumn("gone_at", lit(None).cast("long"))
        else:
            child_rows = child_rows.join(
                deleted_keys, list(TABLES[fk.child].key), "left"
            )
        is_rental_line = (fk.child, table) == ("rental_lines", "rentals")
        references.append(
            child_rows.select(
                col(fk.column).alias("id"),
                lit(not fk.deleted_with_parent).alias("blocks"),
                (
                    col("equipment_id") if is_rental_line else lit(None).cast("long")
                ).alias("part"),
                "gone_at",
                lit(fk.child).alias("child"),
                lit(1).alias("row_count"),
            )
        )
    return union_all(references).dropna(subset="id")


def _materialize_requested_keys(
    requests: DataFrame, keys: DataFrame, references: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize keys and references for each request's ``id`` and ``new_id``; no others matter."""
    requested_ids = requests.select(explode(array("id", "new_id")).alias("id"))
    rows = materialize(
        filter_by_keys(union_all([keys, references]), requested_ids, "id")
    )
    return rows.filter(isnull("child")).select("id"), rows.filter(isnotnull("child"))


def _materialize_reference_counts(references: DataFrame) -> DataFrame:
    """Aggregate identical references into row counts and materialize them, ignoring ``part``."""
    grouped = references.groupBy("id", "blocks", "gone_at", "child")
    counts = materialize(grouped.agg(F.sum("row_count").alias("row_count")))
    return counts.withColumn("part", lit(None).cast("long"))


def _get_deleted_keys(table: str, results: dict[str, DataFrame]) -> DataFrame | None:
    """Return the original keys and ``gone_at`` of deleted rows, or None if not yet validated."""
    if table == "rental_lines" and "rentals" in results:
        deletes = results["rentals"].filter(is_applied("delete_part"))
        return deletes.select("origin", "part", "change_id").toDF(
            *RENTAL_LINES.key, "gone_at"
        )
    if table in results:
        deletes = results[table].filter(is_applied("delete"))
        return deletes.select("origin", "change_id").toDF(*TABLES[table].key, "gone_at")
    return None


def _count_cascaded_rows(
    references_by_table: dict[str, DataFrame], results: dict[str, DataFrame]
) -> DataFrame:
    """Count the referencing rows (``following``) at the time of each applied rekey or delete."""
    events = []
    for table, references in references_by_table.items():
        if table == "rentals":
            deleted_lines = _get_deleted_keys("rental_lines", results).toDF(
                "id", "part", "gone_at"
            )
            references = references.drop("gone_at").join(
                deleted_lines, ["id", "part"], "left"
            )
        applied = results[table].filter(is_applied("rekey") | is_applied("delete"))
        applied = applied.select(col("origin").alias("id"), "change_id")
        # A row is counted from before the first request until the request that deletes it, if any.
        count_deltas = (
            filter_by_keys(references.filter("child != 'payments'"), applied, "id")
            .selectExpr(
                "id",
                "stack(2, NULL, row_count, gone_at, -row_count) (change_id, change)",
            )
            .filter("change > 0 OR change_id IS NOT NULL")
            .groupBy("id", "change_id")
            .agg(F.sum("change").alias("change"))
        )
        target = struct(lit(table).alias("table"), "id")
        events.append(union_all([applied, count_deltas]).withColumn("target", target))
    running_counts = with_running_values(
        union_all(events), "target", ["change_id"], following=RunningTotal("change")
    )
    return running_counts.filter(isnull("change")).select("change_id", "following")


def _apply_requests(db: Database, results: dict[str, DataFrame]) -> Database:
    """Apply the accepted requests. Rows are matched by original id, so key changes come last."""
    updated_tables = {}
    for table in (*results, "rental_lines"):
        updated_tables[table] = delete_by_key(
            db[table], _get_deleted_keys(table, results), TABLES[table].key
        )
    for fk in get_referencing_foreign_keys(db, "rentals"):
        if fk.deleted_with_parent:
            deleted_rentals = _get_deleted_keys("rentals", results)
            updated_tables[fk.child] = delete_by_key(
                db[fk.child], deleted_rentals, [fk.column]
            )

    def get_latest_applied(table: str, action: str, value_column: str) -> DataFrame:
        applied = (
            results[table]
            .filter(is_applied(action))
            .select("origin", "change_id", value_column)
        )
        return last_per_key(applied, ["origin"], "change_id").drop("change_id")

    for table, (target_column, value_column) in UPDATE_COLUMNS.items():
        updates = get_latest_applied(table, "update", value_column).toDF(
            *TABLES[table].key, target_column
        )
        updated_tables[table] = update_by_key(
            updated_tables[table], updates, TABLES[table].key
        )
    db = db.with_tables(**updated_tables)
    for table in ("rentals", "employees"):
        id_mapping = materialize(
            get_latest_applied(table, "rekey", "new_id").toDF("old_id", "new_id")
        )
        db = update_key_cascade(db, table, id_mapping)
    return db
