"""Insert new rentals from the till feed into catalog tables for downstream SQL queries.

The catalog has no multi-table transactions, so each run first publishes all pending inserts,
including their ids, to a write-ahead journal next to the rentals table. If a run fails partway,
the next run completes that entry first. The journal also tracks which feed rows were processed.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when

from slopeledger.functions.rules import is_accepted
from slopeledger.functions.seasons import rental_start_timestamp
from slopeledger.operators import batches, billing, stock
from slopeledger.operators.changes import append_rows, apply_defaults, delete_by_key
from slopeledger.operators.checkouts import validate_checkouts
from slopeledger.operators.grouping import (
    filter_by_keys,
    skew_join,
    union_all,
    key_range_predicate,
)
from slopeledger.operators.ordering import assign_ids
from slopeledger.schema import DESK_FEED, PAYMENTS, STORED_TABLES, TABLES
from slopeledger.sources import catalog, files
from slopeledger.sources.database import (
    Database,
    Source,
    create_empty_df,
    open_database,
)
from slopeledger.sources.incoming import is_well_formed
from slopeledger.sources.outputs import OutputFolder, Version
from slopeledger.sources.scratch import run_concurrently, materialize, temporary_steps

# Validation result for each RENTAL row. Only accepted rows have a ``booked_id``.
CHECKOUTS_SCHEMA = "feed_id bigint, rental_id bigint, status string, booked_id bigint"

INSERTED_TABLES = ("rentals", "rental_lines", "rental_log", "payments")

BOOKED_RENTALS_SQL = """
    SELECT till_rental_id, rental_id, coalesce(line_count, 0) AS line_count, total_amount, log_rows
    FROM booked
    LEFT JOIN (SELECT rental_id, count(*) AS line_count FROM {database}.rental_lines
               WHERE rental_id >= :first_id GROUP BY rental_id) USING (rental_id)
    LEFT JOIN (SELECT rental_id, count(*) AS log_rows FROM {database}.rental_log
               WHERE rental_id >= :first_id GROUP BY rental_id) USING (rental_id)
    LEFT JOIN (SELECT rental_id, total_amount FROM {database}.invoice_header
               WHERE rental_id >= :first_id) USING (rental_id)
"""


def book_rentals(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Insert valid till checkouts into ``database`` with generated ids, and return the bookings.

    Each booking inserts its lines, bill, returns and log events, and updates stock. Missing tables
    are first initialized from the source; a new database is created if no name is given. Each till
    rental id is validated once. Of any later rows for that id, only returns are inserted. All rows
    not inserted go to ``quarantine``. The result is read back with SQL in a new session.
    """
    db = open_database(spark, source)
    output = OutputFolder(spark, output_dir)
    database = database or f"slopeledger_{uuid.uuid4().hex[:12]}"
    _initialize_database(db, database, OutputFolder(spark, f"{output.path}/tables"))
    journal = OutputFolder(
        spark, catalog.get_table_location(spark, f"{database}.rentals") + "-bookings"
    )
    if journal.last_number():
        _apply_journal_entry(journal.latest(), database, resumed=True)

    with temporary_steps(spark), output.new_version() as out:
        feed = materialize(_filter_not_inserted(db["desk_feed"].distinct(), journal))
        with journal.new_version() as entry:
            _prepare_journal_entry(
                catalog.open_catalog(spark, database), feed, journal, entry
            )
        _apply_journal_entry(entry, database)
        return out.write_all(
            bookings=_read_booked_rentals(spark.newSession(), database, journal.path),
            quarantine=_with_rejection_status(
                _filter_not_inserted(feed, journal), _read_checkouts(journal)
            ),
        )["bookings"]


def _initialize_database(db: Database, database: str, folder: OutputFolder) -> None:
    spark = folder.spark
    missing_tables = [
        t
        for t in STORED_TABLES
        if not spark.catalog.tableExists(f"{database}.{t.name}")
    ]
    if missing_tables:
        db = db.with_deferred(payments=partial(billing.payments, db))
        with temporary_steps(spark), folder.new_version() as out:

            def seed_table(name: str) -> None:
                rows = (
                    db[name]
                    if name in db
                    else create_empty_df(spark, TABLES[name].schema)
                )
                out.write(name, apply_defaults(rows, TABLES[name]))

            run_concurrently(
                spark,
                **{
                    table.name: partial(seed_table, table.name)
                    for table in missing_tables
                },
            )
        catalog.create_tables(
            spark, database, {t.name: out.table_path(t.name) for t in missing_tables}
        )
    catalog.create_views(spark, database)


def _read_checkouts(journal: OutputFolder) -> DataFrame:
    return journal.accumulated(
        "checkouts", create_empty_df(journal.spark, CHECKOUTS_SCHEMA)
    )


def _filter_not_inserted(feed: DataFrame, journal: OutputFolder) -> DataFrame:
    inserted = journal.accumulated(
        "till_rows", create_empty_df(journal.spark, "feed_id bigint")
    )
    return delete_by_key(feed, inserted, ["feed_id"])


def _prepare_journal_entry(
    tables: Database, feed: DataFrame, journal: OutputFolder, entry: Version
) -> None:
    """Write validation results for new checkouts, and the rows to insert for them and new returns."""
    previous_checkouts = _read_checkouts(journal)
    unvalidated = skew_join(
        feed,
        previous_checkouts.select("rental_id").distinct(),
        "rental_id",
        "left_anti",
    )
    # Exclude generated ids from validation: the tills don't know them and may send the same id.
    generated_ids = previous_checkouts.select(col("booked_id").alias("rental_id"))
    validation_db = tables.with_tables(
        rentals=delete_by_key(tables["rentals"], generated_ids, ["rental_id"])
    )
    results, first_rental_id, first_ids = run_concurrently(
        entry.spark,
        verdicts=lambda: materialize(
            validate_checkouts(validation_db, unvalidated.dropna(subset="rental_id"))
        ),
        first_rental_id=partial(batches.next_rental_id, tables),
        first_ids=partial(batches.FirstIds.after, tables),
    ).values()
    booked = assign_ids(
        results.filter(is_accepted()), ["feed_id"], "booked_id", first_rental_id
    )

    id_columns = ["rental_id", "booked_id"]
    newly_booked = booked.select(*id_columns, lit(True).alias("is_new"))
    all_booked = union_all(
        [newly_booked, previous_checkouts.select(*id_columns).dropna()]
    )
    child_rows = (
        feed.filter((col("row_type") == "LINE") | is_well_formed("RETURN"))
        .join(all_booked, "rental_id")
        .filter("is_new OR row_type = 'RETURN'")
    )
    accepted_dfs = [
        feed.join(booked.select("feed_id", "booked_id", "amount"), "feed_id"),
        child_rows.drop("is_new"),
    ]
    entries = batches.assign_entry_numbers(
        union_all(accepted_dfs).withColumn("rental_id", col("booked_id"))
    )
    rentals = entries.filter(col("row_type") == "RENTAL")
    new_rows = batches.build_rows_to_append(entries, rentals, first_ids.log_id)
    bills = rentals.dropna(subset="amount").withColumns(
        {
            "payment_id": col("entry_no") + first_ids.payment_id,
            "payment_date": rental_start_timestamp(),
        }
    )
    new_lines = new_rows["new_rental_lines"]
    # Existing lines are only needed for returns of earlier bookings, so prune the scan to those.
    late_returns = entries.filter(
        (col("row_type") == "RETURN") & (col("rental_id") < first_rental_id)
    )
    existing_lines = tables["rental_lines"].filter(
        key_range_predicate(late_returns, "rental_id")
    )
    db_after_rentals = tables.with_tables(
        equipment=stock.stock_after_rentals(tables["equipment"], new_lines),
        rental_lines=append_rows(
            filter_by_keys(existing_lines, late_returns, "rental_id"), new_lines
        ),
    )
    entry.write_all(
        **new_rows,
        new_payments=apply_defaults(bills, PAYMENTS),
        equipment=stock.stock_after_returns(
            db_after_rentals, new_rows["new_rental_log"]
        ),
        checkouts=union_all([booked, results.filter(~is_accepted())]),
        till_rows=entries.select("feed_id"),
    )


def _apply_journal_entry(entry: Version, database: str, resumed: bool = False) -> None:
    """Apply a journal entry unless already applied. If ``resumed``, skip rows already inserted."""
    spark = entry.spark
    marker_path = f"{entry.path}/_inserted"

    def insert(table: str) -> None:
        target = f"{database}.{table}"
        rows = entry.read(f"new_{table}")
        if resumed:
            existing_rows = catalog.scan_table(spark, target)
            rows = materialize(delete_by_key(rows, existing_rows, TABLES[table].key))
        catalog.insert_select(target, rows)

    if not files.exists(spark, marker_path):
        run_concurrently(
            spark, **{table: partial(insert, table) for table in INSERTED_TABLES}
        )
        catalog.set_table_location(
            spark, f"{database}.equipment", entry.table_path("equipment")
        )
        files.create_marker(spark, marker_path)


def _read_booked_rentals(
    session: SparkSession, database: str, journal_path: str
) -> DataFrame:
    booked = (
        _read_checkouts(OutputFolder(session, journal_path))
        .select("rental_id", "booked_id")
        .dropna()
    )
    booked.toDF("till_rental_id", "rental_id").createTempView("booked")
    (first_id,) = booked.agg(F.min("booked_id")).first()
    query = BOOKED_RENTALS_SQL.format(database=catalog.quote_namespace(database))
    return session.sql(query, {"first_id": first_id or 0})


def _with_rejection_status(rejected: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Add ``status``: the checkout's rejection reason, otherwise ``surplus`` or ``no_booking``."""
    first_status = checkouts.groupBy("rental_id").agg(
        min_by("status", "feed_id").alias("status")
    )
    status = when(is_accepted(), "surplus").otherwise(
        coalesce("status", lit("no_booking"))
    )
    joined = skew_join(rejected, first_status, "rental_id", "left")
    return joined.select(*DESK_FEED.columns, status.alias("status"))
