"""Ingestion jobs for the point-of-sale (POS) feed: batch uploads, checkouts and returns."""

from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, zeroifnull

from slopeledger.functions.rules import ACCEPTED, first_matching_label, is_accepted
from slopeledger.functions.seasons import rental_start_timestamp
from slopeledger.operators import admission, audit, batches, stock
from slopeledger.operators.changes import apply_defaults
from slopeledger.operators.checkouts import (
    get_first_rental_feed_ids,
    validate_checkouts,
)
from slopeledger.operators.grouping import skew_join, union_all, with_exists_flag
from slopeledger.operators.ordering import assign_ids, next_id
from slopeledger.schema import PAYMENTS, RENTAL_LOG
from slopeledger.sources.database import (
    Database,
    Source,
    create_empty_df,
    open_database,
)
from slopeledger.sources.incoming import select_feed_rows, till_rows
from slopeledger.sources.outputs import OutputFolder, publishing
from slopeledger.sources.scratch import run_concurrently, materialize, temporary_steps

RECEIPT_SCHEMA = "batch_no int, status string, billed decimal(20,2), stock_after bigint"


def apply_batches(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply the weekly batches in order, each atomically, and return one receipt per batch.

    An accepted batch appends its rentals, lines and log events, replaces the payments of rentals
    with new lines, and updates stock. A rejected batch writes only its ``violations``. A batch's
    changes and its receipt are published together. A later run skips batches that have a receipt
    and continues with unused ids, whether or not those batches are still in its feed.
    Use ``database.load_updated_tables`` to read the resulting tables.

    All pending batches are simulated in one pass; only those after a rejection are retried.
    """
    db = open_database(spark, source)
    output = OutputFolder(spark, output_dir)
    empty_receipts = create_empty_df(spark, RECEIPT_SCHEMA)

    processed = [
        row.batch_no for row in output.accumulated("receipts", empty_receipts).collect()
    ]
    feed = db["desk_feed"].filter(~col("batch_no").isin(processed))
    pending = lookahead = sorted(
        row.batch_no for row in feed.select("batch_no").distinct().collect()
    )
    if pending:
        entries, first_ids = run_concurrently(
            spark,
            entries=lambda: batches.assign_entry_numbers(feed.distinct(), "batch_no"),
            first_ids=lambda: _get_next_ids(db, output),
        ).values()

    while pending:
        state = db.with_tables(
            rentals=output.accumulated("new_rentals", db["rentals"]),
            rental_lines=output.accumulated("new_rental_lines", db["rental_lines"]),
            equipment=output.current("equipment", db["equipment"]),
        )
        with temporary_steps(spark), output.new_version() as version:
            simulation = batches.BatchSimulation(
                state, entries.filter(col("batch_no").isin(lookahead))
            )
            statuses = _get_confirmed_statuses(lookahead, simulation.refusals())
            accepted = [
                batch_no for batch_no, status in statuses.items() if status == ACCEPTED
            ]
            violations = simulation.violations.filter(
                col("batch_no").isin(list(statuses))
            )
            version.write_all(
                receipts=_build_receipts(
                    statuses, simulation.totals(), state["equipment"]
                ),
                violations=violations.distinct(),
                **simulation.changes(accepted, first_ids),
            )
        pending = pending[len(statuses) :]
        # Cap the lookahead at twice the batches just confirmed, so repeated rejections stay linear.
        lookahead = pending[: 2 * len(statuses)]
    return output.accumulated("receipts", empty_receipts).orderBy("batch_no")


def _get_next_ids(db: Database, output: OutputFolder) -> batches.FirstIds:
    """Return the next log and payment ids not used by the source or by an earlier run."""
    source_ids = batches.FirstIds.after(db)
    if not output.last_number():
        return source_ids
    log = output.accumulated(
        "new_rental_log", create_empty_df(output.spark, RENTAL_LOG.schema)
    )
    payments = output.accumulated(
        "billed_payments", create_empty_df(output.spark, PAYMENTS.schema)
    )
    return batches.FirstIds(
        max(source_ids.log_id, next_id(log, "log_id")),
        max(source_ids.payment_id, next_id(payments, "payment_id")),
    )


def _get_confirmed_statuses(
    batch_nos: list[int], rejections: dict[int, str]
) -> dict[int, str]:
    """Return batch statuses up to and including the first rejection other than ``invalid``.

    Later batches were simulated on top of the rejected one, so their results are unreliable.
    """
    statuses = {}
    for batch_no in batch_nos:
        statuses[batch_no] = rejections.get(batch_no, ACCEPTED)
        if statuses[batch_no] not in (ACCEPTED, "invalid"):
            break
    return statuses


def _build_receipts(
    statuses: dict[int, str], totals: DataFrame, equipment: DataFrame
) -> DataFrame:
    totals_by_batch = {row.batch_no: row for row in totals.fillna(0).collect()}
    total_stock = equipment.agg(zeroifnull(F.sum("stock"))).first()[0]
    receipts = []
    for batch_no, status in statuses.items():
        billed = Decimal(0)
        if status == ACCEPTED and batch_no in totals_by_batch:
            billed = totals_by_batch[batch_no].billed
            total_stock += totals_by_batch[batch_no].delta
        receipts.append(
            dict(
                batch_no=batch_no, status=status, billed=billed, stock_after=total_stock
            )
        )
    return equipment.sparkSession.createDataFrame(
        pa.Table.from_pylist(receipts), RECEIPT_SCHEMA
    )


def checkout_rentals(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Accept or reject each new rental with its lines, and return its status and billed amount.

    Accepted checkouts are appended, billed, logged and deducted from stock. Each is checked
    against stock independently; use ``refuse_oversold_lines`` to check cumulative demand.
    Rejected checkouts and their lines are written to ``quarantine``.
    """
    db = open_database(spark, source)
    feed = materialize(
        db["desk_feed"].filter(col("row_type").isin("RENTAL", "LINE")).distinct()
    )
    lines = feed.filter(col("row_type") == "LINE")

    def get_feed_rows(checkouts: DataFrame) -> DataFrame:
        first_status = checkouts.groupBy("rental_id").agg(
            min_by("status", "feed_id").alias("status")
        )
        headers = feed.join(checkouts.select("feed_id", "status", "amount"), "feed_id")
        return union_all([headers, skew_join(lines, first_status, "rental_id")])

    with publishing(spark, output_dir) as version:
        results = version.write("verdicts", validate_checkouts(db, feed))
        accepted = batches.assign_entry_numbers(
            get_feed_rows(results.filter(is_accepted()))
        )
        rentals = accepted.filter(col("row_type") == "RENTAL")
        first_ids = batches.FirstIds.after(db)
        payments = (
            rentals.filter(col("amount").isNotNull())
            .withColumn("payment_id", col("entry_no") + first_ids.payment_id)
            .withColumn("payment_date", rental_start_timestamp())
        )
        version.write_all(
            **batches.build_rows_to_append(accepted, rentals, first_ids.log_id),
            billed_payments=apply_defaults(payments, PAYMENTS),
            equipment=stock.stock_after_rentals(
                db["equipment"], select_feed_rows(accepted, "LINE")
            ),
            quarantine=get_feed_rows(results.filter(~is_accepted())).drop("amount"),
        )
    return results


def record_returns(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Log POS returns, restock their lines, and report each one's status and restocked units.

    A return restocks the lines its rental had when the return arrived. Returns have no age limit
    and never change a payment. A second return for the same rental restocks it again. Rejected
    returns are written to ``quarantine``.
    """
    db = open_database(spark, source)
    feed = db["desk_feed"]
    returns = till_rows(db, "RETURN")

    flagged = with_exists_flag(returns, db["rentals"], ["rental_id"], "stored")
    rental_exists = col("stored") | (col("announced") < col("feed_id")).eqNullSafe(True)
    status = first_matching_label(
        {
            "missing": col("time_stamp").isNull(),
            "orphan": col("rental_id").isNotNull() & ~rental_exists,
        }
    )
    validated = materialize(
        skew_join(flagged, get_first_rental_feed_ids(feed), "rental_id", "left").select(
            *returns.columns, status.alias("status")
        )
    )
    accepted = validated.filter(is_accepted())

    lines = union_all(
        [db["rental_lines"], admission.extract_new_lines(feed, db["rental_lines"])]
    )
    valid_lines = lines.join(db["equipment"], "equipment_id", "left_semi")
    per_return, per_line = stock.match_returns(valid_lines, accepted)
    results = validated.join(per_return, "feed_id", "left").select(
        "feed_id",
        "rental_id",
        "status",
        zeroifnull("units_back").alias("units_restocked"),
    )
    events = audit.build_return_events(accepted, "feed_id")
    events_with_ids = assign_ids(events, ["feed_id"], "log_id", audit.next_log_id(db))

    with publishing(spark, output_dir) as version:
        written = version.write_all(
            verdicts=results,
            new_rental_log=apply_defaults(events_with_ids, RENTAL_LOG),
            equipment=stock.restock_equipment(db["equipment"], per_line),
            quarantine=validated.filter(~is_accepted()),
        )
    return written["verdicts"]
