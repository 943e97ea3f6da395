"""Billed and paid amounts per rental, which later price changes and line deletes must not alter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from slopeledger.operators import billing
from slopeledger.operators.changes import append_rows, delete_by_key
from slopeledger.operators.ordering import next_id
from slopeledger.plans import changes, invoices, loads, prices
from slopeledger.plans.database import load_updated_tables
from slopeledger.schema import MONEY, PAYMENTS, TOTAL
from slopeledger.sources.database import (
    Database,
    Source,
    create_empty_df,
    open_database,
)
from slopeledger.sources.outputs import OutputFolder

POST_BILLING_STEPS = (
    prices.apply_price_changes,
    changes.delete_rental_lines,
    loads.load_manual_payments,
)


def rental_accounts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Persist bills, then reprice, delete lines and load manual payments, and return each account.

    Each step publishes its output and quarantine to a subdirectory, and the next step reads that
    output. Rentals already billed in the source or by an earlier run are not billed again.
    ``billed`` and the invoice's ``total_amount`` keep the original charge, ``paid`` includes the
    extra payments, and ``current_value`` is the cost of the remaining lines at current prices.
    """
    db = open_database(spark, source)
    output = OutputFolder(spark, output_dir)
    db = db.with_tables(
        payments=_publish_bills(db, OutputFolder(spark, f"{output.path}/bills"))
    )
    for step in POST_BILLING_STEPS:
        step_dir = f"{output.path}/{step.__name__}"
        step(spark, db, step_dir)
        db = load_updated_tables(spark, db, step_dir)
    with output.new_version() as out:
        changed_tables = db.keys() & {
            "payments",
            "equipment",
            "rental_lines",
            "rental_log",
        }
        db = db.with_tables(
            **out.write_all(**{name: db[name] for name in changed_tables})
        )

    payment_totals = (
        db["payments"]
        .groupBy("rental_id")
        .agg(
            F.sum(when(billing.is_bill(), col("amount"))).alias("billed"),
            count_if(~billing.is_bill()).alias("extra_payments"),
            F.sum("amount").alias("paid"),
        )
    )
    headers = invoices.invoice_header(spark, db).select("rental_id", "total_amount")
    return (
        billing.rentals_with_bills(db)
        .join(payment_totals, "rental_id", "left")
        .join(headers, "rental_id", "left")
        .select(
            "rental_id",
            col("billed").try_cast(MONEY).alias("billed"),
            zeroifnull("extra_payments").alias("extra_payments"),
            zeroifnull("paid").try_cast(TOTAL).alias("paid"),
            col("amount").try_cast("decimal(30,2)").alias("current_value"),
            "total_amount",
        )
    )


def _publish_bills(db: Database, folder: OutputFolder) -> DataFrame:
    """Publish the existing payments plus a new bill for each unbilled rental."""
    if "payments" in db:
        existing_payments = billing.payments(db)
    else:
        existing_payments = folder.current(
            "payments", create_empty_df(folder.spark, PAYMENTS.schema)
        )
    unbilled = delete_by_key(
        db["rentals"], existing_payments.filter(billing.is_bill()), ["rental_id"]
    )
    new_bills, rejected = billing.bill_rentals(
        db.with_tables(rentals=unbilled), next_id(existing_payments, "payment_id")
    )
    with folder.new_version() as out:
        return out.write_all(
            payments=append_rows(existing_payments, new_bills), quarantine=rejected
        )["payments"]
