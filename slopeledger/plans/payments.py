"""Rental billing, incremental rebilling and price drift detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

from slopeledger.functions.seasons import agreed_days
from slopeledger.operators import admission, billing, pricing
from slopeledger.operators.changes import append_rows, apply_defaults
from slopeledger.operators.grouping import skew_join, union_all
from slopeledger.schema import MONEY, RENTAL_LINES, TOTAL
from slopeledger.sources.database import Source, open_database
from slopeledger.sources.outputs import publishing
from slopeledger.sources.scratch import materialize


def derive_payments(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish one payment per billed rental. Bills that overflow a payment go to ``quarantine``."""
    payments, rejected = billing.bill_rentals(open_database(spark, source))
    with publishing(spark, output_dir) as out:
        written = out.write_all(payments=payments, quarantine=rejected)
    return written["payments"].select(
        "rental_id", "payment_id", "payment_date", col("amount").cast(MONEY)
    )


def rebill_touched_rentals(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Rebill existing rentals that have new lines in the desk feed, at the newly requested prices.

    Publishes the new prices and lines, ``payments_before`` and ``payments``, and returns each
    rental's old and new amounts. All other rentals keep their payment, including its ID. A bill
    that overflows the payment amount leaves payments unchanged and goes to ``quarantine`` along
    with its new lines.
    """
    db = open_database(spark, source)
    new_lines = materialize(
        admission.extract_new_lines(db["desk_feed"], db["rental_lines"], "received_at")
        .join(db["equipment"], "equipment_id", "left_semi")
        .join(db["rentals"], "rental_id", "left_semi")
    )
    old_payments, *prior_rejects = (
        [billing.payments(db)] if "payments" in db else billing.bill_rentals(db)
    )
    with publishing(spark, output_dir) as out:
        written = out.write_all(
            payments_before=old_payments,
            equipment=pricing.repriced(db["equipment"], pricing.get_price_changes(db)),
        )
        updated_db = db.with_tables(
            payments=written["payments_before"],
            equipment=written["equipment"],
            rental_lines=append_rows(db["rental_lines"], new_lines),
        )
        new_payments, rejected = billing.derive_payments(updated_db, new_lines)
        billed_lines = new_lines.join(rejected, "rental_id", "left_anti")
        written |= out.write_all(
            payments=new_payments,
            new_rental_lines=apply_defaults(
                billed_lines, RENTAL_LINES, now=col("received_at")
            ),
            quarantine=union_all(
                [rejected.join(new_lines, "rental_id"), *prior_rejects]
            ),
        )

    def select_bills(table: str, amount_col: str, id_col: str) -> DataFrame:
        bills = (
            written[table]
            .filter(billing.is_bill())
            .select("rental_id", "amount", "payment_id")
        )
        return bills.toDF("rental_id", amount_col, id_col)

    history = [
        select_bills("payments_before", "old_amount", "old_id"),
        select_bills("payments", "amount", "new_id"),
        written["quarantine"].select("rental_id", lit(True).alias("refused")),
    ]
    return (
        union_all(history)
        .groupBy("rental_id")
        .agg(
            *(
                F.sum(name).try_cast(MONEY).alias(name)
                for name in ("old_amount", "amount")
            ),
            (~F.max("new_id").eqNullSafe(F.max("old_id"))).alias("rebilled"),
            (count("refused") > 0).alias("refused"),
        )
    )


def payment_price_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return rentals whose payment no longer equals the sum of their invoice lines.

    A payment uses the prices in effect when the rental's last line was entered, whereas
    invoice lines always show current prices.
    """
    db = open_database(spark, source)
    changes = pricing.get_price_changes(db)
    latest_prices = changes.groupBy("equipment_id").agg(
        F.max("requested_at").alias("last_changed_at"),
        max_by("new_price", struct("requested_at", "change_id")).alias("last_price"),
    )
    equipment = db["equipment"].join(latest_prices, "equipment_id", "left")
    lines = skew_join(db["rental_lines"], equipment, "equipment_id")
    per_rental = lines.groupBy("rental_id").agg(
        F.max("entered_at").alias("billed_at"),
        F.sum(col("quantity") * coalesce("last_price", "price_per_day")).alias(
            "rate_now"
        ),
    )

    # Only lines whose item was repriced after billing need an as-of price lookup.
    repriced_lines = (
        skew_join(lines, per_rental, "rental_id")
        .filter(col("last_changed_at") > col("billed_at"))
        .select(
            *per_rental.columns,
            "equipment_id",
            "quantity",
            "price_per_day",
            "last_price",
        )
    )
    rate_delta = col("quantity") * (col("last_price") - col("price_then"))
    drifted = (
        pricing.with_price_as_of(repriced_lines, changes, "billed_at")
        .groupBy("rental_id")
        .agg(F.max("billed_at"), F.max("rate_now"), F.sum(rate_delta))
        .toDF(*per_rental.columns, "rate_rise")
        .join(db["rentals"], "rental_id")
    )
    invoiced = col("rate_now") * agreed_days()
    difference = col("rate_rise") * agreed_days()
    return drifted.filter(difference != 0).select(
        "rental_id",
        "billed_at",
        (invoiced - difference).cast(TOTAL).alias("paid"),
        invoiced.cast(TOTAL).alias("invoiced"),
        difference.cast(TOTAL).alias("difference"),
    )
