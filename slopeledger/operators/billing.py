"""Rental billing and payment derivation.

A rental's bill is the daily price of all its lines times the agreed days. There is no minimum
charge, late fee or refund, and a rental with no line for known equipment has no bill.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from slopeledger.functions.money import is_within_money_limit
from slopeledger.functions.seasons import agreed_days, rental_start_timestamp
from slopeledger.operators.changes import append_rows, apply_defaults, upsert_by_key
from slopeledger.operators.grouping import filter_by_keys
from slopeledger.operators.ordering import assign_ids, next_id
from slopeledger.schema import BILL, EXTRA, PAYMENTS, TOTAL
from slopeledger.sources.database import Database


class BillingResult(NamedTuple):
    """Payment rows, and the bills rejected for exceeding the money limit (``refused``)."""

    payments: DataFrame
    refused: DataFrame


def is_bill() -> Column:
    """Return whether a payment is its rental's bill rather than an extra payment."""
    return ~col("kind").eqNullSafe(EXTRA)


def line_daily_rate() -> Column:
    """Return the daily cost of a rental line."""
    return col("quantity") * col("price_per_day")


def join_lines_with_equipment(db: Database) -> DataFrame:
    """Join rental lines to their equipment, dropping lines whose equipment is unknown."""
    return db["rental_lines"].join(db["equipment"], "equipment_id")


def compute_daily_rates(db: Database) -> DataFrame:
    """Aggregate billable lines into ``line_count`` and total ``daily_rate`` per ``rental_id``."""
    per_rental = join_lines_with_equipment(db).groupBy("rental_id")
    return per_rental.agg(
        count("*").alias("line_count"), F.sum(line_daily_rate()).alias("daily_rate")
    )


def rentals_with_bills(db: Database) -> DataFrame:
    """Return every rental with its ``daily_rate`` and ``amount``, both null if it has no bill."""
    rentals = db["rentals"].join(compute_daily_rates(db), "rental_id", "left")
    return rentals.withColumn("amount", col("daily_rate") * agreed_days())


def bills(db: Database) -> DataFrame:
    """Return the rentals that have a bill, with its ``amount`` and ``payment_date``."""
    billed = rentals_with_bills(db).filter(col("line_count").isNotNull())
    return billed.withColumn("payment_date", rental_start_timestamp())


def compute_customer_spending(db: Database) -> DataFrame:
    """Compute ``billed_rentals``, total ``spend`` and ``last_start`` per billed ``customer_id``."""
    per_customer = bills(db).groupBy("customer_id")
    return per_customer.agg(
        count("*").alias("billed_rentals"),
        F.sum("amount").cast(TOTAL).alias("spend"),
        F.max("start_date").alias("last_start"),
    )


def filter_to_rentals(db: Database, keys_df: DataFrame) -> Database:
    """Filter ``rentals`` and ``rental_lines`` to the rental ids present in ``keys_df``."""
    table_names = ("rentals", "rental_lines")
    return db.with_tables(
        **{name: filter_by_keys(db[name], keys_df, "rental_id") for name in table_names}
    )


def bills_to_payments(bills_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Convert bills to payment rows, assigning ids in ``rental_id`` order."""
    payment_rows = bills_df.select("rental_id", "payment_date", "amount")
    return apply_defaults(
        assign_ids(payment_rows, ["rental_id"], "payment_id", first_id), PAYMENTS
    )


def bill_rentals(db: Database, first_id: int = 1) -> BillingResult:
    """Bill all rentals in ``db`` from scratch. Rejected bills leave no gaps in the payment ids."""
    billed = bills(db).select("rental_id", "payment_date", "amount")
    flagged = billed.withColumn("refused", ~is_within_money_limit(col("amount")))
    numbered = assign_ids(flagged, ["refused", "rental_id"], "payment_id", first_id)
    accepted = numbered.filter("NOT refused")
    rejected = numbered.filter("refused")
    return BillingResult(
        apply_defaults(accepted, PAYMENTS), rejected.select(billed.columns)
    )


def payments(db: Database) -> DataFrame:
    """Return the payments table, deriving it from current prices if ``db`` has none."""
    return (
        apply_defaults(db["payments"], PAYMENTS)
        if "payments" in db
        else bills_to_payments(bills(db))
    )


def next_payment_id(db: Database) -> int:
    """Return an id above every id in ``payments(db)``, without computing any bills."""
    return (
        next_id(db["payments"], "payment_id")
        if "payments" in db
        else db["rentals"].count() + 1
    )


def billed_rentals(db: Database) -> DataFrame:
    """Return each rental billed in ``payments(db)``, with its ``payment_date`` and ``amount``."""
    if "payments" not in db:
        return bills(db).select(*db["rentals"].columns, "payment_date", "amount")
    per_rental = payments(db).filter(is_bill()).groupBy("rental_id")
    billed = per_rental.agg(
        F.min("payment_date").alias("payment_date"), F.sum("amount").alias("amount")
    )
    return db["rentals"].join(billed, "rental_id")


def paid_rentals(db: Database) -> DataFrame:
    """Return one row per payment: its rental's columns, ``payment_date``, ``amount``, ``kind``."""
    if "payments" not in db:
        return billed_rentals(db).withColumn("kind", lit(BILL))
    return db["rentals"].join(payments(db).drop("payment_id"), "rental_id")


def upsert_bills(existing_payments: DataFrame, new_bills: DataFrame) -> DataFrame:
    """Upsert ``new_bills`` into the payments by ``rental_id``, preserving extra payments."""
    return append_rows(
        upsert_by_key(existing_payments.filter(is_bill()), new_bills, ["rental_id"]),
        existing_payments.filter(~is_bill()),
    )


def derive_payments(db: Database, new_lines: DataFrame) -> BillingResult:
    """Return the payments table after billing ``new_lines``, which must already be in ``db``.

    Each rental with a new line is rebilled over all its lines at current prices. Other rentals
    keep their existing bill, even if prices have since changed, as does any rental whose new bill
    is rejected.
    """
    new_bills, rejected = bill_rentals(
        filter_to_rentals(db, new_lines), next_payment_id(db)
    )
    return BillingResult(upsert_bills(payments(db), new_bills), rejected)
