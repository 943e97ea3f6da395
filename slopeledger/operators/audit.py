"""Build and query audit log events for rentals, payments and returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from slopeledger.functions.seasons import rental_start_timestamp
from slopeledger.operators.changes import append_rows
from slopeledger.operators.grouping import union_all
from slopeledger.operators.ordering import assign_ids, next_id
from slopeledger.sources.database import Database


def _build_events(
    df: DataFrame, event_type: str, event_time: Column, extra_cols: tuple[str, ...]
) -> DataFrame:
    return df.select(
        *extra_cols,
        "rental_id",
        lit(event_type).alias("event_type"),
        event_time.alias("time_stamp")
    )


def build_rental_events(new_rentals: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one RENTAL event per rental, at the start of its first day, keeping ``extra_cols``."""
    return _build_events(new_rentals, "RENTAL", rental_start_timestamp(), extra_cols)


def build_payment_events(payment_inserts: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one PAYMENT event per inserted payment, at its ``payment_date``."""
    return _build_events(payment_inserts, "PAYMENT", col("payment_date"), extra_cols)


def build_line_payment_events(
    new_lines: DataFrame, rentals: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build one PAYMENT event per line of an existing rental, since every line replaces the payment."""
    payment_dates_df = rentals.select(
        "rental_id", rental_start_timestamp().alias("payment_date")
    )
    return build_payment_events(
        new_lines.join(payment_dates_df, "rental_id"), *extra_cols
    )


def build_return_events(returns: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one RETURN event per return, at its ``time_stamp``."""
    return _build_events(returns, "RETURN", col("time_stamp"), extra_cols)


def next_log_id(db: Database) -> int:
    """Return the next available ``log_id``."""
    return next_id(db["rental_log"], "log_id") if "rental_log" in db else 1


def build_full_log(db: Database) -> DataFrame:
    """Append the events triggered by all rentals and lines to the manually maintained log.

    New ids are assigned in rental order, with each RENTAL event before its PAYMENT events.
    """
    rentals, lines = db["rentals"], db["rental_lines"]
    events_df = union_all(
        [
            build_rental_events(rentals),
            build_line_payment_events(lines, rentals, "equipment_id"),
        ]
    )
    numbered_df = assign_ids(
        events_df, ["rental_id", "equipment_id"], "log_id", next_log_id(db)
    )
    return append_rows(db["rental_log"], numbered_df)


def filter_return_events(log: DataFrame) -> DataFrame:
    """Filter the log to RETURN events with a non-null ``rental_id``."""
    return log.filter((col("event_type") == "RETURN") & col("rental_id").isNotNull())


def aggregate_returns_per_rental(log: DataFrame) -> DataFrame:
    """Aggregate returns by ``rental_id`` into ``return_count`` and the earliest ``returned_at``."""
    returns_by_rental = filter_return_events(log).groupBy("rental_id")
    return returns_by_rental.agg(
        count("*").alias("return_count"), F.min("time_stamp").alias("returned_at")
    )


def rentals_with_returns(db: Database) -> DataFrame:
    """Add ``return_count``, ``returned_at`` and ``days_late`` to every rental; null if not returned."""
    rentals = db["rentals"].join(
        aggregate_returns_per_rental(db["rental_log"]), "rental_id", "left"
    )
    return rentals.withColumn("days_late", datediff("returned_at", "return_date"))
