"""Rental history: the audit log, return status and overdue rentals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, to_date, when

from slopeledger.functions.seasons import SECOND_SEASON
from slopeledger.operators import audit
from slopeledger.operators.grouping import filter_by_keys
from slopeledger.sources.database import Source, open_database
from slopeledger.sources.outputs import publishing
from slopeledger.sources.scratch import materialize


def audit_log(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the full log: manual entries, a RENTAL event per rental and a PAYMENT event per line.

    Every line replaces its rental's payment, so PAYMENT events do not map one-to-one to payments.
    """
    with publishing(spark, output_dir) as out:
        return out.write(
            "rental_log", audit.build_full_log(open_database(spark, source))
        )


def return_status(spark: SparkSession, source: Source) -> DataFrame:
    """Report each rental's return status and how many days late or early its earliest return was."""
    status = when(col("returned_at").isNull(), "OUT").otherwise("RETURNED")
    return audit.rentals_with_returns(open_database(spark, source)).select(
        "rental_id", "return_date", "returned_at", status.alias("status"), "days_late"
    )


def overdue_rentals(
    spark: SparkSession, source: Source, as_of: date = SECOND_SEASON.last_day
) -> DataFrame:
    """List rentals due before ``as_of`` and not returned by the end of that day.

    Each row includes the outstanding units and the customer's contact details.
    """
    db = open_database(spark, source)
    is_outstanding = col("returned_at").isNull() | (to_date("returned_at") > as_of)
    is_past_due = (col("start_date") < as_of) & (col("return_date") < as_of)
    overdue = materialize(
        audit.rentals_with_returns(db).filter(is_past_due & is_outstanding)
    )
    lines = filter_by_keys(db["rental_lines"], overdue, "rental_id")
    outstanding_units = lines.groupBy("rental_id").agg(
        F.sum("quantity").alias("units_out")
    )
    return (
        overdue.join(outstanding_units, "rental_id")
        .join(db["renters"], "customer_id", "left")
        .select(
            "rental_id",
            "customer_id",
            "email",
            "phone_number",
            datediff(lit(as_of), "return_date").alias("days_overdue"),
            "units_out",
        )
    )
