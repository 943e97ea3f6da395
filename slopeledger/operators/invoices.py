"""Invoice header and detail views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
)

from slopeledger.functions.money import format_euros
from slopeledger.functions.seasons import agreed_days
from slopeledger.operators.billing import (
    billed_rentals,
    join_lines_with_equipment,
    line_daily_rate,
)
from slopeledger.schema import TOTAL
from slopeledger.sources.database import Database

LINE_COLUMNS = (
    "equipment_id",
    "category",
    "brand",
    "size",
    "quantity",
    "price_per_day",
)


def _select_invoice_headers(rentals: DataFrame, *extra_columns: Column) -> DataFrame:
    return rentals.select(
        "rental_id",
        concat("first_name", lit(" "), "last_name").alias("customer_name"),
        col("email").alias("customer_email"),
        col("phone_number").alias("customer_phone"),
        "start_date",
        "return_date",
        format_euros(col("amount")).alias("total_amount"),
        *extra_columns,
    )


def _total_price(daily_rate: Column) -> Column:
    """Return the line total, or null above 18 digits so one overflow cannot fail other invoices."""
    return (daily_rate * agreed_days()).try_cast(TOTAL)


def invoice_header(db: Database) -> DataFrame:
    """Return each billed rental's customer, dates and formatted total, excluding extra payments."""
    return _select_invoice_headers(
        billed_rentals(db).join(db["renters"], "customer_id")
    )


def invoice_details(db: Database) -> DataFrame:
    """Return each rental line with its item, priced for the agreed days at the current price."""
    lines = join_lines_with_equipment(db).join(db["rentals"], "rental_id")
    return lines.select(
        "rental_id", *LINE_COLUMNS, _total_price(line_daily_rate()).alias("total_price")
    )


def build_invoice_documents(db: Database) -> DataFrame:
    """Return ``invoice_header`` rows with their ``invoice_details`` nested in ``invoice_lines``."""
    # Repartition first, because partial aggregation of collect_list does not reduce shuffle size.
    lines_by_rental = (
        join_lines_with_equipment(db).repartition("rental_id").groupBy("rental_id")
    )
    aggregated_lines = lines_by_rental.agg(
        sort_array(collect_list(struct(*LINE_COLUMNS))).alias("lines"),
        F.sum(line_daily_rate()).alias("daily_rate"),
    )

    def with_total_price(line: Column) -> Column:
        return line.withField(
            "total_price", _total_price(line.quantity * line.price_per_day)
        )

    if "payments" in db:
        rentals = billed_rentals(db).join(db["renters"], "customer_id")
        billed_df = rentals.join(aggregated_lines, "rental_id", "left")
    else:
        # Compute the amount from the aggregated lines to avoid scanning them a second time.
        rentals = (
            db["rentals"]
            .join(db["renters"], "customer_id")
            .join(aggregated_lines, "rental_id")
        )
        billed_df = rentals.withColumn("amount", col("daily_rate") * agreed_days())
    lines = coalesce(transform("lines", with_total_price), array())
    return _select_invoice_headers(billed_df, lines.alias("invoice_lines"))


def register_views(db: Database) -> None:
    """Register ``invoice_header`` and ``invoice_details`` as temporary views."""
    invoice_header(db).createOrReplaceTempView("invoice_header")
    invoice_details(db).createOrReplaceTempView("invoice_details")


def lookup_invoice(view: DataFrame, rental_id: int | None) -> DataFrame:
    """Filter an invoice view to one rental. The predicate is pushed down to the underlying scans."""
    return view.filter(col("rental_id") == lit(rental_id).cast("long"))
