"""Streaming job that maintains the current payment for each rental."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from slopeledger.operators import admission, billing
from slopeledger.operators.changes import append_rows
from slopeledger.operators.grouping import last_per_key
from slopeledger.schema import MONEY
from slopeledger.sources.database import (
    Database,
    Source,
    create_empty_df,
    open_database,
)
from slopeledger.sources.outputs import OutputFolder, Version
from slopeledger.sources.scratch import materialize_all
from slopeledger.streaming.arrivals import ExistingRentalState
from slopeledger.streaming.feed import publish_micro_batches, replay_feed

# A null amount is a tombstone: it deletes the payment of a rental whose total overflows the column.
PAYMENT_UPDATE_SCHEMA = (
    "rental_id bigint, payment_date timestamp_ntz, line_count bigint, amount decimal(10,2),"
    " version int"
)


def start(db: Database, feed: DataFrame, output_dir: str) -> StreamingQuery:
    """Start a query that publishes ``payment_updates`` for the rentals each micro-batch affects.

    The feed must be in ``feed_id`` order. A line that arrives before its rental is billed once the
    rental arrives.
    """
    output = OutputFolder(feed.sparkSession, output_dir)
    db = db.with_tables(
        rental_lines=db["rental_lines"].withColumn("streamed", lit(False))
    )

    def process_batch(batch_df: DataFrame, version: Version) -> None:
        state = ExistingRentalState(db, output, batch_df)
        existing = materialize_all(rentals=state.rentals(), lines=state.lines())
        new_lines = admission.extract_new_lines(batch_df, existing["lines"])
        admitted = version.write_all(
            admitted_rentals=admission.new_rentals(batch_df, existing["rentals"]),
            admitted_lines=new_lines.withColumn("streamed", lit(True)),
        )
        affected_db = db.with_tables(
            rentals=append_rows(existing["rentals"], admitted["admitted_rentals"]),
            rental_lines=append_rows(existing["lines"], admitted["admitted_lines"]),
        )
        streamed_rental_ids = (
            billing.join_lines_with_equipment(affected_db)
            .filter("streamed")
            .select("rental_id")
            .distinct()
        )
        updates = (
            billing.bills(affected_db)
            .join(streamed_rental_ids, "rental_id", "left_semi")
            .select(
                "rental_id",
                "payment_date",
                "line_count",
                col("amount").try_cast(MONEY).alias("amount"),
                lit(version.number).alias("version"),
            )
        )
        version.write("payment_updates", updates)

    # No deduplication state is needed: a redelivered row's key has already been admitted.
    billable = feed.filter(col("row_type").isin("RENTAL", "LINE"))
    append_tables = ["admitted_rentals", "admitted_lines", "payment_updates"]
    return publish_micro_batches(billable, output, process_batch, append_tables)


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current payment for each rental with at least one streamed line."""
    output = OutputFolder(spark, output_dir)
    updates = output.accumulated(
        "payment_updates", create_empty_df(spark, PAYMENT_UPDATE_SCHEMA)
    )
    latest = last_per_key(updates, ["rental_id"], "version")
    return latest.filter(col("amount").isNotNull()).drop("version")


def stream_payments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Maintain one payment per rental, recomputed over all its lines as new lines arrive."""
    db = open_database(spark, source)
    output = OutputFolder(spark, output_dir)
    replay_feed(db["desk_feed"], output, partial(start, db), increments)
    return read(spark, output.path)
