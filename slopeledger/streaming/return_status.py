"""Streaming job that tracks the return status of new rentals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, min_by, to_date, when
from pyspark.sql.streaming import StreamingQuery

from slopeledger.functions.rules import first_matching_label
from slopeledger.operators.changes import upsert_by_key
from slopeledger.operators.grouping import last_per_key
from slopeledger.sources.database import (
    Database,
    Source,
    create_empty_df,
    open_database,
)
from slopeledger.sources.incoming import is_well_formed
from slopeledger.sources.outputs import OutputFolder, Version
from slopeledger.streaming.arrivals import ExistingRentalState
from slopeledger.streaming.feed import publish_micro_batches, replay_feed

RETURN_STATUS_SCHEMA = (
    "rental_id bigint, customer_id bigint, return_date date, returned_at timestamp_ntz,"
    " status string, days_late int, version int"
)


def start(db: Database, feed: DataFrame, output_dir: str) -> StreamingQuery:
    """Start a query that publishes ``statuses`` of open and newly closed rentals per micro-batch.

    The state is one row per rental and uses only min and max aggregates, so it is unaffected by
    duplicate or out-of-order rows.
    """
    spark = feed.sparkSession
    output = OutputFolder(spark, output_dir)
    rental_feed_id = when(is_well_formed("RENTAL"), col("feed_id"))
    # All other rows only advance the current date, and share one state row under a null key.
    state_key = when(is_well_formed("RENTAL", "RETURN"), col("rental_id"))
    rental_state = feed.groupBy(state_key.alias("rental_id")).agg(
        min_by("customer_id", rental_feed_id).alias("customer_id"),
        min_by("return_date", rental_feed_id).alias("return_date"),
        F.min(when(is_well_formed("RETURN"), col("time_stamp"))).alias("returned_at"),
        F.max(to_date("received_at")).alias("today"),
    )

    def process_batch(batch_df: DataFrame, version: Version) -> None:
        dates = batch_df.select("today")
        dates = dates.union(output.current("clock", dates.limit(0)))
        current_date_df = version.write(
            "clock", dates.agg(F.max("today").alias("today"))
        )

        received_rentals = batch_df.filter(col("return_date").isNotNull())
        stored_rentals = ExistingRentalState(
            db, output, received_rentals
        ).stored_rentals()
        previous_statuses = output.current(
            "statuses", create_empty_df(spark, RETURN_STATUS_SCHEMA)
        )
        rentals = upsert_by_key(
            previous_statuses.filter(col("returned_at").isNull()),
            received_rentals.join(stored_rentals, "rental_id", "left_anti"),
            ["rental_id"],
        )
        statuses = _with_status(rentals, current_date_df).withColumn(
            "version", lit(version.number)
        )
        version.write("statuses", statuses)

    return publish_micro_batches(
        rental_state, output, process_batch, ["statuses"], "update"
    )


def _with_status(rentals: DataFrame, current_date_df: DataFrame) -> DataFrame:
    today = current_date_df.scalar()
    is_overdue = col("return_date") < today
    status = first_matching_label(
        {"RETURNED": col("returned_at").isNotNull(), "OVERDUE": is_overdue}, "OUT"
    )
    end_date = coalesce(to_date("returned_at"), when(is_overdue, today))
    days_late = datediff(end_date, "return_date")
    return rentals.withColumns({"status": status, "days_late": days_late})


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current status of every rental received from the stream."""
    published = OutputFolder(spark, output_dir).accumulated(
        "statuses", create_empty_df(spark, RETURN_STATUS_SCHEMA)
    )
    return last_per_key(published, ["rental_id"], "version").drop("version")


def stream_return_status(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Track whether each new rental is out, overdue or returned, and by how many days it is late.

    The current date is the latest ``received_at`` date seen in the stream.
    """
    db = open_database(spark, source)
    output = OutputFolder(spark, output_dir)
    replay_feed(db["desk_feed"], output, partial(start, db), increments)
    return read(spark, output.path)
