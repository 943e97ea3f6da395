"""Streaming job that maintains the audit log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from slopeledger.functions.seasons import rental_start_timestamp
from slopeledger.operators import admission, audit
from slopeledger.operators.grouping import union_all
from slopeledger.sources.database import (
    Database,
    Source,
    create_empty_df,
    open_database,
)
from slopeledger.sources.incoming import select_well_formed_rows
from slopeledger.sources.outputs import OutputFolder, Version
from slopeledger.streaming.arrivals import ExistingRentalState
from slopeledger.streaming.feed import (
    publish_micro_batches,
    replay_feed,
    deduplicate_returns,
)

EVENT_SCHEMA = (
    "feed_id bigint, rental_id bigint, event_type string, time_stamp timestamp_ntz"
)


def start(db: Database, feed: DataFrame, output_dir: str) -> StreamingQuery:
    """Start a query that appends to ``events`` per micro-batch. Requires ``feed_id`` order."""
    output = OutputFolder(feed.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, version: Version) -> None:
        state = ExistingRentalState(db, output, batch_df)
        new_lines = admission.extract_new_lines(batch_df, state.lines())
        lines = version.write("admitted_lines", new_lines).select(
            "feed_id", "rental_id"
        )
        returns = select_well_formed_rows(batch_df, "RETURN")
        has_rental_id = col("rental_id").isNotNull()
        child_rows = union_all([lines, returns.filter(has_rental_id)])
        arrivals = state.admit_and_match(version, child_rows)

        is_return = col("time_stamp").isNotNull()
        billed_lines = arrivals.matched.filter(~is_return).withColumn(
            "payment_date", rental_start_timestamp()
        )
        events = [
            audit.build_rental_events(arrivals.rentals, "feed_id"),
            audit.build_payment_events(billed_lines, "feed_id"),
            audit.build_return_events(arrivals.matched.filter(is_return), "feed_id"),
            audit.build_return_events(returns.filter(~has_rental_id), "feed_id"),
        ]
        version.write_all(events=union_all(events), waiting=arrivals.waiting)

    append_tables = ["admitted_rentals", "admitted_lines", "events"]
    return publish_micro_batches(
        deduplicate_returns(feed, "RENTAL", "LINE"),
        output,
        process_batch,
        append_tables,
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all events logged so far, each with the ``feed_id`` of its source row."""
    return OutputFolder(spark, output_dir).accumulated(
        "events", create_empty_df(spark, EVENT_SCHEMA)
    )


def stream_audit_log(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Log a RENTAL event per new rental, a PAYMENT per new line and a RETURN per return.

    A row that arrives before its rental is buffered until the rental arrives. The log is
    append-only.
    """
    db = open_database(spark, source)
    output = OutputFolder(spark, output_dir)
    replay_feed(db["desk_feed"], output, partial(start, db), increments)
    return read(spark, output.path)
