"""Streaming job that counts checkouts and returns per store and day."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from slopeledger.operators.grouping import union_all
from slopeledger.operators.staffing import with_store_id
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

ACTIVITY_SCHEMA = "store_id bigint, day date, checkouts bigint, return_count bigint"


def start(db: Database, feed: DataFrame, output_dir: str) -> StreamingQuery:
    """Start a query that publishes a full ``activity`` snapshot after each micro-batch.

    The feed must be in ``feed_id`` order.
    """
    output = OutputFolder(feed.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, version: Version) -> None:
        arrivals = ExistingRentalState(db, output, batch_df).admit_and_match(
            version, select_well_formed_rows(batch_df, "RETURN")
        )
        checkouts = _to_activity_rows(arrivals.rentals, "start_date", "checkouts")
        returns = _to_activity_rows(arrivals.matched, "time_stamp", "return_count")
        new_activity = with_store_id(union_all([checkouts, returns]), db)
        activity = (
            union_all([read(output.spark, output_dir), new_activity])
            .groupBy("store_id", "day")
            .agg(
                *(
                    zeroifnull(F.sum(name)).alias(name)
                    for name in ("checkouts", "return_count")
                )
            )
        )
        version.write_all(activity=activity, waiting=arrivals.waiting)

    rentals_and_returns = deduplicate_returns(feed, "RENTAL")
    return publish_micro_batches(
        rentals_and_returns, output, process_batch, ["admitted_rentals"]
    )


def _to_activity_rows(df: DataFrame, event_time_col: str, count_col: str) -> DataFrame:
    return df.select(
        "employee_id", to_date(event_time_col).alias("day"), lit(1).alias(count_col)
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest published counts per store and day."""
    return OutputFolder(spark, output_dir).current(
        "activity", create_empty_df(spark, ACTIVITY_SCHEMA)
    )


def stream_store_activity(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Count each store's checkouts and returns by event date, including late-arriving rows.

    A return is attributed to the store that issued the rental, once that rental has arrived.
    """
    db = open_database(spark, source)
    output = OutputFolder(spark, output_dir)
    replay_feed(db["desk_feed"], output, partial(start, db), increments)
    return read(spark, output.path)
