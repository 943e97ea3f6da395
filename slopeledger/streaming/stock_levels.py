"""Streaming job that maintains stock levels."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from slopeledger.operators import admission, stock
from slopeledger.operators.grouping import union_all
from slopeledger.sources.database import Database, Source, open_database
from slopeledger.sources.incoming import select_well_formed_rows
from slopeledger.sources.outputs import OutputFolder, Version
from slopeledger.sources.scratch import materialize
from slopeledger.streaming.arrivals import ExistingRentalState
from slopeledger.streaming.feed import (
    publish_micro_batches,
    replay_feed,
    deduplicate_returns,
)


def start(db: Database, feed: DataFrame, output_dir: str) -> StreamingQuery:
    """Start a query that publishes a full ``stock_levels`` snapshot after each micro-batch.

    The feed must be in ``feed_id`` order.
    """
    output = OutputFolder(feed.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, version: Version) -> None:
        existing_lines = materialize(ExistingRentalState(db, output, batch_df).lines())
        new_lines = version.write(
            "admitted_lines", admission.extract_new_lines(batch_df, existing_lines)
        )
        _, returned = stock.match_returns(
            union_all([existing_lines, new_lines]),
            select_well_formed_rows(batch_df, "RETURN"),
        )
        checked_out = new_lines.select(
            "equipment_id", col("quantity").alias("units_out")
        )
        movement_totals = (
            union_all([read(db, output_dir), checked_out, returned])
            .groupBy("equipment_id")
            .agg(
                F.sum("units_out").alias("units_out"),
                F.sum("units_back").alias("units_back"),
            )
        )
        levels = stock.stock_balance(db["equipment"], movement_totals)
        version.write("stock_levels", levels.select(*movement_totals.columns, "stock"))

    movements = deduplicate_returns(feed, "LINE")
    return publish_micro_batches(movements, output, process_batch, ["admitted_lines"])


def read(db: Database, output_dir: str) -> DataFrame:
    """Return the latest published units out, units returned and stock level for each item."""
    equipment = db["equipment"]
    zero = lit(0).cast("long")
    initial_levels = equipment.select(
        "equipment_id", zero.alias("units_out"), zero.alias("units_back"), "stock"
    )
    return OutputFolder(equipment.sparkSession, output_dir).current(
        "stock_levels", initial_levels
    )


def stream_stock_levels(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Update each item's stock level as rental lines and returns arrive.

    A return restocks only the lines its rental had at that point. A line that exceeds the
    available stock is not rejected and results in a negative level.
    """
    db = open_database(spark, source)
    output = OutputFolder(spark, output_dir)
    replay_feed(db["desk_feed"], output, partial(start, db), increments)
    return read(db, output.path)
