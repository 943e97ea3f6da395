"""Streaming job that routes each feed row to its target table or to quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from slopeledger.functions.rules import first_matching_label
from slopeledger.schema import DESK_FEED, TEXT
from slopeledger.session import preferring
from slopeledger.sources import files
from slopeledger.sources.database import Source, create_empty_df, open_database
from slopeledger.sources.incoming import FEED_TARGET_TABLES, is_well_formed
from slopeledger.sources.outputs import OutputFolder
from slopeledger.streaming.feed import ROCKSDB_STATE_CONF, deduplicate_feed, replay_feed


def start(feed: DataFrame, output_dir: str) -> StreamingQuery:
    """Start a query that appends each deduplicated row to its ``destination``.

    Rows may arrive in any order. The destinations are partitions of a single file sink, so they
    are committed together.
    """
    routes = {
        table: is_well_formed(row_type)
        for row_type, table in FEED_TARGET_TABLES.items()
    }
    routed = deduplicate_feed(feed).withColumn(
        "destination", first_matching_label(routes, "quarantine")
    )
    with preferring(feed.sparkSession, ROCKSDB_STATE_CONF):
        return (
            routed.writeStream.format("parquet")
            .partitionBy("destination")
            .option("checkpointLocation", f"{output_dir}/_checkpoint")
            .start(f"{output_dir}/routed")
        )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the rows ingested so far. Filtering on ``destination`` prunes partitions."""
    schema = DESK_FEED.schema.add("destination", TEXT)
    path = f"{output_dir}/routed"
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def stream_feed_intake(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Route the feed to its three tables or quarantine, and count rows per upload and destination.

    A row is quarantined if it is incomplete, out of range or of an unknown type. Primary and
    foreign keys are not validated.
    """
    output = OutputFolder(spark, output_dir)
    replay_feed(open_database(spark, source)["desk_feed"], output, start, increments)
    return (
        read(spark, output.path)
        .groupBy("batch_no", "destination")
        .agg(
            count("*").alias("row_count"),
            F.min("feed_id").alias("first_feed_id"),
            F.max("feed_id").alias("last_feed_id"),
        )
    )
