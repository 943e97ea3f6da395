"""Read the point-of-sale feed as a stream and publish derived tables exactly once."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from slopeledger.operators.grouping import last_per_key
from slopeledger.schema import DESK_FEED
from slopeledger.session import preferring
from slopeledger.sources import files
from slopeledger.sources.outputs import OutputFolder, Version
from slopeledger.sources.scratch import materialize, temporary_steps

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Return a stream of feed rows from the Parquet files that land under ``path``."""
    return spark.readStream.schema(DESK_FEED.schema).parquet(path)


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate on ``feed_id`` without a watermark, so even very late duplicates are dropped."""
    return feed.dropDuplicates(["feed_id"])


def deduplicate_returns(feed: DataFrame, *row_types: str) -> DataFrame:
    """Return the deduplicated RETURN rows plus the unchanged rows of ``row_types``.

    Rentals and lines need no deduplication state: a duplicate's key has already been admitted.
    """
    returns = deduplicate_feed(feed.filter(col("row_type") == "RETURN"))
    return returns.unionByName(feed.filter(col("row_type").isin(*row_types)))


def publish_micro_batches(
    stream: DataFrame,
    output: OutputFolder,
    process_batch: Callable[[DataFrame, Version], None],
    append_tables: Sequence[str] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query in which ``process_batch`` writes one ``output`` version per micro-batch.

    Spark replays a micro-batch if the query stopped before committing it to the checkpoint. An
    already published batch is skipped, and an unpublished one leaves nothing visible to readers.

    The ``append_tables``, which every version appends to, are compacted periodically.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_version = output.last_number()
        if last_version not in (batch_id, batch_id + 1):
            raise RuntimeError(
                f"the checkpoint in {output.path} does not match its versions"
            )
        with temporary_steps(output.spark):
            # Always consume the batch, even on replay, because that advances the query's state.
            # Read it back in the caller's session, where adaptive query execution is not disabled.
            materialized_df = materialize(batch_df, output.spark)
            if last_version == batch_id:
                with output.new_version() as version:
                    process_batch(materialized_df, version)
                    for table in append_tables:
                        output.merge(version, table, _compact_by_rental)

    with preferring(stream.sparkSession, ROCKSDB_STATE_CONF):
        return (
            stream.writeStream.foreachBatch(publish_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{output.path}/_checkpoint")
            .start()
        )


def _compact_by_rental(rows: DataFrame) -> DataFrame:
    """Keep the latest row per rental if versioned; otherwise sort all rows for range scans."""
    if "version" in rows.columns:
        return last_per_key(rows, ["rental_id"], "version")
    return rows.orderBy("rental_id")


def replay_feed(
    feed: DataFrame,
    output: OutputFolder,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    increments: int,
) -> None:
    """Replay a stored feed through a streaming job in ``feed_id`` order, waiting for each batch.

    ``start_query`` takes the stream and the output path. Rows already delivered to the same output
    are skipped, so calling this again resumes an interrupted run and picks up new feed rows.
    """
    spark = output.spark
    inbox = f"{output.path}/inbox"

    def process_available() -> None:
        query = start_query(read_feed(spark, f"{inbox}/*"), output.path)
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    delivered_batch_count = len(files.list_names(spark, inbox))
    if delivered_batch_count:
        process_available()
        delivered = spark.read.schema(DESK_FEED.schema).parquet(f"{inbox}/*")
        feed = feed.join(delivered.select("feed_id").distinct(), "feed_id", "left_anti")
    # The query is stopped while files move into the inbox, so it never reads a partial batch.
    for batch_number, folder in enumerate(
        _stage_feed(feed, output, increments), delivered_batch_count + 1
    ):
        files.move(spark, folder, f"{inbox}/{batch_number:06d}")
        process_available()


def _stage_feed(feed: DataFrame, output: OutputFolder, increments: int) -> list[str]:
    """Range-partition the feed by ``feed_id`` into similar-sized folders, returned in order."""
    quantiles = [index / increments for index in range(increments)]
    boundaries = feed.agg(percentile_approx("feed_id", quantiles)).first()[0]
    if boundaries is None:
        return []
    partition_index = sum(
        ((col("feed_id") > boundary).cast("int") for boundary in boundaries[1:]), lit(0)
    )
    staging_dir = f"{output.path}/_staging/{uuid.uuid4().hex}"
    feed.withColumn("part", partition_index).write.partitionBy("part").parquet(
        staging_dir
    )
    folders = (f"{staging_dir}/part={index}" for index in range(increments))
    return [folder for folder in folders if files.exists(output.spark, folder)]
