"""Checkout validation: accept or reject each new rental together with its lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when, zeroifnull

from slopeledger.functions.money import is_within_money_limit
from slopeledger.functions.rules import ACCEPTED, any_null, first_matching_label
from slopeledger.functions.seasons import agreed_days
from slopeledger.operators import billing
from slopeledger.operators.grouping import skew_join, with_exists_flag
from slopeledger.schema import MONEY, UNSIGNED_INT_RANGE
from slopeledger.sources.database import Database
from slopeledger.sources.incoming import FEED_REQUIRED_COLUMNS, select_feed_rows


def get_first_rental_feed_ids(feed: DataFrame) -> DataFrame:
    """Return the ``feed_id`` of the first RENTAL row per ``rental_id``, as ``announced``."""
    return (
        select_feed_rows(feed, "RENTAL")
        .groupBy("rental_id")
        .agg(F.min("feed_id").alias("announced"))
    )


def validate_checkouts(db: Database, feed: DataFrame) -> DataFrame:
    """Validate each RENTAL row in ``feed`` together with its lines.

    Returns ``feed_id``, ``rental_id``, ``status``, ``line_count`` and ``amount`` per RENTAL row.
    ``feed`` must already be deduplicated. Each checkout is checked against stock independently.
    """
    per_item = (
        select_feed_rows(feed, "LINE")
        .groupBy("rental_id", "equipment_id")
        .agg(
            count("*").alias("line_count"),
            bool_or(any_null(FEED_REQUIRED_COLUMNS["LINE"])).alias("incomplete"),
            F.max("quantity").alias("quantity"),
        )
    )
    per_rental = (
        per_item.join(db["equipment"], "equipment_id", "left")
        .groupBy("rental_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum(billing.line_daily_rate()).alias("daily_rate"),
            bool_or("incomplete").alias("incomplete_line"),
            bool_or(col("line_count") > 1).alias("repeated_item"),
            bool_or(col("price_per_day").isNull()).alias("unknown_item"),
            bool_or(~col("quantity").between(*UNSIGNED_INT_RANGE)).alias(
                "out_of_range"
            ),
            bool_or(col("quantity") > col("stock")).alias("oversold"),
        )
    )
    summaries = get_first_rental_feed_ids(feed).join(per_rental, "rental_id", "left")

    checkouts = select_feed_rows(feed, "RENTAL")
    checkouts = with_exists_flag(
        checkouts, db["renters"], ["customer_id"], "known_customer"
    )
    checkouts = with_exists_flag(
        checkouts, db["employees"], ["employee_id"], "known_employee"
    )
    summaries = with_exists_flag(summaries, db["rentals"], ["rental_id"], "stored")
    amount = col("daily_rate") * agreed_days()
    is_duplicate_in_feed = col("announced") < col("feed_id")
    status = first_matching_label(
        {
            "missing": any_null(FEED_REQUIRED_COLUMNS["RENTAL"])
            | col("incomplete_line"),
            "duplicate": col("stored") | is_duplicate_in_feed | col("repeated_item"),
            "orphan": ~col("known_customer")
            | ~col("known_employee")
            | col("unknown_item"),
            "range": col("out_of_range") | ~is_within_money_limit(amount),
            "oversold": col("oversold"),
        }
    )
    return skew_join(checkouts, summaries, "rental_id", "left").select(
        "feed_id",
        "rental_id",
        status.alias("status"),
        zeroifnull("line_count").alias("line_count"),
        when(status == ACCEPTED, amount).cast(MONEY).alias("amount"),
    )
