"""Current and historical prices derived from change requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, max_by

from slopeledger.operators.changes import update_by_key
from slopeledger.operators.grouping import union_all
from slopeledger.operators.ordering import PreviousValue, with_running_values
from slopeledger.sources.database import Database
from slopeledger.sources.incoming import read_change_requests


def get_price_requests(db: Database) -> DataFrame:
    """Return the deduplicated ``SET_PRICE`` requests, including invalid ones."""
    columns = ("change_id", "requested_at", "equipment_id", "new_price")
    return read_change_requests(db, "SET_PRICE", *columns).distinct()


def get_price_changes(db: Database) -> DataFrame:
    """Return the price requests with no null fields, so each has both an item and a price."""
    return get_price_requests(db).dropna()


def repriced(equipment: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``equipment`` with each item's latest price change applied, by ``change_id``."""
    latest_prices = changes.groupBy("equipment_id").agg(
        max_by("new_price", "change_id").alias("price_per_day")
    )
    return update_by_key(equipment, latest_prices, ["equipment_id"])


def with_price_as_of(
    lines: DataFrame, changes: DataFrame, timestamp_col: str
) -> DataFrame:
    """Add ``price_then``, the item's price as of ``timestamp_col``.

    Uses the latest price requested at or before that time, falling back to ``price_per_day``. This
    as-of join unions lines and changes into one timeline per item to avoid a many-to-many join.
    """
    timeline = union_all(
        [
            changes.withColumnRenamed("requested_at", timestamp_col),
            lines.withColumn("_is_line", lit(True)),
        ]
    )
    order_by = [timestamp_col, "_is_line", "change_id", "rental_id"]
    priced_df = with_running_values(
        timeline, "equipment_id", order_by, requested=PreviousValue("new_price")
    )
    price = coalesce("requested", "price_per_day")
    return priced_df.filter("_is_line").select(
        *lines.columns, price.alias("price_then")
    )
