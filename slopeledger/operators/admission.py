"""Extract new records from the till feed: skip existing keys and keep the first valid row per key."""

from pyspark.sql import DataFrame

from slopeledger.operators.changes import delete_by_key
from slopeledger.operators.grouping import first_per_key
from slopeledger.schema import RENTAL_LINES, RENTALS
from slopeledger.sources.incoming import select_well_formed_rows


def new_rentals(feed: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rentals in ``feed`` whose key is not in ``existing_df``, with their ``feed_id``."""
    deduped_df = first_per_key(
        select_well_formed_rows(feed, "RENTAL"), RENTALS.key, "feed_id"
    )
    return delete_by_key(deduped_df, existing_df, RENTALS.key)


def extract_new_lines(
    feed: DataFrame, existing_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the lines in ``feed`` not yet in ``existing_df``, with ``feed_id`` and ``extra_cols``."""
    deduped_df = first_per_key(
        select_well_formed_rows(feed, "LINE", *extra_cols), RENTAL_LINES.key, "feed_id"
    )
    return delete_by_key(deduped_df, existing_df, RENTAL_LINES.key)
