"""Stock movements from rental lines and returns. Stock is shared across all stores.

Each line decrements stock by its quantity. Each RETURN event restocks all lines of its rental, so
a duplicate return restocks twice. Null stock marks an untracked item and remains null.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, zeroifnull

from slopeledger.operators.audit import (
    filter_return_events,
    aggregate_returns_per_rental,
)
from slopeledger.operators.changes import increment_by_key
from slopeledger.operators.grouping import skew_join, union_all
from slopeledger.operators.ordering import RunningTotal, with_running_values
from slopeledger.sources.database import Database
from slopeledger.sources.scratch import materialize

# Rentals with at most this many returns use a direct join to their lines. Affects performance only.
MANY_RETURNS_THRESHOLD = 16


def aggregate_stock_movements(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Aggregate ``units_out`` from ``lines`` and ``units_back`` from ``log`` for each item."""
    lines_with_returns = skew_join(
        lines, aggregate_returns_per_rental(log), "rental_id", "left"
    )
    return lines_with_returns.groupBy("equipment_id").agg(
        F.sum("quantity").alias("units_out"),
        F.sum(col("quantity") * zeroifnull("return_count")).alias("units_back"),
    )


def stock_balance(equipment: DataFrame, movements: DataFrame) -> DataFrame:
    """Return each item with ``opening_stock``, ``units_out``, ``units_back`` and new ``stock``."""
    units_out = zeroifnull("units_out")
    units_back = zeroifnull("units_back")
    return equipment.join(movements, "equipment_id", "left").withColumns(
        {
            "opening_stock": col("stock"),
            "units_out": units_out,
            "units_back": units_back,
            "stock": col("stock") - units_out + units_back,
        }
    )


def stock_after_rentals(equipment: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the equipment table with the quantities in ``new_lines`` subtracted from stock."""
    deltas = new_lines.select("equipment_id", (-col("quantity")).alias("delta"))
    return increment_by_key(equipment, deltas, ["equipment_id"], "stock")


def restock_equipment(equipment: DataFrame, returned_units: DataFrame) -> DataFrame:
    """Return the equipment table with ``units_back`` from ``returned_units`` added to stock."""
    deltas = returned_units.select("equipment_id", col("units_back").alias("delta"))
    return increment_by_key(equipment, deltas, ["equipment_id"], "stock")


def stock_after_returns(db: Database, new_log: DataFrame) -> DataFrame:
    """Apply the RETURN events in ``new_log`` to the equipment table, ignoring other events."""
    return restock_equipment(
        db["equipment"], aggregate_stock_movements(db["rental_lines"], new_log)
    )


def match_returns(lines: DataFrame, returns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute restocked units by matching each return to the lines that precede it in the feed.

    Both inputs have a ``feed_id``, which is null for pre-existing lines. Returns two DataFrames of
    ``units_back``: one aggregated by the return's ``feed_id``, and one with unaggregated rows by
    ``equipment_id``.
    """
    returns = returns.select("feed_id", "rental_id").dropna()
    lines = lines.select("feed_id", "rental_id", "equipment_id", "quantity")
    return_counts = returns.groupBy("rental_id").agg(count("*").alias("returns_in_all"))
    hot_keys = return_counts.filter(col("returns_in_all") > MANY_RETURNS_THRESHOLD)
    if hot_keys.isEmpty():
        return _match_by_pairing(lines, returns)

    hot_keys = materialize(hot_keys)
    regular_matches = _match_by_pairing(
        lines, skew_join(returns, hot_keys, "rental_id", "left_anti")
    )
    hot_matches = _match_by_running_totals(
        skew_join(lines, hot_keys, "rental_id"),
        skew_join(returns, hot_keys, "rental_id", "left_semi"),
    )
    return regular_matches[0].unionByName(hot_matches[0]), regular_matches[
        1
    ].unionByName(hot_matches[1])


def _match_by_pairing(
    lines: DataFrame, returns: DataFrame
) -> tuple[DataFrame, DataFrame]:
    pairs = (
        lines.withColumnsRenamed({"feed_id": "line_id", "quantity": "units_back"})
        .join(returns, "rental_id")
        .filter("line_id IS NULL OR line_id < feed_id")
    )
    per_return = pairs.groupBy("feed_id").agg(F.sum("units_back").alias("units_back"))
    return per_return, pairs.select("equipment_id", "units_back")


def _match_by_running_totals(
    lines: DataFrame, returns: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Count units before each return and returns after each line, avoiding a many-to-many join."""
    history = with_running_values(
        union_all([lines, returns.withColumn("is_return", lit(1))]),
        "rental_id",
        ["feed_id", "equipment_id"],
        units_so_far=RunningTotal("quantity"),
        returns_so_far=RunningTotal("is_return"),
    )
    is_line = col("is_return").isNull()
    units_back = col("quantity") * (col("returns_in_all") - col("returns_so_far"))
    return (
        history.filter(~is_line).select(
            "feed_id", col("units_so_far").alias("units_back")
        ),
        history.filter(is_line).select("equipment_id", units_back.alias("units_back")),
    )


def build_stock_timeline(
    db: Database, opening_stock: DataFrame | None = None
) -> DataFrame:
    """Return each item's ``net_change`` and closing ``stock`` for every day with a stock movement.

    Lines decrement stock on the rental's start date and restock on the date of each RETURN event.
    Initial levels come from ``stock`` in ``opening_stock``, which defaults to the equipment table.
    """
    opening_stock = db["equipment"] if opening_stock is None else opening_stock
    rentals = db["rentals"]
    outbound = rentals.selectExpr("rental_id", "start_date AS day", "-1 AS times")
    inbound = (
        filter_return_events(db["rental_log"])
        .groupBy("rental_id", to_date("time_stamp").alias("day"))
        .agg(count("*").alias("times"))
        .join(rentals, "rental_id", "left_semi")
    )
    daily_changes = (
        skew_join(db["rental_lines"], outbound.unionByName(inbound), "rental_id")
        .groupBy("equipment_id", "day")
        .agg(F.sum(col("quantity") * col("times")).alias("net_change"))
    )
    # Window partitions stay small: one row per day, regardless of how often an item is rented.
    cumulative_change = F.sum("net_change").over(
        Window.partitionBy("equipment_id").orderBy("day")
    )
    return daily_changes.join(opening_stock, "equipment_id").select(
        "equipment_id",
        "day",
        "net_change",
        (col("stock") + cumulative_change).alias("stock"),
    )
