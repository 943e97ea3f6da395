"""Apply price changes and measure their effect on demand."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when, zeroifnull

from slopeledger.operators import pricing
from slopeledger.operators.grouping import filter_by_keys, union_all
from slopeledger.operators.ordering import (
    PreviousValue,
    RunningTotal,
    with_running_values,
)
from slopeledger.sources.database import Source, open_database
from slopeledger.sources.outputs import publishing


def apply_price_changes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update each item to its latest requested price and return the old and new prices.

    Requests with a null price go to ``quarantine``. Requests for unknown items are ignored.
    """
    db = open_database(spark, source)
    changes = pricing.get_price_changes(db)
    with publishing(spark, output_dir) as out:
        written = out.write_all(
            equipment=pricing.repriced(db["equipment"], changes),
            quarantine=pricing.get_price_requests(db).filter(col("new_price").isNull()),
        )
    return (
        db["equipment"]
        .select("equipment_id", col("price_per_day").alias("old_price"))
        .join(written["equipment"], "equipment_id")
        .join(changes.groupBy("equipment_id").count(), "equipment_id", "left")
        .withColumn("updates", zeroifnull("count"))
        .select("equipment_id", "old_price", "price_per_day", "updates")
    )


def price_change_effect(
    spark: SparkSession, source: Source, days: int = 28
) -> DataFrame:
    """Return the units of an item entered within ``days`` days before and after each price change.

    The item's running total of units is read at three boundaries per change: the start of the
    preceding window, the change itself, and the end of the following window. Each line is
    therefore processed once, however many windows it falls in.
    """
    db = open_database(spark, source)
    list_prices = db["equipment"].select("equipment_id", "price_per_day")
    changes = pricing.get_price_changes(db).join(list_prices, "equipment_id")

    boundaries = changes.withColumn("edge", explode(lit([-1, 0, 1]))).select(
        "equipment_id",
        "change_id",
        "edge",
        "price_per_day",
        (col("requested_at") + col("edge") * lit(timedelta(days=days))).alias("moment"),
        when(col("edge") == 0, col("new_price")).alias("new_price"),
    )
    lines = filter_by_keys(db["rental_lines"], changes, "equipment_id")
    # Boundary rows have a null rental_id, so they sort before lines with the same timestamp.
    timeline = with_running_values(
        union_all([boundaries, lines.withColumnRenamed("entered_at", "moment")]),
        "equipment_id",
        ["moment", "rental_id", "change_id"],
        units=RunningTotal("quantity"),
        earlier_price=PreviousValue("new_price"),
    )

    def value_at(boundary: int, value: Column) -> Column:
        return F.max(when(col("edge") == boundary, value))

    units = col("units")
    return (
        timeline.filter(col("change_id").isNotNull())
        .groupBy("change_id", "equipment_id")
        .agg(
            value_at(0, coalesce("earlier_price", "price_per_day")).alias("old_price"),
            value_at(0, col("new_price")).alias("new_price"),
            (value_at(0, units) - value_at(-1, units)).alias("units_before"),
            (value_at(1, units) - value_at(0, units)).alias("units_after"),
        )
    )
