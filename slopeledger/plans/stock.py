"""Current stock levels, stock history and stockouts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, max_by

from slopeledger.operators import admission, stock
from slopeledger.operators.integrity import check_predicate
from slopeledger.operators.serving import SLICE_ROWS, allocate_stock_in_order
from slopeledger.schema import EQUIPMENT
from slopeledger.sources.database import Source, open_database
from slopeledger.sources.incoming import select_well_formed_rows
from slopeledger.sources.outputs import publishing


def current_stock(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Compute each item's current stock from all rental lines and logged returns.

    Publishes the updated ``equipment`` table and lists items below zero in ``negative_stock``.
    """
    db = open_database(spark, source)
    movements = stock.aggregate_stock_movements(db["rental_lines"], db["rental_log"])
    with publishing(spark, output_dir) as out:
        balance = out.write(
            "stock_balance", stock.stock_balance(db["equipment"], movements)
        )
        out.write_all(
            equipment=balance.select(*EQUIPMENT.columns),
            negative_stock=check_predicate(balance, col("stock") >= 0),
        )
    return balance.select(
        "equipment_id", "opening_stock", "units_out", "units_back", "stock"
    )


def refuse_oversold_lines(
    spark: SparkSession, source: Source, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Process desk feed lines and returns in arrival order, rejecting lines that exceed stock.

    Rejected lines are not retried, but a later, smaller line for the same item may be accepted.
    Each task processes at most roughly ``slice_rows`` stock movements per item.
    """
    db = open_database(spark, source)
    feed = db["desk_feed"]
    existing_lines = db["rental_lines"]
    returns = select_well_formed_rows(feed, "RETURN").distinct()
    new_lines = admission.extract_new_lines(feed, existing_lines)
    return allocate_stock_in_order(
        new_lines, returns, existing_lines, db["equipment"], slice_rows
    )


def stock_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's end-of-day stock for every day with a stock movement."""
    return stock.build_stock_timeline(open_database(spark, source))


def stockout_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the out-of-stock periods of tracked items; ``back_on`` is null for ongoing periods."""
    timeline = stock.build_stock_timeline(open_database(spark, source))
    item_window = Window.partitionBy("equipment_id").orderBy("day")
    # Gaps and islands: the running count of in-stock days is constant within a stockout period.
    with_periods = timeline.withColumns(
        {
            "period": count_if(col("stock") > 0).over(item_window),
            "next_day": lead("day").over(item_window),
        }
    )
    return (
        with_periods.filter(col("stock") <= 0)
        .groupBy("equipment_id", "period")
        .agg(
            F.min("day").alias("out_from"),
            max_by("next_day", "day").alias("back_on"),
            F.min("stock").alias("lowest_stock"),
        )
        .drop("period")
    )
