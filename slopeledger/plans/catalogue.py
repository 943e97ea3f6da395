"""Catalogue demand by week, item and size, and market basket analysis of items rented together."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from slopeledger.functions.money import percent_change
from slopeledger.functions.seasons import (
    FIRST_SEASON,
    SEASONS,
    SECOND_SEASON,
    Season,
    explode_seasons,
)
from slopeledger.functions.text import size_label
from slopeledger.operators.baskets import find_frequent_pairs
from slopeledger.operators.billing import join_lines_with_equipment
from slopeledger.operators.grouping import skew_join
from slopeledger.operators.intervals import sum_active_intervals
from slopeledger.sources.database import Source, open_database
from slopeledger.sources.scratch import materialize


def weekly_season_trend(
    spark: SparkSession,
    source: Source,
    season_1: Season = FIRST_SEASON,
    season_2: Season = SECOND_SEASON,
) -> DataFrame:
    """Compare weekly units rented per category in two seasons, with the season-to-date change."""
    db = open_database(spark, source)
    start_date = col("start_date")
    in_first_season = season_1.contains(start_date)
    season_start = when(in_first_season, season_1.first_day).otherwise(
        season_2.first_day
    )
    week_no = (floor(datediff(start_date, season_start) / 7) + 1).cast("int")
    rentals = db["rentals"].filter(in_first_season | season_2.contains(start_date))
    weekly_units = (
        join_lines_with_equipment(db)
        .join(rentals, "rental_id")
        .groupBy("category", week_no.alias("week_no"))
        .agg(
            F.sum(when(in_first_season, col("quantity"))).alias("units_1"),
            F.sum(when(~in_first_season, col("quantity"))).alias("units_2"),
        )
    )

    weeks = sequence(lit(1), lit((max(season_1.days, season_2.days) + 6) // 7))
    category_weeks = (
        db["equipment"]
        .select("category")
        .distinct()
        .withColumn("week_no", explode(weeks))
    )
    category_window = Window.partitionBy("category").orderBy("week_no")
    return (
        category_weeks.join(weekly_units, ["category", "week_no"], "left")
        .fillna(0)
        .withColumns(
            {f"to_date_{n}": F.sum(f"units_{n}").over(category_window) for n in (1, 2)}
        )
        .withColumn("pace_percent", percent_change(col("to_date_1"), col("to_date_2")))
    )


def equipment_utilisation(
    spark: SparkSession, source: Source, seasons: tuple[Season, ...] = SEASONS
) -> DataFrame:
    """Compute stock utilisation and peak daily units booked for each item and season.

    A line's units count as booked from the start date up to the agreed return date.
    """
    db = open_database(spark, source)
    keys = ["equipment_id", "season"]
    active_units = sum_active_intervals(
        db["rental_lines"]
        .join(db["rentals"], "rental_id")
        .select("*", explode_seasons(seasons)),
        keys,
        greatest("start_date", "first_day"),
        least("return_date", date_add("first_day", "season_days")),
        units=col("quantity"),
    )
    usage = active_units.groupBy(*keys).agg(
        F.sum(col("units") * datediff("next_day", "day")).alias("unit_days"),
        F.max("units").alias("peak_units"),
    )
    capacity = col("stock").cast("double") * col("season_days")
    return (
        db["equipment"]
        .select("*", explode_seasons(seasons))
        .join(usage, keys, "left")
        .fillna(0, ["unit_days", "peak_units"])
        .select(*usage.columns, try_divide("unit_days", capacity).alias("utilisation"))
    )


def size_demand_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each size's share of stock and of units rented within its category."""
    db = open_database(spark, source)
    units_per_item = (
        db["rental_lines"].groupBy("equipment_id").agg(F.sum("quantity").alias("units"))
    )
    size_totals = (
        db["equipment"]
        .join(units_per_item, "equipment_id", "left")
        .groupBy("category", size_label(col("size")).alias("size_label"))
        .agg(
            count("*").alias("item_count"),
            zeroifnull(F.sum("stock")).alias("stock_units"),
            zeroifnull(F.sum("units")).alias("units_rented"),
        )
    )
    category_totals = size_totals.groupBy("category").agg(
        F.sum("stock_units").alias("all_stock"),
        F.sum("units_rented").alias("all_rented"),
    )
    return skew_join(size_totals, category_totals, "category").select(
        *size_totals.columns,
        try_divide("stock_units", "all_stock").alias("stock_share"),
        try_divide("units_rented", "all_rented").alias("demand_share"),
    )


def equipment_pairs(
    spark: SparkSession, source: Source, min_together: int = 3
) -> DataFrame:
    """Return item pairs that co-occur in at least ``min_together`` rentals, with their lift."""
    lines = open_database(spark, source)["rental_lines"].filter(col("quantity") > 0)
    basket_items = lines.select("rental_id", "equipment_id").toDF("basket", "item")
    basket_count = basket_items.select("basket").distinct().count()
    pairs = find_frequent_pairs(basket_items, min_together)
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    return pairs.select(
        col("a").alias("equipment_a"),
        col("b").alias("equipment_b"),
        "together",
        "baskets_a",
        "baskets_b",
        (col("together") * float(basket_count) / lift_denominator).alias("lift"),
    )


def frequent_kits(spark: SparkSession, source: Source, one_in: int = 200) -> DataFrame:
    """Find itemsets of two or more products (category/brand) with support >= ``1 / one_in``.

    An itemset must also occur at least twice. FP-growth avoids enumerating each rental's subsets.
    """
    lines = join_lines_with_equipment(open_database(spark, source)).filter(
        col("quantity") > 0
    )
    products = collect_set(concat("category", lit("/"), "brand")).alias("items")
    baskets = materialize(lines.groupBy("rental_id").agg(products).drop("rental_id"))

    basket_count = baskets.count()
    min_count = max(2, -(-basket_count // one_in))
    # Subtract 0.5 so that floating-point error cannot raise the count threshold by one.
    min_support = (min_count - 0.5) / max(basket_count, min_count)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), "+").alias("kit"),
        size("items").alias("kit_size"),
        col("freq").alias("baskets"),
        (col("freq") / basket_count).alias("support"),
    )
