"""Store-level metrics: revenue, profit, peak demand and product mix."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    grouping,
    inline,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from slopeledger.functions.seasons import (
    SEASONS,
    Season,
    agreed_days,
    explode_seasons,
    season_start_year,
)
from slopeledger.operators import audit, billing
from slopeledger.operators.grouping import skew_join
from slopeledger.operators.intervals import sum_active_intervals
from slopeledger.operators.staffing import with_store_id
from slopeledger.schema import CATEGORIES, TOTAL
from slopeledger.sources.database import Source, open_database

BOOTS_BY_CATEGORY = {"SKIS": "SKI BOOTS", "SNOWBOARD": "SNOWBOARD BOOTS"}

# Revenue cube dimensions, keyed by their one-letter code in ``grouped_by``.
CUBE_DIMENSIONS = {"m": "start_month", "s": "store_id", "c": "category"}


def store_season_scorecard(
    spark: SparkSession, source: Source, seasons: tuple[Season, ...] = SEASONS
) -> DataFrame:
    """Return rental and customer counts, revenue, profit, rating and rank per store and season.

    A rental and its ratings are attributed to the season in which the rental starts.
    """
    db = open_database(spark, source)
    keys = ["store_id", "season"]

    def filter_to_seasons(rentals: DataFrame) -> DataFrame:
        season = season_start_year(col("start_date"), seasons)
        return rentals.withColumn("season", season).filter(col("season").isNotNull())

    rental_stats = (
        with_store_id(filter_to_seasons(billing.rentals_with_bills(db)), db)
        .groupBy(*keys)
        .agg(
            count("*").alias("rental_count"),
            count_distinct("customer_id").alias("customers"),
            F.sum("amount").alias("revenue"),
        )
    )
    ratings = db["ratings"].join(
        filter_to_seasons(db["rentals"]).drop("employee_id"), "rental_id"
    )
    avg_ratings = (
        with_store_id(ratings, db)
        .groupBy(*keys)
        .agg(avg("rating").alias("average_rating"))
    )

    revenue = zeroifnull("revenue")
    profit = (revenue - col("store_maintenance_costs")).cast(TOTAL)
    rank = F.rank().over(Window.partitionBy("season").orderBy(profit.desc_nulls_last()))
    return (
        db["shops"]
        .select("*", explode_seasons(seasons))
        .join(rental_stats, keys, "left")
        .join(avg_ratings, keys, "left")
        .select(
            *keys,
            zeroifnull("rental_count").alias("rental_count"),
            zeroifnull("customers").alias("customers"),
            revenue.cast(TOTAL).alias("revenue"),
            profit.alias("profit"),
            "average_rating",
            when(profit.isNotNull(), rank.cast("long")).alias("profit_rank"),
        )
    )


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate units, revenue and distinct rentals by month, store and category, with subtotals.

    A rental has one month and store but may span several categories. Counting it only under its
    first category in cross-category subtotals makes the distinct count additive, so the cube can
    run on rows pre-aggregated to the finest grain.
    """
    db = open_database(spark, source)
    per_category = (
        billing.join_lines_with_equipment(db)
        .groupBy("rental_id", "category")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(billing.line_daily_rate()).alias("daily_rate"),
            row_number()
            .over(Window.partitionBy("rental_id").orderBy("category"))
            .alias("place"),
        )
    )
    base_aggregates = (
        with_store_id(per_category.join(db["rentals"], "rental_id"), db, "left")
        .groupBy(
            trunc("start_date", "month").alias("start_month"), "store_id", "category"
        )
        .agg(
            F.sum("units").alias("units"),
            F.sum(col("daily_rate") * agreed_days()).alias("revenue"),
            count("*").alias("rentals"),
            count_if(col("place") == 1).alias("first_rentals"),
        )
    )
    grouping_label = concat_ws(
        "", *(when(grouping(name) == 0, code) for code, name in CUBE_DIMENSIONS.items())
    )
    is_by_category = grouping("category") == 0
    rental_count = when(is_by_category, F.sum("rentals")).otherwise(
        F.sum("first_rentals")
    )
    cube = base_aggregates.cube(*CUBE_DIMENSIONS.values()).agg(
        when(grouping_label != "", grouping_label).otherwise("all").alias("grouped_by"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        rental_count.alias("rental_count"),
    )
    return cube.select("grouped_by", *cube.drop("grouped_by").columns)


def daily_earned_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily and rolling 7-day revenue per store, prorating each bill over its rental days."""
    db = open_database(spark, source)
    active_totals = sum_active_intervals(
        with_store_id(billing.bills(db), db),
        ["store_id"],
        col("start_date"),
        col("return_date"),
        open_rentals=lit(1),
        earned=col("daily_rate"),
    )
    daily_totals = active_totals.filter(col("next_day").isNotNull()).withColumn(
        "day", explode(sequence("day", date_sub("next_day", 1)))
    )
    rolling_window = Window.partitionBy("store_id").orderBy("day").rowsBetween(-6, 0)
    return daily_totals.select(
        "store_id",
        "day",
        "open_rentals",
        col("earned").cast(TOTAL),
        F.sum("earned").over(rolling_window).cast(TOTAL).alias("earned_7_days"),
    )


def top_equipment_per_store(
    spark: SparkSession, source: Source, k: int = 3
) -> DataFrame:
    """Return the ``k`` most rented items per store and category, with their share of its units."""
    db = open_database(spark, source)
    keys = ["store_id", "category"]
    lines = billing.join_lines_with_equipment(db).join(
        with_store_id(db["rentals"], db), "rental_id"
    )
    item_totals = lines.groupBy(*keys, "equipment_id").agg(
        F.sum("quantity").alias("units")
    )
    category_totals = item_totals.groupBy(*keys).agg(
        F.sum("units").alias("category_units")
    )
    # Spark also applies the limit before the window shuffle, so no task receives a whole category.
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("units"), "equipment_id")
    )
    top_items = item_totals.withColumn("place", rank).filter(col("place") <= k)
    share = try_divide("units", "category_units")
    return top_items.join(category_totals, keys).select(
        *keys, "place", "equipment_id", "units", share.alias("category_share")
    )


def store_peak_units_out(spark: SparkSession, source: Source) -> DataFrame:
    """Return the peak daily units on rent per store and category, and the first day at that peak.

    Units are on rent from the start of their rental until its earliest logged return, if any.
    """
    db = open_database(spark, source)
    keys = ["store_id", "category"]
    lines = billing.join_lines_with_equipment(db)
    intervals = skew_join(
        lines, with_store_id(audit.rentals_with_returns(db), db), "rental_id"
    )
    active_totals = sum_active_intervals(
        intervals,
        keys,
        col("start_date"),
        to_date("returned_at"),
        units=col("quantity"),
    )
    return (
        active_totals.filter(col("units") > 0)
        .groupBy(*keys)
        .agg(
            F.max("units").alias("peak_units"),
            min_by("day", struct(-col("units"), "day")).alias("peak_day"),
        )
    )


def kit_attach_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return per-store attach rates of matching boots, helmets and goggles to skis and snowboards."""
    db = open_database(spark, source)
    category_flags = (
        billing.join_lines_with_equipment(db)
        .filter(col("quantity") > 0)
        .groupBy("rental_id")
        .agg(*(bool_or(col("category") == name).alias(name) for name in CATEGORIES))
    )
    main_category_structs = [
        struct(
            lit(main_category).alias("main_category"),
            col(main_category).alias("has_main"),
            col(boots_category).alias("has_boots"),
        )
        for main_category, boots_category in BOOTS_BY_CATEGORY.items()
    ]

    def attach_rate(condition: Column) -> Column:
        return count_if(condition) / count("*")

    has_boots = col("has_boots")
    has_helmet = col("HELMET")
    has_goggles = col("GOGGLES")
    return (
        with_store_id(category_flags.join(db["rentals"], "rental_id"), db)
        .select("*", inline(array(*main_category_structs)))
        .filter("has_main")
        .groupBy("store_id", "main_category")
        .agg(
            count("*").alias("rental_count"),
            attach_rate(has_boots).alias("boots_rate"),
            attach_rate(has_helmet).alias("helmet_rate"),
            attach_rate(has_goggles).alias("goggles_rate"),
            attach_rate(has_boots & has_helmet & has_goggles).alias("full_kit_rate"),
        )
    )
