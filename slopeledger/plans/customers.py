"""Customer reports: rental history, stays, value ranking, retention and duplicate records.

Rentals can be heavily skewed by customer, as a tour operator may account for a large share of
them, so no job here processes all of one customer's rentals in a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from slopeledger.functions.seasons import FIRST_SEASON, SECOND_SEASON, Season
from slopeledger.functions.text import email_match_key, phone_match_key
from slopeledger.operators import billing, graph
from slopeledger.operators.grouping import with_group_size
from slopeledger.operators.ordering import RunningTotal, with_running_values
from slopeledger.operators.staffing import with_store_id
from slopeledger.schema import TOTAL
from slopeledger.sources.database import Source, open_database


def customer_rental_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's rentals, numbered in date order, with the billed amount if any."""
    rentals = billing.rentals_with_bills(open_database(spark, source)).select(
        "customer_id",
        "rental_id",
        "start_date",
        "return_date",
        col("amount").cast(TOTAL),
        lit(1).alias("one"),
    )
    order_by = ["start_date", "rental_id"]
    return with_running_values(
        rentals, "customer_id", order_by, rental_no=RunningTotal("one")
    ).select(
        "customer_id", "rental_no", "rental_id", "start_date", "return_date", "amount"
    )


def customer_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each customer's overlapping or back-to-back rentals into numbered stays.

    Rentals with reversed dates cover no days and are excluded.
    """
    rentals = open_database(spark, source)["rentals"]
    # Pre-aggregate by customer and start date so each window partition has at most one row per day.
    daily_rentals = (
        rentals.filter(col("return_date") >= col("start_date"))
        .groupBy("customer_id", "start_date")
        .agg(F.max("return_date").alias("until"), count("*").alias("rentals"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("start_date")
    prev_max_end = F.max("until").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_stay = (datediff("start_date", prev_max_end) <= 1).eqNullSafe(True)
    return (
        daily_rentals.withColumn("begins_stay", ~continues_stay)
        .withColumn("stay_no", count_if("begins_stay").over(customer_window))
        .groupBy("customer_id", "stay_no")
        .agg(
            F.min("start_date").alias("first_day"),
            F.max("until").alias("last_day"),
            F.sum("rentals").alias("rental_count"),
        )
    )


def customer_value_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank customers by spend, with deciles and a running total."""
    spending = billing.compute_customer_spending(open_database(spark, source))
    ranked = with_running_values(
        spending.withColumns({"descending": -col("spend"), "one": lit(1)}),
        None,
        ["descending", "customer_id"],
        spend_rank=RunningTotal("one"),
        running_spend=RunningTotal("spend"),
    )
    ranked_with_count = ranked.withColumn("customers", lit(ranked.count()))
    return ranked_with_count.select(
        *spending.columns,
        "spend_rank",
        expr("(spend_rank - 1) * 10 div customers + 1").cast("int").alias("decile"),
        col("running_spend").cast("decimal(24,2)"),
    )


def customer_retention(
    spark: SparkSession,
    source: Source,
    season_1: Season = FIRST_SEASON,
    season_2: Season = SECOND_SEASON,
) -> DataFrame:
    """Count each store's first-season customers retained at any store and at the same store.

    A customer is attributed to the store of their earliest rental in the first season.
    """
    db = open_database(spark, source)
    start_date = col("start_date")
    visits = (
        with_store_id(db["rentals"], db)
        .groupBy("customer_id", "store_id")
        .agg(
            F.min(
                when(season_1.contains(start_date), struct(start_date, "rental_id"))
            ).alias("first"),
            bool_or(season_2.contains(start_date)).alias("came_back"),
        )
    )
    customers = visits.groupBy("customer_id").agg(
        min_by("store_id", "first").alias("store_id"),
        min_by("came_back", "first").alias("came_back_here"),
        bool_or("came_back").alias("came_back"),
    )
    return (
        customers.filter(col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            count("*").alias("customers"),
            count_if("came_back").alias("retained"),
            count_if("came_back_here").alias("retained_here"),
        )
        .withColumn("retention_rate", col("retained") / col("customers"))
    )


def duplicate_customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group customer records that are transitively linked by phone number or email local part.

    Each record is linked only to the first record with each of its match keys, so the number of
    edges stays linear even for a hot key.
    """
    renters = open_database(spark, source)["renters"]
    match_keys = array(
        phone_match_key(col("phone_number")), email_match_key(col("email"))
    )
    customer_keys = renters.select(
        "customer_id", posexplode(match_keys).alias("kind", "key")
    )
    edges = with_group_size(customer_keys, ["kind", "key"], "customer_id").select(
        col("customer_id").alias("a"), col("group_first").alias("b")
    )
    components = graph.connected_components(edges).toDF("customer_id", "component")
    groups = with_group_size(components, ["component"], "customer_id")
    return renters.join(groups, "customer_id", "left").select(
        "customer_id",
        coalesce("group_first", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
