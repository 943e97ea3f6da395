"""The five standard business reports.

``paid_rentals`` is the result of ``billing.paid_rentals``. Rankings return the top ``k`` rows, or
all rows if ``k`` is None; nulls rank last and ties are broken by the lowest key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, when
from pyspark.sql.types import DecimalType

from slopeledger.functions.money import percent_change, rounded_ratio
from slopeledger.functions.seasons import (
    FIRST_SEASON,
    SECOND_SEASON,
    Season,
    agreed_days,
)
from slopeledger.operators.billing import is_bill
from slopeledger.schema import TOTAL
from slopeledger.sources.database import Database

AVG_COUNT_TYPE = DecimalType(14, 4)
AVG_MONEY_TYPE = DecimalType(14, 6)


def _top_k(df: DataFrame, measure: str, key: str, k: int | None) -> DataFrame:
    ranked_df = df.orderBy(desc_nulls_last(measure), key)
    return ranked_df if k is None else ranked_df.limit(k)


def _aggregate_per_store(
    db: Database, df: DataFrame, **aggregates: Column
) -> DataFrame:
    """Compute additive ``aggregates`` per store, attributing rows to stores by ``employee_id``.

    Pre-aggregating reduces the join input to one row per employee.
    """
    agg_columns = [agg.alias(name) for name, agg in aggregates.items()]
    per_employee = (
        df.groupBy("employee_id").agg(*agg_columns).join(db["employees"], "employee_id")
    )
    per_store = per_employee.groupBy("store_id").agg(
        *(F.sum(name).alias(name) for name in aggregates)
    )
    return per_store.join(db["shops"], "store_id")


def best_rated_store(db: Database, k: int | None = 1) -> DataFrame:
    """Rank stores by average rating. Each rating is attributed to its employee's store."""
    stores = _aggregate_per_store(
        db, db["ratings"], points=F.sum("rating"), scores=count("rating")
    )
    avg_rating = rounded_ratio(col("points"), col("scores"), AVG_COUNT_TYPE)
    store_ratings = stores.select(
        "store_id", "store_name", avg_rating.alias("average_rating")
    )
    return _top_k(store_ratings, "average_rating", "store_id", k)


def most_rented_category(db: Database, k: int | None = 1) -> DataFrame:
    """Rank categories by units rented."""
    per_item = (
        db["rental_lines"].groupBy("equipment_id").agg(F.sum("quantity").alias("units"))
    )
    by_category = per_item.join(db["equipment"], "equipment_id").groupBy("category")
    category_totals = by_category.agg(F.sum("units").alias("total_rented"))
    return _top_k(category_totals, "total_rented", "category", k)


def rental_averages(paid_rentals: DataFrame) -> DataFrame:
    """Return one row with the average agreed days and average bill amount of billed rentals."""
    return (
        paid_rentals.filter(is_bill())
        .agg(
            rounded_ratio(F.sum(agreed_days()), count("*"), AVG_COUNT_TYPE),
            rounded_ratio(F.sum("amount"), count("*"), AVG_MONEY_TYPE),
        )
        .toDF("avg_rental_duration", "avg_payment_amount")
    )


def most_profitable_store(
    db: Database, paid_rentals: DataFrame, seasons: int = 2, k: int | None = 1
) -> DataFrame:
    """Rank stores by ``total_revenue``: all-time payments minus ``seasons`` of maintenance costs."""
    stores = _aggregate_per_store(db, paid_rentals, takings=F.sum("amount"))
    profit = col("takings") - col("store_maintenance_costs") * seasons
    store_profits = stores.select(
        "store_id", "store_name", profit.cast(TOTAL).alias("total_revenue")
    )
    return _top_k(store_profits, "total_revenue", "store_id", k)


def season_revenue_change(
    paid_rentals: DataFrame,
    season_1: Season = FIRST_SEASON,
    season_2: Season = SECOND_SEASON,
) -> DataFrame:
    """Return one row with the revenue of two seasons and the percentage change.

    All three values are null if there are no payments in or between the seasons.
    """
    payment_date = col("payment_date")
    date_range = Season(
        min(season_1.first_day, season_2.first_day),
        max(season_1.last_day, season_2.last_day),
    )
    revenue_1, revenue_2 = (
        F.sum(when(season.contains(payment_date), col("amount")).otherwise(0)).cast(
            TOTAL
        )
        for season in (season_1, season_2)
    )
    return paid_rentals.filter(date_range.contains(payment_date)).agg(
        revenue_1.alias("season_1_revenue"),
        revenue_2.alias("season_2_revenue"),
        percent_change(revenue_1, revenue_2).alias("percentage_increase"),
    )
