"""The five standard business reports, available individually or as one combined report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slopeledger.functions.seasons import FIRST_SEASON, SECOND_SEASON, Season
from slopeledger.operators import reports
from slopeledger.operators.billing import paid_rentals
from slopeledger.operators.grouping import union_all
from slopeledger.sources.database import Source, open_database
from slopeledger.sources.outputs import publishing
from slopeledger.sources.scratch import materialize


def best_rated_store(
    spark: SparkSession, source: Source, k: int | None = 1
) -> DataFrame:
    """Return the top ``k`` stores by average employee rating."""
    return reports.best_rated_store(open_database(spark, source), k)


def most_rented_category(
    spark: SparkSession, source: Source, k: int | None = 1
) -> DataFrame:
    """Return the top ``k`` equipment categories by units rented."""
    return reports.most_rented_category(open_database(spark, source), k)


def rental_averages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average agreed duration and average amount of billed rentals."""
    return reports.rental_averages(paid_rentals(open_database(spark, source)))


def most_profitable_store(
    spark: SparkSession, source: Source, seasons: int = 2, k: int | None = 1
) -> DataFrame:
    """Return the top ``k`` stores by revenue net of ``seasons`` seasons of maintenance costs."""
    db = open_database(spark, source)
    return reports.most_profitable_store(db, paid_rentals(db), seasons, k)


def season_revenue_change(
    spark: SparkSession,
    source: Source,
    season_1: Season = FIRST_SEASON,
    season_2: Season = SECOND_SEASON,
) -> DataFrame:
    """Return the revenue of two seasons and the percentage change between them."""
    paid = paid_rentals(open_database(spark, source))
    return reports.season_revenue_change(paid, season_1, season_2)


def business_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    season_1: Season = FIRST_SEASON,
    season_2: Season = SECOND_SEASON,
) -> DataFrame:
    """Bill all rentals once and publish the five reports as a single row in ``answers``.

    Metrics with no input data are null.
    """
    db = open_database(spark, source)
    paid = materialize(paid_rentals(db).drop("rental_id", "customer_id"))
    metrics = union_all(
        [
            reports.best_rated_store(db).select(
                col("store_id").alias("best_rated_store_id"), "average_rating"
            ),
            reports.most_rented_category(db).withColumnRenamed(
                "category", "top_category"
            ),
            reports.rental_averages(paid),
            reports.most_profitable_store(db, paid).select(
                col("store_id").alias("most_profitable_store_id"),
                col("total_revenue").alias("profit"),
            ),
            reports.season_revenue_change(paid, season_1, season_2).select(
                "percentage_increase"
            ),
        ]
    )
    # Each column is non-null in at most one row of the union.
    summary = metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))
    with publishing(spark, output_dir) as out:
        return out.write("answers", summary)
