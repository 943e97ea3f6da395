"""Customer rating distributions and review term statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, try_divide, when

from slopeledger.functions.text import distinct_terms
from slopeledger.operators.billing import join_lines_with_equipment
from slopeledger.schema import SCORE_RANGE
from slopeledger.sources.database import Source, open_database

LOW_SCORE_THRESHOLD = 2


def rating_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of rental ratings by equipment category and brand.

    A rating counts once per category and brand, regardless of the rental's line or unit count.
    """
    db = open_database(spark, source)
    min_score, max_score = SCORE_RANGE
    score = when(col("rating").between(min_score, max_score), col("rating"))
    agg_exprs = {
        f"score_{n}": count_if(score == n) for n in range(min_score, max_score + 1)
    } | {
        "unscored": count_if(score.isNull()),
        "scored": count(score),
        "points": F.sum(score),
    }
    per_rental = (
        db["ratings"]
        .groupBy("rental_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    products = (
        join_lines_with_equipment(db)
        .select("rental_id", "category", "brand")
        .distinct()
    )
    return (
        products.join(per_rental, "rental_id")
        .groupBy("category", "brand")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
        .withColumn("average_rating", try_divide("points", "scored"))
        .drop("points", "scored")
    )


def review_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return the review count, low-rating count and average rating per term in rated reviews."""
    ratings = open_database(spark, source)["ratings"]
    rated_reviews = ratings.filter(
        col("rating").isNotNull() & col("review").isNotNull()
    )
    return (
        rated_reviews.select(
            "rating", explode(distinct_terms(col("review"))).alias("term")
        )
        .groupBy("term")
        .agg(
            count("*").alias("reviews"),
            count_if(col("rating") <= LOW_SCORE_THRESHOLD).alias("low_reviews"),
            avg("rating").alias("average_rating"),
        )
    )
