"""Models trained on rentals before a cutoff date and applied to rentals from that date on.

Each result includes the actual outcome, where available, so that accuracy can be evaluated.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    log1p,
    md5,
    row_number,
    size,
    sort_array,
    sqrt,
    to_date,
    try_divide,
    unhex,
    weekday,
    when,
    zeroifnull,
)

from slopeledger.functions.seasons import SECOND_SEASON, agreed_days
from slopeledger.functions.text import distinct_terms
from slopeledger.operators.audit import rentals_with_returns
from slopeledger.operators.grouping import skew_join, union_all
from slopeledger.operators.staffing import with_store_id
from slopeledger.schema import SCORE_RANGE
from slopeledger.sources.database import Source, open_database
from slopeledger.sources.scratch import materialize, replace_materialized

# Pseudo-counts that smooth store and customer late rates toward the base rate for small samples.
PRIOR_RENTALS = {"store_id": 20, "customer_id": 8}

# Pseudo-count that regularizes term weights, in single-term reviews with zero residual.
PRIOR_REVIEWS = 1.0

# Weight of global item popularity, measured in a customer's own rentals.
GLOBAL_PRIOR_WEIGHT = 3.0


def predict_late_returns(
    spark: SparkSession, source: Source, cutoff: date = SECOND_SEASON.first_day
) -> DataFrame:
    """Predict the probability of a late return for each rental starting on or after ``cutoff``.

    Trains a logistic regression on rentals that started and were returned before the cutoff.
    Features cover duration, line count, weekend start and due dates, and the historical late
    rates of the store and customer.
    """
    db = open_database(spark, source)
    line_counts = (
        db["rental_lines"].groupBy("rental_id").agg(count("*").alias("line_count"))
    )
    was_late = col("days_late") > 0
    is_training = (col("start_date") < cutoff) & (to_date("returned_at") < cutoff)
    feature_exprs = {
        "days": log1p(greatest(agreed_days(), lit(0))),
        "reversed": agreed_days() < 0,
        "due_at_weekend": weekday("return_date") >= 5,
        "starts_at_weekend": weekday("start_date") >= 5,
        "size": log1p(zeroifnull("line_count")),
    }
    rentals = materialize(
        with_store_id(
            rentals_with_returns(db).join(line_counts, "rental_id", "left"), db, "left"
        ).select(
            "rental_id",
            "start_date",
            *PRIOR_RENTALS,
            was_late.alias("was_late"),
            when(is_training, was_late.cast("int")).alias("label"),
            *(expr.cast("double").alias(name) for name, expr in feature_exprs.items()),
        )
    )

    labeled_count, late_count = rentals.agg(
        count("label"), zeroifnull(F.sum("label"))
    ).first()
    base_rate = (late_count + 1) / (labeled_count + 2)
    probability = lit(base_rate)
    if 0 < late_count < labeled_count:
        for key, smoothing in PRIOR_RENTALS.items():
            rentals = _with_late_rate_encoding(rentals, key, base_rate, smoothing)
        rentals = materialize(rentals)
        feature_cols = [*feature_exprs, *(f"{key}_record" for key in PRIOR_RENTALS)]
        probability = _fit_logistic(
            rentals.filter(col("label").isNotNull()), feature_cols
        )
    return rentals.filter(col("start_date") >= cutoff).select(
        "rental_id", "was_late", probability.alias("late_probability")
    )


def _with_late_rate_encoding(
    rentals: DataFrame, key: str, base_rate: float, smoothing: int
) -> DataFrame:
    """Add ``<key>_record``: the key's smoothed leave-one-out late rate minus the base rate.

    Each rental's own label is excluded to prevent target leakage.
    """
    key_stats = (
        rentals.groupBy(key)
        .agg(count("label"), F.sum("label"))
        .toDF(key, "known", "late")
    )
    other_count = zeroifnull("known") - col("label").isNotNull().cast("int")
    other_late_count = zeroifnull("late") - zeroifnull("label")
    excess_rate = (other_late_count - base_rate * other_count) / (
        other_count + smoothing
    )
    joined = skew_join(rentals, key_stats, key, "left")
    return joined.select(*rentals.columns, excess_rate.alias(f"{key}_record"))


def _fit_logistic(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    Task completion order affects the last digits of the coefficients, so they are rounded to
    keep scores reproducible.
    """
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        train_df
    )
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(vectors)
    terms = (
        round(float(coef), 4) * col(x)
        for coef, x in zip(model.coefficients, feature_cols)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 4)))))


def predict_rating_from_review(
    spark: SparkSession,
    source: Source,
    cutoff: date = SECOND_SEASON.first_day,
    passes: int = 2,
) -> DataFrame:
    """Predict ratings from the text of reviews that are unrated or for rentals from ``cutoff`` on.

    Term weights are learned from the earlier rated reviews in ``passes`` boosting iterations. They
    stay in a DataFrame, so vocabulary size is not limited. Unseen terms have zero weight.
    """
    db = open_database(spark, source)
    start_dates = db["rentals"].select("rental_id", "start_date")
    reviews = materialize(
        db["ratings"]
        .filter(col("review").isNotNull())
        .join(start_dates, "rental_id")
        .select(
            "rental_id",
            "employee_id",
            "rating",
            sort_array(distinct_terms(col("review"))).alias("terms"),
            (col("rating").isNotNull() & (col("start_date") < cutoff)).alias(
                "is_example"
            ),
        )
    )
    min_score, max_score = SCORE_RANGE
    label = when(col("is_example"), col("rating"))
    (mean,) = reviews.agg(
        coalesce(avg(label), lit((min_score + max_score) / 2))
    ).first()
    reviews = reviews.withColumn("wording", unhex(md5(array_join("terms", " "))))
    term_sets = reviews.groupBy("wording", "terms").agg(
        count(label).alias("examples"),
        zeroifnull(F.sum(label)).alias("points"),
        lit(mean).alias("prediction"),
    )
    scored = skew_join(reviews, _fit_boosted_predictions(term_sets, passes), "wording")

    # Three decimals exceed the model's accuracy but hide floating-point noise from summation order.
    score = least(greatest(F.round("prediction", 3), lit(min_score)), lit(max_score))
    return scored.filter(~col("is_example")).select(
        "rental_id", "employee_id", "rating", score.alias("predicted_rating")
    )


def _fit_boosted_predictions(term_sets: DataFrame, passes: int) -> DataFrame:
    """Return the boosted ``prediction`` for each term set, keyed by its ``wording`` hash.

    Each pass fits every term independently to the residuals, then computes the least-squares step
    size for the combined update.
    """
    state = current = materialize(term_sets)
    residual = col("points") - col("examples") * col("prediction")
    for _ in range(passes):
        exploded = current.select(
            "*", size("terms").alias("words"), explode("terms").alias("term")
        )
        smoothed_count = F.sum(col("examples") / col("words")) + PRIOR_REVIEWS
        weight = F.sum(residual / sqrt("words")) / smoothed_count
        updates = (
            skew_join(
                exploded, exploded.groupBy("term").agg(weight.alias("weight")), "term"
            )
            .groupBy("wording")
            .agg(F.sum(col("weight") / sqrt("words")).alias("move"))
        )
        state = replace_materialized(state, current.join(updates, "wording", "left"))
        delta = zeroifnull("move")
        best_step = try_divide(
            F.sum(residual * delta), F.sum(col("examples") * delta * delta)
        )
        (step,) = state.agg(zeroifnull(best_step)).first()
        current = state.withColumn("prediction", col("prediction") + step * delta).drop(
            "move"
        )
    return current.select("wording", "prediction")


def recommend_equipment(
    spark: SparkSession,
    source: Source,
    cutoff: date = SECOND_SEASON.first_day,
    k: int = 5,
) -> DataFrame:
    """Recommend ``k`` items per customer who rented before ``cutoff``, flagging those rented later.

    Customers tend to rent the same equipment again, so an item's score is the number of times the
    customer rented it, plus a popularity bonus proportional to the share of all customers who did.
    An item new to the customer can therefore reach their top ``k`` only if it is among the ``k``
    most popular, so other new items are pruned from the candidates.
    """
    db = open_database(spark, source)
    before_cutoff = col("start_date") < cutoff
    history = materialize(
        db["rental_lines"]
        .filter(col("quantity") > 0)
        .join(db["rentals"], "rental_id")
        .groupBy("customer_id", "equipment_id")
        .agg(
            count_if(before_cutoff).alias("times"),
            bool_or(~before_cutoff).alias("rented_later"),
        )
    )
    rented_before = history.filter(col("times") > 0)
    customers = rented_before.select("customer_id").distinct()
    popularity = materialize(
        rented_before.groupBy("equipment_id").agg(count("*").alias("fans"))
    )
    top_ids = [
        row.equipment_id
        for row in popularity.orderBy(desc("fans"), "equipment_id").take(k)
    ]

    popular_pairs = customers.withColumn(
        "equipment_id", explode(lit(top_ids).cast("array<long>"))
    )
    relevant_history = history.filter(
        (col("times") > 0) | col("equipment_id").isin(top_ids)
    )
    candidates = (
        union_all([relevant_history, popular_pairs.withColumn("offered", lit(True))])
        .groupBy("customer_id", "equipment_id")
        .agg(
            *(F.max(name).alias(name) for name in ("times", "rented_later", "offered"))
        )
        .filter((col("times") > 0) | col("offered"))
        .fillna({"times": 0, "rented_later": False})
    )
    score = col("times") + GLOBAL_PRIOR_WEIGHT * col("fans") / customers.count()
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "equipment_id"
    )
    return (
        candidates.join(popularity, "equipment_id")
        .withColumn("score", score)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
        .select("customer_id", "place", "equipment_id", "rented_later")
    )
