"""Unsupervised models: customer segmentation and rental anomaly detection."""

import math
from collections import defaultdict

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    datediff,
    element_at,
    greatest,
    lit,
    log,
    log1p,
    log2,
    map_from_arrays,
    posexplode,
    rint,
    signum,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from slopeledger.functions.seasons import agreed_days
from slopeledger.operators import audit, billing
from slopeledger.sources.database import Database, Source, open_database
from slopeledger.sources.scratch import materialize

# Grid cell width in standard deviations. Customers in the same cell are clustered as one point.
GRID_CELL_WIDTH = 0.1


def segment_customers(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Segment billed customers by recency, frequency and monetary value (RFM).

    The three features are standardized, the last two on a log scale. K-means is fitted on a fine
    grid weighted by customer count, and each customer is assigned to the nearest cluster center.
    Segments are numbered in ascending order of spend.
    """
    db = open_database(spark, source)
    latest_start = db["rentals"].agg(F.max("start_date")).scalar()
    customers = materialize(
        billing.compute_customer_spending(db).select(
            "customer_id",
            datediff(latest_start, "last_start").alias("recency_days"),
            "billed_rentals",
            "spend",
        )
    )
    features = _standardize_features(
        customers,
        log1p(greatest("spend", lit(0))),
        log("billed_rentals"),
        col("recency_days"),
    )
    squared_distances = array(
        *(
            sum(F.pow(feature - coord, 2) for feature, coord in zip(features, center))
            for center in _fit_cluster_centers(customers, features, segments)
        )
    )
    nearest_cluster = (
        array_position(squared_distances, array_min(squared_distances)) - 1
    )
    return customers.withColumn("segment", nearest_cluster.cast("int"))


def _standardize_features(df: DataFrame, *features: Column) -> list[Column]:
    """Scale each feature to mean 0 and variance 1, rounding the statistics for reproducibility."""
    stats = [struct(F.round(avg(x), 6), F.round(stddev_pop(x), 6)) for x in features]
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, df.agg(*stats).first())
    ]


def _fit_cluster_centers(
    df: DataFrame, features: list[Column], k: int
) -> list[list[float]]:
    feature_cols = [f"axis_{i}" for i in range(len(features))]
    quantized = df.select(
        *(rint(x / GRID_CELL_WIDTH) * GRID_CELL_WIDTH for x in features)
    ).toDF(*feature_cols)
    cells = materialize(quantized.groupBy(*feature_cols).count())
    first_cells = cells.select(*feature_cols).take(k + 1)
    if len(first_cells) <= k:
        return sorted(map(list, first_cells)) or [[0.0] * len(features)]

    # K-means initialization samples by row position, so partition and sort deterministically.
    # The cell count is bounded by the grid, not the customer count, so a few partitions suffice.
    sorted_cells = cells.repartition(4, *feature_cols).sortWithinPartitions(
        *feature_cols
    )
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        sorted_cells
    )
    model = KMeans(k=k, weightCol="count", seed=1, tol=1e-2, solver="row").fit(vectors)
    return sorted(center.round(4).tolist() for center in model.clusterCenters())


def unusual_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an anomaly score for auditing from each rental's dates, lines, bill and log events.

    Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each feature is
    bucketed into log2 bins and contributes log(largest bin count / the rental's bin count), so a
    rental in the most frequent bin of every feature scores 0. ``main_reason`` names the feature
    with the largest contribution. The result also includes the feature values.
    """
    rentals = materialize(_build_audit_features(open_database(spark, source)))
    feature_cols = rentals.drop("rental_id").columns
    bin_exprs = {name: _log2_bin(col(name)) for name in feature_cols}

    # Safe to collect: values have at most 128 bits, so each feature has at most 258 bins.
    histograms = defaultdict(dict)
    binned = rentals.select(
        posexplode(array(*bin_exprs.values())).alias("measure", "bin")
    )
    for feature_idx, bin_id, count in (
        binned.groupBy("measure", "bin").count().collect()
    ):
        histograms[feature_cols[feature_idx]][bin_id] = count

    def score_feature(name: str) -> Column:
        counts = histograms[name] or {0: 1}
        bin_scores = [
            math.log(max(counts.values()) / count) for count in counts.values()
        ]
        return map_from_arrays(lit(list(counts)), lit(bin_scores))[bin_exprs[name]]

    scores = col("surprises")
    max_score = array_max(scores)
    top_feature = element_at(
        lit(feature_cols), array_position(scores, max_score).cast("int")
    )
    return rentals.withColumn(
        "surprises", array(*map(score_feature, feature_cols))
    ).select(
        "rental_id",
        sum(scores[i] for i in range(len(feature_cols))).alias("score"),
        when(max_score > 0, top_feature).alias("main_reason"),
        *feature_cols,
    )


def _log2_bin(value: Column) -> Column:
    """Return the signed log2 bin (0, 1, 2-3, 4-7, ...) of a value, with a sentinel bin for null."""
    bin_id = signum(value) * ceil(log2(F.abs(value.cast("double")) + 1))
    return coalesce(bin_id.cast("int"), lit(-1_000))


def _build_audit_features(db: Database) -> DataFrame:
    line_stats = (
        db["rental_lines"]
        .join(db["equipment"], "equipment_id", "left")
        .groupBy("rental_id")
        .agg(
            F.count("*").alias("line_count"),
            F.max("quantity").alias("largest_quantity"),
            count_if(zeroifnull(billing.line_daily_rate()) == 0).alias("unpaid_lines"),
            F.sum(billing.line_daily_rate()).alias("daily_rate"),
            F.max("entered_at").alias("last_entered_at"),
        )
    )
    non_return_events = db["rental_log"].filter(col("event_type") != "RETURN")
    event_counts = non_return_events.groupBy("rental_id").agg(
        F.count("*").alias("other_events")
    )
    count_cols = ["line_count", "unpaid_lines", "return_count", "other_events"]
    return (
        audit.rentals_with_returns(db)
        .join(line_stats, "rental_id", "left")
        .join(event_counts, "rental_id", "left")
        .fillna(0, count_cols)
        .select(
            "rental_id",
            agreed_days().alias("agreed_days"),
            "days_late",
            datediff("last_entered_at", "start_date").alias("entry_delay_days"),
            "largest_quantity",
            (col("daily_rate") * agreed_days()).alias("amount"),
            *count_cols,
        )
    )
