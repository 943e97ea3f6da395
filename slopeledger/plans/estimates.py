"""Approximate aggregations using mergeable sketches whose size does not grow with the data."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    when,
)

from slopeledger.operators.billing import bills
from slopeledger.operators.ordering import RunningTotal, with_running_values
from slopeledger.operators.staffing import with_store_id
from slopeledger.schema import TOTAL
from slopeledger.sources.database import Source, open_database
from slopeledger.sources.outputs import publishing
from slopeledger.sources.scratch import materialize

# 2**14 HyperLogLog registers take at most 16 KB and have a standard error under one percent.
SKETCH_BITS = 14

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Below this amount in euros, a double is precise to the cent.
PRECISION_LOSS_THRESHOLD = 1e13


def approx_distinct_customers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct customers per store and month, per store, per month and overall.

    One sketch per store and month is published in ``customer_sketches``. The totals are unions of
    these sketches, so any other set of months or stores can be rolled up without rereading rentals.
    """
    db = open_database(spark, source)
    sketches = (
        with_store_id(db["rentals"], db)
        .groupBy("store_id", trunc("start_date", "month").alias("start_month"))
        .agg(hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )
    with publishing(spark, output_dir) as out:
        sketches = out.write("customer_sketches", sketches)

    grouping_levels = lit(["store_month", "store", "month", "all"])
    return (
        sketches.cube("store_id", "start_month")
        .agg(
            grouping_levels[grouping_id().cast("int")].alias("grouped_by"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
        .select("grouped_by", "store_id", "start_month", "customers")
    )


def approx_bill_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 2_000
) -> DataFrame:
    """Estimate each store's median, 90th and 99th percentile bill.

    Each estimate is one of the store's bills, with a relative rank error of at most ``1 / accuracy``.
    The sketch stores doubles, which lose cent precision for very large amounts. A store with such
    an estimate falls back to exact percentiles, which are null if they exceed eighteen digits.
    """
    db = open_database(spark, source)
    amounts = with_store_id(bills(db), db).select("store_id", "amount")
    quantiles = percentile_approx(
        col("amount").cast("double"), [*PERCENTILES.values()], accuracy
    )
    estimates = materialize(
        amounts.groupBy("store_id").agg(
            count("*").alias("bills"),
            *(
                quantiles[i].try_cast(TOTAL).alias(name)
                for i, name in enumerate(PERCENTILES)
            ),
            exists(
                quantiles, lambda value: F.abs(value) >= PRECISION_LOSS_THRESHOLD
            ).alias("blurred"),
        )
    )
    precise = estimates.filter("NOT blurred").drop("blurred")
    imprecise = estimates.filter("blurred")
    if imprecise.isEmpty():
        return precise
    return precise.unionByName(_exact_percentiles(amounts.join(imprecise, "store_id")))


def _exact_percentiles(amounts: DataFrame) -> DataFrame:
    amount_counts = amounts.groupBy("store_id", "bills", "amount").count()
    cumulative_counts = with_running_values(
        amount_counts, "store_id", ["amount"], at_most=RunningTotal("count")
    )

    def percentile(fraction: float) -> Column:
        return F.min(when(col("at_most") >= fraction * col("bills"), col("amount")))

    return cumulative_counts.groupBy("store_id", "bills").agg(
        *(
            percentile(fraction).try_cast(TOTAL).alias(name)
            for name, fraction in PERCENTILES.items()
        )
    )


def approx_heavy_equipment(
    spark: SparkSession, source: Source, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find the heavy hitters, items on at least ``share`` of all lines, and estimate their counts.

    Each task keeps a Misra-Gries sketch with ``O(1 / error)`` counters. The estimates exceed the
    true counts by less than ``error`` of all lines, regardless of ordering or partitioning, and no
    item below ``share - error`` is returned.
    """
    if not 0 < error <= share / 2:
        raise ValueError("error must be positive and at most half of share")
    top_k = math.ceil(1 / (share - error))
    num_counters = math.ceil(3 / error)
    summary = open_database(spark, source)["rental_lines"].agg(
        expr(f"approx_top_k(equipment_id, {top_k}, {num_counters})").alias("top"),
        count("*").alias("lines"),
    )
    items = summary.select(
        "lines", inline("top").alias("equipment_id", "line_estimate")
    )
    return items.filter(col("line_estimate") / col("lines") >= share).drop("lines")
