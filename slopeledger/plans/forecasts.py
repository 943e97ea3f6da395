"""Short-term demand forecasts and stock planning for the next season."""

from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from slopeledger.functions.seasons import FIRST_SEASON, SECOND_SEASON, Season
from slopeledger.operators.audit import rentals_with_returns
from slopeledger.operators.billing import join_lines_with_equipment
from slopeledger.operators.grouping import skew_join
from slopeledger.operators.intervals import sum_active_intervals
from slopeledger.sources.database import Database, Source, open_database
from slopeledger.sources.scratch import materialize

FOUR_WEEKS_IN_DAYS = 28
# 52 weeks in days, so that year-over-year comparisons fall on the same weekday.
YEAR = 364
# Growth estimated from few lines is mostly noise, so it is shrunk towards 1. With this many lines
# in the season that has fewer, the observed growth gets a weight of one half.
CHANCE_LINES = 20
# Stock turns over about weekly, so each busy week of a season is a separate stockout risk.
BUSY_WEEKS = 10
# Prior weight, in lines, for smoothing an item's quantities towards its category's, because a
# slow-moving item may not have had a large group booking yet.
TYPICAL_LINES = 30
POWERS = (1, 2, 3)


def forecast_category_demand(
    spark: SparkSession, source: Source, first_day: date = date(2024, 3, 1)
) -> DataFrame:
    """Forecast units per category and rental start date for the four weeks from ``first_day``.

    The baseline is the category's daily mean over the preceding four weeks. The forecast multiplies
    it by a weekday factor and a seasonal factor: last year's ratio of demand in the two weeks
    around the day to demand in the baseline period. Both factors are estimated across all
    categories, using only rentals that start before ``first_day``. Actual demand is also returned.
    """
    db = open_database(spark, source)
    offset = col("offset")
    demand = (
        join_lines_with_equipment(db)
        .join(db["rentals"], "rental_id")
        .groupBy("category", datediff("start_date", lit(first_day)).alias("offset"))
        .agg(F.sum("quantity").alias("units"))
    )
    # From here on there is one row per category and day.
    offsets = explode(
        sequence(lit(-YEAR - FOUR_WEEKS_IN_DAYS), lit(FOUR_WEEKS_IN_DAYS - 1))
    )
    date_spine = (
        db["equipment"].select("category").distinct().withColumn("offset", offsets)
    )
    past_units = when(offset < 0, col("units"))
    daily_demand = (
        date_spine.join(demand, ["category", "offset"], "full")
        .fillna(0)
        .withColumn("chain_units", F.sum(past_units).over(Window.partitionBy("offset")))
    )

    category_window = Window.partitionBy("category")

    def trailing_mean(column: str, end_offset: int) -> Column:
        in_lookback = offset.between(end_offset - FOUR_WEEKS_IN_DAYS, end_offset - 1)
        return avg(when(in_lookback, col(column))).over(category_window)

    def ratio_or_one(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(1.0))

    weekday_window = Window.partitionBy("category", pmod(offset, lit(7)))
    prior_year_window = category_window.orderBy(offset).rangeBetween(
        -YEAR - 7, -YEAR + 6
    )
    chain_total = F.sum("chain_units")
    weekday_factor = ratio_or_one(
        7 * chain_total.over(weekday_window), chain_total.over(category_window)
    )
    seasonal_factor = ratio_or_one(
        avg("chain_units").over(prior_year_window), trailing_mean("chain_units", -YEAR)
    )
    baseline = trailing_mean("units", 0)
    return daily_demand.select(
        "category",
        date_add(lit(first_day), offset).alias("day"),
        col("units").alias("actual_units"),
        baseline.alias("baseline_units"),
        greatest(baseline * weekday_factor * seasonal_factor, lit(0.0)).alias(
            "forecast_units"
        ),
    ).filter(
        col("day").between(first_day, first_day + timedelta(FOUR_WEEKS_IN_DAYS - 1))
    )


def plan_next_season_stock(
    spark: SparkSession,
    source: Source,
    service_level: float = 0.95,
    season_1: Season = FIRST_SEASON,
    season_2: Season = SECOND_SEASON,
) -> DataFrame:
    """Propose a stock level per item to cover peak daily demand in the season after ``season_2``.

    Units count as rented until their actual return, so late returns add to demand. A category's
    next peak is its last peak times ``growth``: its growth since ``season_1``, shrunk towards 1
    for small samples. An item's ``expected_peak`` is its share of that peak by unit-days.
    Safety stock is sized to avoid a stockout all season with probability ``service_level``,
    assuming Poisson line arrivals with historical quantities. An item that has sold out gets at
    least its own peak demand. ``units_to_buy`` is negative for a surplus, and null if stock is
    untracked.
    """
    db = open_database(spark, source)
    intervals = materialize(_build_rental_intervals(db))
    items = (
        db["equipment"]
        .select("equipment_id", "category", "stock")
        .join(_compute_item_usage(intervals), "equipment_id", "left")
    )
    item_forecasts = skew_join(
        items,
        _forecast_category_demand(intervals, season_1, season_2),
        "category",
        "left",
    )

    expected_peak = zeroifnull(
        col("next_peak") * try_divide("unit_days", "category_unit_days")
    )
    target_stock = zeroifnull(
        ceil(expected_peak + _compute_safety_stock(expected_peak, service_level))
    )
    min_stock = when(col("sold_out_days") > 0, col("peak_units")).otherwise(0)
    proposed_stock = greatest(target_stock, min_stock)
    return item_forecasts.select(
        "equipment_id",
        "category",
        "stock",
        zeroifnull("peak_units").alias("peak_units"),
        zeroifnull("sold_out_days").alias("sold_out_days"),
        try_divide("late_unit_days", "unit_days").alias("late_share"),
        coalesce("growth", lit(1.0)).alias("growth"),
        expected_peak.alias("expected_peak"),
        proposed_stock.alias("proposed_stock"),
        (proposed_stock - col("stock")).alias("units_to_buy"),
    )


def _compute_safety_stock(expected_peak: Column, service_level: float) -> Column:
    """Estimate safety stock for compound Poisson demand using the Cornish-Fisher expansion."""
    z = NormalDist().inv_cdf(service_level ** (1 / BUSY_WEEKS))
    sum_qty, sum_qty_squared, sum_qty_cubed = (
        col(f"sum_of_power_{n}") + TYPICAL_LINES * col(f"mean_of_power_{n}")
        for n in POWERS
    )
    # The second term is the sampling variance of a mean estimated from this many lines.
    variance = (
        expected_peak * sum_qty_squared / sum_qty
        + expected_peak * expected_peak / col("lines")
    )
    return z * sqrt(variance) + (z * z - 1) / 6 * sum_qty_cubed / sum_qty_squared


def _build_rental_intervals(db: Database) -> DataFrame:
    """Return each line's rental interval, with ``back`` as the logged or else agreed return date.

    Every interval lasts at least one day.
    """
    lines = join_lines_with_equipment(db).filter(col("quantity") > 0)
    end_date = coalesce(to_date("returned_at"), "return_date")
    return skew_join(lines, rentals_with_returns(db), "rental_id").select(
        "equipment_id",
        "category",
        "stock",
        "quantity",
        "start_date",
        greatest(end_date, date_add("start_date", 1)).alias("back"),
        greatest("return_date", date_add("start_date", 1)).alias("due"),
    )


def _unit_days_since(column: str) -> Column:
    return col("quantity") * greatest(datediff("back", column), lit(0))


def _units_on_rent_over_time(intervals: DataFrame, *keys: str) -> DataFrame:
    return sum_active_intervals(
        intervals, keys, col("start_date"), col("back"), units=col("quantity")
    )


def _compute_item_usage(intervals: DataFrame) -> DataFrame:
    usage_totals = intervals.groupBy("equipment_id").agg(
        F.sum(_unit_days_since("start_date")).alias("unit_days"),
        F.sum(_unit_days_since("due")).alias("late_unit_days"),
        count("*").alias("lines"),
        *(F.sum(F.pow("quantity", n)).alias(f"sum_of_power_{n}") for n in POWERS),
    )
    is_sold_out = (col("units") > 0) & (col("units") >= col("stock"))
    peak_usage = (
        _units_on_rent_over_time(intervals, "equipment_id", "stock")
        .groupBy("equipment_id")
        .agg(
            F.max("units").alias("peak_units"),
            F.sum(when(is_sold_out, datediff("next_day", "day"))).alias(
                "sold_out_days"
            ),
        )
    )
    return usage_totals.join(peak_usage, "equipment_id")


def _forecast_category_demand(
    intervals: DataFrame, season_1: Season, season_2: Season
) -> DataFrame:
    def overlap_days(season: Season) -> Column:
        end = least("next_day", date_add(lit(season.last_day), 1))
        return greatest(datediff(end, greatest("day", lit(season.first_day))), lit(0))

    units = col("units")
    observed_growth = try_divide(
        F.sum(units * overlap_days(season_2)), F.sum(units * overlap_days(season_1))
    )
    sample_size = least(
        *(count_if(s.contains(col("start_date"))) for s in (season_1, season_2))
    )
    category_stats = intervals.groupBy("category").agg(
        (sample_size / (sample_size + CHANCE_LINES)).alias("believed"),
        *(avg(F.pow("quantity", n)).alias(f"mean_of_power_{n}") for n in POWERS),
    )
    growth = coalesce(F.pow("observed", "believed"), lit(1.0))
    return (
        _units_on_rent_over_time(intervals, "category")
        .groupBy("category")
        .agg(
            F.sum(units * datediff("next_day", "day")).alias("category_unit_days"),
            F.max(when(overlap_days(season_2) > 0, units)).alias("last_peak"),
            observed_growth.alias("observed"),
        )
        .join(category_stats, "category")
        .withColumns({"growth": growth, "next_peak": col("last_peak") * growth})
    )
