"""Sweep-line aggregation over date intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lead, struct


def sum_active_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    **amounts: Column
) -> DataFrame:
    """Sum the ``amounts`` of active intervals per key, on each day an interval starts or ends.

    Intervals are half-open, ``[start, end)``. A null ``end`` means open-ended, and empty intervals
    are ignored. Each result row is valid from ``day`` until ``next_day``, which is null on a key's
    last row. Intervals are not exploded into days: each becomes two deltas, which are aggregated
    per day before the window, so a window partition has at most one row per calendar day.
    """

    def build_delta(day: Column, sign: int) -> Column:
        signed_amounts = [
            (amount * sign).alias(name) for name, amount in amounts.items()
        ]
        return struct(day.alias("day"), *signed_amounts)

    deltas = (
        intervals.filter(end.isNull() | (end > start))
        .select(*keys, inline(array(build_delta(start, 1), build_delta(end, -1))))
        .filter(col("day").isNotNull())
    )
    daily_deltas = deltas.groupBy(*keys, "day").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    day_window = Window.partitionBy(*keys).orderBy("day")
    return daily_deltas.select(
        *keys,
        "day",
        lead("day").over(day_window).alias("next_day"),
        *(F.sum(name).over(day_window).alias(name) for name in amounts),
    )
