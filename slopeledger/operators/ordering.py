"""Sequential ids and running values over sequences that are too large for one task.

A large sequence is split into slices that are processed independently, and a table with one row per
slice carries state across the boundaries. Boundaries are sampled, which affects only load balance.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    inline,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from slopeledger.sources.scratch import materialize

_SAMPLES_PER_SLICE = 24
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class RunningTotal:
    """The cumulative sum of a column, including the current row. Nulls count as zero."""

    column: str

    def of_slice(self, order_by: Sequence[str]) -> Column:
        return F.sum(self.column)

    def across(self, partial_col: str) -> Column:
        return F.sum(partial_col)

    def continued(self, carry_over: Column, slice_window: WindowSpec) -> Column:
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return zeroifnull(carry_over) + F.sum(zeroifnull(self.column)).over(
            running_window
        )


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null value of a column before the current row."""

    column: str

    def of_slice(self, order_by: Sequence[str]) -> Column:
        return max_by(
            self.column, when(col(self.column).isNotNull(), struct(*order_by))
        )

    def across(self, partial_col: str) -> Column:
        return last(partial_col, ignorenulls=True)

    def continued(self, carry_over: Column, slice_window: WindowSpec) -> Column:
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(
            last(self.column, ignorenulls=True).over(preceding_window), carry_over
        )


def with_slices(
    df: DataFrame, key: str, order_by: Sequence[str], slice_rows: int | None = None
) -> tuple[DataFrame, int]:
    """Add ``_slice``, a zero-based slice index per key, and also return the most slices of any key.

    Only keys with more than about ``slice_rows`` rows are split, and ``_is_cut`` flags their rows.
    The default is the average rows per shuffle partition. Rows are materialized but not shuffled.
    """
    df = materialize(df)
    row_count = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_rows = max(
        slice_rows or math.ceil(row_count / num_partitions), _SAMPLES_PER_SLICE
    )
    single_slice_result = df.withColumns({"_slice": lit(0), "_is_cut": lit(False)}), 1
    if row_count <= slice_rows:
        return single_slice_result

    sort_key = struct(col(key).alias("key"), struct(*order_by).alias("order"))
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    bounds = (
        df.sample(_SAMPLES_PER_SLICE / slice_rows, seed=0)
        .select(sort_key.alias("place"), rank.alias("rank"))
        .filter(col("rank") % _SAMPLES_PER_SLICE == 0)
        .select("place", (col("rank") / _SAMPLES_PER_SLICE).cast("int").alias("number"))
    )
    json_agg = to_json(collect_list(struct("*")), _LOSSLESS_TIMESTAMP_OPTIONS)
    bounds_json, num_bounds, max_slice = bounds.agg(
        json_agg, count("*"), F.max("number")
    ).first()
    if not num_bounds:
        return single_slice_result

    # Binary search a constant array of all boundaries to count those below each row.
    sorted_bounds = sort_array(
        from_json(
            lit(bounds_json), ArrayType(bounds.schema), _LOSSLESS_TIMESTAMP_OPTIONS
        )
    )
    position = col("_below")
    search_df = df.withColumn("_below", lit(0))
    for step in (1 << bit for bit in reversed(range(num_bounds.bit_length()))):
        is_past_bound = get(sorted_bounds, position + step - 1)["place"] < sort_key
        search_df = search_df.withColumn(
            "_below", when(is_past_bound, position + step).otherwise(position)
        )
    prev_bound, next_bound = (
        when(bound["place"]["key"].eqNullSafe(col(key)), bound["number"])
        for bound in (get(sorted_bounds, position - 1), get(sorted_bounds, position))
    )
    slice_columns = {
        "_slice": zeroifnull(prev_bound),
        "_is_cut": coalesce(prev_bound, next_bound).isNotNull(),
    }
    # The generator stops the optimizer from copying the search into every downstream filter.
    slice_struct = struct(
        *(column.alias(name) for name, column in slice_columns.items())
    )
    return search_df.select(*df.columns, inline(array(slice_struct))), max_slice + 1


def with_running_values(
    df: DataFrame,
    key: str | None,
    order_by: Sequence[str],
    **aggregates: RunningTotal | PreviousValue
) -> DataFrame:
    """Add running values per ``key`` (over all rows if None), in ascending ``order_by`` order.

    Equivalent to a window function, with the same single shuffle, but a hot key is spread over many
    tasks. ``order_by`` should be unique within a key: ties are processed in arbitrary order.
    """
    keyed_df = df.withColumn("_group", col(key) if key else lit(0))
    sliced_df, num_slices = with_slices(keyed_df, "_group", order_by)
    carry_over = dict.fromkeys(aggregates, lit(None))
    if num_slices > 1:
        sliced_df = _with_carry_over(sliced_df, order_by, aggregates)
        carry_over = {name: col("_carried")[name] for name in aggregates}
    slice_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    running_columns = [
        agg.continued(carry_over[name], slice_window).alias(name)
        for name, agg in aggregates.items()
    ]
    return sliced_df.select(*df.columns, *running_columns)


def _with_carry_over(
    sliced_df: DataFrame,
    order_by: Sequence[str],
    aggregates: dict[str, RunningTotal | PreviousValue],
) -> DataFrame:
    """Add ``_carried``, the values at the end of the previous slice. Only split keys are broadcast."""
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_columns = [
        agg.across(name).over(preceding_window).alias(name)
        for name, agg in aggregates.items()
    ]
    slice_key = struct("_group", "_slice")
    carry_over_df = (
        sliced_df.filter("_is_cut")
        .groupBy("_group", "_slice")
        .agg(*(agg.of_slice(order_by).alias(name) for name, agg in aggregates.items()))
        .select(
            slice_key.alias("_carried_into"), struct(*carry_columns).alias("_carried")
        )
    )
    return sliced_df.join(
        broadcast(carry_over_df), slice_key == col("_carried_into"), "left"
    )


def assign_ids(
    df: DataFrame, order_by: Sequence[str], id_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive ids from ``start`` in ``order_by`` order, like an auto-increment column.

    If ``order_by`` is unique, the ids do not depend on how the input is ordered or partitioned.
    """
    # monotonically_increasing_id is consecutive within a partition.
    sliced_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    slice_stats = sorted(
        sliced_df.groupBy("_slice").agg(count("*"), F.min("_row")).collect()
    )
    first_ids = accumulate((size for _, size, _ in slice_stats), initial=start)
    offsets = {
        index: first_id - first_row
        for (index, _, first_row), first_id in zip(slice_stats, first_ids)
    }
    offset_array = lit(
        [offsets.get(index, 0) for index in range(max(offsets, default=0) + 1)]
    )
    return sliced_df.select(
        *df.columns, (col("_row") + offset_array[col("_slice")]).alias(id_col)
    )


def next_id(df: DataFrame, column: str) -> int:
    """Return the maximum id in ``column`` plus one, or 1 if the table is empty."""
    max_id = df.agg(F.max(column)).first()[0]
    return 1 if max_id is None else max_id + 1
