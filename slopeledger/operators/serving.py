"""Allocate stock to rental lines in FIFO order, without letting stock fall below zero.

Whether a line is served depends on every earlier decision for its item. Until a line is rejected,
however, stock levels are a running sum. Levels are therefore computed optimistically, as if every
line were served, which is exact up to an item's first shortfall. Only the rest is replayed row by row.

Movements may be heavily skewed towards one item, so its movements are split into slices of bounded
size. Each pass sums a range of slices, keeps those up to the first with a shortfall and replays that
one. The next pass resumes from there with twice as many slices as this one kept. Each movement is
thus replayed at most once, and the sums cover the movements about twice at most. Items that fit in
one slice carry no state between passes and are resolved up front.

A movement is either a withdrawal (``is_taking``) or a return of a line's units. ``change`` is its
stock delta if its line is served, and ``level`` is the resulting stock level.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when, zeroifnull

from slopeledger.operators.grouping import (
    skew_join,
    union_all,
    with_group_size,
    with_exists_flag,
)
from slopeledger.operators.ordering import (
    PreviousValue,
    RunningTotal,
    with_running_values,
    with_slices,
)
from slopeledger.operators.stock import MANY_RETURNS_THRESHOLD
from slopeledger.sources.scratch import (
    materialize,
    materialize_all,
    replace_materialized,
)

SLICE_ROWS = 1_000_000

_MOVEMENT_ORDER = ("feed_id", "is_taking")
_LINE_COLUMNS = ("feed_id", "rental_id", "equipment_id", "quantity")


def allocate_stock_in_order(
    new_lines: DataFrame,
    returns: DataFrame,
    stored_lines: DataFrame,
    equipment: DataFrame,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``served`` and ``stock_after`` to each new line of known equipment, in ``feed_id`` order.

    A line is served if its item is untracked or has enough stock. A rejected line leaves stock
    unchanged. Each return restocks its rental's stored lines and the new lines served so far.
    ``slice_rows`` affects only performance.
    """
    stock = equipment.select("equipment_id", "stock")
    delta = when(col("is_taking"), -col("quantity")).otherwise(col("quantity"))
    movements = skew_join(
        _build_stock_movements(new_lines, returns, stored_lines), stock, "equipment_id"
    )
    movements = movements.withColumns({"change": delta, "served": lit(True)})
    movements, num_slices = with_slices(
        movements, "equipment_id", _MOVEMENT_ORDER, slice_rows
    )

    is_tracked = col("stock").isNotNull()
    resolved_dfs = [
        movements.filter(~is_tracked),
        *_resolve_movements(movements.filter(is_tracked), num_slices),
    ]
    lines = union_all(resolved_dfs).filter("is_taking")
    return lines.select(*_LINE_COLUMNS, "served", col("level").alias("stock_after"))


def _resolve_movements(movements: DataFrame, num_slices: int) -> Iterator[DataFrame]:
    """Yield the movements with their final ``served`` and ``level``, one slice range at a time."""
    yield _replay_shortfalls(
        _with_optimistic_stock_levels(movements.filter("NOT _is_cut"))
    )
    if num_slices == 1:
        return

    sliced_df = movements.filter("_is_cut")
    last_slice_by_line = sliced_df.groupBy("line_id").agg(
        F.max("_slice").alias("returned_until")
    )
    sliced_df = skew_join(sliced_df, last_slice_by_line, "line_id", "left")
    # Sorting by slice lets each pass skip the files of other slices. Rows with equal sort keys share
    # a partition, so the extra keys keep one task from getting the same slice of every item.
    movements = materialize(sliced_df.sort("_slice", "equipment_id", *_MOVEMENT_ORDER))
    net_changes = movements.select("equipment_id", "_slice", "change").limit(0)
    rejected_lines = movements.select("line_id", "returned_until").limit(0)
    first_slice, slices_per_pass = 0, 1
    while first_slice < num_slices:
        batch_df = movements.filter(
            col("_slice").between(first_slice, first_slice + slices_per_pass - 1)
        )
        optimistic_df = _with_optimistic_stock_levels(
            _with_opening_stock(batch_df, net_changes, rejected_lines)
        )
        shortfall_slice = (
            optimistic_df.filter("contested").agg(F.min("_slice")).first()[0]
        )
        last_slice = (
            first_slice + slices_per_pass - 1
            if shortfall_slice is None
            else shortfall_slice
        )
        resolved_df = _replay_shortfalls(
            optimistic_df.filter(col("_slice") <= last_slice)
        )
        yield resolved_df

        first_slice, slices_per_pass = last_slice + 1, 2 * (
            last_slice + 1 - first_slice
        )
        if first_slice < num_slices:
            by_item = union_all([net_changes, resolved_df.filter("served")]).groupBy(
                "equipment_id"
            )
            net_changes = replace_materialized(
                net_changes,
                by_item.agg(lit(last_slice), F.sum("change")).toDF(
                    *net_changes.columns
                ),
            )
            newly_rejected = resolved_df.filter("is_taking AND NOT served").select(
                *rejected_lines.columns
            )
            rejected_lines = replace_materialized(
                rejected_lines,
                rejected_lines.union(newly_rejected).filter(
                    f"returned_until > {last_slice}"
                ),
            )


def _with_opening_stock(
    batch_df: DataFrame, net_changes: DataFrame, rejected_lines: DataFrame
) -> DataFrame:
    """Zero out the returns of ``rejected_lines`` and set ``stock`` to each slice's opening level."""
    flagged_df = with_exists_flag(batch_df, rejected_lines, ["line_id"], "void")
    batch_df = flagged_df.withColumn(
        "change", when(col("void"), 0).otherwise(col("change"))
    )
    slice_keys = ["equipment_id", "_slice"]
    item_window = Window.partitionBy("equipment_id").orderBy("_slice")
    opening_offsets = (
        union_all([net_changes, batch_df])
        .groupBy(*slice_keys)
        .agg(
            (F.sum(F.sum("change")).over(item_window) - F.sum("change")).alias(
                "moved_before"
            )
        )
    )
    joined_df = skew_join(batch_df, opening_offsets, slice_keys)
    return joined_df.withColumn("stock", col("stock") + col("moved_before"))


def _with_optimistic_stock_levels(movements: DataFrame) -> DataFrame:
    """Add ``level``, and flag movements from a slice's first shortfall onward as ``contested``."""
    running_window = (
        Window.partitionBy("equipment_id", "_slice")
        .orderBy(*_MOVEMENT_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    optimistic_df = movements.withColumn(
        "level", col("stock") + F.sum("change").over(running_window)
    )
    is_shortfall = col("is_taking") & (col("level") < 0)
    return materialize(
        optimistic_df.withColumn(
            "contested", bool_or(is_shortfall).over(running_window)
        )
    )


def _replay_shortfalls(optimistic_df: DataFrame) -> DataFrame:
    contested = optimistic_df.filter("contested")
    if contested.isEmpty():
        return optimistic_df
    return optimistic_df.filter("NOT contested").unionByName(_replay(contested))


def _replay(contested: DataFrame) -> DataFrame:
    """Recompute ``served`` and ``level`` sequentially. Expects at most one slice per item."""
    columns = ("equipment_id", "line_id", "is_taking", "change", "level")

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_item = None
        for batch in batches:
            served, levels = [], []
            for movement in zip(*(batch[name].to_pylist() for name in columns)):
                equipment_id, line_id, is_withdrawal, delta, optimistic_level = movement
                if equipment_id != current_item:
                    current_item = equipment_id
                    level = optimistic_level - delta
                    rejected_ids = set()
                if is_withdrawal and level + delta < 0:
                    rejected_ids.add(line_id)
                served.append(line_id not in rejected_ids)
                level += delta * served[-1]
                levels.append(level)
            updated_columns = {"served": served, "level": levels}
            arrays = [
                updated_columns.get(name, batch[name]) for name in batch.schema.names
            ]
            yield pa.record_batch(arrays, schema=batch.schema)

    sorted_df = contested.repartition("equipment_id").sortWithinPartitions(
        "equipment_id", *_MOVEMENT_ORDER
    )
    return materialize(sorted_df.mapInArrow(replay_partition, sorted_df.schema))


def _build_stock_movements(
    new_lines: DataFrame, returns: DataFrame, stored_lines: DataFrame
) -> DataFrame:
    """Build one withdrawal row per new line, plus rows for the units that returns may restock.

    ``line_id`` is the ``feed_id`` of the corresponding new line, or null for a stored line.
    """
    columns = ["rental_id", "equipment_id", "quantity"]
    materialized = materialize_all(
        takings=new_lines.select("feed_id", *columns, col("feed_id").alias("line_id")),
        returns=with_group_size(
            returns.select("feed_id", "rental_id"), ["rental_id"], "feed_id"
        ),
    )
    takings = materialized["takings"]
    returns = materialized["returns"]
    lines = union_all([takings.drop("feed_id"), stored_lines.select(*columns)])

    restock_dfs = []
    skewed_returns = returns.filter(col("group_size") > MANY_RETURNS_THRESHOLD)
    if not skewed_returns.isEmpty():
        # Join each line to its rental's returns or its item's withdrawals, whichever are fewer.
        return_counts = skewed_returns.filter("feed_id = group_first").select(
            "rental_id", "group_size"
        )
        withdrawal_counts = takings.groupBy("equipment_id").count()
        counted_lines = skew_join(
            lines.join(return_counts, "rental_id", "left"),
            withdrawal_counts,
            "equipment_id",
        )
        has_fewer_withdrawals = zeroifnull("group_size") > col("count")
        restock_dfs.append(
            _sum_returns_between_withdrawals(
                counted_lines.filter(has_fewer_withdrawals), skewed_returns, takings
            )
        )
        lines = counted_lines.filter(~has_fewer_withdrawals)
    line_returns = lines.join(returns.select("feed_id", "rental_id"), "rental_id")
    restock_dfs.append(line_returns.filter("line_id IS NULL OR line_id < feed_id"))

    return takings.withColumn("is_taking", lit(True)).unionByName(
        union_all(restock_dfs).select(*takings.columns, lit(False).alias("is_taking"))
    )


def _sum_returns_between_withdrawals(
    lines: DataFrame, returns: DataFrame, takings: DataFrame
) -> DataFrame:
    """For each line and later withdrawal of its item, sum the units returned since the previous one."""
    line_withdrawals = lines.join(
        takings.select("equipment_id", "feed_id"), "equipment_id"
    ).filter("line_id IS NULL OR line_id <= feed_id")
    timeline = union_all(
        [line_withdrawals, returns.selectExpr("feed_id", "rental_id", "1 AS is_return")]
    )
    running_counts = with_running_values(
        timeline, "rental_id", ["feed_id"], so_far=RunningTotal("is_return")
    )
    per_line = running_counts.filter("is_return IS NULL").withColumn(
        "line", struct("rental_id", "equipment_id")
    )
    lagged_df = with_running_values(
        per_line, "line", ["feed_id"], before=PreviousValue("so_far")
    )
    return_count = col("so_far") - zeroifnull("before")
    later_withdrawals = lagged_df.filter("line_id IS NULL OR line_id < feed_id")
    return later_withdrawals.withColumn("quantity", col("quantity") * return_count)
