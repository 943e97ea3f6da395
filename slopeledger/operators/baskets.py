"""Frequent pair mining: co-occurrence counts for items in the same basket."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from slopeledger.operators.grouping import skew_join, union_all, with_exists_flag
from slopeledger.sources.scratch import materialize

_PAIR_COLUMNS = ["a", "b", "baskets_a", "baskets_b"]


def find_frequent_pairs(
    members: DataFrame, min_support: int, large_basket_threshold: int = 64
) -> DataFrame:
    """Return all item pairs (``a`` < ``b``) that co-occur in at least ``min_support`` baskets.

    ``members`` has one row per ``basket`` and ``item``. In the result, ``together`` is the pair's
    co-occurrence count, and ``baskets_a`` and ``baskets_b`` are each item's total basket count.

    The counts are exact, but large baskets are not expanded into pairs where that can be avoided.
    Two filters generate candidates that cover every frequent pair, and only those candidates are
    looked up in the skipped baskets:

    - Prefix filtering: each item skips up to ``min_support - 1`` of its largest baskets, flagged
      ``aside``. A frequent pair is still found in the smallest basket that it shares (Chaudhuri,
      Ganti and Kaushik, 2006).
    - Subset enumeration: a frequent pair that co-occurs only in large baskets shares a combination
      of ``min_support`` of them (Deng, Tao and Li, 2018). Items for which this is cheaper are
      flagged ``combined``. They are matched with each other by combination instead of being
      paired within large baskets.

    ``large_basket_threshold`` affects only performance. Baskets up to that size are cheaper to
    expand than to look up. Larger ones that must be expanded are distributed across tasks in tiles
    of that width.
    """
    support = members.groupBy("item").agg(F.count("*").alias("baskets"))
    frequent = skew_join(members, support.filter(col("baskets") >= min_support), "item")
    eligible = materialize(_with_basket_size(frequent, members).filter(col("size") > 1))

    is_large = col("size") > large_basket_threshold
    small_basket_counts = _count_meetings(
        eligible.filter(~is_large), large_basket_threshold
    )
    if eligible.filter(is_large).isEmpty():
        return small_basket_counts.filter(col("together") >= min_support)

    size_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("size"), "basket")
    )
    large = materialize(
        eligible.filter(is_large).withColumn("aside", size_rank < min_support)
    )
    combinations = _combine_large_baskets(large, min_support)
    combined_items = combinations.select("item").distinct()
    large = materialize(with_exists_flag(large, combined_items, ["item"], "combined"))

    uncombined, combined = (
        large.filter(f"NOT aside AND combined = {flag}") for flag in (False, True)
    )
    combination_pairs = _count_meetings(
        combinations.filter("size > 1"), large_basket_threshold
    )
    partial_counts = [
        small_basket_counts,
        _count_meetings(
            uncombined, large_basket_threshold, uncombined.unionByName(combined)
        ),
        _count_meetings(
            combined.join(uncombined, "basket", "left_semi"),
            large_basket_threshold,
            uncombined,
        ),
        combination_pairs.withColumn("together", lit(0)),
    ]
    candidates = materialize(_sum_pair_counts(union_all(partial_counts)))

    # Look up each candidate's skipped baskets: first those where ``a`` is ``aside`` or both items
    # are ``combined``, then those skipped only because ``b`` is ``aside``.
    flags = large.select("basket", "item", "aside", "combined")
    flags_a, flags_b = (
        flags.toDF("basket", side, f"aside_{side}", f"combined_{side}") for side in "ab"
    )
    uncounted = [
        candidates.join(flags_a.filter("aside_a OR combined_a"), "a")
        .join(flags_b, ["basket", "b"])
        .filter("aside_a OR combined_b"),
        candidates.join(flags_b.filter("aside_b"), "b")
        .join(flags_a.filter("NOT aside_a"), ["basket", "a"])
        .filter("NOT (combined_a AND combined_b)"),
    ]
    totals = _sum_pair_counts(
        union_all([candidates, union_all(uncounted).withColumn("together", lit(1))])
    )
    return totals.filter(col("together") >= min_support)


def _with_basket_size(df: DataFrame, members: DataFrame) -> DataFrame:
    return skew_join(
        df, members.groupBy("basket").agg(F.count("*").alias("size")), "basket"
    )


def _sum_pair_counts(pair_counts: DataFrame) -> DataFrame:
    return pair_counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("together").alias("together"))


def _combine_large_baskets(large_members: DataFrame, count: int) -> DataFrame:
    """Emit each combination of ``count`` of an item's large baskets as a synthetic ``basket``.

    An item is included only if this generates fewer pairs than expanding its baskets would.
    """
    num_baskets = F.count("*")
    num_combinations = math.prod(
        ((num_baskets - i) / (i + 1) for i in range(count)), start=lit(1.0)
    )
    costs = large_members.groupBy("item").agg(
        F.sum(when(~col("aside"), col("size"))).alias("expanding"),
        num_combinations.alias("ways"),
    )
    prefixes = (
        skew_join(large_members, costs.filter("ways < expanding"), "item")
        .groupBy("item", "baskets", "expanding")
        .agg(sort_array(collect_list("basket")).alias("rest"), lit(0).alias("basket"))
    )
    for remaining in reversed(range(count)):
        choices = posexplode(F.slice("rest", 1, size("rest") - remaining))
        prefixes = prefixes.select("*", choices.alias("at", "chosen")).select(
            "item",
            "baskets",
            "expanding",
            F.slice("rest", col("at") + 2, size("rest")).alias("rest"),
            xxhash64("basket", "chosen").alias("basket"),
        )
    combinations = materialize(prefixes.drop("rest"))
    pairing_cost = F.sum("size").over(Window.partitionBy("item"))
    with_cost = _with_basket_size(combinations, combinations).withColumn(
        "meeting", pairing_cost
    )
    return materialize(with_cost.filter("meeting < expanding"))


def _count_meetings(
    members: DataFrame, tile_width: int, partners: DataFrame | None = None
) -> DataFrame:
    """Count co-occurrences of items ``a`` in ``members`` and ``b`` in ``partners``, where a < b.

    If ``partners`` is omitted, ``members`` is self-joined.
    """
    num_tiles = ceil(col("size") / tile_width)

    def build_join_side(df: DataFrame, name: str, tile: Column) -> DataFrame:
        tiled = df.select("basket", "item", "baskets", tile.alias("tile"))
        return tiled.withColumnsRenamed({"item": name, "baskets": f"baskets_{name}"})

    left = build_join_side(members, "a", explode(sequence(lit(0), num_tiles - 1)))
    right = build_join_side(
        members if partners is None else partners,
        "b",
        pmod(xxhash64("item"), num_tiles),
    )
    pairs = left.join(right, ["basket", "tile"]).filter(col("a") < col("b"))
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("together"))
