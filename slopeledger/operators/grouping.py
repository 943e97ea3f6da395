"""Grouping and join helpers that tolerate data skew."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    pmod,
    signum,
    xxhash64,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the lowest ``order_col`` per key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, keys, "min_by", order_col)


def last_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the highest ``order_col`` per key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, keys, "max_by", order_col)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: str, order_col: str
) -> DataFrame:
    # Unlike a ranking window, this hash aggregate partially aggregates each key before the shuffle.
    value_cols = [name for name in df.columns if name not in keys]
    agg_exprs = [
        expr(f"{agg_func}(`{name}`, `{order_col}`) AS `{name}`") for name in value_cols
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def with_group_size(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Add ``group_size`` and ``group_first``: the row count and minimum ``id_col`` per key.

    A window over the key would send a hot key to a single task. Instead, rows are salted by id,
    the window runs over one subtotal per salt, and the totals are joined back on key and salt.
    Rows with a null in their key belong to no group and are dropped.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", pmod(xxhash64(id_col), lit(num_salts)))
    key_window = Window.partitionBy(*keys)
    totals = salted.groupBy(*keys, "_salt").agg(
        F.sum(count("*")).over(key_window).alias("group_size"),
        F.min(F.min(id_col)).over(key_window).alias("group_first"),
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def skew_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have a hot key, to a table already aggregated or joined on that key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. Hiding the
    partitioning of the join's inputs and output ensures that. A small ``lookup`` is still
    broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # greatest(key, key) preserves the value but is opaque to the query planner.
    opaque_keys = {key: greatest(key, key) for key in keys}

    def hide_partitioning(input_df: DataFrame) -> DataFrame:
        return input_df.withColumns(opaque_keys)

    return hide_partitioning(
        hide_partitioning(df).join(hide_partitioning(lookup), keys, how)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is present in ``keys_df``. Either side may be skewed."""
    return skew_join(df, keys_df.select(key).distinct(), key, "left_semi")


def key_range_predicate(df: DataFrame, key: str, max_ranges: int = 8) -> Column:
    """Build a pushdown predicate of up to ``max_ranges`` ranges covering every integer ``key``.

    The keys of ``df`` are grouped into log-scale buckets about 1% of their magnitude wide, so there
    are fewer than 9,000 buckets. The ranges are split at the widest gaps between buckets.
    """
    value = col(key).cast("double")
    bucket = floor(100 * signum(value) * log1p(F.abs(value)))
    bounds_df = df.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key))
    bounds = sorted(row[1:] for row in bounds_df.collect())
    if not bounds:
        return lit(False)
    splits_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    index_ranges = pairwise([0, *sorted(splits_by_gap[: max_ranges - 1]), len(bounds)])
    predicates = (
        col(key).between(bounds[start][0], bounds[end - 1][1])
        for start, end in index_ranges
    )
    return reduce(operator.or_, predicates)


def with_exists_flag(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean column ``flag`` indicating whether the row's key exists in ``lookup``.

    ``lookup`` must be unique on ``keys``.
    """
    joined = df.join(lookup.select(*keys, lit(True).alias(flag)), list(keys), "left")
    return joined.select(*df.columns, col(flag).isNotNull().alias(flag))
