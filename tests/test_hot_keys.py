"""Tests for skew-handling operators, using a session that splits small inputs into many tasks."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, spark_partition_id, zeroifnull

from slopeledger.operators import baskets as pairing
from slopeledger.operators.baskets import find_frequent_pairs
from slopeledger.operators.grouping import skew_join, with_group_size
from slopeledger.operators.ordering import (
    PreviousValue,
    RunningTotal,
    assign_ids,
    with_running_values,
)
from tests.support.tables import get_physical_plan, collect_sorted_rows

ROW_COUNT = 2_000


@pytest.fixture(scope="module")
def lopsided(spread_out):
    """Return a skewed DataFrame where half the rows have key 5 and a tenth have a null key.

    ``rare`` is sparse enough to be null across entire slices.
    """
    return spread_out.range(ROW_COUNT).selectExpr(
        "xxhash64(id) AS id",
        "CASE WHEN id % 2 = 0 THEN 5 WHEN id % 10 != 1 THEN id % 23 END AS key",
        "nullif(id % 7 - 3, 2) AS amount",
        "CASE WHEN id % 499 = 0 THEN id END AS rare",
    )


def max_partition_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("key", ["key", None])
def test_running_values_match_window_functions(lopsided, key):
    window = Window.partitionBy(*filter(None, [key])).orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = lopsided.select(
        "*",
        zeroifnull(F.sum("amount").over(window)),
        last("rare", True).over(preceding_window),
    )

    result_df = with_running_values(
        lopsided, key, ["id"], so_far=RunningTotal("amount"), last=PreviousValue("rare")
    )

    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
    assert max_partition_share(result_df) < 0.5


@pytest.mark.parametrize("keys, windows", [(1, 2), (500, 1)])
def test_running_values_shuffle_once_and_propagate_state_only_for_hot_keys(
    spread_out, written_plans, keys, windows
):
    timestamp_expr = "CAST(timestamp_micros(id) AS TIMESTAMP_NTZ) AS moment"
    df = spread_out.range(ROW_COUNT).selectExpr(
        f"id % {keys} AS key", timestamp_expr, "-id AS id", "1 AS one"
    )

    result_df = with_running_values(
        df, "key", ["moment", "id"], place=RunningTotal("one")
    )

    assert collect_sorted_rows(result_df, "moment", "place")[-1][1] == ROW_COUNT // keys
    assert result_df.filter(f"place != 1 - id div {keys}").isEmpty()
    assert "Exchange" not in written_plans[spread_out][-1]
    assert get_physical_plan(result_df).count(
        "Window ["
    ) == windows and "from_json" not in get_physical_plan(result_df)


def test_ids_are_consecutive_regardless_of_partitioning(lopsided):
    expected = [(*row, 100 + i) for i, row in enumerate(collect_sorted_rows(lopsided))]

    for partitioned_df in (lopsided.coalesce(1), lopsided.repartition(5, "amount")):
        assert (
            collect_sorted_rows(assign_ids(partitioned_df, ["id"], "number", start=100))
            == expected
        )


def test_group_sizes_are_computed_without_partition_skew(lopsided):
    window = Window.partitionBy("key")
    expected_df = lopsided.dropna(subset="key").select(
        "id", count("*").over(window), F.min("id").over(window)
    )

    result_df = with_group_size(lopsided, ["key"], "id")

    assert collect_sorted_rows(
        result_df, "id", "group_size", "group_first"
    ) == collect_sorted_rows(expected_df)
    assert max_partition_share(result_df) < 0.5


def test_skew_join_splits_hot_key_when_joined_to_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    ids_df = session.range(0, 50_000, 1, 8)
    skewed_df = ids_df.selectExpr("if(id % 9 > 0, 0, id) AS key", "hash(id) AS x")

    joined_df = (
        skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .sum("x", "count")
    )
    joined_df.collect()

    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("large_basket", [2, 7, 100])
def test_pair_counts_are_exact_for_any_large_basket_threshold(spark, large_basket):
    rng = Random(large_basket)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 3, 4, 8, 30])))
        for _ in range(25)
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    pairs_df = find_frequent_pairs(
        spark.createDataFrame(basket_items, ["basket", "item"]), 3, large_basket
    )

    expected = [
        (a, b, item_counts[a], item_counts[b], n)
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]
    assert collect_sorted_rows(pairs_df) == sorted(expected)


def test_two_full_catalogue_baskets_are_not_exploded_into_pairs(spark):
    items_df = spark.range(100_000).withColumnRenamed("id", "item")
    basket_items_df = items_df.selectExpr(
        "explode(array(-1, -2, item div 2)) AS basket", "item"
    )

    pairs_df = find_frequent_pairs(basket_items_df, 3)

    assert collect_sorted_rows(
        pairs_df.groupBy(col("b") - col("a"), "together").count()
    ) == [(1, 3, 50_000)]


@pytest.mark.parametrize("min_together", [2, 3])
def test_pair_counts_are_exact_when_only_some_items_match_by_basket_combinations(
    spark, min_together
):
    rng = Random(min_together)
    baskets_by_item = [
        rng.sample(range(14), rng.choice([3, 4, 4, 5, 12])) for _ in range(150)
    ]
    baskets_by_item = [
        {*baskets, 100 + item // 3} for item, baskets in enumerate(baskets_by_item)
    ]
    basket_items = [
        (basket, item)
        for item, baskets in enumerate(baskets_by_item)
        for basket in baskets
    ]

    pairs_df = find_frequent_pairs(
        spark.createDataFrame(basket_items, ["basket", "item"]), min_together, 8
    )

    all_pairs = [
        (a, b, len(baskets_by_item[a] & baskets_by_item[b]))
        for a, b in combinations(range(150), 2)
    ]
    assert collect_sorted_rows(pairs_df, "a", "b", "together") == [
        p for p in all_pairs if p[2] >= min_together
    ]


def test_items_in_three_large_baskets_generate_no_candidate_pairs(spark, monkeypatch):
    # Each item is a point in a 24x24x24 grid with one basket per coordinate, so no two items
    # share all three baskets.
    baskets_expr = (
        "explode(array(id % 24, 24 + id div 24 % 24, 48 + id div 576)) AS basket"
    )
    basket_items_df = spark.range(24**3).selectExpr(baskets_expr, "id AS item")
    count_cooccurrences = pairing._count_meetings
    captured_dfs = []
    monkeypatch.setattr(
        pairing,
        "_count_meetings",
        lambda *args: captured_dfs.append(count_cooccurrences(*args))
        or captured_dfs[-1],
    )

    assert find_frequent_pairs(basket_items_df, 3).isEmpty()
    assert all(df.isEmpty() for df in captured_dfs)
