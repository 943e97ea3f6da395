"""Hierarchy traversal and connected components in a logarithmic number of iterations.

A hierarchy is a table of ``node`` and ``parent``. A parent may be null or unknown, and parent
chains may contain cycles. No iteration holds more than one row per node or edge.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from slopeledger.operators.grouping import skew_join, with_exists_flag
from slopeledger.sources.scratch import materialize, release, replace_materialized


def _with_known_parent(nodes: DataFrame) -> DataFrame:
    """Add the pointer column ``ahead``: the node's parent if it exists in ``nodes``, else null."""
    flagged = with_exists_flag(
        nodes, nodes.select("node").toDF("parent"), ["parent"], "_known"
    )
    return flagged.withColumn("ahead", when(col("_known"), col("parent"))).drop(
        "_known"
    )


def _join_next_node(state: DataFrame) -> DataFrame:
    """Add the struct ``next``, which holds the row of the node that ``ahead`` points to."""
    targets = state.select(
        col("node").alias("ahead"), struct(*state.columns).alias("next")
    )
    return state.join(targets, "ahead", "left")


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its root (``top``) and its ``depth`` below that root.

    Both are null if the parent chain leads into a cycle. Uses pointer jumping, which doubles the
    pointer distance in each iteration. Once an iteration resolves no new nodes, the remaining
    nodes can never reach a root.
    """
    is_resolved = col("ahead").isNull()
    state = _with_known_parent(nodes).select(
        "node",
        "ahead",
        when(is_resolved, col("node")).alias("top"),
        when(is_resolved, 0).otherwise(1).cast("long").alias("depth"),
    )
    prev_unresolved_count = None
    while True:
        next_state = _join_next_node(state).select(
            "node",
            "next.ahead",
            coalesce("top", "next.top").alias("top"),
            (col("depth") + zeroifnull("next.depth")).alias("depth"),
        )
        state = replace_materialized(state, next_state)
        unresolved_count = state.filter(~is_resolved).count()
        if unresolved_count in (0, prev_unresolved_count):
            return state.select(
                "node", "top", when(is_resolved, col("depth")).alias("depth")
            )
        prev_unresolved_count = unresolved_count


def compute_subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its ``measures`` summed over itself and all its descendants.

    After k iterations a node holds the total of the nodes fewer than 2**k levels below it, and
    propagates that to the ancestor 2**k levels up. Nodes on a cycle would be counted repeatedly,
    so they instead get the total of all nodes on or leading into their cycle.
    """
    state = _with_known_parent(nodes).select(
        "node", "ahead", col("node").alias("lowest"), *measures
    )
    sums = [F.sum(name).alias(name) for name in measures]
    prev_progress = None
    while True:
        descendant_totals = state.groupBy(col("ahead").alias("node")).agg(
            struct(*sums).alias("below")
        )
        next_state = (
            _join_next_node(state)
            .join(descendant_totals, "node", "left")
            .select(
                "node",
                "next.ahead",
                least("lowest", "next.lowest").alias("lowest"),
                *(
                    (col(name) + zeroifnull(f"below.{name}")).alias(name)
                    for name in measures
                ),
            )
        )
        state = replace_materialized(state, next_state)
        # Once the set of pointer targets stops shrinking, it is exactly the nodes on cycles.
        # Once ``lowest`` stops decreasing, each of those nodes holds the minimum id of its cycle.
        progress = state.agg(
            count_distinct("ahead").alias("targets"),
            F.sum(col("lowest").cast("decimal(20,0)")),
        ).first()
        if progress.targets == 0 or progress == prev_progress:
            break
        prev_progress = progress

    cycle_nodes = state.join(
        state.select("ahead").toDF("node").distinct(), "node", "left_semi"
    )
    cycle_labels = cycle_nodes.select("node", col("lowest").alias("circle"))
    cycle_totals = (
        state.select("node", "ahead")
        .join(cycle_labels.toDF("ahead", "circle"), "ahead")
        .join(nodes, "node")
        .groupBy("circle")
        .agg(struct(*sums).alias("around"))
    )
    corrected = state.join(
        skew_join(cycle_labels, cycle_totals, "circle"), "node", "left"
    )
    return corrected.select(
        "node", *(coalesce(f"around.{name}", name).alias(name) for name in measures)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with its ``component`` id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): in each iteration every node
    merges into the node with the lowest hash among itself and its neighbours, which shrinks the
    graph by a constant factor regardless of id order. Nodes with only self-loops are excluded.

    Edges often form stars around their lowest id, which ranking by id collapses in one iteration.
    Nodes are therefore ranked by id instead of by hash for as long as that halves the edge count.
    """
    edges = materialize(edges.filter(col("a") != col("b")))
    mappings, edge_count, rank_by_id = [], edges.count(), True
    for seed in count():
        endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
        ranks = {
            side: lit(0) if rank_by_id else xxhash64(lit(seed), side) for side in "ab"
        }
        min_endpoint = least(
            *(struct(ranks[side], col(side).alias("id")) for side in "ab")
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(F.min(min_endpoint)["id"].alias("component"))
        )
        mappings.append(mapping)
        relabelled = edges.join(mapping.toDF("a", "x"), "a").join(
            mapping.toDF("b", "y"), "b"
        )
        cross_edges = relabelled.filter(col("x") != col("y"))
        contracted = cross_edges.select(
            least("x", "y").alias("a"), greatest("x", "y").alias("b")
        )
        edges = replace_materialized(edges, contracted.distinct())
        prev_edge_count = edge_count
        edge_count = edges.count()
        rank_by_id = rank_by_id and 2 * edge_count <= prev_edge_count
        if not edge_count:
            break

    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    labels = replace_materialized(edges, labels)
    for mapping in mappings:
        release(mapping)
    return labels
