"""Employee performance and management hierarchy reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lit,
    rank,
    try_divide,
    zeroifnull,
)

from slopeledger.functions.rules import first_matching_label
from slopeledger.operators import billing, graph
from slopeledger.operators.staffing import get_store_employees
from slopeledger.schema import TOTAL
from slopeledger.sources.database import Database, Source, open_database
from slopeledger.sources.scratch import materialize


def _with_rental_totals(employees: DataFrame, db: Database) -> DataFrame:
    """Add each employee's ``rental_count`` and the ``revenue`` of those rentals."""
    rental_totals = (
        billing.rentals_with_bills(db)
        .groupBy("employee_id")
        .agg(
            count("*").alias("rental_count"),
            F.sum("amount").cast(TOTAL).alias("revenue"),
        )
    )
    return employees.join(rental_totals, "employee_id", "left").fillna(
        0, ["rental_count", "revenue"]
    )


def _build_hierarchy_edges(employees: DataFrame) -> DataFrame:
    return employees.withColumnsRenamed({"employee_id": "node", "manager_id": "parent"})


def employee_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Rank employees by revenue within each store, including rental counts and ratings."""
    db = open_database(spark, source)
    rating_stats = (
        db["ratings"]
        .groupBy("employee_id")
        .agg(
            count("rating").alias("rating_count"), avg("rating").alias("average_rating")
        )
    )
    # Window partitions stay small: one row per employee, regardless of rental volume.
    store_window = Window.partitionBy("store_id")
    return (
        _with_rental_totals(get_store_employees(db), db)
        .join(rating_stats, "employee_id", "left")
        .select(
            "employee_id",
            "store_id",
            "rental_count",
            "revenue",
            zeroifnull("rating_count").alias("rating_count"),
            "average_rating",
            try_divide(
                col("revenue").cast("double"), F.sum("revenue").over(store_window)
            ).alias("revenue_share"),
            rank()
            .over(store_window.orderBy(desc("revenue")))
            .cast("long")
            .alias("store_rank"),
        )
    )


def management_chain(spark: SparkSession, source: Source) -> DataFrame:
    """Find the root of each employee's management chain, flagging dangling references and cycles.

    The status is ``rooted`` if the root has no manager, ``dangling`` if the root's manager is
    unknown, and ``loop`` if the chain runs into a cycle and has no root.
    """
    edges = _build_hierarchy_edges(open_database(spark, source)["employees"]).select(
        "node", "parent"
    )
    chains = graph.find_roots(edges).join(edges.toDF("top", "above_top"), "top", "left")
    status = first_matching_label(
        {"loop": col("top").isNull(), "dangling": col("above_top").isNotNull()},
        "rooted",
    )
    return chains.select(
        col("node").alias("employee_id"),
        status.alias("chain_status"),
        col("top").alias("top_id"),
        col("depth").cast("int"),
    )


def team_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's own revenue and the total including direct and indirect reports.

    Each employee counts once per team, so all managers in a cycle have the same team.
    """
    db = open_database(spark, source)
    nodes = materialize(
        _build_hierarchy_edges(_with_rental_totals(db["employees"], db)).select(
            "node", "parent", "revenue", lit(1).cast("long").alias("size")
        )
    )
    teams = graph.compute_subtree_totals(nodes, ["size", "revenue"]).toDF(
        "node", "team_size", "team_revenue"
    )
    return nodes.join(teams, "node").select(
        col("node").alias("employee_id"),
        col("revenue").alias("own_revenue"),
        "team_size",
        col("team_revenue").cast(TOTAL),
    )
