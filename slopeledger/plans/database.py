"""Build the database, and load it with the changes published by earlier jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from slopeledger.operators import audit, billing, stock
from slopeledger.operators.batches import apply_table_changes
from slopeledger.operators.changes import apply_defaults
from slopeledger.operators.grouping import union_all
from slopeledger.operators.integrity import check_database
from slopeledger.schema import STORED_TABLES, TABLES, Table
from slopeledger.session import preferring
from slopeledger.sources import catalog
from slopeledger.sources.database import Database, Source, open_database
from slopeledger.sources.outputs import OutputFolder, Version, publishing
from slopeledger.sources.scratch import run_concurrently, temporary_steps

# The column summed as each table's control total, to reconcile a load with its source.
CONTROL_COLUMNS = {
    "rental_lines": "quantity",
    "payments": "amount",
    "equipment": "stock",
}

# Spark sizes tasks by compressed bytes. The joins and key checks here read mostly id columns,
# which expand to ten to twenty times their compressed size when sorted or hashed.
NARROW_ROW_SPARK_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    # Use a shuffled hash join when every partition of one side is within this threshold.
    # The other side is streamed, so no task has to sort the lines of a popular item.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "8m",
}


def build_database(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    database: str = "slopeledger",
    buckets: int | None = None,
) -> DataFrame:
    """Build the nine tables from the eight source tables and return row counts and control totals.

    Payments, automatic log events and stock levels are derived from the source rows. The tables
    and the two invoice views are registered in the catalog namespace ``database``. Rows that
    violate a declared constraint are still written, and are listed in ``violations``. This includes
    derived rows, such as negative stock or a bill that overflows the payment amount.

    With ``buckets``, every table that has a ``rental_id`` is bucketed by it. This costs a shuffle
    at write time, but lets later jobs on the catalog tables avoid the billing shuffles.
    """
    db = open_database(spark, source)
    billable_lines = db["rental_lines"].join(
        db["equipment"], "equipment_id", "left_semi"
    )
    stock_movements = stock.aggregate_stock_movements(
        db["rental_lines"], db["rental_log"]
    )
    derived_builders = {
        "equipment": lambda: stock.stock_balance(db["equipment"], stock_movements),
        "rental_log": lambda: audit.build_full_log(
            db.with_tables(rental_lines=billable_lines)
        ),
        "payments": lambda: billing.bills_to_payments(billing.bills(db)),
    }

    def build_table(table: Table, out: Version) -> None:
        df = (
            derived_builders[table.name]()
            if table.name in derived_builders
            else db[table.name]
        )
        catalog.write_table_files(
            apply_defaults(df, table), out.table_path(table.name), buckets
        )

    with (
        preferring(spark, NARROW_ROW_SPARK_CONF),
        temporary_steps(spark),
        publishing(spark, output_dir) as out,
    ):
        run_concurrently(
            spark,
            **{table.name: partial(build_table, table, out) for table in STORED_TABLES},
        )
        out.write("violations", check_database(open_database(spark, out.path)))

    locations = {table.name: out.table_path(table.name) for table in STORED_TABLES}
    catalog.create_tables(spark, database, locations, buckets)
    catalog.create_views(spark, database)
    catalog.create_temp_view_aliases(spark, database)
    catalog_tables = catalog.open_catalog(spark, database)
    return union_all(
        _compute_control_totals(name, df) for name, df in catalog_tables.items()
    )


def _compute_control_totals(name: str, df: DataFrame) -> DataFrame:
    total = (
        zeroifnull(F.sum(CONTROL_COLUMNS[name]))
        if name in CONTROL_COLUMNS
        else lit(None)
    )
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        total.cast("decimal(24,2)").alias("control_total"),
    )


def load_updated_tables(
    spark: SparkSession, source: Source, output_dir: str
) -> Database:
    """Apply the changes published in ``output_dir`` to the source, as input for the next job."""
    output = OutputFolder(spark, output_dir)
    latest = output.latest()
    changes = {name: latest.read(name) for name in latest.tables()}
    # A version with batch receipts is incremental. Any other version replaces the earlier ones.
    if "receipts" in changes:
        for name in changes.keys() - TABLES.keys():
            changes[name] = output.accumulated(name, changes[name].limit(0))
    return apply_table_changes(open_database(spark, source), changes)
