"""Register and access the nine stored tables in the Spark catalog."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slopeledger.schema import STORED_TABLES
from slopeledger.sources import files
from slopeledger.sources.database import Database

BUCKET_KEY = "rental_id"

# SQL equivalents of ``operators.invoices``, because a catalog can only persist views as SQL.
INVOICE_VIEWS = {
    "invoice_header": """
        SELECT rental_id, concat(first_name, ' ', last_name) AS customer_name,
               email AS customer_email, phone_number AS customer_phone, start_date, return_date,
               concat(CAST(amount AS STRING), '\\u20ac') AS total_amount
        FROM {database}.rentals
        JOIN (SELECT rental_id, sum(amount) AS amount FROM {database}.payments
              WHERE kind IS DISTINCT FROM 'EXTRA' GROUP BY rental_id) USING (rental_id)
        JOIN {database}.renters USING (customer_id)""",
    "invoice_details": """
        SELECT rental_id, equipment_id, category, brand, size, quantity, price_per_day,
               try_cast(quantity * price_per_day * datediff(return_date, start_date)
                        AS DECIMAL(20, 2)) AS total_price
        FROM {database}.rental_lines
        JOIN {database}.equipment USING (equipment_id)
        JOIN {database}.rentals USING (rental_id)""",
}


def quote_namespace(database: str) -> str:
    """Backtick-quote each part of a namespace name for use in SQL."""
    return ".".join(
        "`{}`".format(part.replace("`", "``")) for part in database.split(".")
    )


def create_tables(
    spark: SparkSession,
    database: str,
    locations: Mapping[str, str] | None = None,
    buckets: int | None = None,
) -> None:
    """Create the namespace and its nine typed tables if they do not exist.

    Tables in ``locations`` are external and point to the given directory, which must have been
    written by ``write_table_files`` with the same ``buckets``. This swaps in new data without
    modifying the old files. The bucket count of a namespace's tables cannot be changed.
    """
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    locations = locations or {}
    rentals_table = f"{database}.rentals"
    if "rentals" in locations and spark.catalog.tableExists(rentals_table):
        if int(_get_table_detail(spark, rentals_table, "Num Buckets") or 0) != (
            buckets or 0
        ):
            raise ValueError(f"the tables in {database} have another number of buckets")

    for table in STORED_TABLES:
        sql_args = {"name": f"{database}.{table.name}"}
        ddl = f"CREATE TABLE IDENTIFIER(:name) ({table.schema.toDDL()}) USING parquet"
        if buckets and BUCKET_KEY in table.columns:
            ddl += f" CLUSTERED BY ({BUCKET_KEY}) INTO {buckets:d} BUCKETS"
        if table.name in locations:
            ddl += " LOCATION :path"
            sql_args["path"] = files.qualify_path(spark, locations[table.name])

        if not spark.catalog.tableExists(sql_args["name"]):
            spark.sql(ddl, sql_args)
        elif table.name in locations:
            set_table_location(spark, **sql_args)


def set_table_location(spark: SparkSession, name: str, path: str) -> None:
    """Set a table's location to ``path``, leaving its old files in place."""
    sql_args = {"name": name, "path": files.qualify_path(spark, path)}
    spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :path", sql_args)


def create_views(spark: SparkSession, database: str) -> None:
    """Create or replace the two invoice views as permanent views, visible to all sessions."""
    for name, query in INVOICE_VIEWS.items():
        ddl = f"CREATE OR REPLACE VIEW {{database}}.{name} AS {query}"
        spark.sql(ddl.format(database=quote_namespace(database)))


def create_temp_view_aliases(spark: SparkSession, database: str) -> None:
    """Create temp views so this session can query the invoice views by unqualified name."""
    for name in INVOICE_VIEWS:
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {name} AS TABLE {quote_namespace(database)}.{name}"
        )


def get_table_location(spark: SparkSession, name: str) -> str:
    return _get_table_detail(spark, name, "Location")


def _get_table_detail(spark: SparkSession, name: str, detail: str) -> str | None:
    description = spark.sql("DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": name})
    return {row.col_name: row.data_type for row in description.collect()}.get(detail)


def write_table_files(rows: DataFrame, path: str, buckets: int | None = None) -> None:
    """Write Parquet to a new directory, bucketed by ``rental_id`` if requested and present."""
    if not buckets or BUCKET_KEY not in rows.columns:
        rows.write.parquet(path)
        return
    # Bucketed writes require saveAsTable. Dropping the external staging table keeps its files.
    spark = rows.sparkSession
    staging_table = f"slopeledger_staging_{uuid.uuid4().hex}"
    writer = rows.repartition(buckets, BUCKET_KEY).write.bucketBy(buckets, BUCKET_KEY)
    writer.sortBy(BUCKET_KEY).saveAsTable(
        staging_table, "parquet", path=files.qualify_path(spark, path)
    )
    spark.sql(f"DROP TABLE {staging_table}")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table, refreshing it first to include rows added by other sessions."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def insert_select(target: str, rows: DataFrame) -> None:
    """Append a query result to a catalog table, matching the columns by name."""
    rows.select(*rows.sparkSession.table(target).columns).write.insertInto(target)


def open_catalog(spark: SparkSession, database: str) -> Database:
    """Return the stored tables of a catalog namespace as a source for any job."""
    names = [table.name for table in STORED_TABLES]
    return Database(
        {name: partial(scan_table, spark, f"{database}.{name}") for name in names}
    )
