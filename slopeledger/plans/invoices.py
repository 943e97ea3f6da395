"""Invoices: header and detail views, single-invoice lookup and JSON export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopeledger.operators import invoices
from slopeledger.sources.database import Source, open_database
from slopeledger.sources.outputs import publishing


def invoice_header(spark: SparkSession, source: Source) -> DataFrame:
    """Register and return the view with the customer, dates and total of every billed rental."""
    invoices.invoice_header(open_database(spark, source)).createOrReplaceTempView(
        "invoice_header"
    )
    return spark.table("invoice_header")


def invoice_details(spark: SparkSession, source: Source) -> DataFrame:
    """Register and return the view with every line, its item and its price for the agreed period."""
    db = open_database(spark, source)
    invoices.invoice_details(db).createOrReplaceTempView("invoice_details")
    return spark.table("invoice_details")


def invoice_lookup(
    spark: SparkSession, source: Source, rental_id: int | None = None
) -> DataFrame:
    """Return one rental's invoice lines joined with its header.

    Defaults to the lowest ``rental_id`` that has a line.
    """
    db = open_database(spark, source)
    if rental_id is None:
        rental_id = db["rental_lines"].agg(F.min("rental_id")).first()[0]
    invoices.register_views(db)
    header = invoices.lookup_invoice(spark.table("invoice_header"), rental_id)
    details = invoices.lookup_invoice(spark.table("invoice_details"), rental_id)
    return details.join(header, "rental_id").select(
        "rental_id",
        "equipment_id",
        "customer_name",
        "total_amount",
        "category",
        "quantity",
        "total_price",
    )


def publish_invoices(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish one JSON document per invoice, with its header and lines, and read the output back.

    The documents are written as JSON Lines under ``invoices.jsonl``, because one file per invoice
    would create too many small files.
    """
    db = open_database(spark, source)
    invoices.register_views(db)
    documents = invoices.build_invoice_documents(db)
    with publishing(spark, output_dir) as out:
        path = f"{out.path}/invoices.jsonl"
        documents.write.json(path, ignoreNullFields=False)
    return spark.read.json(path, documents.schema, mode="FAILFAST")
