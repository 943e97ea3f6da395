"""Helpers for writing small source datasets and normalizing results for comparison."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from slopeledger.schema import BASE_TABLES, INCOMING_TABLES, TABLES

NOON = datetime(2024, 12, 2, 12)
START_DATE = date(2023, 1, 10)
END_DATE = date(2023, 1, 15)


def write_source(directory: Path, **tables: list[dict]) -> str:
    """Write source tables as Parquet. Omitted columns are null; omitted input tables are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    all_tables = {table.name: [] for table in (*BASE_TABLES, *INCOMING_TABLES)} | tables
    for name, rows in all_tables.items():
        schema = to_arrow_schema(TABLES[name].schema)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet"
        )
    return str(directory)


def read_table(source: str, name: str) -> list[dict]:
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def query(source: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL over the tables in a source directory."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def to_multiset(rows) -> Counter:
    """Return the rows as a multiset, with floats rounded to ten significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        if isinstance(value, dict):
            return normalize(tuple(value.values()))
        return (
            tuple(map(normalize, value)) if isinstance(value, (list, tuple)) else value
        )

    return Counter(map(normalize, rows))


# Row builders. All names, addresses and numbers in the tests are synthetic.


def make_shop(store_id, name="Shop", costs=0, manager_id=None) -> dict:
    return dict(
        store_id=store_id,
        store_name=name,
        manager_id=manager_id,
        store_maintenance_costs=costs,
    )


def make_employee(employee_id, store_id=1, manager_id=None) -> dict:
    names = dict(first_name="Sam", last_name="Sample")
    return dict(
        employee_id=employee_id, manager_id=manager_id, store_id=store_id, **names
    )


def make_renter(
    customer_id, email=None, phone=None, first_name="Kim", last_name="Sample"
) -> dict:
    return dict(
        customer_id=customer_id,
        first_name=first_name,
        last_name=last_name,
        email=f"guest{customer_id}@post.example" if email is None else email,
        phone_number=phone,
    )


def item(
    equipment_id, price="10.00", stock=10, category="SKIS", brand="HEAD", size=None
) -> dict:
    return dict(
        equipment_id=equipment_id,
        category=category,
        brand=brand,
        size=size,
        price_per_day=Decimal(price),
        stock=stock,
    )


def rental(
    rental_id, start=START_DATE, end=END_DATE, customer_id=1, employee_id=1
) -> dict:
    return dict(
        rental_id=rental_id,
        customer_id=customer_id,
        start_date=start,
        return_date=end,
        employee_id=employee_id,
    )


def line(rental_id, equipment_id, quantity=1, entered_at=NOON) -> dict:
    return dict(
        rental_id=rental_id,
        equipment_id=equipment_id,
        quantity=quantity,
        entered_at=entered_at,
    )


def rating(rental_id, score, employee_id=1, review=None) -> dict:
    return dict(
        rental_id=rental_id, employee_id=employee_id, rating=score, review=review
    )


def make_event(log_id, rental_id, timestamp=NOON, event_type="RETURN") -> dict:
    return dict(
        log_id=log_id, time_stamp=timestamp, rental_id=rental_id, event_type=event_type
    )


def make_payment(payment_id, rental_id, amount, paid_at=NOON) -> dict:
    return dict(
        payment_id=payment_id,
        rental_id=rental_id,
        payment_date=paid_at,
        amount=Decimal(amount),
    )


def make_feed_rental(*args, **kwargs) -> dict:
    return dict(row_type="RENTAL", **rental(*args, **kwargs))


def make_feed_line(rental_id, equipment_id, quantity=1) -> dict:
    return dict(
        row_type="LINE",
        rental_id=rental_id,
        equipment_id=equipment_id,
        quantity=quantity,
    )


def make_feed_return(rental_id, timestamp=NOON) -> dict:
    return dict(row_type="RETURN", rental_id=rental_id, time_stamp=timestamp)


def make_feed(*batches: list[dict]) -> list[dict]:
    """Build desk feed rows, assigning ``feed_id`` and ``batch_no`` from 1 in input order."""
    rows = [
        dict(batch_no=n, **row) for n, batch in enumerate(batches, 1) for row in batch
    ]
    return [
        dict(feed_id=feed_id, received_at=NOON) | row
        for feed_id, row in enumerate(rows, 1)
    ]


def make_uploads(row_type: str, *rows: dict) -> list[dict]:
    common_fields = dict(received_at=NOON, row_type=row_type)
    return [
        dict(import_id=import_id, **common_fields, **row)
        for import_id, row in enumerate(rows, 1)
    ]


def make_change_requests(*rows: tuple[str, dict]) -> list[dict]:
    return [
        dict(change_id=change_id, requested_at=NOON, change_type=change_type) | values
        for change_id, (change_type, values) in enumerate(rows, 1)
    ]
