"""Readers for the raw input tables, which may hold duplicates and mix row types in one schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr

from slopeledger.functions.payload import parse_object
from slopeledger.schema import TABLES, UNSIGNED_INT_RANGE, Field
from slopeledger.sources.database import Database

# The columns used by each feed row type, and the subset that must be non-null.
FEED_COLUMNS = {
    "RENTAL": ("rental_id", "customer_id", "start_date", "return_date", "employee_id"),
    "LINE": ("rental_id", "equipment_id", "quantity"),
    "RETURN": ("rental_id", "time_stamp"),
}
FEED_REQUIRED_COLUMNS = {**FEED_COLUMNS, "RETURN": ("time_stamp",)}

# The target table for each incoming row type.
FEED_TARGET_TABLES = {
    "RENTAL": "rentals",
    "LINE": "rental_lines",
    "RETURN": "rental_log",
}
UPLOAD_TARGET_TABLES = {
    "EQUIPMENT": "equipment",
    "RATING": "ratings",
    "PAYMENT": "payments",
}

# The target table for each type of delete-by-id request.
DELETE_TARGET_TABLES = {
    "DELETE_CUSTOMER": "renters",
    "DELETE_EQUIPMENT": "equipment",
    "DELETE_STORE": "shops",
    "DELETE_EMPLOYEE": "employees",
    "DELETE_RENTAL": "rentals",
}

# The id columns that each upload type provides outside its payload.
UPLOAD_ID_COLUMNS = {
    "EQUIPMENT": ("equipment_id",),
    "RATING": ("rental_id", "employee_id"),
    "PAYMENT": ("rental_id",),
}


def is_well_formed(*row_types: str) -> Column:
    """Match feed rows of the given types with non-null required columns and any quantity in range."""

    def build_predicate(row_type: str) -> str:
        conditions = [f"{name} IS NOT NULL" for name in FEED_REQUIRED_COLUMNS[row_type]]
        if "quantity" in FEED_COLUMNS[row_type]:
            conditions.append("quantity BETWEEN {} AND {}".format(*UNSIGNED_INT_RANGE))
        return " AND ".join([f"row_type = '{row_type}'", *conditions])

    return expr(" OR ".join(map(build_predicate, row_types)))


def select_feed_rows(feed: DataFrame, row_type: str, *extra_columns: str) -> DataFrame:
    """Return feed rows of one type with ``feed_id``, that type's columns and ``extra_columns``."""
    df = feed.filter(col("row_type") == row_type)
    return df.select("feed_id", *FEED_COLUMNS[row_type], *extra_columns)


def select_well_formed_rows(
    feed: DataFrame, row_type: str, *extra_columns: str
) -> DataFrame:
    """Return the well-formed feed rows of one type, without deduplicating them."""
    return select_feed_rows(
        feed.filter(is_well_formed(row_type)), row_type, *extra_columns
    )


def till_rows(db: Database, row_type: str) -> DataFrame:
    """Return the deduplicated feed rows of one type, including invalid ones."""
    return select_feed_rows(db["desk_feed"], row_type).distinct()


def signups(db: Database) -> DataFrame:
    """Return the deduplicated sign-ups."""
    return db["signups"].distinct()


def get_payload_fields(row_type: str) -> list[Field]:
    """Return the target table fields that an upload type provides in its payload."""
    table = TABLES[UPLOAD_TARGET_TABLES[row_type]]
    excluded_columns = {*table.key, *UPLOAD_ID_COLUMNS[row_type], "kind", "import_id"}
    return [field for field in table.fields if field.name not in excluded_columns]


def read_uploads(db: Database, row_type: str, *extra_columns: str) -> DataFrame:
    """Return distinct uploads of one type with ``import_id``, id columns and ``extra_columns``."""
    df = db["import_rows"].filter(col("row_type") == row_type)
    return df.select(
        "import_id", *UPLOAD_ID_COLUMNS[row_type], *extra_columns
    ).distinct()


def with_parsed_payload(df: DataFrame) -> DataFrame:
    """Add a ``fields`` column with the payload parsed as a string map, or null if malformed."""
    # The explode stops the optimizer from inlining the parsing into every downstream field filter.
    return df.withColumn("fields", explode(array(parse_object(col("payload")))))


def read_change_requests(db: Database, change_type: str, *columns: str) -> DataFrame:
    """Return the given columns for one type of change request, without deduplicating rows."""
    return (
        db["change_requests"].filter(col("change_type") == change_type).select(*columns)
    )
