"""Employee-to-store lookups. Rentals and ratings link to a store only through their employee."""

from pyspark.sql import DataFrame

from slopeledger.sources.database import Database


def get_store_employees(db: Database) -> DataFrame:
    """Return the ``employee_id`` and ``store_id`` of every employee assigned to a store."""
    return db["employees"].select("employee_id", "store_id").dropna()


def with_store_id(df: DataFrame, db: Database, how: str = "inner") -> DataFrame:
    """Add the ``store_id`` of each row's employee. Use a left join to keep unmatched rows."""
    return df.join(get_store_employees(db), "employee_id", how)
