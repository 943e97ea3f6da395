"""Inserts, updates and deletes. Each returns a new DataFrame and leaves its input unchanged."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, localtimestamp, struct, when, zeroifnull
from pyspark.sql.types import StructField

from slopeledger.schema import Field, Table


def default_value(field: Field, now: Column) -> Column:
    """Return the default value for a column omitted from an insert."""
    return (now if field.defaults_to_now else lit(field.default)).cast(field.type)


def apply_defaults(df: DataFrame, table: Table, now: Column | None = None) -> DataFrame:
    """Conform ``df`` to the table's schema, filling missing columns with their defaults.

    Explicit nulls are preserved. ``now`` is the insert timestamp and defaults to the session's
    local time.
    """
    now = localtimestamp() if now is None else now
    missing_fields = [field for field in table.fields if field.name not in df.columns]
    if missing_fields:
        df = df.withColumns(
            {field.name: default_value(field, now) for field in missing_fields}
        )
    return _cast_to_fields(df, table.schema)


def append_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Append ``source`` by column name, cast to the target's types. Extra columns are ignored."""
    shared_fields = [field for field in target.schema if field.name in source.columns]
    return target.unionByName(
        _cast_to_fields(source, shared_fields), allowMissingColumns=True
    )


def _cast_to_fields(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    casts = (
        f"CAST(`{field.name}` AS {field.dataType.simpleString()})" for field in fields
    )
    return df.selectExpr(*casts)


def update_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], flag: str | None = None
) -> DataFrame:
    """Update matching rows with the non-key columns of ``updates``, which has one row per key.

    A null in ``updates`` clears the value. If ``flag`` is given, a boolean column of that name
    indicates which rows matched.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    joined = target.join(
        updates.select(*keys, struct(*update_cols).alias("_new")), list(keys), "left"
    )
    is_matched = col("_new").isNotNull()
    updated = joined.withColumns(
        {
            name: when(is_matched, col("_new")[name]).otherwise(col(name))
            for name in update_cols
        }
    )
    return updated.select(*target.columns, *([is_matched.alias(flag)] if flag else []))


def increment_by_key(
    target: DataFrame, deltas: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Increment ``column`` by the sum of ``delta`` for each key. Null values remain null."""
    totals = deltas.groupBy(*keys).agg(F.sum("delta").alias("_delta"))
    joined = target.join(totals, list(keys), "left")
    return joined.withColumn(column, col(column) + zeroifnull("_delta")).select(
        *target.columns
    )


def delete_by_key(
    target: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete the rows whose key is in ``deletes``. A key containing a null never matches."""
    return target.join(deletes.select(*keys), list(keys), "left_anti").select(
        *target.columns
    )


def upsert_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert by deleting all rows that share a key with ``source``, then appending ``source``."""
    return append_rows(delete_by_key(target, source, keys), source)
