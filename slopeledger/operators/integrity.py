"""Bulk checks of the declared constraints. Each check returns the violations it finds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    when,
)

from slopeledger.functions.rules import (
    all_matching_labels,
    any_null,
    bounds_violation,
    is_not_in_enum,
)
from slopeledger.functions.text import comparison_key
from slopeledger.operators.grouping import (
    skew_join,
    union_all,
    with_group_size,
    with_exists_flag,
)
from slopeledger.schema import FOREIGN_KEYS, STORED_TABLES, TABLES, ForeignKey, Table
from slopeledger.sources.database import Database

# Violation types that ``check_database`` can report.
VIOLATION_TYPES = (
    "missing",
    "duplicate",
    "orphan",
    "bad_enum",
    "too_long",
    "out_of_range",
    "overflow",
)


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the column named in ``column_name``."""
    null_columns = all_matching_labels({name: col(name).isNull() for name in columns})
    return df.filter(any_null(columns)).withColumn("column_name", explode(null_columns))


def check_predicate(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows where ``condition`` is false. As in a SQL check constraint, null passes."""
    return df.filter(~condition)


def check_enum(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per invalid enum value, adding ``column_name`` and ``bad_value``.

    The comparison ignores case and trailing spaces, and null passes.
    """
    invalid_values = {
        field.name: when(is_not_in_enum(col(field.name), field.values), col(field.name))
        for field in table.fields
        if field.values
    }
    violations = map_from_arrays(
        lit(list(invalid_values)), array(*invalid_values.values())
    )
    return df.select("*", explode(violations).alias("column_name", "bad_value")).dropna(
        subset="bad_value"
    )


def check_type_bounds(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per value that exceeds the length or range of its column in ``table``.

    Adds ``column_name`` and ``problem``. Only columns present in ``df`` are checked, and they
    may be typed or still be raw strings.
    """
    fields = [
        field for field in table.fields if field.is_bounded and field.name in df.columns
    ]
    checks = {field.name: bounds_violation(col(field.name), field) for field in fields}
    violations = map_from_arrays(lit(list(checks)), array(*checks.values()))
    return (
        df.filter(isnotnull(coalesce(*checks.values())))
        .select("*", explode(violations).alias("column_name", "problem"))
        .dropna(subset="problem")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate non-null keys with their number of ``occurrences``."""
    key_counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("occurrences"))
    )
    return key_counts.filter(col("occurrences") > 1)


def check_primary_key(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the new rows whose key is already in ``existing_df`` or duplicated within ``df``.

    Adds ``incoming_rows``, the number of new rows with that key, and ``already_stored``. Rows
    with a null in their key are left to ``check_not_null``.
    """
    key_counts = df.groupBy(*keys).agg(count("*").alias("incoming_rows"))
    flagged_keys = with_exists_flag(key_counts, existing_df, keys, "already_stored")
    return skew_join(
        df, flagged_keys.filter("already_stored OR incoming_rows > 1"), keys
    )


def check_unique(
    df: DataFrame,
    existing_df: DataFrame,
    column: str,
    id_col: str,
    existing_id_col: str,
) -> DataFrame:
    """Return the new rows whose ``column`` value duplicates that of a new or existing row.

    The comparison ignores case, accents and trailing spaces. Adds the lowest ``existing_id_col``
    with that value, and the count (``group_size``) and lowest id (``group_first``) of the new rows
    that share it.
    """
    key = comparison_key(col(column)).alias("_text")
    existing_keys = existing_df.groupBy(key).agg(
        F.min(existing_id_col).alias(existing_id_col)
    )
    counted_df = with_group_size(df.select("*", key), ["_text"], id_col)
    is_duplicate = col(existing_id_col).isNotNull() | (col("group_size") > 1)
    return (
        skew_join(counted_df, existing_keys, "_text", "left")
        .filter(is_duplicate)
        .drop("_text")
    )


def check_foreign_keys(db: Database) -> DataFrame:
    """Return the referenced ids missing from their parent table, with orphan row counts.

    Covers every foreign key whose parent and child tables are both in ``db``. Null passes.
    """
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.child in db and fk.parent in db]
    parents = sorted({fk.parent for fk in foreign_keys})
    return union_all(
        _find_orphans(db, name, [fk for fk in foreign_keys if fk.parent == name])
        for name in parents
    )


def _find_orphans(
    db: Database, parent: str, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Find orphans by counting ids across the parent and child tables, in one shuffle and no join."""
    (key,) = TABLES[parent].key
    sources = [(parent, key), *((fk.child, fk.column) for fk in foreign_keys)]
    ids = union_all(
        db[table].selectExpr(f"{column} AS missing_id", f"{index} AS place")
        for index, (table, column) in enumerate(sources)
    )
    counts = [
        expr(f"count_if(place = {i}) AS {table}")
        for i, (table, _) in enumerate(sources)
    ]
    missing_ids = (
        ids.dropna().groupBy("missing_id").agg(*counts).filter(f"{parent} = 0")
    )
    orphan_counts = missing_ids.drop(parent).unpivot(
        "missing_id", None, "table_name", "orphan_rows"
    )
    column = create_map(*(lit(name) for source in sources for name in source))[
        col("table_name")
    ]
    return orphan_counts.filter("orphan_rows > 0").select(
        "table_name", column.alias("column_name"), "missing_id", "orphan_rows"
    )


def check_database(db: Database) -> DataFrame:
    """Return every constraint violation in the stored tables of ``db``.

    ``subject`` is a string holding the invalid row's key, or the missing parent id for orphans.
    """
    tables = [table for table in STORED_TABLES if table.name in db]
    violations = [_find_table_violations(db[table.name], table) for table in tables]
    orphans = check_foreign_keys(db).select(
        "table_name",
        lit("orphan").alias("problem"),
        "column_name",
        col("missing_id").cast("string").alias("subject"),
    )
    return union_all([*violations, orphans])


def _find_table_violations(df: DataFrame, table: Table) -> DataFrame:
    def with_labels(invalid_df: DataFrame, **labels: str) -> DataFrame:
        return invalid_df.withColumns(
            {name: lit(label) for name, label in labels.items()}
        )

    duplicate_keys = find_duplicate_keys(df, table.key)
    violations = [
        _find_row_violations(df, table),
        with_labels(
            duplicate_keys, problem="duplicate", column_name=",".join(table.key)
        ),
    ]
    for field in table.fields:
        if field.unique:
            normalized_df = df.select(
                *table.key, comparison_key(col(field.name)).alias("text")
            )
            duplicates = with_group_size(normalized_df, ["text"], *table.key).filter(
                "group_size > 1"
            )
            violations.append(
                with_labels(duplicates, problem="duplicate", column_name=field.name)
            )
    return with_labels(union_all(violations), table_name=table.name).select(
        "table_name",
        "problem",
        "column_name",
        concat_ws(",", *table.key).alias("subject"),
    )


def _find_row_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return the key, ``column_name`` and ``problem`` of every invalid value, in a single pass."""
    column_checks = []
    for field in table.fields:
        value = col(field.name)
        if field.required:
            column_checks.append((field.name, when(value.isNull(), "missing")))
        if field.is_bounded:
            column_checks.append((field.name, bounds_violation(value, field)))
        if field.values:
            column_checks.append(
                (field.name, when(is_not_in_enum(value, field.values), "bad_enum"))
            )
    names, checks = zip(*column_checks)
    violations = inline(arrays_zip(lit(list(names)), array(*checks)))
    return (
        df.filter(isnotnull(coalesce(*checks)))
        .select(*table.key, violations.alias("column_name", "problem"))
        .dropna(subset="problem")
    )
