"""Cascading deletes and key updates across foreign keys.

``table_name`` is the parent table. ``ids_to_delete`` holds ids in a column named after that
table's primary key.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when, zeroifnull

from slopeledger.functions.rules import first_matching_label
from slopeledger.operators.changes import delete_by_key
from slopeledger.operators.grouping import skew_join, union_all, with_exists_flag
from slopeledger.operators.integrity import find_duplicate_keys
from slopeledger.schema import FOREIGN_KEYS, TABLES, ForeignKey
from slopeledger.sources.database import Database
from slopeledger.sources.scratch import materialize


class DuplicateKeyError(ValueError):
    """A change would leave two rows of a table with the same key."""


class DeleteResult(NamedTuple):
    """The tables after a delete, and each id's status from ``check_delete_restrict``."""

    db: Database
    verdicts: DataFrame


def get_referencing_foreign_keys(db: Database, table_name: str) -> list[ForeignKey]:
    """Return the foreign keys of tables in ``db`` that reference ``table_name``."""
    return [fk for fk in FOREIGN_KEYS if fk.parent == table_name and fk.child in db]


def check_delete_restrict(
    db: Database, table_name: str, ids_to_delete: DataFrame
) -> DataFrame:
    """Classify each distinct id as ``not_found``, ``blocked`` or ``allowed``.

    ``blocking_rows`` counts the child rows that restrict the delete. Every table that can block
    the delete must be in ``db``.
    """
    (key,) = TABLES[table_name].key
    references = union_all(
        db[fk.child].select(col(fk.column).alias(key))
        for fk in FOREIGN_KEYS
        if fk.parent == table_name and not fk.deleted_with_parent
    )
    targets = with_exists_flag(
        ids_to_delete.select(key).dropna().distinct(), db[table_name], [key], "found"
    )
    blocking_count = when(col("found"), zeroifnull("count")).otherwise(0)
    status = first_matching_label(
        {"not_found": ~col("found"), "blocked": blocking_count > 0}, "allowed"
    )
    return targets.join(references.groupBy(key).count(), key, "left").select(
        key, status.alias("status"), blocking_count.alias("blocking_rows")
    )


def delete_cascade(
    db: Database, table_name: str, ids_to_delete: DataFrame
) -> DeleteResult:
    """Delete the rows that are not blocked, along with child rows whose foreign key cascades."""
    (key,) = TABLES[table_name].key
    statuses = materialize(check_delete_restrict(db, table_name, ids_to_delete))
    allowed_ids = statuses.filter(col("status") == "allowed").select(key)
    updated_tables = {table_name: delete_by_key(db[table_name], allowed_ids, [key])}
    for fk in get_referencing_foreign_keys(db, table_name):
        if fk.deleted_with_parent:
            deleted_parent_ids = allowed_ids.toDF(fk.column)
            updated_tables[fk.child] = delete_by_key(
                db[fk.child], deleted_parent_ids, [fk.column]
            )
    return DeleteResult(db.with_tables(**updated_tables), statuses)


def validate_key_changes(
    db: Database, table_name: str, key_changes: DataFrame
) -> DataFrame:
    """Add a ``status`` to requested key changes (``old_id``, ``new_id``), unique on ``old_id``.

    A new id is ``taken`` even if the row that has it is also being rekeyed, so accepted changes
    never chain.
    """
    existing_ids = db[table_name].select(*TABLES[table_name].key)
    with_found = with_exists_flag(
        key_changes, existing_ids.toDF("old_id"), ["old_id"], "found"
    )
    duplicate_new_ids = find_duplicate_keys(with_found.filter("found"), ["new_id"])
    flagged = with_exists_flag(
        with_found, existing_ids.toDF("new_id"), ["new_id"], "taken"
    )
    status = first_matching_label(
        {
            "not_found": ~col("found"),
            "missing": col("new_id").isNull(),
            "taken": col("taken"),
            "contested": col("occurrences").isNotNull(),
        }
    )
    joined = skew_join(flagged, duplicate_new_ids, "new_id", "left")
    return joined.select(*key_changes.columns, status.alias("status"))


def update_key_cascade(db: Database, table_name: str, key_map: DataFrame) -> Database:
    """Replace each ``old_id`` with its ``new_id`` in ``table_name`` and all referencing tables.

    Raises ``DuplicateKeyError`` if the resulting keys are not unique.
    """
    (key,) = TABLES[table_name].key

    def remap_keys(df: DataFrame, column: str) -> DataFrame:
        mapping = key_map.select(col("old_id").alias(column), "new_id")
        remapped = df.join(mapping, column, "left").withColumn(
            column, coalesce("new_id", column)
        )
        return remapped.select(*df.columns)

    parent = remap_keys(db[table_name], key)
    duplicate = find_duplicate_keys(parent, [key]).first()
    if duplicate is not None:
        raise DuplicateKeyError(
            f"{table_name} would hold {key} {duplicate[key]} more than once"
        )
    children = {
        fk.child: remap_keys(db[fk.child], fk.column)
        for fk in get_referencing_foreign_keys(db, table_name)
    }
    return db.with_tables(**{table_name: parent}, **children)
