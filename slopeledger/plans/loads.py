"""Load sign-ups and back-office uploads into the stored tables.

Each load assigns every incoming row a ``status``: the first rule it violates, or ``accepted``.
It publishes these validation results in ``verdicts``, the accepted rows in their target table,
and the rejected rows in ``quarantine``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    when,
)

from slopeledger.functions.payload import parse_value
from slopeledger.functions.rules import (
    any_null,
    any_of,
    bounds_violation,
    first_matching_label,
    is_accepted,
    is_not_in_enum,
)
from slopeledger.functions.text import comparison_key
from slopeledger.operators import audit, billing
from slopeledger.operators.changes import (
    append_rows,
    apply_defaults,
    default_value,
    delete_by_key,
)
from slopeledger.operators.grouping import union_all, with_exists_flag
from slopeledger.operators.ordering import assign_ids, next_id
from slopeledger.schema import (
    EMPLOYEES,
    EXTRA,
    FOREIGN_KEYS,
    MONEY,
    PAYMENTS,
    RENTAL_LOG,
    RENTERS,
    SHOPS,
    TABLES,
    Field,
    Table,
)
from slopeledger.sources import incoming
from slopeledger.sources.database import Database, Source, open_database
from slopeledger.sources.outputs import publishing
from slopeledger.sources.scratch import materialize


def load_customers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load sign-ups as customers, assigning the next available ids in arrival order.

    Emails must be unique, ignoring case, accents and trailing spaces. Strings are stored unchanged.
    """
    db = open_database(spark, source)
    renters = db["renters"]
    signups = incoming.signups(db)
    fields = [field for field in RENTERS.fields if field.name in signups.columns]
    email_key = comparison_key(col("email")).alias("email_key")

    status = first_matching_label(
        {
            "missing": any_null(field.name for field in fields if field.required),
            "too_long": _has_constraint_violation(fields),
        }
    )
    validated = signups.withColumn("status", status)
    existing_keys = renters.select(email_key).distinct()
    accepted_ids = _first_valid_per_new_key(
        validated.select("*", email_key), existing_keys, ["email_key"], "signup_id"
    )
    id_mapping = assign_ids(
        accepted_ids, ["signup_id"], "customer_id", next_id(renters, "customer_id")
    )
    with_status = validated.join(id_mapping, "signup_id", "left").withColumn(
        "status", _mark_duplicate_status(col("customer_id").isNotNull())
    )

    results = _publish_load(db, "renters", with_status, output_dir)
    return results.select("signup_id", "email", "status", "customer_id")


def load_equipment(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded equipment, validating enum values, bounds and the primary key."""
    return _load_keyed_table(open_database(spark, source), "EQUIPMENT", output_dir)


def load_ratings(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded ratings, validating the score, review, rental, employee and primary key."""
    return _load_keyed_table(open_database(spark, source), "RATING", output_dir)


def load_manual_payments(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load and log manual payments, which are additional to the rentals' bills.

    An omitted date defaults to the arrival time, but an explicit null date is rejected. The load is
    idempotent: an upload already in the payments table is accepted, but not added or logged again.
    """
    db = open_database(spark, source)
    with publishing(spark, output_dir) as out:
        results = out.write("verdicts", _validate_uploads(db, "PAYMENT"))
        new_payments = results.filter(is_accepted())
        if "payments" in db:
            new_payments = delete_by_key(
                new_payments, billing.payments(db), ["import_id"]
            )
        entries = assign_ids(new_payments, ["import_id"], "entry_no", start=0)
        accepted = entries.withColumns(
            {
                "payment_id": col("entry_no") + billing.next_payment_id(db),
                "log_id": col("entry_no") + audit.next_log_id(db),
                "kind": lit(EXTRA),
            }
        )
        out.write_all(
            new_payments=apply_defaults(accepted, PAYMENTS),
            new_rental_log=apply_defaults(
                audit.build_payment_events(accepted, "log_id"), RENTAL_LOG
            ),
            quarantine=results.filter(~is_accepted()),
        )
    return _select_loaded_values(results, "PAYMENT").withColumn(
        "amount", col("amount").cast(MONEY)
    )


def load_stores_and_staff(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load stores and then employees into empty tables, and return each row's status and store id.

    Stores are renumbered from 1 in source id order. Employees keep their ids and are remapped to
    their store's new id, or rejected if their store was. Manager ids are not validated or changed.
    """
    db = open_database(spark, source)

    def validate(table: Table, df: DataFrame, **extra_checks: Column) -> DataFrame:
        is_too_long = _has_constraint_violation(
            [field for field in table.fields if field.max_length]
        )
        status = first_matching_label({"too_long": is_too_long, **extra_checks})
        return df.withColumns(
            {
                "table_name": lit(table.name),
                "given_id": col(*table.key),
                "status": status,
            }
        )

    shops = validate(SHOPS, db["shops"], range=_has_constraint_violation(SHOPS.fields))
    id_mapping = assign_ids(
        shops.filter(is_accepted()).select("store_id"), ["store_id"], "new_id"
    )
    is_orphan = isnotnull("store_id") & isnull("new_id")
    validated_tables = {
        SHOPS: shops.join(id_mapping, "store_id", "left"),
        EMPLOYEES: validate(
            EMPLOYEES,
            db["employees"].join(id_mapping, "store_id", "left"),
            orphan=is_orphan,
        ),
    }
    store_id = when(is_accepted(), col("new_id"))
    accepted_tables = {
        table.name: df.filter(is_accepted())
        .withColumn("store_id", store_id)
        .select(table.columns)
        for table, df in validated_tables.items()
    }
    results = union_all(validated_tables.values())
    with publishing(spark, output_dir) as out:
        out.write_all(
            **accepted_tables, quarantine=results.filter(~is_accepted()).drop("new_id")
        )
    return results.select(
        "table_name", "given_id", "status", store_id.alias("store_id")
    )


def _has_constraint_violation(fields: Sequence[Field]) -> Column:
    violations = [
        bounds_violation(col(field.name), field) for field in fields if field.is_bounded
    ]
    return isnotnull(coalesce(*violations))


def _first_valid_per_new_key(
    validated: DataFrame, existing: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return the lowest ``id_column`` among the valid rows for each key not in ``existing``."""
    first_per_key = (
        validated.filter(is_accepted())
        .groupBy(*keys)
        .agg(F.min(id_column).alias(id_column))
    )
    return delete_by_key(first_per_key, existing, keys).select(id_column)


def _mark_duplicate_status(is_first_for_key: Column) -> Column:
    return when(is_accepted() & ~is_first_for_key, "duplicate").otherwise(col("status"))


def _validate_uploads(db: Database, row_type: str) -> DataFrame:
    """Cast uploads to the target table's schema and check every constraint except key uniqueness."""
    id_columns = incoming.UPLOAD_ID_COLUMNS[row_type]
    fields = incoming.get_payload_fields(row_type)
    foreign_keys = [
        fk for fk in FOREIGN_KEYS if fk.child == incoming.UPLOAD_TARGET_TABLES[row_type]
    ]

    def raw_value(field: Field) -> Column:
        return col("fields")[field.name]

    def parse_or_default(field: Field) -> Column:
        parsed = when(
            map_contains_key("fields", field.name), parse_value(raw_value(field), field)
        )
        return parsed.otherwise(default_value(field, now=col("received_at")))

    uploads = incoming.with_parsed_payload(
        incoming.read_uploads(db, row_type, "received_at", "payload")
    )
    uploads = uploads.withColumns(
        {field.name: parse_or_default(field) for field in fields}
    )
    for fk in foreign_keys:
        uploads = with_exists_flag(
            uploads, db[fk.parent], [fk.column], f"in_{fk.parent}"
        )

    required_fields = [field for field in fields if field.required]
    missing_values = (
        isnull(raw_value(field)) & isnull(field.name) for field in required_fields
    )
    parse_failures = (
        isnotnull(raw_value(field)) & isnull(field.name) for field in fields
    )
    enum_violations = (
        is_not_in_enum(raw_value(field), field.values)
        for field in fields
        if field.values
    )
    status = first_matching_label(
        {
            "malformed": col("fields").isNull(),
            "missing": any_null(id_columns) | any_of(missing_values),
            "bad_enum": any_of(enum_violations),
            "bad_value": any_of(parse_failures) | _has_constraint_violation(fields),
            "orphan": any_of(~col(f"in_{fk.parent}") for fk in foreign_keys),
        }
    )
    value_columns = [field.name for field in fields]
    return uploads.select(
        "import_id", *id_columns, status.alias("status"), *value_columns, "payload"
    )


def _load_keyed_table(db: Database, row_type: str, output_dir: str | None) -> DataFrame:
    table = TABLES[incoming.UPLOAD_TARGET_TABLES[row_type]]
    validated = materialize(_validate_uploads(db, row_type))
    accepted_ids = _first_valid_per_new_key(
        validated, db[table.name], table.key, "import_id"
    )
    with_status = (
        with_exists_flag(validated, accepted_ids, ["import_id"], "holds_key")
        .withColumn("status", _mark_duplicate_status(col("holds_key")))
        .drop("holds_key")
    )
    return _select_loaded_values(
        _publish_load(db, table.name, with_status, output_dir), row_type
    )


def _publish_load(
    db: Database, table: str, validated: DataFrame, output_dir: str | None
) -> DataFrame:
    with publishing(validated.sparkSession, output_dir) as out:
        results = out.write("verdicts", validated)
        updated_table = append_rows(db[table], results.filter(is_accepted()))
        out.write_all(
            **{table: updated_table}, quarantine=results.filter(~is_accepted())
        )
    return results


def _select_loaded_values(results: DataFrame, row_type: str) -> DataFrame:
    field_names = [field.name for field in incoming.get_payload_fields(row_type)]
    loaded_values = {name: when(is_accepted(), col(name)) for name in field_names}
    return results.withColumns(loaded_values).drop("payload")
