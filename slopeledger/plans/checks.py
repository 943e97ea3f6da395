"""Read-only data quality checks. Each returns a report of rule violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, to_date

from slopeledger.functions.payload import parse_value
from slopeledger.functions.rules import all_matching_labels
from slopeledger.operators import audit, cascades, integrity
from slopeledger.operators.changes import append_rows
from slopeledger.operators.grouping import union_all, with_exists_flag
from slopeledger.schema import (
    EQUIPMENT,
    PAYMENTS,
    RATINGS,
    RENTAL_LINES,
    RENTERS,
    SCORE_RANGE,
    STORED_TABLES,
    TABLES,
)
from slopeledger.sources import incoming
from slopeledger.sources.database import (
    Database,
    Source,
    create_empty_df,
    open_database,
)


def _format_violations(violations: DataFrame, table: str, *columns: str) -> DataFrame:
    (key_column,) = TABLES[table].key
    return violations.select(
        lit(table).alias("table_name"), col(key_column).alias("row_id"), *columns
    )


def _extract_payload_fields(db: Database, row_type: str) -> DataFrame:
    """Return each upload's ``import_id`` and one string column per payload field.

    Duplicate deliveries are kept: deduplicating the violations is cheaper than shuffling
    every payload.
    """
    field_names = [field.name for field in incoming.get_payload_fields(row_type)]
    raw_columns = [col("fields")[name].alias(name) for name in field_names]
    uploads = db["import_rows"].filter(col("row_type") == row_type)
    return incoming.with_parsed_payload(uploads).select("import_id", *raw_columns)


def check_required_values(spark: SparkSession, source: Source) -> DataFrame:
    """Report nulls in required columns of desk feed rows and sign-ups. Blank strings are allowed."""
    db = open_database(spark, source)
    feed, signups = db["desk_feed"], db["signups"]
    feed_violations = union_all(
        integrity.check_not_null(
            incoming.select_feed_rows(feed, row_type), required_columns
        )
        for row_type, required_columns in incoming.FEED_REQUIRED_COLUMNS.items()
    )
    required_columns = [name for name in RENTERS.required if name in signups.columns]
    signup_violations = integrity.check_not_null(signups, required_columns)
    return (
        _format_violations(feed_violations, "desk_feed", "column_name")
        .union(_format_violations(signup_violations, "signups", "column_name"))
        .distinct()
    )


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report incoming rentals, lines, items and ratings whose key is duplicated or already stored."""
    db = open_database(spark, source)
    incoming_by_type = {
        "RENTAL": incoming.till_rows(db, "RENTAL"),
        "LINE": incoming.till_rows(db, "LINE"),
        "EQUIPMENT": incoming.read_uploads(db, "EQUIPMENT"),
        "RATING": incoming.read_uploads(db, "RATING"),
    }
    target_tables = incoming.FEED_TARGET_TABLES | incoming.UPLOAD_TARGET_TABLES

    def find_key_conflicts(row_type: str, df: DataFrame) -> DataFrame:
        table = TABLES[target_tables[row_type]]
        df = df.withColumnsRenamed({"feed_id": "row_id", "import_id": "row_id"})
        return integrity.check_primary_key(df, db[table.name], table.key).select(
            lit(row_type).alias("row_type"), "row_id", "incoming_rows", "already_stored"
        )

    return union_all(
        find_key_conflicts(row_type, df) for row_type, df in incoming_by_type.items()
    )


def check_unique_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Report sign-ups whose email duplicates that of a customer or another sign-up.

    The comparison ignores only case, accents and trailing spaces.
    """
    db = open_database(spark, source)
    signups = db["signups"].select("signup_id", "email").distinct()
    duplicates = integrity.check_unique(
        signups, db["renters"], "email", "signup_id", "customer_id"
    )
    return duplicates.select(
        "signup_id",
        "email",
        "customer_id",
        col("group_size").alias("signup_count"),
        col("group_first").alias("first_signup_id"),
    )


def check_value_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Report uploaded categories and brands outside their enums, and scores outside 0 to 5."""
    db = open_database(spark, source)
    enum_violations = integrity.check_enum(
        _extract_payload_fields(db, "EQUIPMENT"), EQUIPMENT
    )
    score = parse_value(col("rating"), RATINGS.field("rating"))
    is_valid_score = score.between(*SCORE_RANGE).eqNullSafe(True)
    ratings = _extract_payload_fields(db, "RATING").dropna(subset="rating")
    score_violations = integrity.check_predicate(ratings, is_valid_score)
    return (
        enum_violations.select(
            "import_id", col("column_name").alias("field_name"), "bad_value"
        )
        .union(score_violations.select("import_id", lit("rating"), "rating"))
        .distinct()
    )


def check_type_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Report incoming strings that are too long, integers out of range and amounts that overflow.

    Scores are validated by ``check_value_domains``.
    """
    db = open_database(spark, source)

    def check_payload_bounds(row_type: str, table: str) -> DataFrame:
        payload_fields = _extract_payload_fields(db, row_type).drop("rating")
        return integrity.check_type_bounds(payload_fields, TABLES[table])

    lines = incoming.select_feed_rows(db["desk_feed"], "LINE")
    violations_by_table = {
        "signups": integrity.check_type_bounds(db["signups"], RENTERS),
        "desk_feed": integrity.check_type_bounds(lines, RENTAL_LINES),
        "import_rows": union_all(
            check_payload_bounds(*pair)
            for pair in incoming.UPLOAD_TARGET_TABLES.items()
        ),
    }
    return union_all(
        _format_violations(df, table, "column_name", "problem")
        for table, df in violations_by_table.items()
    ).distinct()


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report the ids that would be orphaned if every incoming row, valid or not, were appended."""
    db = open_database(spark, source)
    combined = {
        table.name: db[table.name] for table in STORED_TABLES if table.name in db
    }
    combined.setdefault("payments", create_empty_df(spark, PAYMENTS.schema))
    for row_type, table in incoming.FEED_TARGET_TABLES.items():
        combined[table] = append_rows(combined[table], incoming.till_rows(db, row_type))
    for row_type, table in incoming.UPLOAD_TARGET_TABLES.items():
        combined[table] = append_rows(
            combined[table], incoming.read_uploads(db, row_type)
        )
    return integrity.check_foreign_keys(Database.of(**combined))


def check_delete_restrict(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each delete request is allowed or blocked by rows that reference its target.

    Each request is evaluated against the stored tables, independently of the other requests.
    """
    db = open_database(spark, source)

    def check_requests(change_type: str, table: str) -> DataFrame:
        (key,) = TABLES[table].key
        delete_keys = incoming.read_change_requests(db, change_type, key)
        return cascades.check_delete_restrict(db, table, delete_keys).select(
            lit(change_type).alias("change_type"),
            col(key).alias("target_id"),
            "status",
            "blocking_rows",
        )

    return union_all(
        check_requests(*pair) for pair in incoming.DELETE_TARGET_TABLES.items()
    )


def check_stored_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the stored tables against all constraints, counting violations per table and type.

    Parquet does not enforce constraints, so run this check after an export or a change.
    Orphans count once per missing id, and every existing table is listed, even if empty.
    """
    db = open_database(spark, source)
    table_names = [table.name for table in STORED_TABLES if table.name in db]
    row_counts = (
        db[name].agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name in table_names
    )
    return (
        union_all([*row_counts, integrity.check_database(db)])
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                count_if(col("problem") == name).alias(name)
                for name in integrity.VIOLATION_TYPES
            ),
        )
    )


def check_undeclared_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Report stored errors that pass the declared constraints but distort bills, stock or reports."""
    db = open_database(spark, source)
    rated_employees = (
        db["ratings"]
        .groupBy("rental_id")
        .agg(
            F.min("employee_id").alias("min_rated"),
            F.max("employee_id").alias("max_rated"),
        )
    )
    rentals = audit.rentals_with_returns(db).join(rated_employees, "rental_id", "left")
    ids_with_lines = db["rental_lines"].select("rental_id").distinct()
    employee_id = col("employee_id")
    violated_rules = all_matching_labels(
        {
            "reversed_dates": col("return_date") < col("start_date"),
            "no_lines": ~col("has_lines"),
            "other_employee_rated": (employee_id != col("min_rated"))
            | (employee_id != col("max_rated")),
            "returned_twice": col("return_count") > 1,
            "returned_before_start": to_date("returned_at") < col("start_date"),
        }
    )
    rental_violations = with_exists_flag(
        rentals, ids_with_lines, ["rental_id"], "has_lines"
    ).select(
        explode(violated_rules).alias("rule_name"), col("rental_id").alias("subject_id")
    )

    def find_unknown_managers(table: str, rule_name: str) -> DataFrame:
        employee_ids = db["employees"].select(col("employee_id").alias("manager_id"))
        orphans = (
            db[table]
            .dropna(subset="manager_id")
            .join(employee_ids, "manager_id", "left_anti")
        )
        return orphans.select(lit(rule_name), *TABLES[table].key)

    return rental_violations.union(
        find_unknown_managers("employees", "unknown_manager")
    ).union(find_unknown_managers("shops", "unknown_store_manager"))
