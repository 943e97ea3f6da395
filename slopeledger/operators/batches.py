"""Apply batches of feed rows to the stored tables, including billing, audit and stock updates.

Feed rows follow the ``desk_feed`` schema. Applying them produces a *change set*, in which

* ``new_<table>`` holds rows to append to a stored table,
* ``billed_payments`` holds bills to upsert by rental, and
* a stored table's own name holds a full replacement for that table.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    expr,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    when,
    zeroifnull,
)

from slopeledger.functions.money import is_within_money_limit
from slopeledger.functions.rules import first_matching_label
from slopeledger.functions.seasons import agreed_days, rental_start_timestamp
from slopeledger.operators import audit, billing
from slopeledger.operators.changes import append_rows, apply_defaults, increment_by_key
from slopeledger.operators.grouping import last_per_key, union_all
from slopeledger.operators.ordering import assign_ids, next_id
from slopeledger.schema import (
    DESK_FEED,
    PAYMENTS,
    RENTAL_LINES,
    RENTAL_LOG,
    RENTALS,
    STORED_TABLES,
)
from slopeledger.sources.database import Database
from slopeledger.sources.incoming import FEED_COLUMNS, is_well_formed, select_feed_rows
from slopeledger.sources.scratch import materialize

# Reasons for rejecting a batch, highest priority first.
VIOLATION_TYPES = ("invalid", "duplicate", "orphan", "overflow", "oversold")


class BatchRejectedError(ValueError):
    """A batch failed validation. ``violations`` holds each offending row with its ``problem``."""

    def __init__(self, status: str, violations: DataFrame):
        super().__init__(f"the batch was refused as {status}")
        self.status = status
        self.violations = violations


@dataclass(frozen=True)
class FirstIds:
    """The starting log id and payment id, which correspond to entry number 0."""

    log_id: int
    payment_id: int

    @classmethod
    def after(cls, db: Database) -> "FirstIds":
        return cls(audit.next_log_id(db), billing.next_payment_id(db))


def next_rental_id(db: Database) -> int:
    """Return an id above every rental id, including those in orphaned lines and log rows."""
    table_names = [
        name for name in ("rentals", "rental_lines", "rental_log") if name in db
    ]
    ids = union_all(db[name].select("rental_id") for name in table_names)
    # This bound lets the scans use file statistics to skip nearly all lines and log rows.
    (lower_bound,) = db[table_names[0]].agg(F.max("rental_id")).first()
    if lower_bound is not None:
        ids = ids.filter(col("rental_id") >= lower_bound)
    return next_id(ids, "rental_id")


def assign_entry_numbers(df: DataFrame, *leading_cols: str) -> DataFrame:
    """Add a zero-based ``entry_no``, ordered by ``leading_cols``, row type and arrival.

    Row types sort as rentals, lines, returns. Every row logs one event and can insert one payment,
    so both ids are derived from this number.
    """
    type_rank = array_position(lit(list(FEED_COLUMNS)), col("row_type"))
    sort_cols = [*leading_cols, "_step", "feed_id", "rental_id", "equipment_id"]
    return assign_ids(
        df.withColumn("_step", type_rank), sort_cols, "entry_no", start=0
    ).drop("_step")


def build_rows_to_append(
    entries: DataFrame, rentals: DataFrame, first_log_id: int
) -> dict[str, DataFrame]:
    """Build the rentals, lines and log events to append for valid entries.

    ``rentals`` supplies the dates for the lines' log events.
    """
    new_rentals = select_feed_rows(entries, "RENTAL", "entry_no")
    lines = select_feed_rows(entries, "LINE", "entry_no", "received_at")
    events = union_all(
        [
            audit.build_rental_events(new_rentals, "entry_no"),
            audit.build_line_payment_events(lines, rentals, "entry_no"),
            audit.build_return_events(
                select_feed_rows(entries, "RETURN", "entry_no"), "entry_no"
            ),
        ]
    ).withColumn("log_id", col("entry_no") + first_log_id)
    return {
        "new_rentals": apply_defaults(new_rentals, RENTALS),
        "new_rental_lines": apply_defaults(lines, RENTAL_LINES, now=col("received_at")),
        "new_rental_log": apply_defaults(events, RENTAL_LOG),
    }


class BatchSimulation:
    """Simulates applying a sequence of batches to ``db`` in order.

    All batches are evaluated at once, using running totals per rental and per item ordered by
    ``batch_no``. Batches with an invalid row can never be applied and are excluded from those
    totals. The result is therefore exact up to and including the first batch that has any other
    violation.
    """

    def __init__(self, db: Database, entries: DataFrame):
        self._equipment = db["equipment"]
        self._entries = entries

        invalid = entries.filter(~is_well_formed(*FEED_COLUMNS))
        invalid_batch_nos = [
            row.batch_no for row in invalid.select("batch_no").distinct().collect()
        ]
        candidates = entries.filter(~col("batch_no").isin(invalid_batch_nos))
        self._history = materialize(_history(db, candidates))
        self._rentals = materialize(_aggregate_rentals_by_batch(self._history))
        self._items = materialize(
            _aggregate_stock_by_batch(self._history, self._rentals, db["equipment"])
        )

        violation_dfs = [
            invalid.withColumn("problem", lit("invalid")),
            *self._faults(db, candidates),
        ]
        self.violations = materialize(union_all(violation_dfs).drop("entry_no"))

    def _faults(self, db: Database, candidates: DataFrame) -> list[DataFrame]:
        rentals = candidates.filter("row_type = 'RENTAL'")
        lines = candidates.filter("row_type = 'LINE'")
        by_key = self._history.groupBy("row_type", "rental_id", "equipment_id")
        first_entries = by_key.agg(F.min("entry_no").alias("entry_no")).filter(
            "entry_no >= 0"
        )
        duplicates = candidates.filter("row_type != 'RETURN'").join(
            first_entries, "entry_no", "left_anti"
        )
        orphans = union_all(
            [
                rentals.join(db["renters"], "customer_id", "left_anti"),
                rentals.join(db["employees"], "employee_id", "left_anti"),
                lines.join(db["equipment"], "equipment_id", "left_anti"),
            ]
        )
        problem = first_matching_label(
            {
                "orphan": isnull("payment_date"),
                "overflow": ~is_within_money_limit(col("amount")),
            },
            None,
        )
        rental_violations = self._rentals.select(
            "rental_id", "batch_no", problem.alias("problem")
        )
        oversold_items = self._items.filter("lowest_stock < 0")
        return [
            duplicates.withColumn("problem", lit("duplicate")),
            orphans.withColumn("problem", lit("orphan")),
            candidates.join(rental_violations.dropna(), ["rental_id", "batch_no"]),
            lines.join(
                oversold_items, ["equipment_id", "batch_no"], "left_semi"
            ).withColumn("problem", lit("oversold")),
        ]

    def refusals(self) -> dict[int, str]:
        """Map each batch that has violations to its highest-priority violation type."""
        batch_problems = (
            self.violations.groupBy("batch_no").agg(collect_set("problem")).collect()
        )
        return {
            batch_no: min(problems, key=VIOLATION_TYPES.index)
            for batch_no, problems in batch_problems
        }

    def changes(
        self, accepted_batches: Collection[int], first_ids: FirstIds
    ) -> dict[str, DataFrame]:
        """Return the change set for ``accepted_batches``, which must be the first ones simulated."""
        is_accepted = col("batch_no").isin(list(accepted_batches))
        billed = self._rentals.filter(is_accepted & isnotnull("amount"))
        payments = billed.withColumn(
            "payment_id", col("last_line") + first_ids.payment_id
        )
        rentals = self._history.filter("row_type = 'RENTAL'").filter(
            isnull("batch_no") | is_accepted
        )
        stock_deltas = self._items.filter(is_accepted)
        return build_rows_to_append(
            self._entries.filter(is_accepted), rentals, first_ids.log_id
        ) | {
            "billed_payments": apply_defaults(payments, PAYMENTS),
            "equipment": increment_by_key(
                self._equipment, stock_deltas, ["equipment_id"], "stock"
            ),
        }

    def totals(self) -> DataFrame:
        """Return the total ``billed`` and the net ``delta`` of tracked stock per ``batch_no``."""
        per_batch = union_all([self._rentals, self._items]).groupBy("batch_no")
        return per_batch.agg(
            F.sum("amount").alias("billed"), F.sum("delta").alias("delta")
        )


def _history(db: Database, entries: DataFrame) -> DataFrame:
    """Union the entries with the stored rows of the rentals that they reference.

    Stored rows have a null ``batch_no`` and sort before all entries.
    """
    referenced_db = billing.filter_to_rentals(db, entries)
    stored = union_all(
        [
            referenced_db["rentals"].withColumn("row_type", lit("RENTAL")),
            referenced_db["rental_lines"].withColumn("row_type", lit("LINE")),
        ]
    )
    is_rental = expr("row_type = 'RENTAL'")
    is_line = expr("row_type = 'LINE'")
    return (
        union_all([entries, stored.withColumn("entry_no", lit(-1))])
        .withColumn("equipment_id", when(is_line, col("equipment_id")))
        .join(db["equipment"], "equipment_id", "left")
        .select(
            "batch_no",
            "entry_no",
            "row_type",
            "rental_id",
            "equipment_id",
            "quantity",
            "start_date",
            billing.line_daily_rate().alias("rate"),
            when(is_rental, rental_start_timestamp()).alias("payment_date"),
            when(is_rental, agreed_days()).alias("days"),
        )
    )


def _aggregate_rentals_by_batch(history: DataFrame) -> DataFrame:
    """Per rental and batch, count ``returns`` and compute the ``amount`` if lines were added."""
    running_window = Window.partitionBy("rental_id").orderBy("batch_no")
    last_line = expr("max(entry_no) FILTER (WHERE row_type = 'LINE')")
    amount = F.sum(F.sum("rate")).over(running_window) * F.max(F.max("days")).over(
        running_window
    )
    return (
        history.filter("rental_id IS NOT NULL")
        .groupBy("rental_id", "batch_no")
        .agg(
            expr("count_if(row_type = 'RETURN')").alias("returns"),
            last_line.alias("last_line"),
            F.max(F.max("payment_date")).over(running_window).alias("payment_date"),
            when(isnotnull(last_line), amount).alias("amount"),
        )
        .filter("batch_no IS NOT NULL")
    )


def _aggregate_stock_by_batch(
    history: DataFrame, rentals: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Compute the stock ``delta`` and ``lowest_stock`` per tracked item and batch.

    ``lowest_stock`` is the level after the batch's lines and before its returns.
    """
    lines = history.filter("row_type = 'LINE'")
    returns = rentals.filter("returns > 0").selectExpr(
        "rental_id", "returns", "batch_no AS back_in"
    )
    checked_out = lines.filter("batch_no IS NOT NULL").select(
        "equipment_id", "batch_no", "quantity"
    )
    returned = (
        lines.join(returns, "rental_id")
        .filter("batch_no IS NULL OR batch_no <= back_in")
        .selectExpr(
            "equipment_id", "back_in AS batch_no", "quantity * returns AS units_back"
        )
    )
    movements = (
        union_all([checked_out, returned])
        .groupBy("equipment_id", "batch_no")
        .agg(
            F.sum("quantity").alias("units_out"),
            F.sum(zeroifnull("units_back") - zeroifnull("quantity")).alias("delta"),
        )
    )
    running_window = Window.partitionBy("equipment_id").orderBy("batch_no")
    opening_stock = col("stock") + F.sum("delta").over(running_window) - col("delta")
    return movements.join(equipment.filter("stock IS NOT NULL"), "equipment_id").select(
        "equipment_id",
        "batch_no",
        "delta",
        (opening_stock - col("units_out")).alias("lowest_stock"),
    )


def apply_table_changes(db: Database, changes: Mapping[str, DataFrame]) -> Database:
    """Apply a change set and return the updated tables. Unrecognised keys are ignored.

    Only a new line changes a bill. So if ``db`` has no payments table and prices or lines change,
    payments are derived from the tables as they were before the change.
    """
    updated_tables = {}
    for name in (table.name for table in STORED_TABLES):
        if name in changes:
            updated_tables[name] = changes[name]
        elif f"new_{name}" in changes:
            new_rows = changes[f"new_{name}"]
            stored = (
                billing.payments(db)
                if name == "payments"
                else db.get(name, new_rows.limit(0))
            )
            updated_tables[name] = append_rows(stored, new_rows)
    if "billed_payments" in changes:
        latest_bills = last_per_key(
            changes["billed_payments"], ["rental_id"], "payment_id"
        )
        updated_tables["payments"] = billing.upsert_bills(
            billing.payments(db), latest_bills
        )
    # A job that overwrites rentals either publishes payments or leaves every amount unchanged.
    if (
        updated_tables.keys() & {"equipment", "rental_lines"}
        and "rentals" not in changes
    ):
        if {"rentals", "rental_lines", "equipment"} <= db.keys():
            db = db.with_deferred(payments=partial(billing.payments, db))
    return db.with_tables(**updated_tables)


def apply_batch(
    db: Database,
    rentals: DataFrame | None = None,
    lines: DataFrame | None = None,
    returns: DataFrame | None = None,
) -> Database:
    """Validate, append, bill and log new rows and update stock, as one atomic batch.

    Each input has the feed columns of its row type. Rentals without a ``rental_id`` column are
    assigned the next available ids in start date order. Lines are stamped with the current time.
    Returns the updated tables, or raises ``BatchRejectedError``.
    """
    if rentals is not None and "rental_id" not in rentals.columns:
        sort_cols = ["start_date", "return_date", "customer_id", "employee_id"]
        rentals = assign_ids(rentals, sort_cols, "rental_id", next_rental_id(db))
    input_dfs = [
        df.select(*columns, lit(row_type).alias("row_type"))
        for (row_type, columns), df in zip(
            FEED_COLUMNS.items(), (rentals, lines, returns)
        )
        if df is not None
    ]
    if not input_dfs:
        return db
    batch = union_all(input_dfs).withColumns(
        {"batch_no": lit(1), "received_at": localtimestamp()}
    )
    simulation = BatchSimulation(
        db, assign_entry_numbers(apply_defaults(batch, DESK_FEED))
    )
    rejections = simulation.refusals()
    if rejections:
        raise BatchRejectedError(rejections[1], simulation.violations)
    return apply_table_changes(db, simulation.changes([1], FirstIds.after(db)))
