"""Row-by-row reference implementations of the jobs that cannot be expressed in SQL."""

from collections import defaultdict
from decimal import Decimal

from slopeledger.schema import BASE_TABLES, FOREIGN_KEYS, TABLES
from tests.support.tables import read_table

COLUMNS_BY_ROW_TYPE = {
    "RENTAL": ["rental_id", "customer_id", "employee_id", "start_date", "return_date"],
    "LINE": ["rental_id", "equipment_id", "quantity"],
    "RETURN": ["time_stamp"],
}
REQUEST_TARGET_TABLES = {
    "SET_PRICE": "equipment",
    "SET_MANAGER": "shops",
    "DELETE_CUSTOMER": "renters",
    "DELETE_EQUIPMENT": "equipment",
    "DELETE_STORE": "shops",
    "DELETE_EMPLOYEE": "employees",
    "DELETE_RENTAL": "rentals",
    "DELETE_LINE": "rental_lines",
    "REKEY_RENTAL": "rentals",
    "REKEY_EMPLOYEE": "employees",
}


def _read_deduplicated_feed(source: str) -> list[dict]:
    rows_by_id = {row["feed_id"]: row for row in read_table(source, "desk_feed")}
    return [rows_by_id[feed_id] for feed_id in sorted(rows_by_id)]


def _is_valid(row: dict) -> bool:
    row_type = row["row_type"]
    if row_type not in COLUMNS_BY_ROW_TYPE or any(
        row[column] is None for column in COLUMNS_BY_ROW_TYPE[row_type]
    ):
        return False
    return row_type != "LINE" or 0 <= row["quantity"] < 2**32


def _get_quantities_by_rental(source: str) -> dict[int, dict[int, int]]:
    quantities_by_rental = defaultdict(dict)
    for line in read_table(source, "rental_lines"):
        quantities_by_rental[line["rental_id"]][line["equipment_id"]] = line["quantity"]
    return quantities_by_rental


def _adjust_stock(stock: dict, equipment_id: int, delta: int) -> None:
    if stock.get(equipment_id) is not None:
        stock[equipment_id] += delta


def served_lines(source: str) -> list[tuple]:
    """Return the expected output rows of ``refuse_oversold_lines``."""
    stock = {
        item["equipment_id"]: item["stock"] for item in read_table(source, "equipment")
    }
    quantities_by_rental = _get_quantities_by_rental(source)
    result = []
    for row in filter(_is_valid, _read_deduplicated_feed(source)):
        rental_id = row["rental_id"]
        equipment_id = row["equipment_id"]
        quantity = row["quantity"]
        if row["row_type"] == "RETURN":
            for equipment_id, quantity in quantities_by_rental[rental_id].items():
                _adjust_stock(stock, equipment_id, quantity)
        elif (
            row["row_type"] == "LINE"
            and equipment_id in stock
            and equipment_id not in quantities_by_rental[rental_id]
        ):
            is_served = stock[equipment_id] is None or stock[equipment_id] >= quantity
            quantities_by_rental[rental_id][equipment_id] = quantity if is_served else 0
            _adjust_stock(
                stock, equipment_id, -quantities_by_rental[rental_id][equipment_id]
            )
            result.append(
                (
                    row["feed_id"],
                    rental_id,
                    equipment_id,
                    quantity,
                    is_served,
                    stock[equipment_id],
                )
            )
    return result


def batch_receipts(source: str) -> list[tuple]:
    """Return the expected output rows of ``apply_batches``."""
    items = read_table(source, "equipment")
    prices = {item["equipment_id"]: item["price_per_day"] for item in items}
    customer_ids = {row["customer_id"] for row in read_table(source, "renters")}
    employee_ids = {row["employee_id"] for row in read_table(source, "employees")}
    state = (
        {row["rental_id"]: row for row in read_table(source, "rentals")},
        _get_quantities_by_rental(source),
        {item["equipment_id"]: item["stock"] for item in items},
    )

    def try_apply_batch(rows: list[dict]) -> tuple[str, Decimal, tuple]:
        if not all(map(_is_valid, rows)):
            return "invalid", 0, state
        rentals, stock = dict(state[0]), dict(state[2])
        quantities_by_rental = defaultdict(
            dict,
            {rental_id: dict(quantities) for rental_id, quantities in state[1].items()},
        )
        headers, lines, returns = (
            [r for r in rows if r["row_type"] == row_type]
            for row_type in COLUMNS_BY_ROW_TYPE
        )
        for header in headers:
            if rentals.setdefault(header["rental_id"], header) is not header:
                return "duplicate", 0, state
        for line in lines:
            if line["equipment_id"] in quantities_by_rental[line["rental_id"]]:
                return "duplicate", 0, state
            quantities_by_rental[line["rental_id"]][line["equipment_id"]] = line[
                "quantity"
            ]
            _adjust_stock(stock, line["equipment_id"], -line["quantity"])
        if (
            any(
                h["customer_id"] not in customer_ids
                or h["employee_id"] not in employee_ids
                for h in headers
            )
            or any(line["equipment_id"] not in prices for line in lines)
            or {row["rental_id"] for row in lines + returns} - {None, *rentals}
        ):
            return "orphan", 0, state
        bills = [
            sum(
                prices.get(equipment_id, 0) * quantity
                for equipment_id, quantity in quantities_by_rental[rental_id].items()
            )
            * (
                rentals[rental_id]["return_date"] - rentals[rental_id]["start_date"]
            ).days
            for rental_id in {line["rental_id"] for line in lines}
        ]
        if any(abs(bill) >= 10**8 for bill in bills):
            return "overflow", 0, state
        if any((stock[line["equipment_id"]] or 0) < 0 for line in lines):
            return "oversold", 0, state
        for row in returns:
            for equipment_id, quantity in quantities_by_rental[
                row["rental_id"]
            ].items():
                _adjust_stock(stock, equipment_id, quantity)
        return "accepted", sum(bills), (rentals, quantities_by_rental, stock)

    feed = _read_deduplicated_feed(source)
    receipts = []
    for batch_no in sorted({row["batch_no"] for row in feed}):
        status, billed_amount, state = try_apply_batch(
            [row for row in feed if row["batch_no"] == batch_no]
        )
        receipts.append(
            (batch_no, status, billed_amount, sum(filter(None, state[2].values())))
        )
    return receipts


def apply_changes_sequentially(
    source: str,
) -> tuple[list[tuple], dict[str, list[dict]]]:
    """Return the expected output rows of ``apply_change_requests`` and the updated base tables."""
    tables = {table.name: read_table(source, table.name) for table in BASE_TABLES}

    def find_child_rows(table: str, key: int) -> list[tuple]:
        foreign_keys = [
            fk for fk in FOREIGN_KEYS if fk.parent == table and fk.child in tables
        ]
        rows = ((fk, row) for fk in foreign_keys for row in tables[fk.child])
        return [(fk, row) for fk, row in rows if row[fk.column] == key]

    def apply_request(request: dict) -> tuple[str, int]:
        change_type = request["change_type"]
        table = REQUEST_TARGET_TABLES.get(request["change_type"])
        if table is None:
            return "invalid", 0
        key_column, *_ = key_columns = TABLES[table].key
        matches = (
            row
            for row in tables[table]
            if all(row[column] == request[column] for column in key_columns)
        )
        if (target := next(matches, None)) is None:
            return "not_found", 0
        child_rows = find_child_rows(table, target[key_column])
        if change_type.startswith("DELETE"):
            if any(not fk.deleted_with_parent for fk, _ in child_rows):
                return "blocked", 0
            for table_name, row in [
                (table, target),
                *((fk.child, row) for fk, row in child_rows),
            ]:
                tables[table_name].remove(row)
            return "applied", len(child_rows)
        if change_type == "SET_MANAGER":
            target["manager_id"] = request["employee_id"]
        elif (
            new_value := request[
                "new_price" if change_type == "SET_PRICE" else f"new_{key_column}"
            ]
        ) is None:
            return "missing", 0
        elif change_type == "SET_PRICE":
            target["price_per_day"] = new_value
        elif new_value != target[key_column]:
            if find_child_rows(table, new_value) or any(
                row[key_column] == new_value for row in tables[table]
            ):
                return "taken", 0
            for row in [target, *(row for _, row in child_rows)]:
                row[key_column] = new_value
            return "applied", len(child_rows)
        return "applied", 0

    queue = sorted(
        {row["change_id"]: row for row in read_table(source, "change_requests")}.items()
    )
    return [
        (change_id, row["change_type"], *apply_request(row)) for change_id, row in queue
    ], tables
