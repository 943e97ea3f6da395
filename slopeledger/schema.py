"""Table definitions for a rental chain: columns, constraints, primary keys and foreign keys."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)
MAX_DECIMAL = DecimalType(38, 2)

# Allowed values for enum columns.
CATEGORIES = ("HELMET", "GOGGLES", "SKIS", "SKI BOOTS", "SNOWBOARD", "SNOWBOARD BOOTS")
BRANDS = ("SALOMON", "ATOMIC", "HEAD", "ROSSIGNOL")
EVENT_TYPES = ("RENTAL", "RETURN", "PAYMENT")
BILL, EXTRA = PAYMENT_KINDS = ("BILL", "EXTRA")

# Inclusive ranges for an unsigned 32-bit integer and for a customer rating.
UNSIGNED_INT_RANGE = (0, 4_294_967_295)
SCORE_RANGE = (0, 5)


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints."""

    name: str
    type: DataType
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    values: tuple[str, ...] = ()
    default: int | str | None = None
    defaults_to_now: bool = False

    @property
    def is_bounded(self) -> bool:
        """Whether the column has a length, range or decimal precision limit."""
        return bool(self.max_length or self.bounds) or isinstance(
            self.type, DecimalType
        )


@dataclass(frozen=True)
class Table:
    """A table's name, primary key and columns."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> StructType:
        """The Spark schema. All columns are nullable so invalid rows can be read and reported."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``child.column`` to the primary key of ``parent``. Key updates cascade.

    Deletes are restricted while child rows exist, or cascade if ``deleted_with_parent`` is set.
    """

    child: str
    column: str
    parent: str
    deleted_with_parent: bool = False


SHOPS = Table(
    "shops",
    key=("store_id",),
    fields=(
        Field("store_id", LONG, required=True),
        Field("store_name", TEXT, max_length=50),
        Field("manager_id", LONG),
        Field("store_maintenance_costs", LONG, bounds=UNSIGNED_INT_RANGE),
    ),
)

EMPLOYEES = Table(
    "employees",
    key=("employee_id",),
    fields=(
        Field("employee_id", LONG, required=True, default=0),
        Field("first_name", TEXT, required=True, max_length=25),
        Field("last_name", TEXT, required=True, max_length=25),
        Field("manager_id", LONG),
        Field("store_id", LONG),
    ),
)

RENTERS = Table(
    "renters",
    key=("customer_id",),
    fields=(
        Field("customer_id", LONG, required=True),
        Field("first_name", TEXT, required=True, max_length=25),
        Field("last_name", TEXT, required=True, max_length=25),
        Field("email", TEXT, required=True, unique=True, max_length=100),
        Field("phone_number", TEXT, max_length=15),
    ),
)

EQUIPMENT = Table(
    "equipment",
    key=("equipment_id",),
    fields=(
        Field("equipment_id", LONG, required=True),
        Field("category", TEXT, required=True, values=CATEGORIES),
        Field("brand", TEXT, required=True, values=BRANDS),
        Field("size", TEXT, max_length=50),
        Field("price_per_day", MONEY, required=True),
        Field("stock", LONG, bounds=UNSIGNED_INT_RANGE),
    ),
)

RENTALS = Table(
    "rentals",
    key=("rental_id",),
    fields=(
        Field("rental_id", LONG, required=True),
        Field("customer_id", LONG, required=True),
        Field("start_date", DATE, required=True),
        Field("return_date", DATE, required=True),
        Field("employee_id", LONG, required=True),
    ),
)

RENTAL_LINES = Table(
    "rental_lines",
    key=("rental_id", "equipment_id"),
    fields=(
        Field("rental_id", LONG, required=True),
        Field("equipment_id", LONG, required=True),
        Field("quantity", LONG, required=True, bounds=UNSIGNED_INT_RANGE),
        Field("entered_at", TIME, required=True, defaults_to_now=True),
    ),
)

RATINGS = Table(
    "ratings",
    key=("rental_id", "employee_id"),
    fields=(
        Field("rental_id", LONG, required=True),
        Field("employee_id", LONG, required=True),
        Field("rating", INT, bounds=SCORE_RANGE),
        Field("review", TEXT, max_length=100),
    ),
)

RENTAL_LOG = Table(
    "rental_log",
    key=("log_id",),
    fields=(
        Field("log_id", LONG, required=True),
        Field("time_stamp", TIME, required=True),
        Field("rental_id", LONG),
        Field("event_type", TEXT, required=True, values=EVENT_TYPES),
    ),
)

# A rental has at most one bill and any number of manually entered extra payments. A null kind
# means a bill. New transactions are rejected if their amount overflows MONEY, but the column is
# wide enough for any bill, so that an oversized bill for existing lines is kept and reported.
PAYMENTS = Table(
    "payments",
    key=("payment_id",),
    fields=(
        Field("payment_id", LONG, required=True),
        Field("rental_id", LONG, required=True),
        Field("payment_date", TIME, required=True, defaults_to_now=True),
        Field("amount", MAX_DECIMAL, required=True),
        Field("kind", TEXT, values=PAYMENT_KINDS, default=BILL),
        # Idempotency key: the source upload of an extra payment, so it is never loaded twice.
        Field("import_id", LONG),
    ),
)

DESK_FEED = Table(
    "desk_feed",
    key=("feed_id",),
    fields=(
        Field("feed_id", LONG, required=True),
        Field("batch_no", INT, required=True),
        Field("received_at", TIME, required=True),
        Field("row_type", TEXT, required=True),
        Field("rental_id", LONG),
        Field("customer_id", LONG),
        Field("employee_id", LONG),
        Field("start_date", DATE),
        Field("return_date", DATE),
        Field("equipment_id", LONG),
        Field("quantity", LONG),
        Field("time_stamp", TIME),
    ),
)

SIGNUPS = Table(
    "signups",
    key=("signup_id",),
    fields=(
        Field("signup_id", LONG, required=True),
        Field("received_at", TIME, required=True),
        Field("first_name", TEXT),
        Field("last_name", TEXT),
        Field("email", TEXT),
        Field("phone_number", TEXT),
    ),
)

IMPORT_ROWS = Table(
    "import_rows",
    key=("import_id",),
    fields=(
        Field("import_id", LONG, required=True),
        Field("received_at", TIME, required=True),
        Field("row_type", TEXT, required=True),
        Field("equipment_id", LONG),
        Field("rental_id", LONG),
        Field("employee_id", LONG),
        Field("payload", TEXT),
    ),
)

CHANGE_REQUESTS = Table(
    "change_requests",
    key=("change_id",),
    fields=(
        Field("change_id", LONG, required=True),
        Field("requested_at", TIME, required=True),
        Field("change_type", TEXT, required=True),
        Field("customer_id", LONG),
        Field("equipment_id", LONG),
        Field("store_id", LONG),
        Field("employee_id", LONG),
        Field("rental_id", LONG),
        Field("new_rental_id", LONG),
        Field("new_employee_id", LONG),
        Field("new_price", MONEY),
    ),
)

REKEY_REQUESTS = Table(
    "rekey_requests",
    key=("request_id",),
    fields=(
        Field("request_id", LONG, required=True),
        Field("requested_at", TIME, required=True),
        Field("change_type", TEXT, required=True),
        Field("customer_id", LONG),
        Field("equipment_id", LONG),
        Field("store_id", LONG),
        Field("new_customer_id", LONG),
        Field("new_equipment_id", LONG),
        Field("new_store_id", LONG),
    ),
)

BASE_TABLES = (
    SHOPS,
    EMPLOYEES,
    RENTERS,
    EQUIPMENT,
    RENTALS,
    RENTAL_LINES,
    RATINGS,
    RENTAL_LOG,
)
STORED_TABLES = (*BASE_TABLES, PAYMENTS)
INCOMING_TABLES = (DESK_FEED, SIGNUPS, IMPORT_ROWS, CHANGE_REQUESTS, REKEY_REQUESTS)
TABLES = {table.name: table for table in (*STORED_TABLES, *INCOMING_TABLES)}

# manager_id is deliberately omitted: the manager need not exist, and key updates do not cascade.
FOREIGN_KEYS = (
    ForeignKey("employees", "store_id", "shops"),
    ForeignKey("rentals", "customer_id", "renters"),
    ForeignKey("rentals", "employee_id", "employees"),
    ForeignKey("rental_lines", "rental_id", "rentals"),
    ForeignKey("rental_lines", "equipment_id", "equipment"),
    ForeignKey("ratings", "rental_id", "rentals"),
    ForeignKey("ratings", "employee_id", "employees"),
    ForeignKey("rental_log", "rental_id", "rentals", deleted_with_parent=True),
    ForeignKey("payments", "rental_id", "rentals", deleted_with_parent=True),
)
