"""Schemas, defaults and constraints for the stored tables and their input feeds."""

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stockwarden.policy import DEFAULT_LEAD_TIME_DAYS

# Sentinel for columns that default to the load timestamp.
NOW = object()

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()

# Allowed values for enum columns.
CATEGORIES = ("AC_UNIT", "AIR_PURIFIER", "FILTER", "THERMOSTAT")
SEASONALITIES = ("SUMMER", "WINTER", "YEAR_ROUND")
STATUSES = ("AVAILABLE", "RESERVED", "EXPIRED", "DAMAGED", "SOLD")
TRANSACTION_TYPES = (
    "RECEIVED",
    "SOLD",
    "RESERVED",
    "RETURNED",
    "ADJUSTED",
    "EXPIRED",
    "DAMAGED",
)
ALERT_TYPES = ("LOW_STOCK", "EXPIRY", "DISCREPANCY", "OVERSTOCK", "FIFO_WARNING")
SEVERITIES = ("INFO", "WARNING", "CRITICAL")


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, `refers_to` names the referenced table."""

    name: str
    type: DataType
    required: bool = False
    unique: bool = False
    default: object = None
    max_length: int | None = None
    values: tuple[str, ...] = ()
    refers_to: str | None = None


@dataclass(frozen=True)
class Table:
    """The definition of a stored table or feed. Feed rows with the same `key` are duplicates.

    If `may_start_empty` is set, the table may be missing from the initial source files.
    """

    name: str
    key: str
    fields: tuple[Field, ...]
    may_start_empty: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The Spark schema. Parquet does not enforce `required`, so all columns are nullable."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        """Return the definition of column `name`."""
        return self.fields[self.columns.index(name)]


def unconstrained_table(name: str, /, **columns: DataType) -> Table:
    """Define a table with no constraints, keyed by its first column."""
    fields = tuple(Field(column, data_type) for column, data_type in columns.items())
    return Table(name, fields[0].name, fields)


def memory(name: str, /, **columns: DataType) -> Table:
    """Define an initially empty state table for a job."""
    return replace(unconstrained_table(name, **columns), may_start_empty=True)


PRODUCTS = Table(
    "products",
    "product_id",
    (
        Field("product_id", BIGINT, required=True, unique=True),
        Field("sku", TEXT, required=True, unique=True, max_length=50),
        Field("product_name", TEXT, required=True, max_length=200),
        Field("category", TEXT, required=True, values=CATEGORIES),
        Field("sub_category", TEXT, max_length=100),
        Field("unit_price", DecimalType(10, 2), required=True),
        Field("weight_kg", DecimalType(8, 2)),
        Field("shelf_life_months", INT),
        Field("seasonality", TEXT, default="YEAR_ROUND", values=SEASONALITIES),
        Field("created_at", TIMESTAMP, default=NOW),
        Field("updated_at", TIMESTAMP, default=NOW),
    ),
)

INVENTORY = Table(
    "inventory",
    "inventory_id",
    (
        Field("inventory_id", BIGINT, required=True, unique=True),
        Field("product_id", BIGINT, required=True, refers_to="products"),
        Field("batch_number", TEXT, required=True, max_length=50),
        Field("manufacturing_date", DATE, required=True),
        Field("expiry_date", DATE),
        Field("quantity", INT, required=True, default=0),
        Field("reserved_quantity", INT, default=0),
        Field("warehouse_location", TEXT, required=True, max_length=50),
        Field("received_date", DATE, required=True),
        Field("last_physical_count", DATE),
        Field("status", TEXT, default="AVAILABLE", values=STATUSES),
        Field("created_at", TIMESTAMP, default=NOW),
        Field("updated_at", TIMESTAMP, default=NOW),
    ),
)

STOCK_LEDGER = Table(
    "stock_ledger",
    "transaction_id",
    (
        Field("transaction_id", BIGINT, required=True, unique=True),
        Field("product_id", BIGINT, required=True, refers_to="products"),
        Field("inventory_id", BIGINT, required=True, refers_to="inventory"),
        Field("transaction_type", TEXT, required=True, values=TRANSACTION_TYPES),
        Field("quantity", INT, required=True),
        Field("reference_number", TEXT, max_length=100),
        Field("notes", TEXT),
        Field("performed_by", TEXT, required=True, max_length=100),
        Field("created_at", TIMESTAMP, default=NOW),
    ),
    may_start_empty=True,
)

REORDER_POINTS = Table(
    "reorder_points",
    "reorder_id",
    (
        Field("product_id", BIGINT, required=True, unique=True, refers_to="products"),
        Field("reorder_id", BIGINT, required=True, unique=True),
        Field("min_stock", INT, required=True),
        Field("max_stock", INT, required=True),
        Field("reorder_point", INT, required=True),
        Field("seasonal_multiplier", DecimalType(3, 2), default=Decimal("1.00")),
        Field("lead_time_days", INT, default=DEFAULT_LEAD_TIME_DAYS),
        Field("last_review_date", DATE),
    ),
)

ALERTS = Table(
    "alerts",
    "alert_id",
    (
        Field("alert_id", BIGINT, required=True, unique=True),
        Field("product_id", BIGINT, required=True, refers_to="products"),
        Field("alert_type", TEXT, required=True, values=ALERT_TYPES),
        Field("severity", TEXT, required=True, values=SEVERITIES),
        Field("message", TEXT, required=True),
        Field("recommended_action", TEXT),
        Field("is_resolved", BOOLEAN, default=False),
        Field("resolved_at", TIMESTAMP),
        Field("resolved_by", TEXT, max_length=100),
        Field("created_at", TIMESTAMP, default=NOW),
    ),
    may_start_empty=True,
)

# In dependency order: each table follows the tables it references.
STORED_TABLES = {
    table.name: table
    for table in (PRODUCTS, INVENTORY, STOCK_LEDGER, REORDER_POINTS, ALERTS)
}

STOCK_CHANGES = unconstrained_table(
    "stock_changes",
    seq=BIGINT,
    event_ts=TIMESTAMP,
    sent_at=TIMESTAMP,
    op=TEXT,
    inventory_id=BIGINT,
    product_id=BIGINT,
    batch_number=TEXT,
    manufacturing_date=DATE,
    expiry_date=DATE,
    old_quantity=INT,
    old_reserved=INT,
    old_status=TEXT,
    old_count_date=DATE,
    new_quantity=INT,
    new_reserved=INT,
    new_status=TEXT,
    new_count_date=DATE,
)

STOCK_UPDATES = unconstrained_table(
    "stock_updates",
    seq=BIGINT,
    event_ts=TIMESTAMP,
    product_id=BIGINT,
    batch_number=TEXT,
    set_quantity=INT,
    quantity_delta=INT,
    set_reserved=INT,
    set_status=TEXT,
    set_count_date=DATE,
)

BATCH_RECEIPTS = unconstrained_table(
    "batch_receipts",
    seq=BIGINT,
    event_ts=TIMESTAMP,
    product_id=BIGINT,
    batch_number=TEXT,
    manufacturing_date=DATE,
    expiry_date=DATE,
    quantity=INT,
    reserved_quantity=INT,
    warehouse_location=TEXT,
    received_date=DATE,
)

STOCK_COUNTS = unconstrained_table(
    "stock_counts",
    count_id=BIGINT,
    counted_at=TIMESTAMP,
    product_id=BIGINT,
    physical_count=INT,
    counted_by=TEXT,
)

ALERT_RESOLUTIONS = unconstrained_table(
    "alert_resolutions",
    seq=BIGINT,
    event_ts=TIMESTAMP,
    alert_id=BIGINT,
    resolved_by=TEXT,
    notes=TEXT,
)

CATALOG_REQUESTS = unconstrained_table(
    "catalog_requests",
    seq=BIGINT,
    event_ts=TIMESTAMP,
    op=TEXT,
    sku=TEXT,
    product_name=TEXT,
    category=TEXT,
    unit_price=DecimalType(10, 2),
    shelf_life_months=INT,
    seasonality=TEXT,
)

IMPORT_RECORDS = unconstrained_table(
    "import_records", record_id=BIGINT, target_table=TEXT, payload=TEXT
)
