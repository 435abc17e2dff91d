"""Build small test tables. Rows specify only the relevant columns; the rest use default values."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stockwarden.sources import schemas
from stockwarden.sources.schemas import Table

TODAY = date(2026, 1, 1)
NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)

ALL_TABLES = {
    table.name: table for table in vars(schemas).values() if isinstance(table, Table)
}

_DEFAULT_VALUES = {
    "product_id": 1,
    "inventory_id": 1,
    "sku": "SKU",
    "product_name": "Fan",
    "category": "FILTER",
    "unit_price": Decimal("10.00"),
    "batch_number": "B1",
    "manufacturing_date": date(2025, 6, 1),
    "received_date": date(2025, 7, 1),
    "warehouse_location": "A-01-1",
    "quantity": 10,
    "reserved_quantity": 0,
    "status": "AVAILABLE",
    "min_stock": 0,
    "max_stock": 500,
    "reorder_point": 10,
    "transaction_type": "SOLD",
    "performed_by": "picker",
    "alert_type": "LOW_STOCK",
    "severity": "CRITICAL",
    "message": "Low",
    "is_resolved": False,
    "op": "UPDATE",
    "old_quantity": 10,
    "new_quantity": 10,
    "old_reserved": 0,
    "new_reserved": 0,
    "old_status": "AVAILABLE",
    "new_status": "AVAILABLE",
    **dict.fromkeys(("created_at", "event_ts", "sent_at", "counted_at"), NOON),
}


def build_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from `rows` and defaults. Omitted keys use the 1-based row number."""
    records = [
        {**_DEFAULT_VALUES, table.key: key, **row}
        for key, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def frame(spark: SparkSession, table: Table, *rows: dict) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(table, rows), table.schema)


def write_table(path: Path, table: Table, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(table, rows), path)
    return str(path)


def write_warehouse(warehouse_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every table and feed as Parquet; any not passed in `tables` are written empty."""
    for name, table in ALL_TABLES.items():
        write_table(warehouse_dir / f"{name}.parquet", table, tables.pop(name, []))
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(warehouse_dir)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    sorted_rows = rows.orderBy(*columns).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in sorted_rows]
