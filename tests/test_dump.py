"""Tests for raw dump parsing and constraint validation. All malformed input is synthetic."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockwarden.functions.values import (
    check_type_format,
    parse_json_fields,
    parse_typed_value,
)
from stockwarden.operators.rows import create_table_df, with_available, with_defaults
from stockwarden.plans.quality.reports import check_stored_tables
from stockwarden.sources.schemas import BOOLEAN, DATE, INT, INVENTORY, TIMESTAMP
from tests.tables import NOON, values, write_warehouse

PRODUCT = {
    "product_id": 1,
    "sku": "a",
    "product_name": "A",
    "category": "filter",
    "unit_price": 2,
}
BATCH = {
    "inventory_id": 1,
    "product_id": 1,
    "batch_number": "B",
    "manufacturing_date": "2025-01-01",
    "warehouse_location": "A",
    "received_date": "2025-01-02",
}
LEDGER_ENTRY = {
    "transaction_id": 1,
    "transaction_type": "SOLD",
    "quantity": 1,
    "performed_by": "picker",
}


def make_dump_record(table: str, fields: dict, **overrides: object) -> dict:
    return {"target_table": table, "payload": json.dumps(fields | overrides)}


def parse_strict_json_object(payload: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(
            payload, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_payload_parsing_matches_strict_json_parser(spark):
    rng = random.Random(3)
    line = (
        '{"p": -12.50, "q": "x\\"1\\\\", "n": {"k": [1, true]}, "z": null, "w": 1e400}'
    )
    payloads = {
        "",
        "{}",
        "[]",
        "null",
        "7",
        '""',
        "{'p': 1}",
        '{"p": NaN}',
        "{1: 2}",
        "{},{}",
    }
    payloads |= {
        line + suffix for suffix in ("", " \n", "]", ',{"end":"0"}]', " // note", line)
    }
    payloads.add(json.dumps({"p": 'word "1" ' * 50_000, "w": 10**30}))
    for _ in range(3000):
        position = rng.randrange(len(line))
        inserted = rng.choice(["", *'{}[]",:\\0-.e \n'])
        payloads.add(
            line[:position] + inserted + line[position + rng.choice([0, 1, 2, 99]) :]
        )

    df = spark.createDataFrame([(payload,) for payload in payloads], "payload string")
    for payload, fields in df.select(
        "payload", parse_json_fields(F.col("payload"))
    ).collect():
        expected = parse_strict_json_object(payload)
        assert (fields is None) == (expected is None), payload
        for key, value in (expected or {}).items():
            if value is None or isinstance(value, str):
                assert fields[key] == value, payload


@pytest.mark.parametrize(
    ("data_type", "outcomes"),
    [
        (
            INT,
            {
                "007": 7,
                "-0": 0,
                "2147483648": "RANGE",
                "+1": "FORM",
                "1.0": "FORM",
                "": "FORM",
            },
        ),
        (INT, {" 1": "FORM", "1\n": "FORM", "١": "FORM", "9" * 60: "RANGE"}),
        (
            DecimalType(3, 2),
            {"-1.005": Decimal("-1.01"), "9.995": "RANGE", ".5": "FORM"},
        ),
        (
            DecimalType(3, 2),
            {"1.004" + "9" * 60: Decimal("1.00"), "1e0": "FORM", "1,5": "FORM"},
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29), "2025-02-29": "FORM", "2025-1-1": "FORM"},
        ),
        (TIMESTAMP, {"2025-01-01 24:00:00": "FORM", "2025-02-30 10:00:00": "FORM"}),
        (BOOLEAN, {"true": True, "TRUE": "FORM", "1": "FORM"}),
    ],
)
def test_typed_parsing_validates_format_and_range(spark, data_type, outcomes):
    text = F.col("text")
    parsed_df = spark.createDataFrame(
        [(raw,) for raw in outcomes], "text string"
    ).select(
        text, parse_typed_value(text, data_type), check_type_format(text, data_type)
    )
    assert {
        raw: error or value for raw, value, error in parsed_df.collect()
    } == outcomes


def test_detects_all_violation_types_in_stored_tables(spark, tmp_path):
    source = write_warehouse(
        tmp_path,
        products=[
            {"sku": "ab-1"},
            {"sku": "AB-1", "category": "TOY"},
            {"sku": "é" * 51},
        ],
        inventory=[{"quantity": None}, {"product_id": 9}],
        stock_ledger=[{"transaction_id": 4, "inventory_id": 9}, {"transaction_id": 4}],
    )
    violations = check_stored_tables(spark, source)
    assert values(violations, "table_name", "row_key", "rule", "column_name") == [
        ("inventory", 1, "REQUIRED", "quantity"),
        ("inventory", 2, "ORPHAN", "product_id"),
        ("products", 1, "DUPLICATE", "sku"),
        ("products", 2, "DUPLICATE", "sku"),
        ("products", 2, "UNLISTED", "category"),
        ("products", 3, "LENGTH", "sku"),
        ("stock_ledger", 4, "DUPLICATE", "transaction_id"),
        ("stock_ledger", 4, "DUPLICATE", "transaction_id"),
        ("stock_ledger", 4, "ORPHAN", "inventory_id"),
    ]


def test_defaults_fill_omitted_values_but_not_explicit_nulls(spark):
    records = [{"quantity": 5}, {"quantity": 6, "reserved_quantity": None}]
    batches = with_available(create_table_df(spark, INVENTORY, records, NOON))
    assert values(batches, "quantity", "available_quantity") == [(5, 5), (6, None)]

    partial_df = batches.select("quantity", "reserved_quantity")
    filled_df = with_defaults(partial_df, INVENTORY, F.lit(NOON))
    assert values(filled_df, "reserved_quantity") == [None, 0]
    assert values(filled_df, "status") == ["AVAILABLE", "AVAILABLE"]
