"""Physical plan tests: predicate pushdown, column pruning, shuffles and JVM-only execution."""

import re

import pytest

from stockwarden.cli import COMMANDS


@pytest.fixture
def plan_of(spark, small, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def get_physical_plan(name: str) -> str:
        COMMANDS[name](session, small).explain()
        return capsys.readouterr().out

    return get_physical_plan


def find_table_scan(plan: str, table: str) -> str:
    (scan,) = (line for line in plan.splitlines() if f"/{table}.parquet" in line)
    return scan


@pytest.mark.parametrize(
    ("name", "table", "pushed"),
    [
        ("near_expiry", "inventory", "LessThanOrEqual(expiry_date,2026-03-02)"),
        ("stock_position", "inventory", "EqualTo(status,AVAILABLE)"),
        ("receipt_expiry_alerts", "stock_changes", "EqualTo(op,INSERT)"),
        ("days_of_cover", "stock_ledger", "GreaterThanOrEqual(created_at,2025-10-03"),
        ("days_of_cover", "stock_ledger", "EqualTo(transaction_type,SOLD)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, table, pushed):
    assert pushed in find_table_scan(plan_of(name), table).partition("PushedFilters")[2]


@pytest.mark.parametrize(
    ("name", "table", "columns"),
    [
        ("approx_busiest_products", "stock_ledger", {"product_id"}),
        (
            "ledger_balance_audit",
            "stock_ledger",
            {"inventory_id", "transaction_type", "quantity"},
        ),
        ("alert_summary", "alerts", {"alert_type", "severity", "is_resolved"}),
        ("batch_stock_alerts", "products", {"product_id", "product_name"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, table, columns):
    read_schema = find_table_scan(plan_of(name), table).partition("ReadSchema:")[2]
    assert set(re.findall(r"(\w+):", read_schema)) == columns


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("check_required_values", 0),
        ("check_value_domains", 0),
        ("recent_alerts", 0),
        ("stock_position", 1),
        ("batch_stock_alerts", 1),
        ("rolling_demand", 2),
        ("alert_incidents", 2),
        ("monthly_stock_rollforward", 2),
    ],
)
def test_reports_avoid_unnecessary_shuffles(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_payload_is_parsed_once(plan_of):
    assert plan_of("check_value_domains").count("from_json") == 1


def test_waste_projection_avoids_python_udfs_for_typical_products(plan_of):
    assert not re.search("Python|Arrow", plan_of("expiry_waste_projection"))
