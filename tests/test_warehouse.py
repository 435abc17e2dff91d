"""Tests that warehouse runs are atomic and idempotent, and keep earlier versions readable."""

from types import SimpleNamespace

import pytest

from stockwarden import session
from stockwarden.sources import runs
from stockwarden.sources.archive import add_to_archive, read_archive
from stockwarden.sources.files import Location
from stockwarden.sources.runs import append, replace
from stockwarden.sources.schemas import ALERTS, INVENTORY, PRODUCTS, STOCK_LEDGER
from stockwarden.sources.warehouse import Warehouse, read
from tests.compare import assert_same_table
from tests.crashes import crash_in_run
from tests.tables import frame, values, write_table, write_warehouse


@pytest.fixture
def source(tmp_path):
    return write_warehouse(tmp_path / "opening", alerts=[{}], inventory=[{}, {}])


def test_run_is_atomic_and_idempotent(spark, source, output):
    def build_writes():
        return {
            ALERTS.name: append(frame(spark, ALERTS, {"alert_id": 2})),
            INVENTORY.name: replace(frame(spark, INVENTORY, {"inventory_id": 9})),
        }

    def read_ids(**as_of):
        warehouse = Warehouse(spark, source, output)
        return [
            values(warehouse.table(table, **as_of), table.key)
            for table in (ALERTS, INVENTORY)
        ]

    with crash_in_run(1):
        Warehouse(spark, source, output).run_once("job/1", build_writes)
    assert read_ids() == [[1], [1, 2]]

    run = Warehouse(spark, source, output).run_once("job/1", build_writes)
    Warehouse(spark, source, output).run_once("job/1", lambda: pytest.fail("ran twice"))
    assert read_ids() == [[1, 2], [9]]
    assert read_ids(before=run) == [[1], [1, 2]]


def test_rejects_second_concurrent_writer(spark, source, output):
    first_writer = Warehouse(spark, source, output)
    second_writer = Warehouse(spark, source, output)
    first_writer.run_once("job/1", dict)
    with pytest.raises(FileExistsError):
        second_writer.run_once("job/2", dict)


def test_rejects_rerun_with_different_parameters_or_source(
    spark, source, output, tmp_path
):
    Warehouse(spark, source, output).run_once("job/1", dict, tolerance=5)
    with pytest.raises(ValueError, match="already run"):
        Warehouse(spark, source, output).run_once("job/1", dict, tolerance=6)
    with pytest.raises(ValueError, match="continues the tables"):
        Warehouse(spark, write_warehouse(tmp_path / "elsewhere"), output)


def test_missing_warehouse_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path / "nowhere"), STOCK_LEDGER)


def test_upserts_replace_by_key_and_compact_only_changed_rows(
    spark, source, output, monkeypatch
):
    monkeypatch.setattr(runs, "FOLD", 2)
    warehouse = Warehouse(spark, source, output)
    expected = {1: 10, 2: 10}
    written_ids = []
    for inventory_id, quantity in [(1, 4), (3, 5), (1, 6), (4, 7), (3, 8)]:
        updates_df = frame(
            spark, INVENTORY, {"inventory_id": inventory_id, "quantity": quantity}
        )
        run = warehouse.run_anew(
            "job", {INVENTORY.name: warehouse.upsert(INVENTORY, updates_df)}.copy
        )
        written_ids.append(
            values(warehouse.written(INVENTORY.name, run), "inventory_id")
        )
        expected[inventory_id] = quantity
        actual = values(*read(spark, output, INVENTORY), "inventory_id", "quantity")
        assert actual == sorted(expected.items())
    assert written_ids == [[1], [1, 3], [1], [1, 3, 4], [3]]


def test_long_run_history_is_loaded_from_few_files(spark, source, output, monkeypatch):
    warehouse = Warehouse(spark, source, output)
    committed_runs = [warehouse.run_anew("job", dict) for _ in range(74)]
    files_read, read_json = [], Location.read_json
    monkeypatch.setattr(
        Location, "read_json", lambda file: files_read.append(file) or read_json(file)
    )
    assert Warehouse(spark, output).runs_of("job") == committed_runs
    assert len(files_read) == 4


def test_alerts_and_ledger_are_optional_but_products_are_required(spark, tmp_path):
    write_table(tmp_path / "inventory.parquet", INVENTORY, [{}])
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.highest_id(ALERTS) == warehouse.highest_id(STOCK_LEDGER) == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        warehouse.table(PRODUCTS)


def test_archive_deduplicates_overlapping_loads_without_losing_rows(
    spark, awkward, output
):
    (ledger_df,) = read(spark, awkward, STOCK_LEDGER)
    later_df = ledger_df.filter("transaction_id > 400")
    for input_df in (ledger_df.filter("transaction_id < 600"), later_df, later_df):
        add_to_archive(input_df, output)
    expected_df = ledger_df.withColumn("quantity", ledger_df["quantity"].cast("long"))
    assert_same_table(
        read_archive(spark, output).drop("ledger_month").toArrow(),
        expected_df.toArrow(),
    )
    undated_df = read_archive(spark, output, "undated")
    assert undated_df.count() == ledger_df.filter("created_at IS NULL").count()


def test_interrupted_archive_write_completes_on_retry(
    spark, awkward, output, monkeypatch
):
    (ledger_df,) = read(spark, awkward, STOCK_LEDGER)
    move_to = Location.move_to

    def move_then_crash(staging: Location, target: Location) -> None:
        move_to(staging, target)
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(Location, "move_to", move_then_crash)
        add_to_archive(ledger_df, output)
    add_to_archive(ledger_df, output)
    assert values(read_archive(spark, output), "transaction_id") == values(
        ledger_df, "transaction_id"
    )


def test_scratch_path_uses_configured_checkpoint_directory(spark, tmp_path):
    configured_spark = spark.newSession()
    configured_spark.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    configured_spark.conf.set(session.CHECKPOINT_DIR_CONF, str(tmp_path))
    assert session.new_scratch_path(configured_spark).startswith(str(tmp_path))


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_CONF):
        session.ensure_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
