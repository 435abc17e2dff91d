"""Test that the CLI forwards its options to the jobs."""

from pathlib import Path

import pytest

from stockwarden.cli import COMMANDS, main
from tests.tables import values, write_warehouse


def test_forwards_streaming_options(spark, tmp_path, output, capsys):
    source = write_warehouse(tmp_path / "opening", stock_changes=[{"new_quantity": 3}])
    options = [
        "--output",
        output,
        "--deliveries",
        "1",
        "--progress",
        str(tmp_path / "progress"),
    ]
    main(["stream_movement_ledger", source, *options], spark)
    assert "AUTO-20260101120000" in capsys.readouterr().out
    assert (tmp_path / "progress" / "commits").exists()


def test_lookup_reconcile_and_resolve_commands_run_without_feed_batch(
    spark, tmp_path, output, capsys
):
    inventory_rows = [{}, {"product_id": 2, "batch_number": "OTHER"}]
    source = write_warehouse(
        tmp_path / "opening", products=[{}, {}], inventory=inventory_rows, alerts=[{}]
    )
    main(["product_batches", source, "--product-id", "2"], spark)
    stdout = capsys.readouterr().out
    assert "OTHER" in stdout and "B1" not in stdout

    common_args = [source, "--output", output, "--at", "2026-01-02T09:30:00"]
    for _ in range(2):
        main(
            [
                "reconcile_product",
                *common_args,
                "--product-id",
                "1",
                "--physical-count",
                "4",
            ],
            spark,
        )
        main(
            [
                "resolve_alert",
                *common_args,
                "--alert-id",
                "1",
                "--resolved-by",
                "clerk",
            ],
            spark,
        )
    main(
        ["resolve_alert", *common_args, "--alert-id", "99", "--resolved-by", "clerk"],
        spark,
    )
    main(
        [
            "reconcile_product",
            *common_args,
            "--product-id",
            "2",
            "--physical-count",
            "20",
        ],
        spark,
    )
    alerts_df = COMMANDS["show_table"](spark, output).selectExpr(
        "alert_id", "message", "resolved_by", "string(resolved_at)"
    )
    assert values(alerts_df, *alerts_df.columns) == [
        (1, "Low", "clerk", "2026-01-02 09:30:00"),
        (2, "INVENTORY DISCREPANCY: Fan System: 10, Physical: 4", None, None),
        (3, "INVENTORY DISCREPANCY: Fan System: 10, Physical: 20", None, None),
    ]


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert set(COMMANDS) <= set(help_words)


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in COMMANDS if f"`{name}`" not in readme] == []
