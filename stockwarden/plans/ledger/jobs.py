"""Jobs that repair the ledger, archive it by month and store monthly sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.functions.stock import or_zero
from stockwarden.operators import ledger, sketches
from stockwarden.operators.rows import union_by_name
from stockwarden.policy import OPENING_DATE
from stockwarden.scale.joins import broadcast_if_small
from stockwarden.sources.archive import (
    ARCHIVED_LEDGER,
    MONTH_COLUMN,
    add_to_archive,
    read_archive,
)
from stockwarden.sources.runs import Writes, append, replace, build_run_name
from stockwarden.sources.schemas import INVENTORY, STOCK_LEDGER
from stockwarden.sources.warehouse import Warehouse

LEDGER_ARCHIVE = "ledger_archive"
MONTHLY_SKETCHES = "monthly_sketches"
REMOVED_POSTINGS = "removed_postings"
REPAIR_ENTRIES = "repair_entries"


def repair_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    today: date = OPENING_DATE,
    label: str | None = None,
) -> DataFrame:
    """Reconcile the ledger with inventory by removing duplicates and then posting adjustments.

    Returns the removed and added rows. Removed rows are kept in `removed_postings` with the id of
    the original posting. Runs once per date and `label`.
    """
    warehouse = Warehouse(spark, source, output)

    def build_writes() -> Writes:
        entries, inventory = warehouse.tables(STOCK_LEDGER, INVENTORY)
        duplicates = ledger.double_postings(entries).select(
            "transaction_id", "original_id"
        )
        duplicates = broadcast_if_small(duplicates)
        deduplicated = entries.join(duplicates, "transaction_id", "left_anti")
        after_id = warehouse.highest_id(STOCK_LEDGER)
        adjustments = ledger.repair_entries(deduplicated, inventory, today, after_id)
        return {
            STOCK_LEDGER.name: replace(union_by_name(deduplicated, adjustments)),
            REMOVED_POSTINGS: append(entries.join(duplicates, "transaction_id")),
            REPAIR_ENTRIES: append(adjustments),
        }

    run = warehouse.run_once(
        build_run_name("repair_ledger", today, label), build_writes
    )
    audit_tables = warehouse.written(STOCK_LEDGER.name, run), warehouse.table(
        INVENTORY, before=run
    )
    if (
        not ledger.unexplained_balances(*audit_tables)
        .dropna(subset="stored_quantity")
        .isEmpty()
    ):
        raise RuntimeError(
            f"The ledger in {warehouse.output} does not explain the stock."
        )
    removed = warehouse.written(REMOVED_POSTINGS, run).withColumn(
        "action", F.lit("REMOVED")
    )
    added = warehouse.written(REPAIR_ENTRIES, run).withColumn("action", F.lit("ADDED"))
    return union_by_name(removed, added).select(
        "transaction_id",
        "action",
        "product_id",
        "inventory_id",
        "transaction_type",
        "quantity",
    )


def archive_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Write the ledger, or a later `delivery` of ledger rows, to an archive partitioned by month.

    Returns monthly control totals read back from the archive, to verify completeness.
    """
    warehouse = Warehouse(spark, source, output)
    archive_path = str(warehouse.output / LEDGER_ARCHIVE)
    entries = (
        warehouse.feed(ARCHIVED_LEDGER, delivery)
        if delivery
        else warehouse.table(STOCK_LEDGER)
    )
    add_to_archive(entries, archive_path)
    return (
        read_archive(spark, archive_path)
        .groupBy(MONTH_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("quantity").alias("quantity_sum"),
            F.min("transaction_id").alias("first_id"),
            F.max("transaction_id").alias("last_id"),
            F.count("notes").alias("noted_rows"),
            or_zero(F.sum(F.length("notes"))).alias("note_chars"),
        )
    )


def approx_distinct_activity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct orders, batches and products sold per month, per year and overall.

    Stores one compact sketch per month and derives all estimates from those sketches.
    """
    warehouse = Warehouse(spark, source, output)

    def build_writes() -> Writes:
        return {
            MONTHLY_SKETCHES: replace(
                sketches.build_monthly_sketches(warehouse.table(STOCK_LEDGER))
            )
        }

    run = warehouse.run_anew("monthly_sketches", build_writes)
    return sketches.estimate_distinct_activity(warehouse.written(MONTHLY_SKETCHES, run))
