"""The ledger archive, stored as plain Parquet partitioned by month and delivery."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.functions.clock import month_label
from stockwarden.sources.files import Location
from stockwarden.sources.schemas import BIGINT, STOCK_LEDGER

MONTH_COLUMN = "ledger_month"
UNDATED_PARTITION = "undated"

# Jobs record quantity deltas, which require bigint. Narrower types are widened on read.
ARCHIVED_LEDGER = replace(
    STOCK_LEDGER,
    fields=tuple(
        replace(field, type=BIGINT) if field.name == "quantity" else field
        for field in STOCK_LEDGER.fields
    ),
)


def read_archive(spark: SparkSession, archive_path: str, *months: str) -> DataFrame:
    """Read archived rows with their `ledger_month`, pruning partitions to `months` if given."""
    schema = ARCHIVED_LEDGER.schema.add(MONTH_COLUMN, "string").add(
        "delivery", "string"
    )
    df = spark.read.schema(schema).parquet(archive_path).drop("delivery")
    return df.filter(F.col(MONTH_COLUMN).isin(*months)) if months else df


def add_to_archive(ledger_df: DataFrame, archive_path: str) -> None:
    """Append the rows of `ledger_df` that are not already archived.

    This is idempotent: repeating a delivery adds nothing, and retrying a partial one completes it.
    """
    spark = ledger_df.sparkSession
    archive = Location(spark, archive_path)
    month = F.coalesce(month_label("created_at"), F.lit(UNDATED_PARTITION))
    df = ledger_df.to(ARCHIVED_LEDGER.schema).withColumn(MONTH_COLUMN, month)
    if archive.names():
        months = [month for (month,) in df.select(MONTH_COLUMN).distinct().collect()]
        df = df.join(
            read_archive(spark, archive_path, *months), STOCK_LEDGER.key, "left_anti"
        )
    # Stage the write: appending in place would also commit files left by a killed attempt.
    delivery_id = uuid.uuid4().hex
    staging_dir = archive / f"_draft-{delivery_id}"
    # Rebalance so that a small month gets one file and a large one is split across many tasks.
    df.hint("rebalance", MONTH_COLUMN).write.partitionBy(MONTH_COLUMN).parquet(
        str(staging_dir)
    )
    for partition in staging_dir.names():
        (staging_dir / partition).move_to(
            archive / f"{partition}/delivery={delivery_id}"
        )
