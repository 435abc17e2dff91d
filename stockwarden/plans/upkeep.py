"""Maintenance jobs for inspecting and compacting output tables."""

from pyspark.sql import DataFrame, SparkSession

from stockwarden.sources.runs import replace
from stockwarden.sources.schemas import STORED_TABLES
from stockwarden.sources.warehouse import Warehouse


def show_table(spark: SparkSession, source: str, *, table: str = "alerts") -> DataFrame:
    """Read a table's current contents, such as the alerts, a job's report or its rejected rows."""
    warehouse = Warehouse(spark, source)
    return warehouse.table(STORED_TABLES.get(table) or warehouse.describe(table))


def compact_table(
    spark: SparkSession, source: str, *, table: str = "alerts"
) -> DataFrame:
    """Compact a table written by many runs into one sorted directory to speed up reads."""
    warehouse = Warehouse(spark, source)
    table_def = STORED_TABLES.get(table, warehouse.describe(table))
    overwrite = replace(warehouse.table(table_def).orderBy(table_def.key))
    return warehouse.written(
        table, warehouse.run_anew("compact", lambda: {table: overwrite})
    )
