"""Shared DataFrame helpers: defaults, derived columns, ID generation and product lookups."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.functions.stock import available_quantity
from stockwarden.functions.values import default_value
from stockwarden.scale.joins import lookup_join
from stockwarden.scale.ordered import SortOrder, with_row_number
from stockwarden.sources.schemas import NOW, Table


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping[str, Any]], now: datetime
) -> DataFrame:
    """Create a small DataFrame for `table` from Python rows, using defaults for missing keys."""
    defaults = {f.name: now if f.default is NOW else f.default for f in table.fields}
    return spark.createDataFrame([{**defaults, **row} for row in rows], table.schema)


def with_defaults(
    df: DataFrame, table: Table, now: Column, *extra_columns: str
) -> DataFrame:
    """Select the columns of `table`, using defaults for missing ones, then `extra_columns`.

    Nulls in existing columns are preserved.
    """
    existing_columns = set(df.columns)
    return df.select(
        *(
            (
                field.name
                if field.name in existing_columns
                else default_value(field, now).alias(field.name)
            )
            for field in table.fields
        ),
        *extra_columns,
    )


def prepare_inserts(
    df: DataFrame,
    table: Table,
    order_by: SortOrder,
    after_id: int,
    now: Column,
    *extra_columns: str
) -> DataFrame:
    """Assign sequential IDs after `after_id`, sorted by `order_by`, and apply table defaults."""
    return with_defaults(
        with_row_number(df, table.key, order_by, after_id), table, now, *extra_columns
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Apply column `updates`, including null values, to the rows that match `condition`."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def with_findings(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per matching condition in `checks`, with the check's name as `finding`."""
    findings = F.array(*(F.when(condition, name) for name, condition in checks.items()))
    return df.withColumn("finding", F.explode(findings)).dropna(subset="finding")


def with_available(batches: DataFrame) -> DataFrame:
    """Derive `available_quantity` and put it after `reserved_quantity`."""
    columns = [name for name in batches.columns if name != "available_quantity"]
    insert_at = columns.index("reserved_quantity") + 1
    return batches.select(
        *columns[:insert_at],
        available_quantity().alias("available_quantity"),
        *columns[insert_at:],
    )


def with_product(
    df: DataFrame, products: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join product `columns` on `product_id`. The default inner join drops unmatched rows."""
    return lookup_join(df, products.select("product_id", *columns), "product_id", how)
