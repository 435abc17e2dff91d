"""Table-wide checks of the declared constraints, which Parquet does not enforce.

Each check returns one row per violation: `table_name`, `row_key`, `rule` and `column_name`.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.values import check_column_constraints
from stockwarden.scale.joins import lookup_join
from stockwarden.sources.schemas import STORED_TABLES, TEXT, Field, Table


def find_invalid_values(df: DataFrame, table: Table) -> DataFrame:
    """Find not-null (REQUIRED), max-length (LENGTH) and allowed-value (UNLISTED) violations."""
    checks = (
        F.struct(
            check_column_constraints(field).alias("rule"),
            F.lit(field.name).alias("column_name"),
        )
        for field in table.fields
        if field.required or field.max_length or field.values
    )
    results = df.select(*_row_id_columns(table), F.inline(F.array(*checks)))
    return results.filter(F.col("rule").isNotNull())


def find_duplicates(df: DataFrame, table: Table, field: Field) -> DataFrame:
    """Find all rows that violate the unique constraint on `field`, ignoring case (DUPLICATE)."""
    keyed = df.withColumn(
        "_value", (F.lower if field.type == TEXT else F.col)(field.name)
    )
    duplicate_keys = (
        keyed.dropna(subset="_value")
        .groupBy("_value")
        .count()
        .filter(F.col("count") > 1)
    )
    return _format_violations(
        lookup_join(keyed, duplicate_keys, "_value", "left_semi"),
        table,
        field,
        "DUPLICATE",
    )


def find_orphans(
    df: DataFrame, table: Table, field: Field, parent_df: DataFrame
) -> DataFrame:
    """Find rows whose non-null foreign key `field` has no match in `parent_df` (ORPHAN)."""
    parent_keys = parent_df.select(field.name).distinct()
    orphans = lookup_join(
        df.dropna(subset=field.name), parent_keys, field.name, "left_anti"
    )
    return _format_violations(orphans, table, field, "ORPHAN")


def find_all_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run every check on the five stored tables, keyed by table name in `tables`."""
    violations = []
    for table in STORED_TABLES.values():
        df = tables[table.name]
        violations.append(find_invalid_values(df, table))
        for field in table.fields:
            if field.unique:
                violations.append(find_duplicates(df, table, field))
            if field.refers_to:
                violations.append(
                    find_orphans(df, table, field, tables[field.refers_to])
                )
    return reduce(DataFrame.unionByName, violations)


def _row_id_columns(table: Table) -> list[Column]:
    return [F.lit(table.name).alias("table_name"), F.col(table.key).alias("row_key")]


def _format_violations(
    df: DataFrame, table: Table, field: Field, rule: str
) -> DataFrame:
    return df.select(
        *_row_id_columns(table),
        F.lit(rule).alias("rule"),
        F.lit(field.name).alias("column_name")
    )
