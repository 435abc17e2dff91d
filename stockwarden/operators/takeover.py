"""Remap another warehouse's record ids into this warehouse's id space, preserving foreign keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.operators.rows import union_by_name
from stockwarden.scale.joins import lookup_join
from stockwarden.scale.ordered import with_row_number
from stockwarden.session import materialize
from stockwarden.sources.schemas import INVENTORY, PRODUCTS, REORDER_POINTS, Table

ADDED, MATCHED = "ADDED", "MATCHED"


def remap_ids(
    records: DataFrame,
    table: Table,
    existing: DataFrame,
    after_id: int,
    remapped_parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Assign target ids to the typed `records` of `table`, adding `source_id` and `outcome`.

    Records that match an `existing` row are MATCHED and reuse its id; the rest are ADDED with ids
    after `after_id`. `remapped_parents` holds this function's result for each referenced table.
    """
    rows = records.withColumnRenamed(table.key, "source_id")
    for field in table.fields:
        if field.refers_to:
            id_map = remapped_parents[field.refers_to].select(
                "source_id", field.name, "outcome"
            )
            rows = lookup_join(
                rows,
                id_map.toDF(field.name, "ours", f"{field.name}_outcome"),
                field.name,
            )
            rows = rows.drop(field.name).withColumnRenamed("ours", field.name)
    matched = []
    if table in (PRODUCTS, REORDER_POINTS):
        rows = materialize(_with_stored_id(rows, table, existing))
        matched.append(
            rows.dropna(subset=table.key).withColumn("outcome", F.lit(MATCHED))
        )
        rows = rows.filter(F.col(table.key).isNull())
    added = with_row_number(rows, table.key, ["source_id"], after_id).withColumn(
        "outcome", F.lit(ADDED)
    )
    return union_by_name(added, *matched).select(
        "record_id", "source_id", "outcome", *table.columns
    )


def _with_stored_id(rows: DataFrame, table: Table, existing: DataFrame) -> DataFrame:
    """Look up existing ids: products by case-insensitive SKU, reorder points by matched product."""
    if table == PRODUCTS:
        by_sku = existing.groupBy(F.lower("sku").alias("match"))
        ids = by_sku.agg(F.min("product_id").alias("product_id"))
        join_key = F.lower("sku")
    else:
        ids = existing.select(F.col("product_id").alias("match"), "reorder_id")
        join_key = F.when(F.col("product_id_outcome") == MATCHED, F.col("product_id"))
    return lookup_join(rows.withColumn("match", join_key), ids, "match")


def build_id_map(rows: DataFrame, table: Table) -> DataFrame:
    """Map each remapped row's source id to its new id and new foreign keys."""
    foreign_keys = (
        (F.col(key) if key in table.columns else F.lit(None).cast("long")).alias(
            f"new_{key}"
        )
        for key in (PRODUCTS.key, INVENTORY.key)
    )
    target_table = F.lit(table.name).alias("target_table")
    new_id = F.col(table.key).alias("new_id")
    return rows.select(
        "record_id", target_table, "source_id", "outcome", new_id, *foreign_keys
    )
