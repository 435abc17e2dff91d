"""Exactly-once processing of feed rows, with deduplication across deliveries."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.scale.joins import lookup_join
from stockwarden.sources.files import Location
from stockwarden.sources.runs import Run, Writes, append
from stockwarden.sources.schemas import BIGINT, Table, memory
from stockwarden.sources.warehouse import Warehouse

# Maps each feed to its delivery path; None selects the feed in the initial source files.
Deliveries = Mapping[Table, str | None]


def apply_once(
    warehouse: Warehouse,
    job: str,
    deliveries: Deliveries,
    build_writes: Callable[..., Writes],
    **settings: object,
) -> Run:
    """Call `build_writes` on each feed's rows that `job` has not processed, and commit the result.

    If the same files were already applied, return the existing run.
    """

    def process_new_rows() -> Writes:
        new_dfs, seen_key_writes = [], {}
        for feed, path in deliveries.items():
            table_name = f"{job}_seen_{feed.name}"
            df = drop_existing_keys(
                warehouse, table_name, warehouse.feed(feed, path), feed.key
            )
            new_dfs.append(df)
            seen_key_writes[table_name] = append(df.select(feed.key).distinct())
        return {**build_writes(*new_dfs), **seen_key_writes}

    run_name = build_delivery_run_name(warehouse, job, deliveries)
    return warehouse.run_once(run_name, process_new_rows, **settings)


def find_applied_run(
    warehouse: Warehouse, job: str, deliveries: Deliveries
) -> Run | None:
    """Return the run in which `job` applied these exact files, or None if there is none."""
    run_name = build_delivery_run_name(warehouse, job, deliveries)
    return next((run for run in warehouse.runs_of(job) if run.name == run_name), None)


def drop_existing_keys(
    warehouse: Warehouse, table_name: str, df: DataFrame, key: str = "seq"
) -> DataFrame:
    """Drop the rows of `df` whose `key` already exists in the output table `table_name`.

    Only the key range of `df` is scanned. For a roughly ordered feed, Parquet statistics limit
    the scan to the latest files.
    """
    if not warehouse.was_written(table_name):
        return df
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    existing = warehouse.table(memory(table_name, **{key: BIGINT}))
    return lookup_join(
        df, existing.filter(F.col(key).between(min_key, max_key)), key, "left_anti"
    )


def build_delivery_run_name(
    warehouse: Warehouse, job: str, deliveries: Deliveries
) -> str:
    """Build a run name from `job` and each delivery's path and current fingerprint."""
    locations = (
        Location(warehouse.spark, path or warehouse.opening_path(feed))
        for feed, path in deliveries.items()
    )
    return f"{job}/" + " and ".join(f"{loc} ({loc.fingerprint()})" for loc in locations)
