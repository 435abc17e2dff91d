"""Skew-tolerant joins between fact tables and lookup tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.session import materialize

# With a few numeric columns, this many rows take tens of megabytes on each executor.
MAX_BROADCAST_ROWS = 500_000

# Maximum number of key values pushed down as literals, so the scan can skip non-matching pages.
MAX_PUSHED_KEYS = 256


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join `fact_df` to `lookup_df`, which must have at most one row per join key.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides come
    directly from a shuffle and nothing downstream relies on the join's partitioning. A plain
    equi-join prevents this when `lookup_df` or the result is aggregated by the same key. A
    null-safe comparison partitions by its own expressions, so it always gets new shuffles.
    """
    join_keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return fact_df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its row count is within the limit.

    Spark would otherwise discover its size only after shuffling the fact table as well.
    """
    df = materialize(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def select_join_keys(df: DataFrame, *key: str) -> DataFrame:
    """Select the `key` columns of a materialized `df` for a semi-join, broadcasting if small."""
    keys_df = df.select(*key)
    return (
        F.broadcast(keys_df) if df.count() <= MAX_BROADCAST_ROWS else keys_df.distinct()
    )


@dataclass(frozen=True)
class KeyFilter:
    """Filter that keeps rows whose `columns` match a set of keys. See `build_key_filter`."""

    columns: tuple[str, ...]
    condition: Column
    keys: DataFrame | None

    def __call__(self, df: DataFrame) -> DataFrame:
        df = df.filter(self.condition)
        return (
            df
            if self.keys is None
            else lookup_join(df, self.keys, self.columns, "left_semi")
        )


def build_key_filter(df: DataFrame, *key: str) -> KeyFilter:
    """Build a filter for the `key` values in `df`, which should be cheap to re-read.

    If the first key column has few distinct values, they are pushed down to the scan, which reads
    only the matching pages of a table sorted by that column. Otherwise the filter falls back to
    a semi-join over the full table.
    """
    values = (
        df.select(key[0]).distinct().limit(MAX_PUSHED_KEYS + 1).toArrow()[0].to_pylist()
    )
    if len(values) > MAX_PUSHED_KEYS:
        return KeyFilter(key, F.lit(True), select_join_keys(df, *key))
    composite_keys = select_join_keys(df, *key) if len(key) > 1 else None
    return KeyFilter(key, _equals_any(F.col(key[0]), values), composite_keys)


def _equals_any(column: Column, values: list) -> Column:
    """Build a balanced OR tree of equalities, since Parquet reduces a long IN list to a range."""
    if len(values) < 2:
        return column.eqNullSafe(values[0]) if values else F.lit(False)
    mid = len(values) // 2
    return _equals_any(column, values[:mid]) | _equals_any(column, values[mid:])
