"""Skew-tolerant row numbering and running aggregates.

A window function sends all rows of a key to one task, which fails when one product accounts for
a third of the ledger. Here a hot key's rows are range-partitioned into sorted slices of similar
size. Each slice is processed independently and carries only one summary row over to the next.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stockwarden.functions.stock import or_zero
from stockwarden.scale.joins import broadcast_if_small, lookup_join
from stockwarden.session import materialize

SLICE_COLUMN = "_slice"
OFFSET_COLUMN = "_offset"

# Row count above which a key is considered hot and is split into slices.
HOT_KEY_ROWS_CONF = "spark.stockwarden.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_SAMPLES_PER_HOT_KEY = 25

_KEY_COLUMN = "_key"

# `monotonically_increasing_id` stores a row's offset within its partition in this many low bits.
_OFFSET_BITS = 33

SortOrder = Sequence[Column | str]


def sort_into_slices(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort `df` into range partitions, adding `SLICE_COLUMN` and a zero-based `OFFSET_COLUMN`.

    The range boundaries are sampled, so the result is checkpointed to ensure that downstream
    readers and retries after an executor loss all see the same slices.
    """
    offset = F.monotonically_increasing_id().bitwiseAND(2**_OFFSET_BITS - 1)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {SLICE_COLUMN: F.spark_partition_id(), OFFSET_COLUMN: offset}
        )
    )


def with_row_number(
    df: DataFrame, name: str, order_by: SortOrder, after: int = 0
) -> DataFrame:
    """Add a gapless bigint row number `name`, ordered by `order_by` and starting at `after + 1`."""
    slices = sort_into_slices(df, order_by)
    has_multiple_slices = slices.rdd.getNumPartitions() > 1
    slice_sizes = (
        dict(slices.groupBy(SLICE_COLUMN).count().collect())
        if has_multiple_slices
        else {}
    )
    row_counts = (
        slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))
    )
    slice_starts = F.lit(list(accumulate(row_counts, initial=after + 1)))
    return slices.withColumn(
        name, slice_starts[F.col(SLICE_COLUMN)] + F.col(OFFSET_COLUMN)
    ).drop(SLICE_COLUMN, OFFSET_COLUMN)


def with_group_rank(
    df: DataFrame, name: str, partition_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add `name`, the one-based row number within each group, and the group's `group_size`."""
    numbered = with_row_number(df, name, [*partition_by, *order_by])
    group_stats = numbered.groupBy(*partition_by).agg(
        F.min(name).alias("_first"), F.count("*").alias("group_size")
    )
    rank = F.col(name) - F.col("_first") + 1
    return (
        lookup_join(numbered, broadcast_if_small(group_stats), partition_by)
        .withColumn(name, rank)
        .drop("_first")
    )


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated per slice and then merged across slices.

    `scan` computes it from `value` over an ordered window, excluding the current row.
    `combine` merges two partial results, taking the one farther from the current row first.
    `summary` reduces a slice to one value and is evaluated at its last row; by default it
    combines that row's scan result with its value.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    summary: Callable[[Column, WindowSpec], Column] | None = None


def sum_before(value: Column) -> WindowMeasure:
    """Build a measure for the sum of `value` over all preceding rows, or zero for the first row."""
    return WindowMeasure(
        value,
        scan=lambda column, window: or_zero(
            F.sum(column).over(_preceding_frame(window))
        ),
        combine=lambda far, near: or_zero(far) + or_zero(near),
    )


def min_before(value: Column) -> WindowMeasure:
    """Build a measure for the minimum `value` over all preceding rows."""
    return WindowMeasure(
        value,
        scan=lambda column, window: F.min(column).over(_preceding_frame(window)),
        combine=F.least,
    )


def last_before(value: Column) -> WindowMeasure:
    """Build a measure for the last non-null `value` among the preceding rows."""
    return WindowMeasure(value, scan=_last_non_null, combine=_coalesce_nearest)


def next_value(value: Column) -> WindowMeasure:
    """Build a measure for the next row's `value`, which must never be null."""
    return WindowMeasure(
        value,
        scan=lambda column, window: F.lead(column).over(window),
        combine=_coalesce_nearest,
        summary=lambda column, window: F.first(column).over(window),
    )


def level_before(reset: Column, delta: Column) -> WindowMeasure:
    """Build a measure for a resettable running balance over the preceding rows.

    Each row first sets the balance to `reset`, unless that is null, then adds `delta`. Read the
    result with `resolve_level`. It is a struct in which `moved` is the sum of all deltas and
    `base` is the opening balance implied by the last reset.
    """

    def scan(change: Column, window: WindowSpec) -> Column:
        cumulative_delta = or_zero(
            F.sum(change["moved"]).over(_preceding_frame(window))
        )
        return _level_struct(
            _last_non_null(change["base"] - cumulative_delta, window), cumulative_delta
        )

    def combine(far: Column, near: Column) -> Column:
        prior_delta = or_zero(far["moved"])
        return _level_struct(
            F.coalesce(near["base"] - prior_delta, far["base"]),
            prior_delta + near["moved"],
        )

    return WindowMeasure(
        _level_struct(reset.cast("long"), or_zero(delta).cast("long")), scan, combine
    )


def resolve_level(name: str, opening_level: Column) -> Column:
    """Return the balance of the `level_before` column `name`, starting from `opening_level`."""
    return F.coalesce(F.col(f"{name}.base"), opening_level) + F.col(f"{name}.moved")


@dataclass(frozen=True)
class HotKeys:
    """The `hashes` of the hot values of `key`. They affect performance only, never the result."""

    key: SortOrder = ()
    hashes: Sequence[int] = ()

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return _hash_key(self.key).isin(*self.hashes)


def detect_hot_keys(df: DataFrame, key_cols: SortOrder) -> HotKeys:
    """Detect hot keys from a sample of `df`.

    The number of keys is capped at the number of shuffle partitions, since any further key is
    smaller than the average partition.
    """
    conf = df.sparkSession.conf
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    sample_counts = (
        df.sample(fraction, seed=0)
        .groupBy(_hash_key(key_cols).alias(_KEY_COLUMN))
        .count()
    )
    hot_key_counts = sample_counts.filter(
        F.col("count") > fraction * threshold
    ).orderBy(F.desc("count"))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    return HotKeys(
        key_cols, [row[_KEY_COLUMN] for row in hot_key_counts.take(num_partitions)]
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def with_window_measures(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: SortOrder,
    hot: HotKeys | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over the window given by `partition_by` and `order_by`.

    Only hot keys incur the cost of slicing; all others use a regular window. Rows that tie on
    `order_by` stay in the same slice, so it should end with a unique tiebreaker column.

    By default, `df` is materialized and sampled to detect hot keys. To avoid that cost, detect
    them on a cheaper input and pass `hot`, whose key must be constant within each window partition.
    """
    value_cols = {name: measure.value for name, measure in measures.items()}
    keyed_df = df.withColumns({**value_cols, _KEY_COLUMN: _hash_key(partition_by)})
    if hot is None or hot.hashes:
        keyed_df = materialize(keyed_df)
    hot = hot or detect_hot_keys(keyed_df, partition_by)
    key_cols = [_KEY_COLUMN, *partition_by]
    scan_cols = _build_scan_columns(
        measures, Window.partitionBy(*key_cols).orderBy(*order_by)
    )
    if not hot.hashes:
        return keyed_df.withColumns(scan_cols).drop(_KEY_COLUMN)
    is_hot = hot.is_hot()
    hot_df = _scan_across_slices(
        sort_into_slices(keyed_df.filter(is_hot), [*key_cols, *order_by]),
        key_cols,
        measures,
    )
    return (
        keyed_df.filter(~is_hot)
        .withColumns(scan_cols)
        .unionByName(hot_df)
        .drop(_KEY_COLUMN)
    )


def _hash_key(key_cols: SortOrder) -> Column:
    return F.xxhash64(F.lit(0), *key_cols)


def _scan_across_slices(
    slices: DataFrame, key_cols: list[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Compute the measures per slice, then merge in the carry-over from the key's other slices."""
    # Hash partitioning would assign several slices to the same task.
    slices = slices.repartitionById(slices.rdd.getNumPartitions() or 1, SLICE_COLUMN)
    slice_window = Window.partitionBy(*key_cols, SLICE_COLUMN).orderBy(OFFSET_COLUMN)
    scan_cols = _build_scan_columns(measures, slice_window)

    def summarize_slice(name: str, measure: WindowMeasure) -> Column:
        if measure.summary:
            return measure.summary(F.col(name), slice_window)
        return measure.combine(scan_cols[name], F.col(name))

    slice_summaries = slices.select(
        *key_cols,
        SLICE_COLUMN,
        *(
            summarize_slice(name, measure).alias(name)
            for name, measure in measures.items()
        ),
        F.lead(OFFSET_COLUMN).over(slice_window).isNull().alias("_is_last"),
    ).filter("_is_last")
    key_window = Window.partitionBy(*key_cols)
    cross_slice_scans = slice_summaries.withColumns(
        {
            **_build_scan_columns(measures, key_window.orderBy(SLICE_COLUMN)),
            "_is_cut": F.count("*").over(key_window) > 1,
        }
    ).filter("_is_cut")
    # Only a slice's first and last keys can span slices, so at most two rows each are broadcast.
    carry_over = F.broadcast(
        cross_slice_scans.select(
            *key_cols, SLICE_COLUMN, F.struct(*measures).alias("_carried")
        )
    )
    merged_cols = {
        name: measure.combine(F.col(f"_carried.{name}"), F.col(name))
        for name, measure in measures.items()
    }
    joined = lookup_join(
        slices.withColumns(scan_cols), carry_over, [*key_cols, SLICE_COLUMN]
    )
    return joined.withColumns(merged_cols).drop(SLICE_COLUMN, OFFSET_COLUMN, "_carried")


def _build_scan_columns(
    measures: dict[str, WindowMeasure], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: measure.scan(F.col(name), window) for name, measure in measures.items()
    }


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_non_null(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(_preceding_frame(window))


def _coalesce_nearest(far: Column, near: Column) -> Column:
    return F.coalesce(near, far)


def _level_struct(base: Column, delta: Column) -> Column:
    return F.struct(base.alias("base"), delta.alias("moved"))
