"""FIFO allocation of inventory batches to queued picks and projected sales."""

from collections import Counter
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stockwarden.functions.clock import days_since
from stockwarden.functions.stock import (
    available_quantity,
    is_active_batch,
    or_zero,
    as_bigint,
)
from stockwarden.operators.demand import sum_recent_sales
from stockwarden.operators.rows import union_by_name
from stockwarden.policy import RECENT_SALES_DAYS
from stockwarden.scale.joins import broadcast_if_small, lookup_join
from stockwarden.scale.ordered import (
    OFFSET_COLUMN,
    SLICE_COLUMN,
    get_hot_key_threshold,
    with_window_measures,
    last_before,
    resolve_level,
    level_before,
    sort_into_slices,
    sum_before,
)
from stockwarden.session import materialize

_UNBOUNDED_UNITS = 2**62

# The fold copies its accumulator at every step, so products with more batches are sliced instead.
_MAX_FOLDED_BATCHES = 2000
_FIFO_ORDER = ("manufacturing_date", "inventory_id")

# Units keyed by (product, slice). There are at most two entries per slice.
_SliceOffsets = dict[tuple[int, int], int]


def build_pick_list(updates: DataFrame, inventory: DataFrame, today: date) -> DataFrame:
    """Allocate each queued pick across its product's usable batches in FIFO order.

    Cumulative sums map a product's requests and batches to intervals of units. A pick line begins
    wherever a request or batch interval does, so one ordered scan finds all lines. An unbounded
    sentinel batch with a null id follows the real batches and captures unfulfilled demand.
    """
    is_pick = F.col("product_id").isNotNull() & (F.col("quantity_delta") < 0)
    requests = updates.filter(is_pick & F.col("set_quantity").isNull()).select(
        "product_id",
        F.lit(True).alias("is_request"),
        F.col("seq").alias("id"),
        (-as_bigint("quantity_delta")).alias("units"),
    )
    is_unexpired = F.col("expiry_date").isNull() | (F.col("expiry_date") >= today)
    batches = inventory.filter(
        is_active_batch() & is_unexpired & (available_quantity() > 0)
    ).select(
        "product_id",
        F.lit(False).alias("is_request"),
        "manufacturing_date",
        F.col("inventory_id").alias("id"),
        available_quantity().alias("units"),
    )
    sentinel_batches = requests.select(
        "product_id",
        F.lit(False).alias("is_request"),
        F.lit(_UNBOUNDED_UNITS).alias("units"),
    )
    intervals = with_window_measures(
        union_by_name(batches, union_by_name(requests, sentinel_batches).distinct()),
        ["product_id", "is_request"],
        [F.asc_nulls_last("manufacturing_date"), "id"],
        start=sum_before(F.col("units")),
    )

    is_request = F.col("is_request")
    interval = F.struct("id", (F.col("start") + F.col("units")).alias("end"))
    request_interval = F.when(is_request, interval)
    batch_interval = F.when(~is_request, interval)
    windowed = with_window_measures(
        intervals.drop("manufacturing_date"),
        ["product_id"],
        ["start", "is_request"],
        request=last_before(request_interval),
        offer=last_before(batch_interval),
        lines=level_before(reset=F.when(is_request, 0), delta=F.lit(1)),
    )
    request = F.coalesce(request_interval, "request")
    batch = F.coalesce(batch_interval, "offer")
    prior_line_count = F.when(is_request, 0).otherwise(resolve_level("lines", F.lit(0)))
    return windowed.filter(request["end"] > F.col("start")).select(
        request["id"].alias("seq"),
        (prior_line_count + 1).cast("int").alias("line_no"),
        "product_id",
        batch["id"].alias("inventory_id"),
        (F.least(request["end"], batch["end"]) - F.col("start")).alias("units"),
    )


def project_waste(
    inventory: DataFrame,
    ledger: DataFrame,
    today: date,
    sales_days: int = RECENT_SALES_DAYS,
) -> DataFrame:
    """Project units sold and wasted by expiry for each perishable batch at the recent sales rate.

    A batch's sales depend on those of all older batches. Most products use a fold over their
    batches in the JVM; only hot products with thousands of batches are split across tasks.
    """
    perishables = inventory.filter(
        is_active_batch()
        & F.col("expiry_date").isNotNull()
        & (available_quantity() > 0)
    )
    days_to_expiry = F.greatest(days_since(today, "expiry_date"), F.lit(0))
    demand = F.call_function(
        "div", or_zero("sold_units") * days_to_expiry, F.lit(sales_days)
    )
    batches = lookup_join(
        perishables, sum_recent_sales(ledger, today, sales_days), "product_id"
    ).select(
        "inventory_id",
        "product_id",
        "manufacturing_date",
        available_quantity().alias("available"),
        demand.alias("demand"),
    )

    threshold = min(_MAX_FOLDED_BATCHES, get_hot_key_threshold(inventory.sparkSession))
    batch_counts = perishables.groupBy("product_id").count()
    hot_keys = broadcast_if_small(
        batch_counts.filter(F.col("count") > threshold).select("product_id")
    )
    if hot_keys.isEmpty():
        sales = _allocate_sales_by_fold(batches)
    else:
        batches = materialize(batches)
        regular, hot = (
            lookup_join(batches, hot_keys, "product_id", how)
            for how in ("anti", "semi")
        )
        sales = union_by_name(
            _allocate_sales_by_fold(regular), _allocate_sales_by_slice(hot)
        )
    return sales.select(
        "inventory_id",
        "product_id",
        "available",
        F.col("demand").alias("demand_by_expiry"),
        F.col("sold").alias("projected_sold"),
        (F.col("available") - F.col("sold")).alias("projected_waste"),
    )


def _allocate_sales_by_fold(batches: DataFrame) -> DataFrame:
    """Add units `sold` per batch, for products whose batches fit in one array."""

    def allocate_batch(acc: Column, batch: Column) -> Column:
        previous_total = F.element_at(acc, -1)
        capped_total = F.least(previous_total + batch["available"], batch["demand"])
        return F.array_append(acc, F.greatest(previous_total, capped_total))

    queue = F.sort_array(F.collect_list(F.struct(*_FIFO_ORDER, "available", "demand")))
    queues = batches.groupBy("product_id").agg(queue.alias("queue"))
    initial_value = F.lit([0]).cast("array<long>")
    totals = queues.withColumn(
        "served", F.aggregate("queue", initial_value, allocate_batch)
    )
    before, after = (F.slice("served", start, F.size("queue")) for start in (1, 2))
    sold = F.zip_with(
        after, before, lambda current, previous: current - previous
    ).alias("sold")
    sales = totals.select("product_id", F.inline(F.arrays_zip("queue", sold)))
    return sales.select("product_id", "queue.*", "sold")


def _allocate_sales_by_slice(batches: DataFrame) -> DataFrame:
    """Add units `sold` per batch, for products with any number of batches.

    Consecutive batches with equal demand are merged into a lot, and a running sum distributes the
    lot's sales back to them. When expiry order matches manufacturing order, this leaves about one
    lot per day. Lots are split into slices and allocated in parallel from estimated offsets, which
    are refined until each slice starts where the previous one ends.
    """
    slices = sort_into_slices(batches, ["product_id", *_FIFO_ORDER])
    slices = slices.repartitionById(slices.rdd.getNumPartitions() or 1, SLICE_COLUMN)
    window = Window.partitionBy(SLICE_COLUMN, "product_id").orderBy(OFFSET_COLUMN)
    is_lot_start = ~F.col("demand").eqNullSafe(F.lag("demand").over(window))
    lot_key = F.struct(
        SLICE_COLUMN,
        F.max(F.when(is_lot_start, F.col(OFFSET_COLUMN)))
        .over(window)
        .alias(OFFSET_COLUMN),
    )
    running_total = F.sum("available").over(
        Window.partitionBy(SLICE_COLUMN, "lot").orderBy(OFFSET_COLUMN)
    )
    lot_batches = slices.withColumn("lot", lot_key).withColumn(
        "ahead", running_total - F.col("available")
    )
    lot_batches = materialize(lot_batches)
    lots = lot_batches.groupBy("lot", "product_id", "demand").agg(
        F.sum("available").alias("available")
    )
    lots = sort_into_slices(lots, ["lot"])
    lot_sales = _allocate_lot_sales(lots, _compute_slice_offsets(lots)).select(
        "lot", "sold"
    )
    batch_sold = F.greatest(
        F.least(F.col("sold") - F.col("ahead"), "available"), F.lit(0)
    )
    return lookup_join(lot_batches, lot_sales, "lot").withColumn("sold", batch_sold)


def _compute_slice_offsets(slices: DataFrame) -> _SliceOffsets:
    """Compute the demand fulfilled by earlier slices, for products that span multiple slices.

    Each iteration finalizes at least one more slice. Two are usually enough to converge, because
    an incorrect offset matters only if it changes which lots have any remaining demand.
    """
    boundary_rows = (
        slices.filter((F.col(OFFSET_COLUMN) == 0) & (F.col(SLICE_COLUMN) > 0))
        .select("product_id")
        .collect()
    )
    split_product_lots = slices.filter(
        F.col("product_id").isin([row.product_id for row in boundary_rows])
    )
    offsets, summaries, pending = {}, {}, split_product_lots
    while boundary_rows:
        grouped = _allocate_lot_sales(pending, offsets).groupBy(
            "product_id", SLICE_COLUMN
        )
        slice_totals = grouped.agg(
            F.max("sellable"), F.max_by("ceiling", OFFSET_COLUMN)
        )
        summaries |= {row[:2]: row[2:] for row in slice_totals.collect()}
        fulfilled, previous_offsets, offsets = Counter(), offsets, {}
        for (product_id, slice_no), (sellable, ceiling) in sorted(summaries.items()):
            offset = offsets[product_id, slice_no] = fulfilled[product_id]
            fulfilled[product_id] = max(offset, min(offset + sellable, ceiling))
        changed_slices = [
            key[1]
            for key, offset in offsets.items()
            if offset != previous_offsets.get(key, 0)
        ]
        if not changed_slices:
            break
        pending = split_product_lots.filter(F.col(SLICE_COLUMN).isin(changed_slices))
    return offsets


def _allocate_lot_sales(slices: DataFrame, offsets: _SliceOffsets) -> DataFrame:
    """Add units `sold` per lot, plus running values used to propagate offsets between slices.

    Within a product and slice, `sellable` sums the available units of lots with any sales. It is
    added to the starting offset, capped at the `ceiling` imposed by those lots' expiry dates.
    """
    input_cols = ("product_id", SLICE_COLUMN, "available", "demand")
    output_cols = ("sold", "sellable", "ceiling")

    def allocate_partition(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key = None
        for chunk in filter(len, chunks):
            results = []
            for *key, units, demand in zip(
                *(chunk[name].to_numpy().tolist() for name in input_cols)
            ):
                if key != current_key:
                    current_key = key
                    sellable = 0
                    ceiling = _UNBOUNDED_UNITS
                    fulfilled = offsets.get(tuple(key), 0)
                sold = max(0, min(demand - fulfilled, units))
                if sold:
                    fulfilled = fulfilled + sold
                    sellable = sellable + units
                    ceiling = min(ceiling + units, demand)
                results.append((sold, sellable, ceiling))
            for name, column in zip(output_cols, zip(*results)):
                chunk = chunk.append_column(name, pa.array(column, pa.int64()))
            yield chunk

    output_fields = (StructField(name, LongType()) for name in output_cols)
    return slices.mapInArrow(
        allocate_partition, StructType([*slices.schema, *output_fields])
    )
