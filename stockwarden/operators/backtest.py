"""Backtest reorder policies against historical daily demand."""

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.functions.clock import days_since
from stockwarden.functions.stock import lead_time, as_bigint
from stockwarden.operators.demand import sum_daily_units, filter_sales_between

_RESULT_SCHEMA = (
    "product_id long, order_multiple int, demand_units long, lost_units long, orders_placed long, "
    "ordered_units long, short_days long, over_capacity_days long, mean_stock double"
)


def simulate_policies(
    reorder_points: DataFrame,
    ledger: DataFrame,
    start: date,
    end: date,
    multiples: Sequence[int],
) -> DataFrame:
    """Simulate an order-up-to policy for each product and multiple of its reorder point.

    Stock starts at the order-up-to level. Each day, due orders arrive, demand is fulfilled or
    lost, and an order is placed if stock plus open orders is below the reorder point. Days are
    sequential but products are independent, so each task vectorizes over thousands of products.
    """
    num_days = (end - start).days

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reorder_point, multiple, lead_days, capacity = (
                batch[name].to_numpy()
                for name in ("point", "order_multiple", "lead", "max_stock")
            )
            row_idx = np.arange(len(batch))
            sales = batch["sales"].flatten()
            demand, lost_sales, orders, closing_stock = np.zeros(
                (4, num_days, len(batch)), np.int64
            )
            sale_row_idx = np.repeat(
                row_idx, batch["sales"].value_lengths().fill_null(0).to_numpy()
            )
            demand[sales.field("day").to_numpy(), sale_row_idx] = sales.field(
                "units"
            ).to_numpy()
            stock = position = target = multiple * reorder_point
            for day in range(num_days):
                stock = stock + np.where(
                    lead_days <= day, orders[np.maximum(day - lead_days, 0), row_idx], 0
                )
                fulfilled = np.minimum(stock, demand[day])
                stock = stock - fulfilled
                position = position - fulfilled
                orders[day] = np.where(position < reorder_point, target - position, 0)
                position = position + orders[day]
                lost_sales[day], closing_stock[day] = demand[day] - fulfilled, stock
            daily_metrics = {
                "demand_units": demand,
                "lost_units": lost_sales,
                "orders_placed": orders > 0,
                "ordered_units": orders,
                "short_days": lost_sales > 0,
                "over_capacity_days": closing_stock > capacity,
            }
            columns = {name: batch[name] for name in ("product_id", "order_multiple")}
            columns |= {
                name: values.sum(axis=0) for name, values in daily_metrics.items()
            }
            yield pa.record_batch(columns | {"mean_stock": closing_stock.mean(axis=0)})

    sale = F.struct(days_since(start, "sale_date").alias("day"), "units")
    daily_sales = sum_daily_units(filter_sales_between(ledger, start, end))
    sales_series = daily_sales.groupBy("product_id").agg(
        F.collect_list(sale).alias("sales")
    )
    policies = reorder_points.join(sales_series, "product_id", "left").select(
        "product_id",
        F.explode(F.lit(list(multiples))).alias("order_multiple"),
        F.greatest(as_bigint("reorder_point"), F.lit(0)).alias("point"),
        F.greatest(lead_time(), F.lit(1)).alias("lead"),
        "max_stock",
        "sales",
    )
    return policies.mapInArrow(simulate_partition, _RESULT_SCHEMA)
