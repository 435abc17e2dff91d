"""Daily closing balances, published on schedule and restated for late-arriving changes."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.functions.changes import available_delta
from stockwarden.functions.clock import utc_date
from stockwarden.functions.stock import or_zero
from stockwarden.operators.position import stock_position
from stockwarden.operators.rows import union_by_name
from stockwarden.session import materialize

_BALANCE_KEY = ["product_id", "stock_date"]


def build_baseline_balances(
    products: DataFrame, inventory: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each product's daily `closing_available` before any changes are applied."""
    return stock_position(products, inventory).select(
        "product_id",
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("stock_date"),
        F.col("available").alias("closing_available"),
    )


def restate_balances(
    balances: DataFrame, changes: DataFrame, first_day: date, last_day: date
) -> tuple[DataFrame, DataFrame]:
    """Apply `changes` to `balances` and return the updated balances and a daily restatement log.

    A published balance includes the changes sent by the end of its day. Changes are aggregated by
    event date and sent date, so the row count per product is bounded by the date range.
    """
    deltas = changes.select(
        "seq",
        "product_id",
        F.greatest(utc_date("event_ts"), F.lit(first_day)).alias("stock_date"),
        utc_date("sent_at").alias("sent_on"),
        available_delta().alias("moved"),
    )
    daily_deltas = materialize(
        deltas.filter(F.col("stock_date") <= last_day)
        .distinct()
        .groupBy(*_BALANCE_KEY, "sent_on")
        .agg(F.sum("moved").alias("moved"), F.count("*").alias("changes"))
    )
    timeline = materialize(_build_balance_timeline(balances, daily_deltas))
    late_deltas = daily_deltas.filter(F.col("stock_date") < F.col("sent_on"))
    affected_dates = F.sequence(
        "stock_date", F.least(F.date_sub("sent_on", 1), F.lit(last_day))
    )
    cumulative_delta = F.sum("moved").over(
        Window.partitionBy(*_BALANCE_KEY).orderBy("sent_on")
    )
    restatements = (
        late_deltas.withColumn("stock_date", F.explode(affected_dates))
        .groupBy(*_BALANCE_KEY, "sent_on")
        .agg(F.sum("moved").alias("moved"), F.sum("changes").alias("late_changes"))
        .filter(F.col("moved") != 0)
        .join(timeline, _BALANCE_KEY)
        .select(
            *_BALANCE_KEY,
            F.col("sent_on").alias("restated_on"),
            (F.col("published") + cumulative_delta - F.col("moved")).alias(
                "previous_available"
            ),
            (F.col("published") + cumulative_delta).alias("restated_available"),
            "late_changes",
        )
    )
    return timeline.drop("published"), restatements


def _build_balance_timeline(balances: DataFrame, daily_deltas: DataFrame) -> DataFrame:
    """Compute each day's balance by event date, and as `published` from changes known by then."""
    known_on = F.greatest("stock_date", "sent_on").alias("stock_date")
    deltas = union_by_name(
        daily_deltas.select(*_BALANCE_KEY, F.col("moved").alias("happened")),
        daily_deltas.select("product_id", known_on, F.col("moved").alias("known")),
    )
    window = Window.partitionBy("product_id").orderBy("stock_date")
    baseline = F.col("closing_available")
    timeline = union_by_name(balances, deltas).select(
        *_BALANCE_KEY,
        (baseline + or_zero(F.sum("happened").over(window))).alias("closing_available"),
        (baseline + or_zero(F.sum("known").over(window))).alias("published"),
    )
    return timeline.dropna(subset="closing_available")
