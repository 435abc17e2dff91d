"""Gap-filled daily or monthly time series, built without joining keys to a calendar table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_dense_series(
    events: DataFrame, key_cols: Sequence[str], num_periods: int, delta_col: str
) -> DataFrame:
    """Aggregate `events` by key and `period`, filling every period from 0 to `num_periods - 1`.

    All other columns of `events` are summed, and are zero in periods without events. The added
    `balance` column is the running total of `delta_col`, including events before period 0.

    Only periods with events are shuffled, at most `num_periods + 2` rows per key. Each row is
    then exploded to fill the gap that follows it.
    """
    value_cols = [name for name in events.columns if name not in (*key_cols, "period")]
    period = F.col("period")
    filled_period = F.col("_filled")
    totals = (
        events.dropna(subset="period")
        .groupBy(
            *key_cols,
            F.least(F.greatest(period, F.lit(-1)), F.lit(num_periods)).alias("period"),
        )
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )
    window = Window.partitionBy(*key_cols).orderBy(period)
    spans = totals.withColumns(
        {
            "balance": F.sum(delta_col).over(window),
            "_first": F.when(F.row_number().over(window) == 1, -1).otherwise(period),
            "_last": F.lead(period, default=num_periods + 1).over(window) - 1,
        }
    )
    return (
        spans.withColumn("_filled", F.explode(F.sequence("_first", "_last")))
        .filter(filled_period.between(0, num_periods - 1))
        .select(
            *key_cols,
            filled_period.alias("period"),
            *(
                F.when(filled_period == period, F.col(name)).otherwise(0).alias(name)
                for name in value_cols
            ),
            F.when(filled_period >= period, F.col("balance"))
            .otherwise(0)
            .alias("balance"),
        )
    )
