"""Column expressions for inventory batches, products and ledger rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwarden.policy import DEFAULT_LEAD_TIME_DAYS, SEASON_FACTORS

# Transaction types that increase or decrease a batch's quantity. Other types leave it unchanged.
INFLOW_TYPES = ("RECEIVED", "RETURNED")
OUTFLOW_TYPES = ("SOLD", "EXPIRED", "DAMAGED")


def as_bigint(col_name: str) -> Column:
    """Cast an integer column to bigint to prevent arithmetic overflow on extreme values."""
    return F.col(col_name).cast("long")


def or_zero(value: Column | str) -> Column:
    """Return `value`, or zero if it is null."""
    return F.coalesce(value, F.lit(0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows matching `condition`, returning zero if none match."""
    return or_zero(F.sum(F.when(condition, value)))


def as_money(value: Column) -> Column:
    """Cast `value` to an exact decimal amount with two decimal places."""
    return value.cast("decimal(38,2)")


def available_quantity(
    quantity: str = "quantity", reserved: str = "reserved_quantity"
) -> Column:
    """Return on-hand minus reserved quantity. May be negative; null if `reserved` is null."""
    return as_bigint(quantity) - F.col(reserved)


def is_active_batch(status: str = "status") -> Column:
    """Return whether a batch is AVAILABLE and so counts towards its product's stock."""
    return F.col(status) == "AVAILABLE"


def has_positive_quantity() -> Column:
    """Return whether a batch, receipt or ledger row has a positive quantity."""
    return F.col("quantity") > 0


def available_contribution(
    quantity: str = "quantity",
    reserved: str = "reserved_quantity",
    status: str = "status",
) -> Column:
    """Return a batch's contribution to its product's total available quantity."""
    return or_zero(
        F.when(is_active_batch(status), available_quantity(quantity, reserved))
    )


def zone_code() -> Column:
    """Extract the zone from a warehouse location in zone-aisle-bay format."""
    return F.substring_index("warehouse_location", "-", 1)


def lead_time() -> Column:
    """Return a product's lead time in days, falling back to the default if it is null."""
    return F.coalesce("lead_time_days", F.lit(DEFAULT_LEAD_TIME_DAYS))


def is_summer_product() -> Column:
    """Return whether a product has SUMMER seasonality and so is subject to the seasonal rules."""
    return F.col("seasonality").eqNullSafe("SUMMER")


def season_factor(month: Column) -> Column:
    """Look up the seasonal factor that the monthly review uses for a calendar month."""
    factors = F.lit([factor for _, factor in sorted(SEASON_FACTORS.items())])
    return F.element_at(factors, month).cast("decimal(3,2)")


def is_transaction_type(*transaction_types: str) -> Column:
    """Return whether a ledger row has one of the given transaction types."""
    return F.col("transaction_type").isin(*transaction_types)


def is_sale() -> Column:
    """Return whether a ledger row is a sale with a positive quantity and a non-null timestamp."""
    return (
        is_transaction_type("SOLD")
        & has_positive_quantity()
        & F.col("created_at").isNotNull()
    )


def signed_quantity() -> Column:
    """Return a ledger row's quantity as is for inflows, negated for outflows, or else zero."""
    return (
        F.when(is_transaction_type(*INFLOW_TYPES), as_bigint("quantity"))
        .when(is_transaction_type(*OUTFLOW_TYPES), -as_bigint("quantity"))
        .otherwise(0)
    )
