"""Column expressions for inventory CDC records, which hold a batch's before and after images."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwarden.functions.stock import (
    available_quantity,
    as_bigint,
    available_contribution,
)

# Maps each mutable inventory column to its suffix in a row image (the part after `old_` or
# `new_`).
IMAGE_COLUMN_SUFFIXES = {
    "quantity": "quantity",
    "reserved_quantity": "reserved",
    "status": "status",
    "last_physical_count": "count_date",
}

# Writes are applied in this order. Within one seq a receipt (INSERT) sorts before an UPDATE, and an
# update that matches several batches is applied to one batch at a time.
WRITE_ORDER = ("seq", "op", "inventory_id")


def row_image(prefix: str) -> Column:
    """Return the `old` or `new` row image as a struct with the inventory column names."""
    return F.struct(
        *(
            F.col(f"{prefix}_{suffix}").alias(name)
            for name, suffix in IMAGE_COLUMN_SUFFIXES.items()
        )
    )


def is_insert() -> Column:
    """Return whether the change inserts a new batch."""
    return F.col("op") == "INSERT"


def is_update() -> Column:
    """Return whether the change updates an existing batch."""
    return F.col("op") == "UPDATE"


def has_batch_changed() -> Column:
    """Return whether the change inserts or modifies a batch; false for no-op updates."""
    return is_insert() | ~row_image("new").eqNullSafe(row_image("old"))


def quantity_delta() -> Column:
    """Return the signed change in on-hand quantity, or null if there is no old quantity."""
    return as_bigint("new_quantity") - F.col("old_quantity")


def new_available() -> Column:
    """Return the batch's available quantity after the change."""
    return available_quantity("new_quantity", "new_reserved")


def available_delta() -> Column:
    """Return the signed change in the product's total available quantity."""
    old_contribution = available_contribution(
        "old_quantity", "old_reserved", "old_status"
    )
    return (
        available_contribution("new_quantity", "new_reserved", "new_status")
        - old_contribution
    )


def is_perishable_pick() -> Column:
    """Return whether an update decreases the quantity of a batch that has an expiry date."""
    quantity_decreased = F.col("new_quantity") < F.col("old_quantity")
    return is_update() & F.col("expiry_date").isNotNull() & quantity_decreased


def is_new_count() -> Column:
    """Return whether an update records a newer physical count, not a same-day or backdated one."""
    old_date = F.col("old_count_date")
    new_date = F.col("new_count_date")
    is_newer = new_date.isNotNull() & (old_date.isNull() | (old_date < new_date))
    return is_update() & F.col("old_quantity").isNotNull() & is_newer


def requires_ledger_entry() -> Column:
    """Return whether an update needs a ledger entry because the quantity or status changed."""
    has_changed = (quantity_delta() != 0) | (F.col("new_status") != F.col("old_status"))
    return is_update() & F.col("old_quantity").isNotNull() & has_changed
