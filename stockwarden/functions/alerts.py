"""Alert message templates and column expressions for stored alerts."""

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

ALERT_COLUMNS = (
    "product_id",
    "alert_type",
    "severity",
    "message",
    "recommended_action",
)

# Severities from the most to the least urgent.
SEVERITY_ORDER = ("CRITICAL", "WARNING", "INFO")


@dataclass(frozen=True)
class AlertTemplate:
    """An alert definition whose message and action templates use column names as placeholders."""

    alert_type: str
    severity: str
    message: str
    recommended_action: str

    def render(self, **values: Column) -> Column:
        """Render the alert as a struct; `values` fills placeholders that are not input columns."""
        return F.struct(
            F.lit(self.alert_type).alias("alert_type"),
            F.lit(self.severity).alias("severity"),
            _render_template(self.message, values).alias("message"),
            _render_template(self.recommended_action, values).alias(
                "recommended_action"
            ),
        )


# Staff and downstream tools consume these messages, so their punctuation is part of the interface.
# Daily check and stock count alerts come first, followed by alerts triggered by a single write.
PRODUCT_LOW_STOCK = AlertTemplate(
    "LOW_STOCK",
    "CRITICAL",
    "LOW STOCK: {product_name} has only {available} units available.",
    "Order {order_units} units immediately.",
)
STOCK_NEAR_EXPIRY = AlertTemplate(
    "EXPIRY",
    "WARNING",
    "NEARING EXPIRY: {product_name} (Batch: {batch_number}) expires in {days} days.",
    "Priority sale needed. Consider markdown.",
)
STOCK_EXPIRED = AlertTemplate(
    "EXPIRY",
    "CRITICAL",
    "EXPIRED: {product_name} (Batch: {batch_number}) expired on {expiry_date}.",
    "Remove from inventory immediately. Dispose properly.",
)
PRODUCT_OVERSTOCKED = AlertTemplate(
    "OVERSTOCK",
    "WARNING",
    "OVERSTOCK: {product_name} has {on_hand} units in storage.",
    "Review storage costs. Consider promotions or reduce future orders.",
)
PRODUCT_COUNT_DISCREPANCY = AlertTemplate(
    "DISCREPANCY",
    "CRITICAL",
    "INVENTORY DISCREPANCY: {product_name} System: {system_count}, Physical: {physical_count}",
    "Immediate investigation required. Check for theft, damage, or misplacement.",
)
BATCH_LOW_STOCK = AlertTemplate(
    "LOW_STOCK",
    "CRITICAL",
    "LOW STOCK ALERT: {product_name} has only {available} units available.",
    "Immediately reorder {product_name}. Recommended order: {order_units} units.",
)
BATCH_OUT_OF_STOCK = AlertTemplate(
    "LOW_STOCK",
    "CRITICAL",
    "OUT OF STOCK: {product_name} is completely depleted!",
    "URGENT: Place emergency order for {product_name}",
)
RECEIVED_EXPIRED = AlertTemplate(
    "EXPIRY",
    "CRITICAL",
    "EXPIRED: {product_name} (Batch: {batch_number}) expired on {expiry_date}",
    "Remove this batch immediately. Dispose properly.",
)
RECEIVED_NEAR_EXPIRY = AlertTemplate(
    "EXPIRY",
    "WARNING",
    "NEARING EXPIRY: {product_name} (Batch: {batch_number}) expires in {days} days",
    "Prioritize this batch for sale. Consider discount promotion.",
)
FIFO_VIOLATION = AlertTemplate(
    "FIFO_WARNING",
    "WARNING",
    "FIFO VIOLATION: Newer batch of {name} (Batch: {batch_number}) being picked before older stock",
    "Retrieve from older batches first. Check warehouse location.",
)
BATCH_COUNT_DISCREPANCY = AlertTemplate(
    "DISCREPANCY",
    "CRITICAL",
    "INVENTORY DISCREPANCY: {product_name} System: {old_quantity}, Physical: {new_quantity}",
    "Immediate investigation required. Check for theft or misplacement.",
)


def _render_template(template: str, values: dict[str, Column]) -> Column:
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(
                (values[name] if name in values else F.col(name)).cast("string")
            )
    return F.concat(*parts)


def is_open() -> Column:
    """Return whether an alert is unresolved. A null `is_resolved` is neither open nor resolved."""
    return ~F.col("is_resolved")


def severity_rank() -> Column:
    """Return the severity rank, where 1 is the most urgent and unknown severities rank last."""
    position = F.array_position(F.lit(list(SEVERITY_ORDER)), F.col("severity"))
    return F.when(position > 0, position).otherwise(len(SEVERITY_ORDER) + 1).cast("int")
