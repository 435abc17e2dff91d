"""Alert rules for individual inventory writes, shared by batch and streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.functions import alerts as texts
from stockwarden.functions.changes import (
    WRITE_ORDER,
    is_insert,
    is_new_count,
    is_update,
    new_available,
    quantity_delta,
)
from stockwarden.functions.clock import utc_date
from stockwarden.functions.stock import as_bigint
from stockwarden.functions.values import any_of
from stockwarden.operators.alert_queue import evaluate_rules, with_alert_details
from stockwarden.operators.rows import union_by_name, with_defaults, with_product
from stockwarden.policy import COUNT_TOLERANCE, EXPIRY_WINDOW_DAYS
from stockwarden.scale.ordered import with_row_number
from stockwarden.session import materialize
from stockwarden.sources.schemas import ALERTS

# Alerts raised by the same write are assigned ids in this rule order.
OUT_OF_ORDER, LOW, EMPTY, MISCOUNTED, EXPIRED, NEAR_EXPIRY = range(1, 7)

REPORT_COLUMNS = ("seq", *texts.ALERT_COLUMNS, "created_at")

_LEVEL_COLUMNS = ("new_quantity", "new_reserved")
_SHELF_LIFE_COLUMNS = ("batch_number", "expiry_date")


@dataclass(frozen=True)
class WriteRule:
    """An alert rule evaluated against a single change event.

    `screen` is a pre-filter applied before any shuffle, and may only use the change columns
    listed in `reads`. `confirm` holds the rest of the condition. Both `confirm` and `alert` may
    also use the joined product columns.
    """

    number: int
    reads: tuple[str, ...]
    screen: Column
    alert: Column
    confirm: Column | bool = True


def low_stock_rule() -> WriteRule:
    """Match updates that leave a batch's available units above zero but below the reorder point."""
    available = new_available()
    alert = texts.BATCH_LOW_STOCK.render(
        available=available, order_units=2 * as_bigint("reorder_point") - available
    )
    is_low = available < F.col("reorder_point")
    return WriteRule(
        LOW, _LEVEL_COLUMNS, is_update() & (available > 0), alert, confirm=is_low
    )


def out_of_stock_rule() -> WriteRule:
    """Match updates that leave a batch with zero available units."""
    is_out_of_stock = is_update() & (new_available() == 0)
    return WriteRule(
        EMPTY, _LEVEL_COLUMNS, is_out_of_stock, texts.BATCH_OUT_OF_STOCK.render()
    )


def count_discrepancy_rule(tolerance: int = COUNT_TOLERANCE) -> WriteRule:
    """Match new physical counts that change a batch's quantity by more than `tolerance`."""
    input_columns = ("old_quantity", "new_quantity", "old_count_date", "new_count_date")
    has_discrepancy = is_new_count() & (F.abs(quantity_delta()) > tolerance)
    return WriteRule(
        MISCOUNTED,
        input_columns,
        has_discrepancy,
        texts.BATCH_COUNT_DISCREPANCY.render(),
    )


def received_expired_rule() -> WriteRule:
    """Match batches inserted after their expiry date."""
    is_expired = is_insert() & (_days_until_expiry() < 0)
    return WriteRule(
        EXPIRED, _SHELF_LIFE_COLUMNS, is_expired, texts.RECEIVED_EXPIRED.render()
    )


def received_near_expiry_rule(expiry_days: int = EXPIRY_WINDOW_DAYS) -> WriteRule:
    """Match batches inserted 1 to `expiry_days` days (inclusive) before their expiry date."""
    is_near_expiry = is_insert() & _days_until_expiry().between(1, expiry_days)
    alert = texts.RECEIVED_NEAR_EXPIRY.render(days=_days_until_expiry())
    return WriteRule(NEAR_EXPIRY, _SHELF_LIFE_COLUMNS, is_near_expiry, alert)


def _days_until_expiry() -> Column:
    return F.datediff("expiry_date", utc_date("event_ts"))


def receipt_rules(expiry_days: int = EXPIRY_WINDOW_DAYS) -> list[WriteRule]:
    """Return the rules that apply to inserts."""
    return [received_expired_rule(), received_near_expiry_rule(expiry_days)]


def update_rules(tolerance: int = COUNT_TOLERANCE) -> list[WriteRule]:
    """Return the rules that apply to updates and do not depend on other batches."""
    return [low_stock_rule(), out_of_stock_rule(), count_discrepancy_rule(tolerance)]


def generate_alerts(
    changes: DataFrame,
    rules: Sequence[WriteRule],
    products: DataFrame,
    reorder_points: DataFrame | None = None,
    *,
    has_copies: bool = True,
) -> DataFrame:
    """Generate alerts by applying `rules` to changes of known products, in one pass and one join.

    Only `low_stock_rule` requires `reorder_points`. If the changes are already distinct, pass
    `has_copies=False` to skip the deduplication shuffle.
    """
    matches = _match_rules(
        _filter_candidates(changes, rules, has_copies), rules, products, reorder_points
    )
    return _render_alerts(matches, rules)


def generate_fifo_alerts(picks: DataFrame, products: DataFrame) -> DataFrame:
    """Generate one alert for each pick of a known product that skipped older stock."""
    return generate_alerts(
        _to_fifo_candidates(picks), [_fifo_violation_rule()], products, has_copies=False
    )


def build_alert_rows(
    changes: DataFrame,
    out_of_order_picks: DataFrame,
    products: DataFrame,
    reorder_points: DataFrame,
    after_id: int,
    *,
    has_copies: bool = True,
) -> DataFrame:
    """Build all open alert rows for `changes`, with ids in firing order and the change's `seq`."""
    change_rules = [*update_rules(), *receipt_rules()]
    # Row numbering samples its input first, so materialize the picks to avoid recomputing them.
    picks = materialize(_to_fifo_candidates(out_of_order_picks))
    candidates = union_by_name(
        _filter_candidates(changes, change_rules, has_copies), picks
    )
    rules = [_fifo_violation_rule(), *change_rules]
    return _to_alert_rows(
        _match_rules(candidates, rules, products, reorder_points), rules, after_id
    )


def build_receipt_alert_rows(
    inserts: DataFrame, products: DataFrame, after_id: int
) -> DataFrame:
    """Like `build_alert_rows`, but for distinct inserts, where only the expiry rules apply."""
    rules = receipt_rules()
    matches = _match_rules(
        _filter_candidates(inserts, rules, has_copies=False), rules, products, None
    )
    return _to_alert_rows(matches, rules, after_id)


def _to_alert_rows(
    matches: DataFrame, rules: Sequence[WriteRule], after_id: int
) -> DataFrame:
    """Assign ids before rendering, to keep the alert text out of the sort and the checkpoint."""
    alerts = _render_alerts(
        with_row_number(matches, ALERTS.key, [*WRITE_ORDER, "rule_no"], after_id), rules
    )
    return with_defaults(alerts, ALERTS, F.col("created_at"), "seq")


def _fifo_violation_rule() -> WriteRule:
    alert = texts.FIFO_VIOLATION.render(name=F.col("product_name"))
    return WriteRule(
        OUT_OF_ORDER, ("batch_number", "skips_stock"), F.col("skips_stock"), alert
    )


def _to_fifo_candidates(picks: DataFrame) -> DataFrame:
    flagged = picks.withColumn("skips_stock", F.lit(True))
    return _filter_candidates(flagged, [_fifo_violation_rule()], has_copies=False)


def _filter_candidates(
    changes: DataFrame, rules: Sequence[WriteRule], has_copies: bool
) -> DataFrame:
    input_columns = dict.fromkeys(name for rule in rules for name in rule.reads)
    candidates = changes.filter(any_of(rule.screen for rule in rules)).select(
        *WRITE_ORDER, "product_id", "event_ts", *input_columns
    )
    return candidates.distinct() if has_copies else candidates


def _match_rules(
    candidates: DataFrame,
    rules: Sequence[WriteRule],
    products: DataFrame,
    reorder_points: DataFrame | None,
) -> DataFrame:
    """Join product columns onto each candidate and return one row per matching `rule_no`."""
    product_columns = ["product_name"]
    if reorder_points is not None:
        products = products.join(reorder_points, "product_id", "left")
        product_columns.append("reorder_point")
    conditions = {rule.number: rule.screen & rule.confirm for rule in rules}
    return evaluate_rules(
        with_product(candidates, products, *product_columns), conditions
    )


def _render_alerts(matches: DataFrame, rules: Sequence[WriteRule]) -> DataFrame:
    timestamped = matches.withColumn("created_at", F.col("event_ts"))
    return with_alert_details(timestamped, {rule.number: rule.alert for rule in rules})
