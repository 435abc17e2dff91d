"""Command-line interface: `python -m stockwarden <command> <source> [options]`.

Each report and job is exposed as a subcommand, with its parameters as options.
"""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stockwarden.plans import manual, predictions, upkeep
from stockwarden.plans.alerts import jobs as alert_jobs
from stockwarden.plans.alerts import reports as alert_reports
from stockwarden.plans.catalog import jobs as catalog_jobs
from stockwarden.plans.close import jobs as close_jobs
from stockwarden.plans.demand import reports as demand_reports
from stockwarden.plans.ledger import jobs as ledger_jobs
from stockwarden.plans.ledger import reports as ledger_reports
from stockwarden.plans.movements import captured, queued
from stockwarden.plans.movements import reports as movement_reports
from stockwarden.plans.quality import jobs as quality_jobs
from stockwarden.plans.quality import reports as quality_reports
from stockwarden.plans.routines import jobs as routines
from stockwarden.plans.stock import jobs as stock_jobs
from stockwarden.plans.stock import reports as stock_reports
from stockwarden.session import build_session
from stockwarden.streaming import notifications as notification_streams
from stockwarden.streaming import rules as rule_streams
from stockwarden.streaming import stock as stock_streams
from stockwarden.streaming.runner import StreamOptions

_MODULES = (
    quality_jobs,
    quality_reports,
    stock_jobs,
    stock_reports,
    queued,
    captured,
    movement_reports,
    alert_jobs,
    alert_reports,
    catalog_jobs,
    close_jobs,
    routines,
    ledger_jobs,
    ledger_reports,
    demand_reports,
    predictions,
    rule_streams,
    stock_streams,
    notification_streams,
    manual,
    upkeep,
)

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}

# Help text is keyed by parameter name, since a name has the same meaning in every command.
_HELP = {
    "output": "folder in which jobs store their effects",
    "today": "the date to work on, as yyyy-mm-dd",
    "day": "the day at whose start the inventory is wanted",
    "first_day": "the first day of the period",
    "first_month": "a day in the first month to forecast",
    "score_from": "the day that ends training and starts checking",
    "days": "length of the period",
    "months": "length of the period",
    "counts": "delivery of stock counts, if not the one in the source",
    "receipts": "delivery of batch receipts, if not the one in the source",
    "updates": "delivery of stock updates, if not the one in the source",
    "changes": "delivery of captured changes, if not the one in the source",
    "calls": "delivery of resolution calls, if not the one in the source",
    "requests": "delivery of catalogue requests, if not the one in the source",
    "records": "the dump, if not the one in the source",
    "delivery": "ledger rows to archive, if not the whole ledger",
    "tolerance": "units by which a count may be off",
    "expiry_days": "days ahead within which a batch is near expiry",
    "sales_days": "past days that give the rate of sales",
    "interval_days": "days after which a batch is due for a count",
    "max_idle_days": "days without a sale after which stock is dead",
    "service_factor": "standard deviations of demand that safety stock covers",
    "smoothing": "weight of the newest sale day",
    "min_shared": "orders that two products must share",
    "min_share": "share of the ledger from which a product is sure to be listed",
    "min_sales": "sales that a product needs to be judged",
    "min_score": "score from which a movement is listed",
    "one_in": "the share that is sampled or required, as one in this many",
    "seed": "another seed draws another sample",
    "segments": "number of segments",
    "count": "number of alerts",
    "ids": "width of the range of ids",
    "label": "a job happens once per label, so a new one makes it run again",
    "product_id": "id of the product",
    "physical_count": "units that were found",
    "alert_id": "id of the alert",
    "resolved_by": "who dealt with it",
    "notes": "what was done about it",
    "at": "when it happened, as yyyy-mm-ddThh:mm:ss, in UTC unless an offset follows",
    "table": "name of the table",
    "inbox": "folder with a subfolder per feed; without it the stored feed is replayed",
    "progress": "folder for the stream's checkpoint, if not inside the output",
    "deliveries": "number of deliveries in a replay",
    "interval": "keep running and look for files this often, such as '1 minute'",
    "max_bytes": "most input per micro-batch, such as '50g'",
    "max_delay_days": "decide alerts early, trusting calls to be at most this far out of order",
    "hold_back_hours": "wait this long for late changes instead of setting them aside",
    "late_after_hours": "delay from which a change is late",
    "quiet_hours": "least time between two notifications",
    "wait_days": "time within which an alert must be answered",
    "ended": "the feeds are over, so let all waits run out",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, then write its result as Parquet or print the first rows."""
    kwargs = vars(_parser().parse_args(argv))
    command = COMMANDS[kwargs.pop("command")]
    save_to = kwargs.pop("save_to")
    num_rows = kwargs.pop("show")
    if "options" in inspect.signature(command).parameters:
        option_names = [field.name for field in dataclasses.fields(StreamOptions)]
        kwargs["options"] = StreamOptions(
            **{name: kwargs.pop(name) for name in option_names}
        )
    result = command(spark or build_session(), **kwargs)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(num_rows, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stockwarden", description="Warehouse inventory on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "source", help="opening tables, or the output folder of earlier jobs"
        )
        _add_options(command, function)
        command.add_argument(
            "--save-to", help="new folder in which to store the result as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in inspect.signature(target).parameters.values():
        if parameter.annotation is StreamOptions:
            _add_options(parser, StreamOptions)
        elif parameter.name not in ("spark", "source"):
            has_default = parameter.default is not parameter.empty
            default = parameter.default if has_default else None
            type_ = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
            type_kwargs = {
                "type": type_.fromisoformat if type_ in (date, datetime) else type_
            }
            help_suffix = "" if default is None else " (default: %(default)s)"
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=default,
                required=parameter.name == "output" or not has_default,
                help=_HELP[parameter.name] + help_suffix,
                **({"action": "store_true"} if type_ is bool else type_kwargs),
            )
