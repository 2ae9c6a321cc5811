"""The command line: run a query or job over a folder of tables, or follow feeds with a streaming job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame

from shelfwatch.jobs import queries as job_queries
from shelfwatch.models import queries as model_queries
from shelfwatch.models.rule_tuning import load_rule
from shelfwatch.periods import TimeWindow
from shelfwatch.plans import queries as plan_queries
from shelfwatch.session import build_session
from shelfwatch.sources.stored import SnapshotTable
from shelfwatch.sources.tables import Tables
from shelfwatch.streaming import queries as streaming_queries
from shelfwatch.streaming.shares import LiveSaleShare, LiveSupply
from shelfwatch.streaming.stock import CurrentStock, JointStockouts, StockoutAlerts
from shelfwatch.streaming.ticks import HourlyTickMinutes, TickRuns

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (job_queries, plan_queries, streaming_queries, model_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}

LIVE_TABLES = {
    "current_stock": CurrentStock,
    "stockout_alerts": StockoutAlerts,
    "joint_stockouts": JointStockouts,
    "sale_share": LiveSaleShare,
    "tick_minutes_hourly": HourlyTickMinutes,
    "tick_runs": TickRuns,
    "supply_completeness": LiveSupply,
}

# CLI options forwarded to a query or live table that accepts a parameter of the same name.
_PARAMETERS = ("window", "until", "run_date", "run_dates", "product_ids", "rule")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the requested command."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:34}{inspect.getdoc(query)}"
                for name, query in sorted(QUERIES.items())
            )
        )
        return

    target = QUERIES[args.name] if args.command == "run" else LIVE_TABLES[args.name]
    try:
        parameters = _parameters(args, target)
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfwatch").setLevel(logging.INFO)
    spark = build_session(settings=dict(args.settings))
    if "rule" in parameters:
        parameters["rule"] = load_rule(spark, parameters["rule"])
    if args.command == "follow":
        live_table = target(
            Tables.from_folder(spark, args.input), args.output, **parameters
        )
        trigger = (
            {"processingTime": args.every} if args.every else {"availableNow": True}
        )
        live_table.start(args.landing, **trigger).awaitTermination()
    elif "output" in inspect.signature(target).parameters:
        target(spark, args.input, output=args.output, **parameters).show()
    else:
        SnapshotTable(spark, args.output).replace(
            target(spark, args.input, **parameters)
        ).show()


def _parameters(args: argparse.Namespace, target: Callable) -> dict[str, Any]:
    accepted_params = inspect.signature(target).parameters
    kwargs = {
        name: value
        for name in _PARAMETERS
        if (value := getattr(args, name, None)) is not None
    }
    if unsupported := sorted(kwargs.keys() - accepted_params.keys()):
        raise ValueError(f"{args.name} takes no --{unsupported[0].replace('_', '-')}")
    if "window" in kwargs:
        kwargs["window"] = TimeWindow.parse(*kwargs["window"])
    elif (
        "window" in accepted_params
        and accepted_params["window"].default is inspect.Parameter.empty
    ):
        raise ValueError(f"{args.name} needs a --window")
    if "run_date" in accepted_params:
        kwargs.setdefault("run_date", date.today())
    return kwargs


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input", required=True, help="folder with the input tables as <name>.parquet"
    )
    common.add_argument("--output", required=True, help="folder for the stored results")
    common.add_argument(
        "--window",
        nargs=2,
        metavar=("START", "END"),
        help="ISO dates or times; END is excluded",
    )
    common.add_argument(
        "--set",
        dest="settings",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="Spark setting",
    )

    parser = argparse.ArgumentParser(prog="shelfwatch", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe the queries")

    run = commands.add_parser(
        "run",
        parents=[common],
        help="run a query, store its result and show the first rows",
    )
    run.add_argument("name", choices=QUERIES, metavar="QUERY")
    run.add_argument("--until", type=datetime.fromisoformat, help="cut-off time")
    run.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="date of the weekly run (default: today)",
    )
    run.add_argument(
        "--run-dates",
        type=date.fromisoformat,
        nargs="+",
        help="dates of several weekly runs",
    )
    run.add_argument(
        "--product-ids", type=int, nargs="+", help="products to report (default: all)"
    )
    run.add_argument(
        "--rule",
        metavar="FOLDER",
        help="output of correction_rule_tuning (default: the standard rule)",
    )

    follow = commands.add_parser(
        "follow", parents=[common], help="keep a live table current from feeds"
    )
    follow.add_argument("name", choices=LIVE_TABLES)
    follow.add_argument(
        "--landing",
        required=True,
        help="folder in which new files land under <name>.parquet/",
    )
    follow.add_argument(
        "--every",
        help="time between batches, such as '1 minute' (default: catch up and stop)",
    )
    return parser
