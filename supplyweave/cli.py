"""The command line: one command per scheduled job. A failed quality gate ends it with exit code 1."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from supplyweave.operators.quality.suites import SUITES
from supplyweave.plans import graph, master_load, quality
from supplyweave.plans.definitions import REPORTS
from supplyweave.plans.reports import publish_report
from supplyweave.plans.update import run_update
from supplyweave.queries.catalogue import QUERIES
from supplyweave.session import build_session
from supplyweave.settings import Settings
from supplyweave.sources.landing import Landing
from supplyweave.streaming.live_tables import LIVE_TABLES

_MAX_DISPLAY_ROWS = 100

# Maps each command to its help text and the valid choices for its name argument, if it takes one.
_COMMANDS = {
    "load-masters": ("take the landed master files through bronze to silver", None),
    "update": ("take in new messages and refresh the gold views", None),
    "validated-update": (
        "update, then run the bronze, silver and gold gates until one fails",
        None,
    ),
    "validate": ("run one quality suite on the stored tables", SUITES),
    "history": ("summarise all recorded quality runs", None),
    "follow": ("bring a live table up to date from its silver table", LIVE_TABLES),
    "load-graph": ("upsert the supply graph from silver and gold", None),
    "load-order-graph": (
        "connect the graph's customers to it, through orders and demand profiles",
        None,
    ),
    "validate-graph": ("check that the stored graph is complete", None),
    "export-graph": ("write the stored graph as files for a graph database", None),
    "report": (
        "answer a question from the stored tables and store the answer",
        REPORTS,
    ),
    "query": (
        "run any entry point from the landed files and store all its rows in results/<name>",
        QUERIES,
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result and return the exit code."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    name = options.pop("name", None)
    try:
        settings = Settings.load(options.pop("settings"), **options)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("supplyweave").setLevel(logging.INFO)
    try:
        run(build_session(settings=settings.spark), settings, command, name).show(
            _MAX_DISPLAY_ROWS, truncate=60
        )
    except quality.QualityGateError as error:
        error.results.show(_MAX_DISPLAY_ROWS, truncate=60)
        print(error, file=sys.stderr)
        return 1
    except FileNotFoundError as error:
        print(error, file=sys.stderr)
        return 2
    return 0


def run(
    spark: SparkSession, settings: Settings, command: str, name: str | None = None
) -> DataFrame:
    """Run one command in an existing Spark session."""
    lake = settings.lakehouse(spark)
    landing = Landing(spark, settings.landing)
    match command:
        case "load-masters":
            return master_load.load_masters(lake, landing)
        case "update":
            return run_update(lake, settings.feeds(spark))
        case "validated-update":
            return quality.run_validated_update(
                lake, settings.feeds(spark), settings.environment
            )
        case "validate":
            return quality.validate(lake, SUITES[name], settings.environment)
        case "history":
            return quality.get_run_history(lake)
        case "follow":
            table = LIVE_TABLES[name](lake)
            table.update()
            return table.read()
        case "load-graph":
            return graph.load_graph(lake)
        case "load-order-graph":
            return graph.load_order_graph(lake)
        case "validate-graph":
            return graph.validate_graph(lake, settings.environment)
        case "export-graph":
            return graph.export_graph(lake)
        case "report":
            return publish_report(lake, landing, name)
        case "query":
            options = {
                "lake_dir": lake.root,
                "progress_dir": lake.progress_root,
                "environment": settings.environment,
            }
            params = inspect.signature(QUERIES[name]).parameters
            result = QUERIES[name](
                spark,
                landing.folder,
                **{key: options[key] for key in options if key in params},
            )
            return lake.replace(f"results/{name}", result)
    raise ValueError(f"Unknown command: {command}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="supplyweave", description=__doc__)
    parser.add_argument(
        "--settings",
        metavar="FILE",
        help="TOML file with the options below, Kafka and Spark settings",
    )
    parser.add_argument(
        "--landing", metavar="FOLDER", help="where the landed Parquet files lie"
    )
    parser.add_argument("--lake", metavar="FOLDER", help="where the tables are stored")
    parser.add_argument(
        "--progress", metavar="FOLDER", help="where streams save their progress"
    )
    parser.add_argument(
        "--environment",
        metavar="NAME",
        help="the label under which quality results are recorded",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, (summary, choices) in _COMMANDS.items():
        subparser = subparsers.add_parser(command, help=summary, description=summary)
        if choices:
            subparser.add_argument(
                "name",
                choices=sorted(choices),
                metavar="name",
                help="one of: %(choices)s",
            )
    return parser
