"""Command-line interface. Arguments and help text come from each job's signature and docstring."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.core import storage
from milepost.errors import MilepostError
from milepost.jobs import (
    forecasting,
    ingest,
    live,
    merging,
    refresh,
    reporting,
    scoring,
    screening,
)
from milepost.jobs.support import log
from milepost.plans.index import QUERIES
from milepost.session import session_builder
from milepost.sources.csv_files import write_csv
from milepost.sources.schemas import FLEET_DATASETS

_MAX_DISPLAY_ROWS = 60


def run_query(
    spark: SparkSession,
    query: str,
    source: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame | None:
    """Run a predefined query and show its first rows, or export the full result as CSV."""
    result = QUERIES[query](spark, source)
    if output is None:
        return result
    write_csv(result, storage.join(output, query), single_file=single_file)
    return None


COMMANDS: dict[str, Callable] = {
    "refresh": refresh.full_refresh,
    "land": ingest.land_datasets,
    "register": ingest.register_external_tables,
    "preview": ingest.preview_tables,
    "summaries": ingest.store_summaries,
    "safety-reports": reporting.run_safety_reports,
    "time-series": reporting.rebuild_time_series,
    "clean-usage": reporting.clean_usage_table,
    "fuel-warnings": scoring.export_fuel_warnings,
    "risk-factor": scoring.export_comprehensive_risk,
    "explain-driver": scoring.explain_driver,
    "risk-scores": scoring.publish_risk_scores,
    "reviews": scoring.publish_driver_reviews,
    "forecast": forecasting.publish_fuel_forecast,
    "forecast-csv": forecasting.export_fuel_forecast,
    "validate-readings": screening.screen_readings,
    "validate-pings": screening.screen_pings,
    "load-pings": screening.load_uploaded_pings,
    "upsert-readings": merging.upsert_readings,
    "merge-series": merging.merge_time_series,
    "stream": live.run_stream,
    "query": run_query,
}

_ARGUMENTS = {
    "source": {"help": "folder that holds the input datasets"},
    "output": {"help": "folder to write to"},
    "target": {"help": "folder to land the datasets in"},
    "database": {"help": "name of the catalog database"},
    "name": {"help": "name of the catalog table"},
    "datasets": {"nargs": "+", "choices": list(FLEET_DATASETS), "metavar": "DATASET"},
    "query": {
        "choices": list(QUERIES),
        "metavar": "query",
        "help": "see the command 'queries'",
    },
    "table": {"choices": list(live.LIVE_TABLES)},
    "single_file": {"help": "write each export as one file; only for small results"},
    "multiline": {
        "help": "allow line breaks in quoted values; files are then not split"
    },
}


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _add_command(subparsers, name: str, job: Callable) -> None:
    subparser = subparsers.add_parser(
        name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
    )
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        arg_kwargs = _ARGUMENTS.get(parameter.name, {})
        default = parameter.default
        option = "--" + parameter.name.replace("_", "-")
        if default is parameter.empty:
            subparser.add_argument(parameter.name, **arg_kwargs)
        elif default is False:
            subparser.add_argument(option, action="store_true", **arg_kwargs)
        else:
            arg_type = int if isinstance(default, int) else str
            subparser.add_argument(option, default=default, type=arg_type, **arg_kwargs)
    parameter_names = [parameter.name for parameter in parameters]
    if "database" in parameter_names and "source" not in parameter_names:
        subparser.add_argument(
            "--declare",
            metavar="FOLDER",
            help="first declare this folder's datasets as tables",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="milepost", description="Safety and fuel analytics for truck fleets."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        _add_command(subparsers, name, job)
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:30}{_get_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"milepost {command}").getOrCreate()
    )
    try:
        if folder := args.pop("declare", None):
            ingest.register_folder(spark, args["database"], folder)
        result = COMMANDS[command](spark, **args)
    except MilepostError as error:
        log.error("%s", error)
        return 1
    for item in result if isinstance(result, tuple) else [result]:
        if isinstance(item, DataFrame):
            is_preview = "cell_value" in item.columns
            item.show(
                item.count() if is_preview else _MAX_DISPLAY_ROWS,
                0 if is_preview else 40,
            )
    return 0
