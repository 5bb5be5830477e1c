"""Command-line interface with one subcommand per job. Each job runs against the warehouse in a given folder."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stopwise.checks import queries as check_queries
from stopwise.checks.integrity import check_foreign_keys, key_report
from stopwise.checks.reconciliation import (
    RECONCILED_MODELS,
    reconcile_stored_models_by_month,
)
from stopwise.errors import ConfigurationError, StopwiseError
from stopwise.exploration import queries as exploration_queries
from stopwise.models.graph import Models
from stopwise.parameters import LoadWindow, ModelParameters
from stopwise.plans import (
    exploration_report,
    incremental_load,
    initial_load,
    model_build,
    nightly,
    stop_refresh,
)
from stopwise.plans.live_tables import STREAMED_INPUTS, LiveTables
from stopwise.reports import queries as report_queries
from stopwise.runtime.session import build_session
from stopwise.scoring.weights import Weights
from stopwise.sources.core_tables import SEED_TABLES, SOURCE_TABLES
from stopwise.sources.warehouse import Warehouse, open_tables

MAX_DISPLAY_ROWS = 200

# These queries run on an export with fixed dates. For a warehouse, use "reconcile" and "country_overview" instead.
_EXPORT_ONLY = (check_queries.check_stored_models, report_queries.report_as_of)

REPORTS = {
    name: query
    for module in (check_queries, report_queries, exploration_queries)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and not name.startswith("_")
    and query not in _EXPORT_ONLY
}


def create(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create or replace the source and lookup tables from a full export, and create any missing tables as empty."""
    export = open_tables(warehouse.spark, options.export, verify=True)
    initial_load.create_tables(warehouse, export, (*SOURCE_TABLES, *SEED_TABLES))
    initial_load.create_missing_tables(warehouse)
    _show_report(initial_load.describe_tables(warehouse))


def seeds(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Overwrite the city bounding box and holiday seed tables from CSV files."""
    initial_load.load_seeds(
        warehouse, {"city_boxes": options.boxes, "holidays": options.holidays}
    )


def load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge the upstream changes since the watermark."""
    window = _resolve_load_window(warehouse, options, options.tables)
    load_results = incremental_load.load_changes(
        warehouse, _read_changes(warehouse, options), window, options.tables
    )
    _show_report(incremental_load.describe_loads(warehouse, load_results))


def load_reporting(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge changes into the reporting tables, running an initial load first where needed."""
    window = _resolve_load_window(
        warehouse, options, incremental_load.REPORTING_TARGETS
    )
    change_feed_df = warehouse.spark.read.parquet(options.reporting_changes)
    load_results = incremental_load.load_reporting_tables(
        warehouse, change_feed_df, _read_changes(warehouse, options), window
    )
    _show_report(incremental_load.describe_loads(warehouse, load_results))


def catch_up(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge a backlog of upstream changes day by day, resuming where the last attempt stopped."""
    for table in options.tables:
        incremental_load.catch_up(
            warehouse,
            _read_changes(warehouse, options),
            table,
            _resolve_load_window(warehouse, options, [table]),
        )


def build(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild all ten models."""
    model_build.build_models(warehouse, warehouse.sources(), _load_parameters(options))
    _show_report(model_build.describe_models(warehouse))


def refresh_stops(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge the upstream changes since the watermark, and refresh the stop facts of the affected services."""
    window = _resolve_load_window(warehouse, options, incremental_load.CORE_TARGETS)
    stop_refresh.load_and_refresh(
        warehouse, _read_changes(warehouse, options), window, _load_parameters(options)
    )


def score(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Score the stored features and append the results to the score history tables."""
    nightly.score_models(warehouse, options.now, _load_weights(options))


def run_nightly(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run the load, build and score steps as a single job."""
    window = _resolve_load_window(warehouse, options, incremental_load.CORE_TARGETS)
    nightly.nightly_refresh(
        warehouse,
        _read_changes(warehouse, options),
        window,
        _load_parameters(options),
        _load_weights(options),
    )


def check(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Report duplicate keys, missing required values and orphan foreign keys."""
    sources = warehouse.sources()
    _show_report(key_report(sources))
    _show_report(check_foreign_keys(sources))


def reconcile(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Reconcile the stored service and stop-event models with the source tables by month, and store the result."""
    stored_models = (
        model_build.model_table(warehouse, model).read() for model in RECONCILED_MODELS
    )
    table = warehouse.table("reports/stored_models")
    table.overwrite(
        reconcile_stored_models_by_month(
            Models(warehouse.sources(), _load_parameters(options)), *stored_models
        )
    )
    _show_report(table.read())


def explore(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Embed and cluster the services, and store the data for the service report."""
    exploration_report.explore_services(warehouse, options.now)
    _show_report(exploration_report.report_table(warehouse, "cluster_sizes").read())


def stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Update one live table from the files that have landed since its last run."""
    live_tables = LiveTables(
        warehouse, warehouse.sources(), _load_parameters(options), options.watermark
    )
    live_tables.catch_up(options.live, options.landing)


def report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run one query on the warehouse's tables as of now, and store its result under reports/."""
    if options.query not in REPORTS:
        raise ConfigurationError(
            f"the query must be one of {', '.join(sorted(REPORTS))}"
        )
    query = REPORTS[options.query]
    table = warehouse.table(f"reports/{options.query}")
    settings = {"parameters": _load_parameters(options), "until": options.now}
    query_kwargs = {
        name: value
        for name, value in settings.items()
        if name in inspect.signature(query).parameters
    }
    table.overwrite(query(warehouse.spark, warehouse.root, **query_kwargs))
    _show_report(table.read())


def _moment(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


_OPTIONS = {
    "export": {"required": True, "help": "folder with one <table>.parquet per table"},
    "boxes": {"required": True, "help": "CSV of city, west, east, north, south"},
    "holidays": {"required": True, "help": "CSV of city, date, description"},
    "changes": {"required": True, "help": "Parquet path of the upstream change feed"},
    "reporting-changes": {
        "required": True,
        "help": "Parquet path of the reporting tables' change feed",
    },
    "tables": {
        "nargs": "+",
        "default": incremental_load.CORE_TARGETS,
        "help": "tables to merge into",
    },
    "watermark": {
        "type": _moment,
        "help": "take changes after this UTC time (default: where the last load ended)",
    },
    "overlap": {
        "type": float,
        "default": 3,
        "help": "days before the last load's end to search for late deliveries",
    },
    "now": {
        "type": _moment,
        "default": "now",
        "help": "the current UTC time; give it to make a rerun repeatable",
    },
    "parameters": {
        "type": Path,
        "help": "JSON file with model parameters that differ from the standard ones",
    },
    "weights": {
        "type": Path,
        "help": "JSON file that lists [feature, tag, weight] rows by entity",
    },
    "live": {
        "required": True,
        "choices": list(STREAMED_INPUTS),
        "help": "the live table to update",
    },
    "landing": {
        "required": True,
        "help": "folder with one subfolder of arriving Parquet files per streamed table",
    },
    "query": {"required": True, "help": "name of a check, report or exploration query"},
}

_COMMANDS = {
    "create": (create, ["export"]),
    "seeds": (seeds, ["boxes", "holidays"]),
    "load": (load, ["changes", "tables", "watermark", "overlap", "now"]),
    "load-reporting": (
        load_reporting,
        ["reporting-changes", "changes", "watermark", "overlap", "now"],
    ),
    "catch-up": (catch_up, ["changes", "tables", "watermark", "now"]),
    "build": (build, ["now", "parameters"]),
    "refresh-stops": (
        refresh_stops,
        ["changes", "watermark", "overlap", "now", "parameters"],
    ),
    "score": (score, ["now", "weights"]),
    "nightly": (
        run_nightly,
        ["changes", "watermark", "overlap", "now", "parameters", "weights"],
    ),
    "check": (check, []),
    "reconcile": (reconcile, ["now", "parameters"]),
    "explore": (explore, ["now"]),
    "stream": (stream, ["live", "landing", "watermark", "now", "parameters"]),
    "report": (report, ["query", "now", "parameters"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job. Return 0 on success, or 1 if the job raises a ``StopwiseError``."""
    parser = argparse.ArgumentParser(prog="stopwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("warehouse", help="folder of the stored tables")
        for option in option_names:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stopwise").setLevel(logging.INFO)
    try:
        options.job(Warehouse(spark or build_session(), options.warehouse), options)
    except StopwiseError as error:
        print(f"stopwise: {error}", file=sys.stderr)
        return 1
    return 0


def _read_changes(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return warehouse.spark.read.parquet(options.changes)


def _resolve_load_window(
    warehouse: Warehouse, options: argparse.Namespace, tables: Sequence[str]
) -> LoadWindow:
    if options.watermark:
        return LoadWindow(options.watermark, options.now)
    watermarks = [
        incremental_load.stored_watermark(warehouse, table) for table in tables
    ]
    if None in watermarks:
        raise ConfigurationError(
            "a table's first load needs --watermark: the time up to which the export is complete"
        )
    # Overlap the previous load window to pick up late-arriving changes. This is safe because the merge is idempotent.
    return LoadWindow(
        min(watermarks) - timedelta(days=getattr(options, "overlap", 0)), options.now
    )


def _load_parameters(options: argparse.Namespace) -> ModelParameters:
    overrides = json.loads(options.parameters.read_text()) if options.parameters else {}
    return ModelParameters.from_json(overrides | {"now": options.now.isoformat()})


def _load_weights(options: argparse.Namespace) -> dict[str, Weights]:
    rows_by_entity = json.loads(options.weights.read_text()) if options.weights else {}
    return {entity: Weights(rows) for entity, rows in rows_by_entity.items()}


def _show_report(report_df: DataFrame) -> None:
    report_df.show(MAX_DISPLAY_ROWS, truncate=False)
