"""Dry runs of the load jobs. Writes go to a temporary warehouse, so the export in ``folder`` is never modified."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stopwise.ingest.audits import find_missed_lookup_changes
from stopwise.parameters import DEFAULT_WINDOW, LoadWindow
from stopwise.plans import incremental_load, initial_load
from stopwise.sources.changes import CHANGE_FEED, REPORTING_FEED, Snapshot
from stopwise.sources.warehouse import Warehouse, open_tables

EXPORTED_TARGETS = tuple(
    target for target in incremental_load.CORE_TARGETS if target != "route_config"
)


def create_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export into typed tables and return row, null and true-value counts for each column."""
    warehouse = Warehouse.temporary(spark)
    initial_load.create_tables(warehouse, open_tables(spark, folder, verify=True))
    return initial_load.describe_tables(warehouse)


def source_snapshot(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """The current version of every upstream row at the snapshot instant, and whether it is newer than the watermark."""
    return Snapshot(open_tables(spark, folder)[CHANGE_FEED], window).index()


def upsert_data_since(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Run the whole incremental load and report inserts, updates and rejects per table."""
    export = open_tables(spark, folder, verify=True)
    warehouse = Warehouse.temporary(spark).copy_from(export, EXPORTED_TARGETS)
    load_results = incremental_load.load_changes(warehouse, export[CHANGE_FEED], window)
    return incremental_load.describe_loads(warehouse, load_results)


def upsert_daily_catch_up(
    spark: SparkSession,
    folder: str,
    window: LoadWindow = DEFAULT_WINDOW,
    days_per_sitting: int = 5,
) -> DataFrame:
    """Backfill services day by day and add ``loaded_on``. Each run resumes from the stored watermark."""
    export = open_tables(spark, folder, verify=True)
    warehouse = Warehouse.temporary(spark).copy_from(export, ["services"])
    for run_window in window.split(timedelta(days=days_per_sitting)):
        backfill_window = LoadWindow(window.watermark, run_window.snapshot)
        incremental_load.catch_up(
            warehouse, export[CHANGE_FEED], "services", backfill_window
        )
    return incremental_load.with_load_dates(warehouse, "services")


def upsert_rejects(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Quarantine changed rows that can't be merged and return them with their rejection reasons."""
    warehouse = Warehouse.temporary(spark)
    incremental_load.quarantine_rejects(
        warehouse, open_tables(spark, folder)[CHANGE_FEED], window
    )
    return incremental_load.read_quarantine(warehouse).select(
        "target_table", "id", "reason"
    )


def upsert_missed_side_changes(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return warehouse rows that the load leaves stale because only a lookup table changed."""
    export = open_tables(spark, folder)
    return find_missed_lookup_changes(Snapshot(export[CHANGE_FEED], window), export)


def upsert_routes(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Upsert and return routes. Changed routes get their two flags from their configuration row."""
    return _merged(spark, folder, "routes", window)


def upsert_services(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Upsert and return services. Changed rows look up their route by external id and crew by accepted assignment."""
    return _merged(spark, folder, "services", window)


def upsert_sites(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Upsert and return sites, applying changes from both upstream tables."""
    return _merged(spark, folder, "sites", window)


def upsert_bookings(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Upsert and return bookings. Changed rows get their period from the plan and their route from the rate."""
    return _merged(spark, folder, "bookings", window)


def upsert_ticket_consumptions(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Upsert and return ticket scans. Changed rows look up their booking through the ticket."""
    return _merged(spark, folder, "ticket_consumptions", window)


def upsert_ontime(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Upsert and return stop events, parsing upstream strings into flags and times of day."""
    return _merged(spark, folder, "ontime", window)


def upsert_service_assignation(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Upsert and return assignments, renaming columns to match the warehouse schema."""
    return _merged(spark, folder, "service_assignation", window)


def upsert_incidents(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Upsert and return incidents. Soft-deleted rows are retained with ``deleted_at`` set."""
    return _merged(spark, folder, "traffic_control_incidents", window)


def upsert_route_stops(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Upsert and return route stops."""
    return _merged(spark, folder, "route_stops", window)


def upsert_track_stops(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Upsert and return track stops, converting the upstream time to a time of day."""
    return _merged(spark, folder, "track_stops", window)


def upsert_route_config(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Upsert and return route calendars. The table starts empty because it isn't in the export."""
    return _merged(spark, folder, "route_config", window)


def upsert_reporting_tables(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Run the initial load of the 25 reporting tables, merge their changes and return all values unpivoted."""
    export = open_tables(spark, folder)
    warehouse = Warehouse.temporary(spark)
    incremental_load.load_reporting_tables(
        warehouse, export[REPORTING_FEED], export[CHANGE_FEED], window
    )
    return initial_load.unpivot_stored_values(
        warehouse, incremental_load.REPORTING_TARGETS
    )


def _merged(
    spark: SparkSession, folder: str, target: str, window: LoadWindow
) -> DataFrame:
    export = open_tables(spark, folder, verify=True)
    warehouse = Warehouse.temporary(spark).copy_from(
        export, [target] if target in EXPORTED_TARGETS else []
    )
    incremental_load.load_changes(warehouse, export[CHANGE_FEED], window, [target])
    return warehouse.table(target).read()
