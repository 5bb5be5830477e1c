"""Incremental refresh of the stored stop facts, recomputing only the services affected by a load."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from stopwise.functions.expressions import named_columns
from stopwise.models.graph import Models
from stopwise.models.passengers import has_global_exclusion
from stopwise.operators.joins import interval_join, skew_lookup_join, union_all
from stopwise.operators.ranking import sort_by_range
from stopwise.parameters import LoadWindow, ModelParameters
from stopwise.plans.incremental_load import load_changes
from stopwise.plans.model_build import model_table
from stopwise.runtime.scratch import materialize
from stopwise.runtime.session import run_concurrently
from stopwise.sources.table import MergeResult
from stopwise.sources.warehouse import Sources, Warehouse

# The source columns that stop facts depend on. Changes to other columns don't require a refresh.
INPUT_COLUMNS = {
    "sites": ("id", "country_id"),
    "routes": ("id", "primary_site", "circular"),
    "services": (
        "id",
        "route_id",
        "track_id",
        "status",
        "timestamp",
        "departure_timestamp",
    ),
    "service_assignation": ("id", "service_id", "driver", "status", "modified"),
    "traffic_control_incidents": (
        "service_id",
        "traffic_control_incident_code",
        "deleted_at",
    ),
    "route_stops": ("id", "stop_type_id"),
    "track_stops": ("id", "stop_id", "stop_type_id"),
    "bookings": ("id", "route_id", "route_stop_id", "start_timestamp", "end_timestamp"),
    "ticket_consumptions": (
        "service_id",
        "booking_id",
        "error",
        "route_stop_id",
        "distance_route_stop",
    ),
    "ontime": (
        "id",
        "service_id",
        "mode",
        "stop_id",
        "arrivaltime",
        "departuretime",
        "bypassed",
        "stop_arrival_hour",
        "stop_departure_hour",
    ),
}

log = logging.getLogger(__name__)


def load_and_refresh(
    warehouse: Warehouse,
    changes: DataFrame,
    window: LoadWindow,
    parameters: ModelParameters,
) -> None:
    """Merge a window's changes and recompute the stop facts of the affected services."""
    loads = load_changes(warehouse, changes, window)
    refresh_service_stops(
        warehouse, parameters, {load.target_table: load.merge for load in loads}
    )


def refresh_service_stops(
    warehouse: Warehouse,
    parameters: ModelParameters,
    merges: Mapping[str, MergeResult] | None = None,
) -> None:
    """Refresh the stored ``service_stops`` to match a full build from the warehouse's current tables.

    The table's metadata records its source versions. If ``merges`` (keyed by table name) are the only writes since,
    only the affected services are recomputed and only their files are rewritten. A full rebuild happens on the first
    run, after any other write, and when the parameters or the global exclusion flag have changed.
    """
    table = model_table(warehouse, "service_stops")
    sources = warehouse.sources()
    last_build = table.latest().notes
    current_versions = {
        name: warehouse.table(name).latest().number for name in INPUT_COLUMNS
    }
    # Ignore the current time: it changes on every run and doesn't affect stop facts.
    rules = [
        repr(replace(parameters, now=None)),
        has_global_exclusion(sources["traffic_control_incidents"], parameters),
    ]
    metadata = {"rules": rules, "versions": current_versions}
    baseline = last_build.get("versions", {})
    pending = {
        name: merge
        for name, merge in (merges or {}).items()
        if merge.version.number - 1 == baseline.get(name)
    }
    expected_versions = baseline | {
        name: merge.version.number for name, merge in pending.items()
    }
    if last_build.get("rules") != rules or expected_versions != current_versions:
        log.info(
            "building all stop facts, as the stored ones don't reflect these rules and the tables before the load"
        )
        table.overwrite(
            _range_partition_by_service(Models(sources, parameters).service_stops),
            metadata,
        )
    elif pending:

        def get_changes(name: str) -> DataFrame:
            if name not in pending:
                return sources[name].select(*INPUT_COLUMNS[name]).limit(0)
            return materialize(
                _get_pre_and_post_images(pending[name], INPUT_COLUMNS[name]),
                f"changed-{name}",
            )

        changes = dict(
            zip(
                INPUT_COLUMNS,
                run_concurrently(warehouse.spark, get_changes, INPUT_COLUMNS),
                strict=True,
            )
        )
        affected_ids = materialize(
            find_affected_services(sources, changes), "affected-services"
        )
        log.info("recomputing the stop facts of %d services", affected_ids.count())
        recomputed_stops = Models(
            _filter_sources_by_service(sources, affected_ids), parameters
        ).service_stops
        table.replace_keys(affected_ids, recomputed_stops, metadata)


def find_affected_services(
    sources: Sources, changes: dict[str, DataFrame]
) -> DataFrame:
    """Return each distinct ``service_id`` whose stop facts may be stale, given the changed rows' pre- and post-images."""
    services = sources["services"].selectExpr(
        "id AS service_id", "route_id", "timestamp"
    )
    site_routes = sources["routes"].join(
        changes["sites"].selectExpr("id AS primary_site"), "primary_site", "semi"
    )
    route_ids = union_all(
        df.selectExpr("id AS route_id") for df in (changes["routes"], site_routes)
    )
    stop_ids = union_all(
        changes[name].selectExpr("id AS stop_id")
        for name in ("route_stops", "track_stops")
    )
    booking_intervals = (
        changes["bookings"]
        .select("route_id", "start_timestamp", "end_timestamp")
        .distinct()
    )
    affected_dfs = [
        changes["services"].selectExpr("id AS service_id"),
        *(df for df in changes.values() if "service_id" in df.columns),
        services.join(route_ids, "route_id", "semi"),
        sources["ontime"].join(stop_ids, "stop_id", "semi"),
        interval_join(
            services,
            booking_intervals,
            "route_id",
            "timestamp",
            "start_timestamp",
            "end_timestamp",
        ),
    ]
    return (
        union_all(df.select("service_id") for df in affected_dfs)
        .filter("service_id IS NOT NULL")
        .distinct()
    )


def _get_pre_and_post_images(merge: MergeResult, columns: tuple[str, ...]) -> DataFrame:
    """Return the pre- and post-images of merged rows that are new or changed in any of ``columns``."""
    compared = list(dict.fromkeys(("id", *columns)))
    old = merge.replaced.selectExpr(*compared, "0 AS _side")
    new = merge.offered.selectExpr(*compared, "1 AS _side")
    row_images = (
        old.union(new)
        .groupBy(*compared)
        .agg(*named_columns(_differs="min(_side) = max(_side)"))
    )
    return row_images.filter("_differs").select(*columns)


def _filter_sources_by_service(sources: Sources, service_ids: DataFrame) -> Sources:
    """Filter the sources to the given services. Incidents aren't filtered, as one without a service applies to all."""
    filtered_dfs = {
        name: sources[name].join(service_ids, "service_id", "semi")
        for name in ("service_assignation", "ontime", "ticket_consumptions")
    }
    services = materialize(
        sources["services"].join(
            service_ids.selectExpr("service_id AS id"), "id", "semi"
        ),
        "services",
    )
    bookings = skew_lookup_join(
        sources["bookings"], services.select("route_id").distinct(), "route_id", "semi"
    )
    return sources.replacing(services=services, bookings=bookings, **filtered_dfs)


def _range_partition_by_service(service_stops: DataFrame) -> DataFrame:
    """Range-partition by ``service_id`` so that refreshing recent services rewrites few files."""
    return sort_by_range(service_stops, ["service_id"])
