"""Detect whether and when each bus passed its stops, using its GPS positions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stopwise.functions.expressions import first_matching_label, named_columns
from stopwise.functions.geo import great_circle_metres, is_valid_coordinate
from stopwise.operators.joins import union_all
from stopwise.operators.ranking import with_row_numbers

# Geofence radius in metres. A position within it is at the stop; one up to twice as far is a near miss.
STOP_RADIUS_M = 80


def stop_passes(
    tracking: DataFrame,
    services: DataFrame,
    route_stops: DataFrame,
    track_stops: DataFrame,
) -> DataFrame:
    """Return the minimum distance, visit count and first visit's arrival and departure per tracked service and stop.

    A visit is a run of consecutive positions within the stop radius. Each position is first joined to the next, so the
    end of a visit is detectable from a single row, and one aggregation counts visits regardless of trace length.
    """
    dist, next_dist = (
        great_circle_metres(f"{prefix}lat", f"{prefix}lng", "stop_lat", "stop_lng")
        for prefix in ("", "next_")
    )
    is_visit_end_sql = (
        f"metres <= {STOP_RADIUS_M} AND nvl({next_dist} > {STOP_RADIUS_M}, true)"
    )
    status_conditions = {
        "found": f"min(metres) <= {STOP_RADIUS_M}",
        f"no_gps_{STOP_RADIUS_M}m": f"min(metres) <= {2 * STOP_RADIUS_M}",
        f"no_gps_{2 * STOP_RADIUS_M}m": "true",
    }
    return (
        _with_next_position(tracking)
        .join(_get_service_stops(services, route_stops, track_stops), "service_id")
        .select("*", *named_columns(metres=dist))
        .groupBy("service_id", "stop_id", "mode")
        .agg(
            *named_columns(
                status=first_matching_label(status_conditions),
                nearest_m="min(metres)",
                visits=f"count_if({is_visit_end_sql})",
                arrivaltime=f"min(timestamp) FILTER (WHERE metres <= {STOP_RADIUS_M})",
                departuretime=f"min(timestamp) FILTER (WHERE {is_visit_end_sql})",
            )
        )
    )


def _with_next_position(tracking: DataFrame) -> DataFrame:
    valid_df = tracking.filter(
        f"service_id IS NOT NULL AND timestamp IS NOT NULL AND {is_valid_coordinate('lat', 'lng')}"
    )
    sort_columns = ["service_id", "timestamp", "id"]
    numbered_df = with_row_numbers(
        valid_df.select(*sort_columns, "lat", "lng"), sort_columns, "number"
    )
    next_df = numbered_df.select(
        "service_id",
        *named_columns(number="number - 1", next_lat="lat", next_lng="lng"),
    )
    return numbered_df.join(next_df, ["service_id", "number"], "left")


def _get_service_stops(
    services: DataFrame, route_stops: DataFrame, track_stops: DataFrame
) -> DataFrame:
    """Return the stops with valid coordinates on each service's track, or on its route if it has no track."""
    stops = union_all(
        df.filter(is_valid_coordinate("lat", "lng")).select(
            *named_columns(
                mode=f"'{mode}'",
                line=f"{mode}_id",
                stop_id="id",
                stop_lat="lat",
                stop_lng="lng",
            )
        )
        for mode, df in (("route", route_stops), ("track", track_stops))
    )
    columns = named_columns(
        service_id="id",
        mode="if(track_id IS NULL, 'route', 'track')",
        line="nvl(track_id, route_id)",
    )
    return services.select(*columns).join(stops, ["mode", "line"])
