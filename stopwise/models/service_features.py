"""Conduct, calendar and stop performance features derived from each service's own data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stopwise.functions.aggregates import ratio
from stopwise.functions.conversions import json_flags
from stopwise.functions.expressions import (
    flag,
    nullable_flag,
    flag_unless,
    named_columns,
    is_in,
)
from stopwise.functions.times import clock_minutes, season, whole_minutes
from stopwise.models.incidents import contains_code
from stopwise.parameters import ModelParameters
from stopwise.sources import codes

_TRACKED_INCIDENTS = (
    "driver_bad_behavior",
    "bus_broke_down",
    "no_play_unresponsive",
    "delayed_15",
    "vehicle_in_bad_condition",
)

CONDUCT_FLAGS = (
    "is_play_10_mins_before_start",
    "is_assignation_not_modified_1_hour_before_start",
    "is_vehicle_assigned",
    "is_driver_assigned",
    *(f"has_no_incident_{incident_type}" for incident_type in _TRACKED_INCIDENTS),
    "is_track_recorded",
    "is_play_pressed",
    "is_play_pressed_from_status_info",
)

_IS_TERMINATED_EARLY_SQL = is_in(
    "status", [codes.SERVICE_CLOSED_BY_CONTROL, codes.SERVICE_BROKEN_OFF]
)
IS_PLAY_PRESSED_SQL = flag_unless(
    f"if({_IS_TERMINATED_EARLY_SQL}, error_type IS NOT NULL, status = {codes.SERVICE_NEVER_STARTED})"
)

CALENDAR_FEATURES = {
    "season_of_year": season("timestamp"),
    "month_of_year": "month(timestamp)",
    "day_of_week": "dayofweek(timestamp)",
    "hour_of_day": "hour(departure_timestamp)",
}

_RESERVED = "is_stop_reserved = 1"
_PICKUP = "is_pickup_stop = 1"

# Stop fact aggregates used to derive all service, route and stop ratios. Null flags count as 0.
STOP_AGGREGATES = {
    "stops": "count(*)",
    "judged": "count(is_stop_on_time)",
    "on_time": "count_if(is_stop_on_time = 1)",
    "reserved": f"count_if({_RESERVED})",
    "reserved_halted": f"count_if({_RESERVED} AND is_stop_executed_from_ontime = 1)",
    "reserved_boarded_in_place": f"count_if({_RESERVED} AND is_stop_executed_from_boardings = 1)",
    "pickups": f"count_if({_PICKUP})",
    "pickups_reserved": f"count_if({_PICKUP} AND {_RESERVED})",
    "pickups_boarded": f"count_if({_PICKUP} AND has_stop_boardings = 1)",
    "pickups_boarded_in_place": f"count_if({_PICKUP} AND is_stop_executed_from_boardings = 1)",
    "in_place_shares": "sum(num_boardings_in_place)",
    "in_place_known": "count(num_boardings_in_place)",
    "origin_on_time": f"max(is_stop_on_time) FILTER (WHERE stop_type_id = {codes.ORIGIN})",
    "destination_on_time": f"max(is_stop_on_time) FILTER (WHERE stop_type_id = {codes.DESTINATION})",
}

STOP_FEATURES = {
    "num_stops_on_time_per_service": ratio("on_time", "stops"),
    "did_service_start_on_time": "max(origin_on_time)",
    "did_service_end_on_time": "max(destination_on_time)",
    "num_pickup_stops_with_reservations_per_service": ratio(
        "pickups_reserved", "pickups"
    ),
    "num_pickup_stops_with_boardings_per_service": ratio("pickups_boarded", "pickups"),
    "num_pickup_stops_booked_executed_from_ontime_per_service": ratio(
        "reserved_halted", "reserved"
    ),
    "has_reserved_stops_executed": nullable_flag(
        "sum(reserved_halted) = nullifzero(sum(reserved))"
    ),
    "num_pickup_stops_booked_executed_from_boardings_per_service": ratio(
        "reserved_boarded_in_place", "reserved"
    ),
    "num_pickup_stops_with_boardings_in_place_per_service": ratio(
        "in_place_shares", "in_place_known"
    ),
}


def with_conduct_flags(
    valid_services_df: DataFrame, parameters: ModelParameters
) -> DataFrame:
    """Add flags for app usage, late reassignment, missing resources and incidents. 1 is always the desired outcome."""
    play_lead_expr = clock_minutes(
        "reported_departure_timestamp", "departure_timestamp"
    )
    reassignment_lead_expr = whole_minutes(
        "assignation_modified", "departure_timestamp"
    )
    incident_flags = {
        f"has_no_incident_{incident_type}": flag_unless(
            contains_code(getattr(parameters.incidents, incident_type), parameters)
        )
        for incident_type in _TRACKED_INCIDENTS
    }
    return (
        valid_services_df.select(
            "*",
            *named_columns(_app=json_flags("status_info", "tracking", "play_service")),
        )
        .select(
            "*",
            *named_columns(
                is_play_10_mins_before_start=flag(
                    _within(play_lead_expr, parameters.play_lead_minutes)
                ),
                is_assignation_not_modified_1_hour_before_start=flag_unless(
                    _within(
                        reassignment_lead_expr, parameters.late_reassignment_minutes
                    )
                ),
                is_vehicle_assigned=flag("assigned_vehicle IS NOT NULL"),
                is_driver_assigned=flag("assigned_driver IS NOT NULL"),
                **incident_flags,
                is_track_recorded=flag("_app.tracking = 'true'"),
                is_play_pressed=IS_PLAY_PRESSED_SQL,
                is_play_pressed_from_status_info=flag("_app.play_service = 'true'"),
            ),
        )
        .drop("_app")
    )


def with_crew_and_calendar(services_df: DataFrame) -> DataFrame:
    """Add the driver, operator and calendar columns that past and future services share."""
    crew_columns = named_columns(
        driver_id="assigned_driver", operator_id="assigned_operator"
    )
    return services_df.select("*", *crew_columns, *named_columns(**CALENDAR_FEATURES))


def stop_tallies(stop_facts_df: DataFrame) -> DataFrame:
    """Compute ``STOP_AGGREGATES`` per service and scheduled ``day``. Downstream features read these instead of stop events."""
    group_columns = ("service_id", "route_id", "country_id", "pax", "assignment_rows")
    return stop_facts_df.groupBy(
        *group_columns, *named_columns(day="date(departure_time_expected)")
    ).agg(*named_columns(**STOP_AGGREGATES))


def stop_features(stop_aggregates_df: DataFrame) -> DataFrame:
    """Compute on-time, reservation, execution and boarding rates over each service's stops. Zero denominators give null."""
    return stop_aggregates_df.groupBy("service_id").agg(*named_columns(**STOP_FEATURES))


def _within(minutes_expr: str, bounds: tuple[int, int]) -> str:
    return f"{minutes_expr} BETWEEN {bounds[0]} AND {bounds[1]}"
