"""Scored entity types and their default weights."""

from __future__ import annotations

from dataclasses import dataclass

from stopwise.models.graph import SERVICE_KEY
from stopwise.scoring.weights import Weights


@dataclass(frozen=True)
class Entity:
    """A scored entity type, with its feature model, key columns and default weights."""

    name: str
    model: str
    key: tuple[str, ...]
    weights: Weights


SERVICES = Entity(
    "services",
    "features_service",
    SERVICE_KEY,
    Weights(
        [
            ("num_stops_on_time_per_service", "punctuality", 3),
            ("did_service_start_on_time", "punctuality", 2),
            ("did_service_end_on_time", "punctuality", 2),
            ("has_reserved_stops_executed", "execution", 3),
            ("is_play_pressed", "execution", 1),
            ("is_track_recorded", "execution", 1),
            ("has_no_incident_bus_broke_down", "incidents", 2),
            ("has_no_incident_driver_bad_behavior", "incidents", 1),
            ("is_driver_assigned", "assignment", 1),
            ("is_assignation_not_modified_1_hour_before_start", "assignment", 0.5),
        ]
    ),
)

ROUTES = Entity(
    "routes",
    "features_route",
    ("route_id", "country_id"),
    Weights(
        [
            ("num_stops_on_time_per_route", "punctuality", 5),
            # These two features measure lateness, so their weights are negative.
            ("num_did_service_start_on_time", "punctuality", -0.5),
            ("num_did_service_end_on_time", "punctuality", -1),
            ("num_pickup_stops_booked_executed_from_ontime_per_route", "execution", 3),
            ("num_pickup_stops_with_boardings_in_place_per_route", "execution", 1),
            ("route_expected_occupancy", "demand", 2),
            ("num_pickup_stops_with_reservations_per_route", "demand", 1),
        ]
    ),
)

DRIVERS = Entity(
    "drivers",
    "features_driver",
    ("driver_id", "country_id", "operator_id"),
    Weights(
        [
            ("num_play_pressed_per_driver", "app", 2),
            ("num_play_10_mins_before_start_per_driver", "app", 1),
            (
                "num_services_without_driver_incident_bad_behavior_per_driver",
                "conduct",
                2,
            ),
            ("num_pickup_stops_booked_executed_from_ontime_per_driver", "execution", 3),
            ("num_pickup_stops_with_boardings_in_place_per_driver", "execution", 1),
            ("num_services_started_on_time_per_driver", "execution", 2),
        ]
    ),
)

OPERATORS = Entity(
    "operators",
    "features_operator",
    ("operator_id", "country_id"),
    Weights(
        [
            ("num_services_vehicle_assigned_per_operator", "assignment", 1),
            ("num_services_driver_assigned_per_operator", "assignment", 2),
            (
                "num_services_assignation_not_modified_1_hour_before_start",
                "assignment",
                1,
            ),
            (
                "num_routes_driver_assignation_continuous_per_operator",
                "assignment",
                1.5,
            ),
            ("num_services_without_incident_service_not_performed", "incidents", 4),
            (
                "num_services_without_incident_bus_broke_down_per_operator",
                "incidents",
                2,
            ),
            ("num_services_without_incident_no_play_unresponsive", "incidents", 1),
            ("num_services_without_incident_vehicle_in_bad_condition", "incidents", 1),
        ]
    ),
)

ROUTE_STOPS = Entity(
    "route_stops",
    "features_route_stop",
    ("route_stop_id", "country_id"),
    Weights(
        [
            ("num_stops_on_time_per_stop", "punctuality", 3),
            (
                "num_stops_with_reservations_executed_from_ontime_per_stop",
                "execution",
                2,
            ),
            ("num_stops_boardings_in_place_per_stop", "execution", 1),
            ("num_stops_with_reservations_per_stop", "demand", 1),
            ("num_stops_with_boardings_per_stop", "demand", 1.5),
        ]
    ),
)

ENTITIES = (SERVICES, ROUTES, DRIVERS, OPERATORS, ROUTE_STOPS)
