"""Merge mappings for the standard load, in publish order.

Lookups with non-unique join keys are pre-aggregated with a match count, so joins never fan out and an ambiguous
match rejects the row instead of failing the load. Unless noted otherwise, a change to a lookup table alone does not
trigger a merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stopwise.functions.conversions import (
    CLOCK_TIME,
    DIGITS,
    clock_time_seconds,
    digits_are_one,
    matches,
)
from stopwise.functions.expressions import named_columns
from stopwise.functions.times import seconds_of_day, to_utc_ntz
from stopwise.ingest.mapping import TableMapping, map_boolean_columns
from stopwise.operators.joins import skew_lookup_join
from stopwise.runtime.scratch import materialize
from stopwise.sources.changes import Snapshot
from stopwise.sources.codes import ASSIGNMENT_ACCEPTED
from stopwise.sources.core_tables import WEEKDAY_COLUMNS


def _join_routes_with_configuration(snapshot: Snapshot) -> DataFrame:
    configurations = (
        snapshot.current("commuting_routes_data")
        .groupBy(*named_columns(id="route_id"))
        .agg(
            *named_columns(
                configurations="count(*)",
                route_circular="max(route_circular)",
                on_demand="max(on_demand)",
            )
        )
    )
    return snapshot.changed("routes").join(configurations, "id", "left")


def _join_services_with_route_and_crew(snapshot: Snapshot) -> DataFrame:
    routes = (
        snapshot.current("routes")
        .groupBy(*named_columns(external_route_id="external_id"))
        .agg(*named_columns(matching_routes="count(*)", route_id="min(id)"))
    )
    services = snapshot.changed("services")
    assignments = (
        snapshot.current("providers_services", services.selectExpr("id AS services_id"))
        .filter(f"status = {ASSIGNMENT_ACCEPTED}")
        .groupBy(*named_columns(id="services_id"))
        .agg(
            *named_columns(
                accepted_assignments="count(*)",
                vehicle="min(vehicles_id)",
                provider="min(providers_id)",
            )
        )
    )
    return skew_lookup_join(
        services.join(assignments, "id", "left"), routes, "external_route_id", "left"
    )


def _join_sites_with_details(snapshot: Snapshot) -> DataFrame:
    """Join sites with their details and return the rows that changed in either source table."""
    details = (
        snapshot.current("commuting_sites")
        .drop("source_timestamp", "change_id")
        .withColumnsRenamed(
            {"id": "commuting_site_id", "is_changed": "details_changed"}
        )
    )
    sites = skew_lookup_join(
        snapshot.current("sites"), details, "commuting_site_id", "left"
    )
    return sites.filter("is_changed OR details_changed")


def _join_scans_with_booking(snapshot: Snapshot) -> DataFrame:
    """Look up each scan's booking by the ticket's booking id or, if that is null, by its plan and route."""
    scans = snapshot.changed("ticket_consumptions")
    tickets = snapshot.current(
        "tickets", scans.selectExpr("ticket_id AS id")
    ).selectExpr(
        "id AS ticket_id",
        "route_id",
        "route_rate_user_plan_id",
        "if(route_rate_user_plan_id IS NULL, user_plan_id, NULL) AS user_plan_id",
    )
    tickets = materialize(tickets, "tickets")
    linked_bookings = snapshot.current(
        "routes_rates_user_plans", tickets.selectExpr("route_rate_user_plan_id AS id")
    )
    linked_bookings = linked_bookings.selectExpr(
        "id AS route_rate_user_plan_id", "id AS linked_booking"
    )
    bookings = snapshot.current(
        "routes_rates_user_plans", tickets.select("user_plan_id")
    )
    plans = snapshot.current(
        "user_plans", tickets.selectExpr("user_plan_id AS id")
    ).selectExpr("id AS user_plan_id")
    rates = snapshot.current("routes_rates").selectExpr(
        "id AS routes_rate_id", "route_id"
    )
    plan_bookings = (
        skew_lookup_join(
            skew_lookup_join(bookings, plans, "user_plan_id", "left_semi"),
            rates,
            "routes_rate_id",
        )
        .groupBy("user_plan_id", "route_id")
        .agg(*named_columns(plan_bookings="count(*)", plan_booking="min(id)"))
    )
    scans = skew_lookup_join(scans, tickets, "ticket_id", "left")
    scans = skew_lookup_join(scans, linked_bookings, "route_rate_user_plan_id", "left")
    return skew_lookup_join(scans, plan_bookings, ["user_plan_id", "route_id"], "left")


def _join_bookings_with_plan_and_rate(snapshot: Snapshot) -> DataFrame:
    bookings = snapshot.changed("routes_rates_user_plans")
    lookups = {
        "user_plan_id": snapshot.current(
            "user_plans", bookings.selectExpr("user_plan_id AS id")
        ).selectExpr(
            "id AS user_plan_id",
            "true AS has_plan",
            "user_id",
            "start_timestamp",
            "end_timestamp",
            "created",
            "modified",
        ),
        "routes_rate_id": snapshot.current("routes_rates").selectExpr(
            "id AS routes_rate_id", "id AS first_rate", "route_id AS first_route"
        ),
        "rate_route_id": snapshot.current("rates_routes").selectExpr(
            "id AS rate_route_id", "id AS second_rate", "routes_id AS second_route"
        ),
    }
    for join_key, lookup in lookups.items():
        bookings = skew_lookup_join(bookings, lookup, join_key, "left")
    return bookings


_PLANNED_TIME_COLUMNS = ("stop_arrival_hour", "stop_departure_hour")
_STOP_EVENT_FORMATS = {"bypassed": DIGITS} | dict.fromkeys(
    _PLANNED_TIME_COLUMNS, CLOCK_TIME
)

CORE_MAPPINGS = (
    TableMapping(
        "routes",
        _join_routes_with_configuration,
        {
            "route_code": "invitation_code",
            **map_boolean_columns("on_demand", circular="route_circular"),
        },
        {"several_configs": "configurations > 1"},
    ),
    TableMapping(
        "services",
        _join_services_with_route_and_crew,
        map_boolean_columns("return", "tracking_lost", "with_incidents"),
        {
            "no_route": "route_id IS NULL",
            "several_routes": "matching_routes > 1",
            "several_accepted": "accepted_assignments > 1",
        },
    ),
    TableMapping(
        "traffic_control_incidents",
        "traffic_control_incidents",
        {"traffic_control_incident_code": "traffic_control_incident_code_id"},
    ),
    TableMapping(
        "sites",
        _join_sites_with_details,
        map_boolean_columns(site_crosselling="group_circular_rates"),
        {"no_details": "details_changed IS NULL", "null_name": "name IS NULL"},
    ),
    TableMapping("route_stops", "route_stops", {"ag_stop": "external_stop_id"}),
    TableMapping(
        "service_assignation",
        "providers_services",
        {
            "provider": "providers_id",
            "vehicle": "vehicles_id",
            "driver": "drivers_id",
            "service_id": "services_id",
        },
    ),
    TableMapping(
        "ticket_consumptions",
        _join_scans_with_booking,
        {
            "booking_id": "coalesce(linked_booking, plan_booking)",
            **map_boolean_columns("error"),
        },
        {"several_bookings": "plan_bookings > 1"},
    ),
    TableMapping(
        "track_stops",
        "track_stops",
        {
            "stop_id": "route_stop_id",
            "ag_stop": "stop_id",
            "time": seconds_of_day("time"),
        },
        {"null_track": "track_id IS NULL"},
    ),
    TableMapping(
        "ontime",
        "ontime",
        {
            "arrivaltime": to_utc_ntz("arrivaltime"),
            "departuretime": to_utc_ntz("departuretime"),
            "bypassed": digits_are_one("bypassed"),
            **{name: clock_time_seconds(name) for name in _PLANNED_TIME_COLUMNS},
        },
        {
            "bad_value": " OR ".join(
                f"NOT {matches(name, pattern)}"
                for name, pattern in _STOP_EVENT_FORMATS.items()
            )
        },
    ),
    TableMapping(
        "route_config", "commuting_routes_data", map_boolean_columns(*WEEKDAY_COLUMNS)
    ),
    TableMapping(
        "bookings",
        _join_bookings_with_plan_and_rate,
        {
            "route_id": "coalesce(first_route, second_route)",
            "route_rate": "coalesce(first_rate, second_rate)",
            "start_timestamp": "coalesce(start_timestamp, CAST(reservation_start AS TIMESTAMP_NTZ))",
            "end_timestamp": "coalesce(end_timestamp, CAST(reservation_end AS TIMESTAMP_NTZ))",
            "created_at": "created",
            "modified_at": "modified",
            **map_boolean_columns("financiation", "accept_financiation"),
        },
        {"no_plan": "has_plan IS NULL"},
    ),
)
