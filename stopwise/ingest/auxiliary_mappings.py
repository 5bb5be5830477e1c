"""Merge mappings for the reporting tables. In their feed, each source table has the same name as its target."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stopwise.functions.expressions import named_columns
from stopwise.functions.times import seconds_of_day
from stopwise.ingest.mapping import TableMapping, map_boolean_columns
from stopwise.operators.joins import skew_lookup_join
from stopwise.sources.changes import Snapshot
from stopwise.sources.core_tables import WEEKDAY_COLUMNS


def _join_companies_with_site(snapshot: Snapshot) -> DataFrame:
    """Resolve each changed company's warehouse site. The upstream ``site_id`` references the site's details row."""
    details = snapshot.current("commuting_sites").selectExpr("id AS site_id")
    sites = (
        snapshot.current("sites")
        .groupBy(*named_columns(site_id="commuting_site_id"))
        .agg(*named_columns(matching_sites="count(*)", warehouse_site="min(id)"))
        .join(details, "site_id", "left_semi")
    )
    return skew_lookup_join(snapshot.changed("companies"), sites, "site_id", "left")


def _join_reservations_with_booking(snapshot: Snapshot) -> DataFrame:
    reservations = snapshot.changed("reservations")
    tickets = snapshot.current("tickets", reservations.selectExpr("ticket_id AS id"))
    tickets = tickets.selectExpr(
        "id AS ticket_id", "route_rate_user_plan_id AS booking_id"
    )
    bookings = snapshot.current(
        "routes_rates_user_plans", tickets.selectExpr("booking_id AS id")
    )
    booked_tickets = skew_lookup_join(
        tickets, bookings.selectExpr("id AS booking_id"), "booking_id", "left_semi"
    )
    return skew_lookup_join(reservations, booked_tickets, "ticket_id", "left")


def _same_name_mapping(
    table_name: str,
    columns: Mapping[str, str] | None = None,
    rejects: Mapping[str, str] | None = None,
) -> TableMapping:
    return TableMapping(table_name, table_name, columns or {}, rejects or {})


def _not_null_rules(*columns: str) -> dict[str, str]:
    return {
        f"null_{column.removesuffix('_id')}": f"{column} IS NULL" for column in columns
    }


def _truncate_to_day(timestamp: str) -> str:
    return f"CAST(date({timestamp}) AS TIMESTAMP_NTZ)"


AUXILIARY_MAPPINGS = (
    _same_name_mapping("traffic_control_incidents_codes"),
    _same_name_mapping("traffic_control_errors", {"created": "created_at"}),
    _same_name_mapping(
        "countries", map_boolean_columns("is_available"), _not_null_rules("name")
    ),
    _same_name_mapping("provinces", rejects=_not_null_rules("country_id")),
    _same_name_mapping("promoters"),
    _same_name_mapping("calendar_days", {"day": "date(day)"}),
    TableMapping(
        "companies",
        _join_companies_with_site,
        {"site_id": "warehouse_site", "lat": "latitude", "lng": "longitude"},
        {"no_site": "warehouse_site IS NULL", "several_sites": "matching_sites > 1"},
    ),
    _same_name_mapping("employees", rejects=_not_null_rules("company_id", "user_id")),
    _same_name_mapping("users"),
    _same_name_mapping(
        "master_stops",
        {
            "date_creation": _truncate_to_day("date_creation"),
            "date_last_modification": _truncate_to_day("data_last_modification"),
            **map_boolean_columns("door_to_door"),
        },
    ),
    _same_name_mapping("bus_type"),
    _same_name_mapping(
        "drivers", {"first_name": "firstname", **map_boolean_columns("active")}
    ),
    _same_name_mapping("period_rates"),
    _same_name_mapping("route_rates", {"type_rate": "type_rate_id"}),
    _same_name_mapping("providers"),
    _same_name_mapping("route_track_points", rejects=_not_null_rules("route_id")),
    _same_name_mapping("route_vehicles"),
    _same_name_mapping(
        "sites_routes",
        map_boolean_columns("primary", "return"),
        _not_null_rules("site_id"),
    ),
    _same_name_mapping(
        "tracks", {"time": seconds_of_day("time")}, _not_null_rules("route_id")
    ),
    _same_name_mapping("tracking"),
    _same_name_mapping("vehicles"),
    TableMapping(
        "reservations",
        _join_reservations_with_booking,
        rejects={"no_booking": "booking_id IS NULL"},
    ),
    _same_name_mapping("route_plannings", map_boolean_columns(**WEEKDAY_COLUMNS)),
    _same_name_mapping("recommendations_applied"),
    _same_name_mapping("recommendations_config"),
)
