"""Unit tests for model business rules, using small hand-built datasets."""

from __future__ import annotations

from dataclasses import replace

import pytest

from stopwise.errors import ConfigurationError
from stopwise.models.entity_features import build_operator_features
from stopwise.models.graph import Models
from stopwise.models.places import route_places
from stopwise.models.stop_events import with_punctuality
from stopwise.parameters import DEFAULT_PARAMETERS, IncidentCodes, ModelParameters
from stopwise.runtime.session import create_small_dataframe
from tests.builders import ROUTE, SITE, at, service, sources, table
from tests.compare import rows

PASS = {
    "id": 1,
    "route_id": 1,
    "route_stop_id": 1,
    "start_timestamp": at("2023-01-01"),
    "end_timestamp": at("2099-01-01"),
}


def build_models(spark, settings=None, **records) -> Models:
    return Models(
        sources(spark, **records), replace(DEFAULT_PARAMETERS, **settings or {})
    )


def build_incident(service_id: int | None, code: int, **overrides):
    return {
        "id": 1,
        "service_id": service_id,
        "traffic_control_incident_code": code,
    } | overrides


def test_valid_services_excludes_unknown_routes_sites_and_null_flags(spark):
    routes = [
        ROUTE,
        ROUTE | {"id": 2, "circular": None},
        ROUTE | {"id": 3, "primary_site": 9},
    ]
    services = [
        service(1, "2023-05-15"),
        service(2, "2023-05-14 23:59"),
        service(3, status=None),
        service(4, timestamp=None),
    ]
    services += [service(10 + route_id, route_id=route_id) for route_id in (2, 3, 4)]
    assert rows(
        build_models(spark, services=services, routes=routes).valid_services,
        "service_id",
    ) == [(1,)]
    assert (
        build_models(spark, {"countries": ()}, services=services).valid_services.count()
        == 0
    )


@pytest.mark.parametrize(
    ("match", "valid"), [("substring", [3, 4]), ("exact", [2, 3, 4])]
)
def test_incident_codes_support_substring_and_exact_matching(spark, match, valid):
    incidents = [
        build_incident(1, 11),
        build_incident(1, 2),
        build_incident(2, 111),
        build_incident(3, 11, deleted_at=at("2023-06-02")),
    ]
    models = build_models(
        spark,
        {"incident_match": match},
        services=map(service, range(1, 5)),
        traffic_control_incidents=incidents,
    )
    assert rows(models.valid_services, "service_id") == [(id_,) for id_ in valid]
    assert rows(models.listed_services, "service_id") == [(2,), (3,), (4,)]


@pytest.mark.parametrize(("voids", "reservations"), [(True, 0), (False, 1)])
def test_exclusion_with_null_service_id_empties_passenger_list_when_enabled(
    spark, voids, reservations
):
    records = {
        "services": [service(1)],
        "bookings": [PASS],
        "traffic_control_incidents": [build_incident(None, 11)],
    }
    models = build_models(spark, {"stray_exclusion_voids_list": voids}, **records)
    assert models.passenger_list.count() == reservations
    assert rows(models.service_enriched, "passengers_expected") == [
        (reservations or None,)
    ]


def test_booking_range_is_inclusive_with_one_row_per_boarding(
    spark, without_broadcasts
):
    service_day = at("2023-06-01")
    bookings = [
        PASS | {"end_timestamp": service_day},
        PASS | {"id": 2, "start_timestamp": service_day},
        PASS | {"id": 3, "end_timestamp": None},
    ]
    ticket_scans = [
        {"id": id_, "booking_id": booking_id, "service_id": 1, "error": error}
        for id_, booking_id, error in [
            (7, 1, False),
            (5, 1, False),
            (5, 1, False),
            (6, 2, None),
            (8, 2, True),
            (9, None, False),
        ]
    ]
    models = build_models(
        spark,
        services=[service(1)],
        bookings=bookings,
        ticket_consumptions=ticket_scans,
    )
    actual = rows(models.passenger_list, "reservation_id", "booking_id", "boarding_id")
    assert actual == [(1, 1, 5), (2, 1, 5), (3, 1, 7), (4, 2, None)]


@pytest.mark.parametrize(
    ("counted", "drivers"), [("all", [7, 8, 9]), ("latest", [9]), ("accepted", [8])]
)
def test_assignments_fan_out_stop_rows_unless_deduplicated(spark, counted, drivers):
    assignments = [
        {"id": 3, "service_id": 1, "driver": 7, "status": 1},
        {
            "id": 1,
            "service_id": 1,
            "driver": 8,
            "status": 1,
            "modified": at("2023-05-30"),
        },
        {
            "id": 2,
            "service_id": 1,
            "driver": 9,
            "status": 2,
            "modified": at("2023-05-30"),
        },
    ]
    stop_sources = {
        "route_stops": [{"id": 1, "stop_type_id": 1}],
        "ontime": [{"id": 1, "service_id": 1, "stop_id": 1}],
    }
    models = build_models(
        spark,
        {"assignments": counted},
        services=[service(1)],
        service_assignation=assignments,
        **stop_sources,
    )
    assert rows(models.service_stops, "driver_id") == [
        (driver,) for driver in drivers for _ in drivers
    ]


def test_features_avoid_join_explosion_for_service_with_many_assignments(spark):
    num_rows = 20_000
    models = build_models(
        spark,
        services=[service(1)],
        service_assignation=[
            {"id": id_, "service_id": 1, "driver": id_ % 2} for id_ in range(num_rows)
        ],
        route_stops=[{"id": 1, "stop_type_id": 1}],
        ontime=[
            {"id": id_, "service_id": 1, "stop_id": 1, "bypassed": id_ % 4 == 0}
            for id_ in range(num_rows)
        ],
        bookings=[PASS],
    )
    assert rows(
        models.features_route, "num_pickup_stops_booked_executed_from_ontime_per_route"
    ) == [(0.75,)]
    assert (
        rows(
            models.features_driver,
            "num_pickup_stops_booked_executed_from_ontime_per_driver",
        )
        == [(0.75,)] * 2
    )


def test_punctuality_depends_on_stop_type_and_country(spark):
    cases = [
        # country, stop type, arrival, departure, expected on-time flag; the scheduled departure is 08:00
        (73, 2, "08:04:59", None, 1),
        (73, 2, "08:05:00", None, 0),
        (73, 1, "07:50:00", "07:59:01", 1),
        (73, 1, "07:50:00", "07:59:00", 0),
        (73, 3, "07:50:00", "07:51:00", 1),
        (73, 1, None, "07:00:00", None),
        (41, 3, "08:09:00", None, 1),
        (9, 2, "11:00:00", None, 1),
        (9, 3, "08:00:00", None, None),
        (None, 2, "07:00:00", "07:00:00", 0),
    ]
    records = [
        (
            *case[:2],
            *(time and at(f"2023-06-01 {time}") for time in (*case[2:4], "08:00")),
            case[4],
        )
        for case in cases
    ]
    timestamp_ddl = ", ".join(
        f"{name} TIMESTAMP_NTZ"
        for name in ("arrivaltime", "departuretime", "stop_departure_hour")
    )
    events_df = create_small_dataframe(
        spark,
        records,
        f"country_id INT, stop_type_id INT, {timestamp_ddl}, verdict INT",
    )
    assert (
        with_punctuality(events_df, {73: 5, 41: 10})
        .filter("NOT is_stop_on_time <=> verdict")
        .collect()
        == []
    )


@pytest.mark.parametrize(
    ("by_country", "pairs"),
    [(False, [(41, 73), (73, 73)]), (True, [(41, None), (73, 73)])],
)
def test_continuity_joins_on_operator_and_optionally_country(spark, by_country, pairs):
    models = build_models(
        spark,
        {"countries": (73, 41), "continuity_by_country": by_country},
        sites=[SITE, SITE | {"id": 2, "country_id": 41}],
        routes=[ROUTE, ROUTE | {"id": 2, "primary_site": 2}],
        services=[service(1, "2023-11-15"), service(2, "2023-11-14", route_id=2)],
    )
    assert (
        rows(
            build_operator_features(models.duties, models.parameters),
            "country_id",
            "continuity_country_id",
        )
        == pairs
    )


@pytest.mark.parametrize("cities_per_pass", [1, 1000])
def test_nearest_city_breaks_ties_by_name(spark, cities_per_pass):
    bbox = {"west": 0.0, "east": 1.0, "north": 1.0, "south": -1.0}
    cities = [
        bbox | {"city": "Évora"},
        bbox | {"city": "Zeta", "north": 2.0},
        bbox | {"city": "Far", "west": 8.0, "east": 9.0},
    ]
    stops = [
        (1, 0.0, 0.5),
        (2, 0.0, None),
        (2, None, -1.0),
        (3, None, 0.5),
        (4, 91.0, 0.5),
        (None, 0.0, 0.5),
    ]
    stops = [
        {"id": 1, "route_id": route_id, "lat": lat, "lng": lng}
        for route_id, lat, lng in stops
    ]
    places_df = route_places(
        table(spark, "route_stops", stops),
        table(spark, "city_boxes", cities),
        cities_per_pass,
    )
    one_degree_m = pytest.approx(111_195.08)
    expected = [
        (1, "Zeta", 0.0),
        (2, "Zeta", one_degree_m),
        (3, None, None),
        (4, None, None),
    ]
    assert rows(places_df, "route_id", "nearest_city", "distance_m") == expected


def test_parameters_are_parsed_from_json_and_validated():
    settings = {
        "countries": [41],
        "start": "2023-01-01",
        "delay_limits": {"41": 7},
        "incidents": {"excluding": 12},
    }
    expected = {
        "countries": (41,),
        "start": at("2023-01-01"),
        "delay_limits": {41: 7},
        "incidents": IncidentCodes(excluding=12),
    }
    assert ModelParameters.from_json(settings) == ModelParameters(**expected)
    for invalid_settings in (
        {"country": 41},
        {"assignments": "first"},
        {"incident_match": "fuzzy"},
        {"look_back_days": 0},
    ):
        with pytest.raises(ConfigurationError):
            ModelParameters.from_json(invalid_settings)
