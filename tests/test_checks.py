"""Tests for the data quality checks and the timetable report, using handcrafted invalid records."""

from __future__ import annotations

from stopwise.checks.integrity import FOREIGN_KEYS, check_foreign_keys, key_report
from stopwise.checks.reconciliation import count_incident_code_matches
from stopwise.parameters import IncidentCodes
from stopwise.reports.fleet import monthly_resources
from stopwise.reports.punctuality import reconstruct_departures
from stopwise.sources.core_tables import BOOKINGS, SITES
from tests.builders import SITE, at, service, sources, table
from tests.compare import rows


def test_key_report_counts_duplicate_conflicting_and_null_keys(spark):
    # The two rows of site 2 hold the same values, but in different columns.
    sites = [
        SITE,
        SITE,
        SITE,
        {"id": 2, "site_type": 1},
        {"id": 2, "site_status": 1},
        {"name": "A"},
        {"name": "B"},
    ]
    report = key_report(sources(spark, sites=sites), [SITES, BOOKINGS])
    assert rows(report) == [
        ("bookings", 0, 0, 0, 0, 0, 0, True),
        ("sites", 7, 2, 2, 3, 1, 4, False),
    ]


def test_stop_missing_in_both_modes_counts_as_one_orphan_key(spark):
    stops = [
        ("track", 1),
        ("Track", 1),
        ("track", 2),
        (None, 2),
        ("track", 9),
        ("route", 9),
        ("route", None),
    ]
    tables = {"route_stops": [{"id": 1}], "track_stops": [{"id": 1}, {"id": 2}]}
    events = [{"id": 1, "mode": mode, "stop_id": stop_id} for mode, stop_id in stops]
    report = check_foreign_keys(
        sources(spark, ontime=events, **tables),
        [key for key in FOREIGN_KEYS if key.other_parent],
    )
    assert rows(report, "row_count", "null_rows", "orphan_rows", "orphan_keys") == [
        (7, 1, 3, 2)
    ]


def test_incident_audit_lists_other_codes_in_numeric_order(spark):
    records = [(1, 2), (1, 120), (2, 20), (2, 20), (None, 22), (3, None)]
    incidents = [
        {"id": 1, "service_id": id_, "traffic_control_incident_code": code}
        for id_, code in records
    ]
    audit = rows(
        count_incident_code_matches(
            table(spark, "traffic_control_incidents", incidents), IncidentCodes()
        )
    )
    assert audit == [
        (2, 1, 2, 1, "20,120"),
        *((code, 0, 0, 0, "") for code in (3, 4, 5, 6, 7, 11)),
    ]


def test_reconstructs_departures_across_midnight_up_to_24_hours(spark):
    times = [
        "2023-01-01 10:00",
        "2023-01-01 11:00",
        "2023-01-02 10:00",
        "2023-01-02 10:00:00.001",
    ]
    events = [
        {"id": stop_id, "service_id": 1, "mode": "route", "stop_id": stop_id}
        for stop_id in range(4)
    ]
    events += [
        events[1] | {"id": 4, "stop_departure_hour": 600},
        events[1] | {"id": 5, "mode": "Route"},
        events[0],
    ]
    tables = sources(
        spark,
        ontime=events,
        services=[service(1, departure_timestamp=at("2023-06-01 23:30"))],
        route_stops=[
            {"id": stop_id, "end_timestamp": at(time)}
            for stop_id, time in enumerate(times)
        ],
    )
    actual = reconstruct_departures(
        *(tables[name] for name in ("ontime", "services", "route_stops", "track_stops"))
    )
    assert rows(actual, "id", "planned_departure", "is_reconstructed") == [
        (0, at("2023-06-01 23:30"), True),
        (1, at("2023-06-02 00:30"), True),
        (2, at("2023-06-02 23:30"), True),
        (3, None, False),
        (4, at("2023-06-02 00:10"), False),
        (5, None, False),
    ]


def test_fleet_approximate_distinct_counts_handle_high_cardinality_and_nulls(spark):
    assignments = spark.range(200_000).selectExpr(
        "1L AS service_id", "id % 70000 AS driver", "bigint(NULL) AS vehicle"
    )
    [(*_, assignment_count, driver_count, vehicle_count, route_count)] = rows(
        monthly_resources(table(spark, "services", [service(1)]), assignments)
    )
    assert (assignment_count, vehicle_count, route_count) == (200_000, 0, 1)
    assert abs(driver_count - 70_000) < 0.03 * 70_000
