"""Stop events: actual and scheduled times at each stop, and on-time performance."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stopwise.functions.expressions import (
    flag,
    nullable_flag,
    flag_unless,
    named_columns,
    is_in,
    translate,
)
from stopwise.functions.times import clock_minutes, at_time_of_day, whole_minutes
from stopwise.models.services import repeat_per_assignment
from stopwise.operators.joins import skew_lookup_join, union_all
from stopwise.operators.ranking import sort_by_range
from stopwise.parameters import ModelParameters
from stopwise.sources.codes import DESTINATION, ORIGIN, PICKUP, TRACK_MODE

RESOLVED_COLUMNS = (
    "id",
    "service_id",
    "route_id",
    "mode",
    "route_stop_id",
    "track_stop_id",
    "stop_type_id",
    "arrivaltime",
    "departuretime",
    "status",
    "bypassed",
    "arrivallat",
    "arrivallng",
    "arrivaldistance",
    "departurelat",
    "departurelng",
    "departuredistance",
    "stop_arrival_hour",
    "stop_departure_hour",
    "created_at",
    "updated_at",
)

SERVICE_STOP_COLUMNS = (
    "ontime_id",
    "route_stop_id",
    "stop_type_id",
    "service_id",
    "track_id",
    "route_id",
    "country_id",
    "driver_id",
    "mode",
    "arrival_time_actual",
    "arrival_time_expected",
    "departure_time_actual",
    "departure_time_expected",
    "mins_delay",
    "mins_to_departure",
    "is_stop_executed_from_ontime",
    "is_pickup_stop",
    "passengers_expected",
    "passengers_boarded",
    "num_boardings_in_place",
    "is_stop_on_time",
    "is_stop_reserved",
    "has_stop_boardings",
    "is_stop_executed_from_boardings",
)

# Maps stop fact columns to their source columns in the resolved events.
_FACT_COLUMN_MAPPING = {
    "ontime_id": "id",
    "arrival_time_actual": "arrivaltime",
    "arrival_time_expected": "stop_arrival_hour",
    "departure_time_actual": "departuretime",
    "departure_time_expected": "stop_departure_hour",
}

IS_TRACK_MODE_SQL = f"mode = '{TRACK_MODE}'"
_IS_PICKUP_SQL = is_in("stop_type_id", [ORIGIN, PICKUP])


def stop_directory(route_stops: DataFrame, track_stops: DataFrame) -> DataFrame:
    """Combine route stops and track stops into one lookup by stop id, so that events need one join instead of two."""
    all_stops = union_all(
        [
            route_stops.selectExpr(
                "id AS stop_id",
                "stop_type_id AS route_type",
                "end_timestamp AS timetable_departure",
            ),
            track_stops.selectExpr(
                "id AS stop_id",
                "id AS track_stop_id",
                "stop_id AS track_route_stop",
                "stop_type_id AS track_type",
            ),
        ]
    )
    return all_stops.groupBy("stop_id").agg(
        *named_columns(**{name: f"max({name})" for name in all_stops.columns[1:]})
    )


def resolve_stop_events(
    ontime: DataFrame, services: DataFrame, stop_lookup: DataFrame
) -> DataFrame:
    """Return the given services' origin, pick-up and destination events with their route stop and scheduled times.

    ``services`` must have one row per ``service_id`` with its ``departure_timestamp``; its other columns pass through.
    Scheduled times use the date of that departure, even for stops after midnight.
    """
    scheduled_times = {
        name: at_time_of_day("departure_timestamp", name)
        for name in ("stop_arrival_hour", "stop_departure_hour")
    }
    return (
        skew_lookup_join(ontime.join(services, "service_id"), stop_lookup, "stop_id")
        .selectExpr(
            f"* EXCEPT ({', '.join(scheduled_times)}, route_type, track_type, track_route_stop)",
            f"if({IS_TRACK_MODE_SQL}, track_route_stop, stop_id) AS route_stop_id",
            f"if({IS_TRACK_MODE_SQL}, track_type, route_type) AS stop_type_id",
            *(
                f"{expression} AS {name}"
                for name, expression in scheduled_times.items()
            ),
        )
        .filter(
            f"route_stop_id IS NOT NULL AND {is_in('stop_type_id', [ORIGIN, PICKUP, DESTINATION])}"
        )
        .select("*", *named_columns(**_FACT_COLUMN_MAPPING))
    )


def expand_and_sort_events(events: DataFrame) -> DataFrame:
    """Prepare resolved events for output: one row per event and assignment, sorted by service and route timetable."""
    projected = events.selectExpr(
        *RESOLVED_COLUMNS, "assignment_rows", "timetable_departure"
    )
    sorted_events = sort_by_range(
        projected, ["service_id", "timetable_departure", "id"]
    )
    return repeat_per_assignment(sorted_events).selectExpr(*RESOLVED_COLUMNS)


def delay_limit_sql(delay_limits: Mapping[int, int]) -> str:
    """Return SQL for the delay limit of a row's country, which is null if the country has no limit."""
    return translate("country_id", delay_limits, "INT")


def with_punctuality(events: DataFrame, delay_limits: Mapping[int, int]) -> DataFrame:
    """Add delay metrics and an on-time flag to resolved events, using each country's delay limit.

    The delay is the actual arrival minus the scheduled departure. A stop is not on time if its delay reaches the limit.
    Neither is a pick-up with an early departure, because riders may have been left behind. The flag is null for a
    destination whose country has no limit.
    """
    with_delays = events.select(
        "*",
        *named_columns(
            delay_limit=delay_limit_sql(delay_limits),
            mins_delay=whole_minutes("stop_departure_hour", "arrivaltime"),
            mins_to_departure=f"nvl({whole_minutes('stop_departure_hour', 'departuretime')}, 0)",
        ),
    )
    pickup_on_time_sql = flag_unless(
        "mins_delay >= delay_limit OR mins_to_departure < 0"
    )
    on_time_sql = f"if({_IS_PICKUP_SQL} AND mins_delay IS NOT NULL, {pickup_on_time_sql}, {nullable_flag('mins_delay < delay_limit')})"
    return with_delays.select("*", *named_columns(is_stop_on_time=on_time_sql))


def stop_facts(
    events: DataFrame, stop_counts: DataFrame, parameters: ModelParameters
) -> DataFrame:
    """Build one fact row per resolved event, with punctuality, reservation and boarding metrics."""
    return (
        with_punctuality(events, parameters.delay_limits)
        .join(stop_counts, ["service_id", "route_stop_id"], "left")
        .select(
            "*",
            *named_columns(
                is_stop_executed_from_ontime=nullable_flag("NOT bypassed"),
                is_pickup_stop=flag(_IS_PICKUP_SQL),
                is_stop_reserved=flag("passengers_expected > 0"),
                has_stop_boardings=flag("passengers_boarded > 0"),
                is_stop_executed_from_boardings=nullable_flag(
                    "num_boardings_in_place > 0"
                ),
            ),
        )
    )


def expand_per_assignment(facts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Prepare stop facts for output: a service with n assignments gets n copies of each event per assignment."""
    drivers = assignments.selectExpr("service_id", "assigned_driver AS driver_id")
    return repeat_per_assignment(facts.join(drivers, "service_id")).selectExpr(
        *SERVICE_STOP_COLUMNS
    )


def endpoints(events: DataFrame) -> DataFrame:
    """Return each service's scheduled and actual times and delays at its first origin and last destination.

    If a service has only one of the two stop types, both its start and its end come from that type.
    """
    start_columns = ("departure_time_expected", "departure_time_actual")
    end_columns = ("arrival_time_expected", "arrival_time_actual")
    return (
        events.filter(is_in("stop_type_id", [ORIGIN, DESTINATION]))
        .groupBy("service_id")
        .agg(
            *named_columns(
                opening=f"min(struct(stop_type_id, ontime_id, {', '.join(start_columns)}))"
            ),
            *named_columns(
                closing=f"max(struct(stop_type_id, ontime_id, {', '.join(end_columns)}))"
            ),
        )
        .select("service_id", "opening.*", "closing.*")
        .select(
            "service_id",
            *named_columns(
                **{f"service_{name}": name for name in start_columns + end_columns}
            ),
            *named_columns(
                start_delay_mins=clock_minutes(*start_columns),
                end_delay_mins=clock_minutes(*end_columns),
            ),
        )
    )
