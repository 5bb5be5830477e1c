"""Punctuality and schedule adherence reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stopwise.functions.expressions import named_columns
from stopwise.functions.times import at_time_of_day, add_seconds, whole_seconds
from stopwise.models.stop_events import (
    IS_TRACK_MODE_SQL,
    resolve_stop_events,
    with_punctuality,
)
from stopwise.operators.joins import skew_lookup_join, union_all
from stopwise.sources.codes import ROUTE_MODE, TRACK_MODE

# Route stop timestamps carry the date of their last edit, so a longer gap is not a valid timetable offset.
MAX_ROUTE_DURATION = "INTERVAL 24 HOURS"

# Accuracy for approx_percentile: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def punctuality_by_country(
    ontime: DataFrame,
    services: DataFrame,
    stop_lookup: DataFrame,
    delay_limits: Mapping[int, int],
) -> DataFrame:
    """Count distinct on-time, failed and unknown stop events per country and stop type."""
    event_columns = (
        "id",
        "service_id",
        "mode",
        "stop_id",
        "arrivaltime",
        "departuretime",
        "stop_departure_hour",
    )
    events = ontime.select(*event_columns, "stop_arrival_hour").distinct()
    resolved = resolve_stop_events(
        events,
        services.select("service_id", "country_id", "departure_timestamp"),
        stop_lookup,
    )
    return (
        with_punctuality(resolved, delay_limits)
        .groupBy("country_id", "stop_type_id", "delay_limit")
        .agg(
            *named_columns(
                event_count="count(*)",
                on_time_count="count_if(is_stop_on_time = 1)",
                failed_count="count_if(is_stop_on_time = 0)",
                unknown_count="count_if(is_stop_on_time IS NULL)",
            )
        )
    )


def reconstruct_departures(
    ontime: DataFrame,
    services: DataFrame,
    route_stops: DataFrame,
    track_stops: DataFrame,
) -> DataFrame:
    """Estimate each distinct stop event's departure from its timetable, and use it to impute missing planned departures.

    Track stops store their offset from the start. Route stop offsets are measured from the earliest stop that the
    service passed. A recorded time of day uses the estimate's date, so stops after midnight fall on the next day.
    """
    timetables = union_all(
        [
            route_stops.selectExpr(
                f"'{ROUTE_MODE}' AS mode", "id AS stop_id", "end_timestamp"
            ),
            track_stops.selectExpr(
                f"'{TRACK_MODE}' AS mode", "id AS stop_id", "seconds_until_departure"
            ),
        ]
    )
    events = ontime.select("id", "service_id", "mode", "stop_id", "stop_departure_hour")
    stops_by_service = (
        events.join(timetables, ["mode", "stop_id"])
        .filter("end_timestamp IS NOT NULL")
        .groupBy("service_id")
    )
    start_times = services.selectExpr("id AS service_id", "departure_timestamp").join(
        stops_by_service.agg(*named_columns(first_stop="min(end_timestamp)")),
        "service_id",
        "left",
    )
    offset_sql = "(end_timestamp - first_stop)"
    route_time_sql = f"if({offset_sql} <= {MAX_ROUTE_DURATION}, departure_timestamp + {offset_sql}, NULL)"
    recorded_time_sql = at_time_of_day("estimated_departure", "stop_departure_hour")
    track_time_sql = add_seconds("departure_timestamp", "seconds_until_departure")
    return (
        skew_lookup_join(
            events.distinct().join(timetables, ["mode", "stop_id"], "left"),
            start_times,
            "service_id",
        )
        .select(
            "*",
            *named_columns(
                estimated_departure=f"if({IS_TRACK_MODE_SQL}, {track_time_sql}, {route_time_sql})"
            ),
        )
        .select(
            "id",
            "service_id",
            "estimated_departure",
            *named_columns(
                planned_departure=f"nvl({recorded_time_sql}, estimated_departure)",
                is_reconstructed="stop_departure_hour IS NULL AND estimated_departure IS NOT NULL",
            ),
        )
    )


def delay_quantiles(ontime: DataFrame, services: DataFrame) -> DataFrame:
    """Summarize stop delays in seconds per route: exact count, min and max, and quartiles from a mergeable sketch."""
    delay_sql = whole_seconds(
        at_time_of_day("departure_timestamp", "stop_departure_hour"), "arrivaltime"
    )
    return (
        ontime.join(
            services.selectExpr("id AS service_id", "route_id", "departure_timestamp"),
            "service_id",
        )
        .select("route_id", *named_columns(delay=delay_sql))
        .filter("delay IS NOT NULL")
        .groupBy("route_id")
        .agg(
            *named_columns(
                event_count="count(*)", minimum="min(delay)", maximum="max(delay)"
            ),
            *named_columns(
                quartiles=f"approx_percentile(delay, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY})"
            ),
        )
        .select(
            "route_id",
            "event_count",
            "minimum",
            *named_columns(q1="quartiles[0]", median="quartiles[1]", q3="quartiles[2]"),
            "maximum",
        )
    )
