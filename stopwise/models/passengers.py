"""Passenger reservations and boardings per service and stop."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stopwise.functions.expressions import nullable_flag, literal, named_columns
from stopwise.models.incidents import get_excluded_service_ids
from stopwise.operators.coverage import with_interval_counts
from stopwise.operators.joins import (
    interval_join,
    skew_lookup_join,
    union_all,
    skew_left_join,
)
from stopwise.operators.ranking import with_row_numbers
from stopwise.parameters import ModelParameters

RESERVATION_COLUMNS = (
    "booking_id",
    "service_id",
    "route_id",
    "reservation_route_stop_id",
    "booking_status",
    "service_status",
    "boarding_id",
    "boarding_timestamp",
    "boarding_route_stop_id",
    "boarding_distance_to_stop",
)

IS_BOARDING_SQL = "NOT error"


def boarded_at_stop_sql(distance_column: str, parameters: ModelParameters) -> str:
    """Return a SQL predicate that checks whether a scan is within the maximum boarding distance of its stop."""
    return f"({distance_column} <= {literal(parameters.max_boarding_distance)})"


def listed_services(
    past_services_df: DataFrame, incidents_df: DataFrame, parameters: ModelParameters
) -> DataFrame:
    """Select past services for the passenger list, dropping those whose non-deleted incidents have the exact exclusion code."""
    eligible_df = past_services_df.join(
        get_excluded_service_ids(incidents_df, parameters).distinct(),
        "service_id",
        "left_anti",
    )
    return eligible_df.withColumnRenamed("status", "service_status")


def has_global_exclusion(incidents_df: DataFrame, parameters: ModelParameters) -> bool:
    """Return whether an exclusion incident with a null ``service_id`` should empty the entire passenger list."""
    null_id_exclusions_df = get_excluded_service_ids(incidents_df, parameters).filter(
        "service_id IS NULL"
    )
    return parameters.stray_exclusion_voids_list and not null_id_exclusions_df.isEmpty()


def reservations(
    services_df: DataFrame, bookings_df: DataFrame, scans_df: DataFrame
) -> DataFrame:
    """Return one row per service, valid booking and boarding, or one with null boarding columns if there is no boarding."""
    schedule_df = services_df.select(
        "service_id", "route_id", "timestamp", "service_status"
    )
    booking_intervals_df = bookings_df.selectExpr(
        "id AS booking_id",
        "route_id",
        "route_stop_id AS reservation_route_stop_id",
        "status AS booking_status",
        "start_timestamp",
        "end_timestamp",
    )
    boardings_df = scans_df.filter(IS_BOARDING_SQL).selectExpr(
        "booking_id",
        "service_id",
        "id AS boarding_id",
        "timestamp AS boarding_timestamp",
        "route_stop_id AS boarding_route_stop_id",
        "distance_route_stop AS boarding_distance_to_stop",
    )
    reservations_df = interval_join(
        schedule_df,
        booking_intervals_df,
        "route_id",
        "timestamp",
        "start_timestamp",
        "end_timestamp",
    )
    return skew_left_join(
        reservations_df, boardings_df, ["booking_id", "service_id"]
    ).selectExpr(*RESERVATION_COLUMNS)


def with_reservation_ids(reservations_df: DataFrame) -> DataFrame:
    """Build the passenger list by adding a gapless ``reservation_id``, with rows ordered by that ID."""
    return with_row_numbers(
        reservations_df, ["booking_id", "service_id", "boarding_id"], "reservation_id"
    )


def count_passengers_per_stop(
    services_df: DataFrame,
    bookings_df: DataFrame,
    scans_df: DataFrame,
    parameters: ModelParameters,
) -> DataFrame:
    """Compute the passenger list row count, boarding count and at-stop boarding rate per service and stop.

    The passenger list is never built, so the cost per route scales with the sum of its services and bookings rather than
    their product. A booking counts once per service in its validity period, plus once per repeat boarding of that service.

    Counts are null instead of 0. Reservations without a stop are counted under a null ``route_stop_id``.
    """
    schedule_df = services_df.select("service_id", "route_id", "timestamp")
    interval_columns = ("timestamp", "start_timestamp", "end_timestamp")
    service_stops_df = skew_lookup_join(
        schedule_df,
        bookings_df.select("route_id", "route_stop_id").distinct(),
        "route_id",
    )
    booking_counts_df = with_interval_counts(
        service_stops_df,
        bookings_df,
        ["route_id", "route_stop_id"],
        *interval_columns,
        "bookings",
    )
    boardings_df = (
        scans_df.filter(IS_BOARDING_SQL)
        .selectExpr(
            "booking_id",
            "service_id",
            "route_stop_id AS scan_stop",
            "distance_route_stop",
        )
        .join(
            bookings_df.selectExpr(
                "id AS booking_id", "route_id", "route_stop_id", *interval_columns[1:]
            ),
            "booking_id",
        )
        .join(schedule_df, ["service_id", "route_id"])
        .filter("timestamp BETWEEN start_timestamp AND end_timestamp")
        .selectExpr(
            "service_id",
            """stack(2,
                false, route_stop_id, booking_id, NULL,
                true, scan_stop, NULL, distance_route_stop) AS (is_boarding, route_stop_id, booking_id, distance)""",
        )
        .filter("NOT is_boarding OR route_stop_id IS NOT NULL")
    )
    return (
        union_all(
            [
                booking_counts_df.filter("bookings > 0").select(
                    "service_id", "route_stop_id", "bookings"
                ),
                boardings_df,
            ]
        )
        .groupBy("service_id", "route_stop_id")
        .agg(
            *named_columns(
                passengers_expected="sum(bookings) + count(booking_id) - count(DISTINCT booking_id)",
                passengers_boarded="nullifzero(count_if(is_boarding))",
                num_boardings_in_place=f"avg({nullable_flag(boarded_at_stop_sql('distance', parameters))})",
            )
        )
    )


def count_expected_per_service(stop_counts_df: DataFrame) -> DataFrame:
    """Sum expected passengers (passenger list rows) per service."""
    return stop_counts_df.groupBy("service_id").agg(
        *named_columns(passengers_expected="sum(passengers_expected)")
    )


def count_boarded_per_service(scans_df: DataFrame) -> DataFrame:
    """Count accepted ticket scans per service, with or without a booking."""
    return (
        scans_df.filter(IS_BOARDING_SQL)
        .groupBy("service_id")
        .agg(*named_columns(passengers_boarded="count(*)"))
    )
