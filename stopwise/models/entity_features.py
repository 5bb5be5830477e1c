"""Aggregate features for routes, route stops, operators and drivers.

The features are defined over the published tables, where a service with n assignments fans out to n rows and each of
its stop events to n * n rows. Here, each event or service is read once and weighted by that row count instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stopwise.functions.aggregates import ratio, weighted_mean
from stopwise.functions.expressions import flag, flag_unless, literal, named_columns
from stopwise.models.incidents import contains_code
from stopwise.models.stop_events import delay_limit_sql
from stopwise.operators.joins import skew_lookup_join
from stopwise.parameters import ModelParameters

# Maps each driver feature to the service-level feature it averages.
DRIVER_FEATURES = {
    "num_play_pressed_per_driver": "is_play_pressed",
    "num_play_10_mins_before_start_per_driver": "is_play_10_mins_before_start",
    "num_services_without_driver_incident_bad_behavior_per_driver": "has_no_incident_driver_bad_behavior",
    **{
        f"num_pickup_stops_{metric}_per_driver": f"num_pickup_stops_{metric}_per_service"
        for metric in (
            "booked_executed_from_ontime",
            "booked_executed_from_boardings",
            "with_boardings",
            "with_boardings_in_place",
        )
    },
    "num_services_started_on_time_per_driver": "did_service_start_on_time",
}


def build_route_features(
    stop_counts: DataFrame,
    endpoints: DataFrame,
    expected_passengers: DataFrame,
    parameters: ModelParameters,
) -> DataFrame:
    """Compute execution, punctuality, demand and occupancy per route and country, weighted by stop row and assignment.

    Despite their names, the two ``num_did_service`` columns hold the weighted fraction of services that were late.
    """
    fanout = "pow(assignment_rows, 3)"
    service_weight = f"stops * {fanout}"

    def late_flag(delay_column: str) -> str:
        return f"if({delay_column} IS NULL, NULL, {flag_unless(f'{delay_column} <= {delay_limit_sql(parameters.delay_limits)}')})"

    features = named_columns(
        num_pickup_stops_booked_executed_from_ontime_per_route=ratio(
            "reserved_halted", "reserved", fanout
        ),
        num_pickup_stops_booked_executed_from_boardings_per_route=ratio(
            "reserved_boarded_in_place", "reserved", fanout
        ),
        num_stops_on_time_per_route=ratio("on_time", "judged", fanout),
        num_pickup_stops_with_reservations_per_route=ratio(
            "pickups_reserved", "pickups", fanout
        ),
        num_pickup_stops_with_boardings_per_route=ratio(
            "pickups_boarded", "pickups", fanout
        ),
        num_pickup_stops_with_boardings_in_place_per_route=ratio(
            "pickups_boarded_in_place", "pickups", fanout
        ),
        route_expected_occupancy=weighted_mean(
            "try_divide(passengers_expected, pax)", service_weight
        ),
        num_did_service_start_on_time=weighted_mean(
            late_flag("start_delay_mins"), service_weight
        ),
        num_did_service_end_on_time=weighted_mean(
            late_flag("end_delay_mins"), service_weight
        ),
    )
    services = stop_counts.join(endpoints, "service_id", "left").join(
        expected_passengers, "service_id", "left"
    )
    return services.groupBy("route_id", "country_id").agg(*features)


def build_route_stop_features(stop_facts: DataFrame) -> DataFrame:
    """Compute reservation, execution, boarding and on-time rates per route stop and country."""
    fanout = "pow(assignment_rows, 2)"

    def reserved_execution_rate(executed_column: str) -> str:
        return ratio(
            f"is_stop_reserved * nvl({executed_column}, 0)", "is_stop_reserved", fanout
        )

    features = named_columns(
        num_stops_boardings_in_place_per_stop=weighted_mean(
            "num_boardings_in_place", fanout
        ),
        num_stops_with_reservations_executed_from_ontime_per_stop=reserved_execution_rate(
            "is_stop_executed_from_ontime"
        ),
        num_stops_with_reservations_executed_from_boardings_per_stop=reserved_execution_rate(
            "is_stop_executed_from_boardings"
        ),
        num_stops_on_time_per_stop=weighted_mean("is_stop_on_time", fanout),
        num_stops_with_reservations_per_stop=weighted_mean("is_stop_reserved", fanout),
        num_stops_with_boardings_per_stop=weighted_mean("has_stop_boardings", fanout),
    )
    return stop_facts.groupBy("route_stop_id", "country_id").agg(*features)


def build_operator_features(
    service_assignments: DataFrame, parameters: ModelParameters
) -> DataFrame:
    """Compute assignment compliance, incident and driver continuity features per operator and country.

    The operator is the service's own provider. Unless ``continuity_by_country`` is set, each row is repeated for every
    country in which its operator has a continuity rate; ``continuity_country_id`` identifies that country.
    """
    operator_services = service_assignments.withColumnRenamed(
        "provider", "operator_id"
    ).filter("operator_id IS NOT NULL")

    def incident_free_rate(code: int) -> str:
        return f"avg({flag_unless(contains_code(code, parameters))})"

    incidents = parameters.incidents
    features = {
        "num_services_vehicle_assigned_per_operator": "avg(is_vehicle_assigned)",
        "num_services_driver_assigned_per_operator": "avg(is_driver_assigned)",
        "num_services_assignation_not_modified_1_hour_before_start": (
            "avg(is_assignation_not_modified_1_hour_before_start)"
        ),
        "num_services_without_incident_service_not_performed": incident_free_rate(
            incidents.service_not_performed
        ),
        "num_services_without_incident_bus_broke_down_per_operator": incident_free_rate(
            incidents.bus_broke_down
        ),
        "num_services_without_incident_no_play_unresponsive": incident_free_rate(
            incidents.no_play_unresponsive
        ),
        "num_services_without_incident_vehicle_in_bad_condition": incident_free_rate(
            incidents.vehicle_in_bad_condition
        ),
    }
    operator_metrics = operator_services.groupBy("operator_id", "country_id").agg(
        *named_columns(**features)
    )
    continuity = _compute_driver_continuity(operator_services, parameters)
    if parameters.continuity_by_country:
        joined = operator_metrics.join(
            continuity, ["operator_id", "country_id"], "left"
        )
    else:
        joined = operator_metrics.join(
            continuity.drop("country_id"), "operator_id", "left"
        )
    return joined.selectExpr(
        "operator_id",
        "country_id",
        "continuity_country_id",
        *features,
        "continuous_routes AS num_routes_driver_assignation_continuous_per_operator",
    )


def build_driver_features(
    service_assignments: DataFrame, stop_features: DataFrame
) -> DataFrame:
    """Compute app usage, complaints, stop execution and on-time starts per driver, country and assigned operator."""
    means = {
        name: weighted_mean(feature, "assignment_rows")
        for name, feature in DRIVER_FEATURES.items()
    }
    return (
        skew_lookup_join(
            service_assignments.filter("assigned_driver IS NOT NULL"),
            stop_features,
            "service_id",
            "left",
        )
        .groupBy(
            *named_columns(
                driver_id="assigned_driver",
                country_id="country_id",
                operator_id="assigned_operator",
            )
        )
        .agg(*named_columns(**means))
    )


def _compute_driver_continuity(
    operator_services: DataFrame, parameters: ModelParameters
) -> DataFrame:
    """Compute the fraction of recent routes with at most ``max_drivers_per_route`` drivers, by operator and country."""
    start_date = (
        f"add_months({literal(parameters.now.date())}, -{parameters.continuity_months})"
    )
    return (
        operator_services.filter(
            f"departure_timestamp >= CAST({start_date} AS TIMESTAMP_NTZ)"
        )
        .groupBy("operator_id", "country_id", "route_id")
        .agg(
            *named_columns(
                continuous=flag(
                    f"count(DISTINCT assigned_driver) <= {parameters.max_drivers_per_route}"
                )
            )
        )
        .groupBy("operator_id", "country_id")
        .agg(*named_columns(continuous_routes="avg(continuous)"))
        .select("*", *named_columns(continuity_country_id="country_id"))
    )
