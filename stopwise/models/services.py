"""Filter and enrich services for analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from stopwise.functions.expressions import literal, named_columns, is_in, quoted
from stopwise.models.incidents import contains_code
from stopwise.operators.joins import skew_lookup_join, skew_left_join
from stopwise.parameters import ModelParameters
from stopwise.sources.core_tables import SERVICE_DATE, SERVICES

VALID_SERVICE_COLUMNS = (
    "service_id",
    "assignation_id",
    "route_id",
    "track_id",
    "country_id",
    "provider",
    "status",
    "error_type",
    "timestamp",
    "departure_timestamp",
    "assigned_driver",
    "assigned_vehicle",
    "assigned_operator",
    "assignation_modified",
)

_ENRICHMENT_COLUMNS = (
    "assignation_id",
    "assigned_driver",
    "assigned_vehicle",
    "assigned_operator",
    "route_circular",
    "country_id",
    "country_name",
    "assignation_modified",
    "traffic_control_incident_code",
    "incident_message",
    "passengers_expected",
    "passengers_boarded",
    "service_approx_lat",
    "service_approx_lng",
    "nearest_city",
    "holiday_description",
)


def with_country(
    services_df: DataFrame, routes_df: DataFrame, sites_df: DataFrame
) -> DataFrame:
    """Inner join services to their route and primary site to add the country, renaming ``id`` to ``service_id``."""
    country_lookup_df = sites_df.selectExpr(
        "id AS primary_site", "country_id", "country_name"
    )
    route_lookup_df = routes_df.selectExpr(
        "id AS route_id", "primary_site", "circular AS route_circular"
    )
    renamed_services_df = services_df.withColumnRenamed("id", "service_id")
    return (
        renamed_services_df.join(route_lookup_df, "route_id")
        .join(country_lookup_df, "primary_site")
        .drop("primary_site")
    )


def filter_by_period(
    services_df: DataFrame, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Filter services to an inclusive time range, with partition pruning if the table is partitioned by date."""
    for comparison, bound in ((">=", since), ("<=", until)):
        if bound is not None:
            services_df = services_df.filter(f"timestamp {comparison} {literal(bound)}")
            if SERVICE_DATE in services_df.columns:
                services_df = services_df.filter(
                    f"{SERVICE_DATE} {comparison} {literal(bound.date())}"
                )
    return services_df


def filter_in_scope(
    services_df: DataFrame, statuses: Sequence[int], parameters: ModelParameters
) -> DataFrame:
    """Filter the output of ``with_country`` by status, configured countries and start time, excluding circular routes."""
    scope_predicate = f"{is_in('status', statuses)} AND {is_in('country_id', parameters.countries)} AND NOT route_circular"
    return filter_by_period(services_df, since=parameters.start).filter(scope_predicate)


def drop_excluded_services(
    past_services_df: DataFrame,
    incident_lists_df: DataFrame,
    parameters: ModelParameters,
) -> DataFrame:
    """Join services to their incident lists and drop those matching the exclusion code."""
    with_incidents_df = past_services_df.join(incident_lists_df, "service_id", "left")
    return with_incidents_df.filter(
        f"NOT {contains_code(parameters.incidents.excluding, parameters)}"
    )


def with_assignments(services_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Return one row per service and assignment. Unassigned services get one row with null assignment columns."""
    return skew_left_join(services_df, assignments_df, "service_id")


def with_assignment_count(
    services_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Add ``assignment_rows``, each service's row count after ``with_assignments``, and its first assignment ID.

    Published tables repeat a service's facts once per assignment. Aggregations use this count as a weight instead to
    avoid the join fan-out.
    """
    assignment_counts_df = assignments_df.groupBy("service_id").agg(
        *named_columns(
            assignment_rows="count(*)", first_assignation_id="min(assignation_id)"
        )
    )
    return services_df.join(assignment_counts_df, "service_id", "left").fillna(
        1, "assignment_rows"
    )


def deduplicate_services(duties_df: DataFrame) -> DataFrame:
    """Return one row per service, with its service-level columns and ``assignment_rows``."""
    service_columns = (
        "service_id",
        "route_id",
        "track_id",
        "country_id",
        "pax",
        "timestamp",
        "departure_timestamp",
    )
    deduplicated_df = duties_df.filter("assignation_id <=> first_assignation_id")
    return deduplicated_df.selectExpr(
        *service_columns, "status AS service_status", "assignment_rows"
    )


def repeat_per_assignment(df: DataFrame) -> DataFrame:
    """Repeat each row ``assignment_rows`` times."""
    return df.selectExpr("*", "explode(sequence(1, assignment_rows)) AS _copy").drop(
        "_copy"
    )


def enrich_services(
    services_df: DataFrame, expected_counts_df: DataFrame, boarded_counts_df: DataFrame
) -> DataFrame:
    """Add passenger counts to valid services that already have location and holiday columns. Counts are null instead of 0."""
    enriched_df = skew_lookup_join(
        skew_lookup_join(services_df, expected_counts_df, "service_id", "left"),
        boarded_counts_df,
        "service_id",
        "left",
    )
    return enriched_df.withColumnRenamed("service_id", "id").selectExpr(
        *map(quoted, SERVICES.columns), *_ENRICHMENT_COLUMNS
    )
