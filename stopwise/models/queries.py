"""Model queries over the export in ``folder``. The ten published models are written to storage and read back."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stopwise.ingest.queries import EXPORTED_TARGETS
from stopwise.models.assignments import summarise_assignments
from stopwise.models.entity_features import build_operator_features
from stopwise.models.graph import SERVICE_KEY, Models
from stopwise.models.history import HISTORY_FEATURES
from stopwise.models.service_features import CONDUCT_FLAGS
from stopwise.models.services import VALID_SERVICE_COLUMNS
from stopwise.parameters import DEFAULT_PARAMETERS as DEFAULTS
from stopwise.parameters import DEFAULT_WINDOW, LoadWindow, ModelParameters
from stopwise.plans import model_build, stop_refresh
from stopwise.sources.changes import CHANGE_FEED
from stopwise.sources.warehouse import Warehouse, open_tables

ALL_COUNTRIES_PARAMETERS = replace(DEFAULTS, countries=tuple(DEFAULTS.delay_limits))


def build_models(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Write all ten models in dependency order and return row and entity counts for each."""
    warehouse = Warehouse.temporary(spark)
    model_build.build_models(
        warehouse, open_tables(spark, folder, verify=True), parameters
    )
    return model_build.describe_models(warehouse)


def valid_services(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Return the past services selected for analysis, one row per assignment."""
    return _load_models(spark, folder, parameters).valid_services.selectExpr(
        *VALID_SERVICE_COLUMNS
    )


def service_incident_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the codes and messages of each service's non-deleted incidents as sorted comma-separated lists."""
    return _load_models(spark, folder, DEFAULTS).incident_lists


def service_single_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each service's latest assignment and latest accepted assignment, for deduplicating services."""
    source_tables = open_tables(spark, folder)
    return summarise_assignments(
        source_tables["services"], source_tables["service_assignation"]
    )


def route_nearest_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's centroid, nearest city and distance to that city."""
    return _load_models(spark, folder, DEFAULTS).route_places


def passenger_list(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Expand bookings into numbered reservations for the services in their validity period, joined to boardings."""
    return _build_and_store_model(spark, folder, parameters, "passenger_list")


def service_enriched(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Enrich valid services with assignment, country, incidents, passenger counts, nearest city and holiday."""
    return _build_and_store_model(spark, folder, parameters, "service_enriched")


def ontime_resolved(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Return the stop events of valid services with their route stops and scheduled timestamps."""
    return _build_and_store_model(spark, folder, parameters, "ontime_resolved")


def stop_passenger_counts(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Return expected and boarded passenger counts and the at-stop boarding rate per service and stop."""
    models = _load_models(spark, folder, parameters)
    return models.passenger_counts_of(models.listed_services).filter(
        "route_stop_id IS NOT NULL"
    )


def service_stops(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Return delay, punctuality, reservation and boarding metrics for every stop event."""
    return _build_and_store_model(spark, folder, parameters, "service_stops")


def refresh_service_stops(
    spark: SparkSession,
    folder: str,
    parameters: ModelParameters = DEFAULTS,
    window: LoadWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Write the stop facts, run the incremental load, and refresh the facts for the affected services."""
    source_tables = open_tables(spark, folder, verify=True)
    warehouse = Warehouse.temporary(spark).copy_from(source_tables, EXPORTED_TARGETS)
    stop_refresh.refresh_service_stops(warehouse, parameters)
    stop_refresh.load_and_refresh(
        warehouse, source_tables[CHANGE_FEED], window, parameters
    )
    return model_build.model_table(warehouse, "service_stops").read()


def service_endpoints(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Return each service's scheduled and actual start and end times, with the corresponding delays."""
    return _load_models(spark, folder, parameters).endpoints


def service_conduct_flags(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Return each valid service's flags for app usage, late reassignment, missing resources and incident types."""
    return _load_models(spark, folder, parameters).conduct.selectExpr(
        *SERVICE_KEY, *CONDUCT_FLAGS
    )


def service_stop_features(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Return the on-time, reservation, execution and boarding rates of each service's stops."""
    return _load_models(spark, folder, parameters).stop_features


def service_history_features(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Return driver and route history features for each valid service, based on prior days."""
    return _load_models(spark, folder, parameters).service_features(
        [*SERVICE_KEY, *HISTORY_FEATURES]
    )


def features_service(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Build the feature table for past services: conduct, stop performance, calendar and history."""
    return _build_and_store_model(spark, folder, parameters, "features_service")


def features_service_counted_once(spark: SparkSession, folder: str) -> DataFrame:
    """Build service features with one row per service, using its accepted assignment and exact incident code matching."""
    return features_service(
        spark, folder, replace(DEFAULTS, assignments="accepted", incident_match="exact")
    )


def features_route(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Build the route feature table: execution, punctuality, demand and occupancy."""
    return _build_and_store_model(spark, folder, parameters, "features_route")


def features_route_stop(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Build the route stop feature table: execution, punctuality, reservations and boardings."""
    return _build_and_store_model(spark, folder, parameters, "features_route_stop")


def features_operator(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Build the operator feature table: assignment compliance, incidents and driver continuity."""
    return _build_and_store_model(spark, folder, parameters, "features_operator")


def features_operator_multi_country(
    spark: SparkSession,
    folder: str,
    parameters: ModelParameters = ALL_COUNTRIES_PARAMETERS,
) -> DataFrame:
    """Build multi-country operator features, repeating each row per country where the operator has a continuity metric."""
    return build_operator_features(
        _load_models(spark, folder, parameters).duties, parameters
    )


def features_driver(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Build the driver feature table: app usage, complaints, stop execution and on-time starts."""
    return _build_and_store_model(spark, folder, parameters, "features_driver")


def features_future_service(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Build the feature table for upcoming services: calendar, driver history and route history."""
    return _build_and_store_model(spark, folder, parameters, "features_future_service")


def _load_models(
    spark: SparkSession, folder: str, parameters: ModelParameters
) -> Models:
    return Models(open_tables(spark, folder), parameters)


def _build_and_store_model(
    spark: SparkSession, folder: str, parameters: ModelParameters, model: str
) -> DataFrame:
    return model_build.store_model(
        Warehouse.temporary(spark), _load_models(spark, folder, parameters), model
    )
