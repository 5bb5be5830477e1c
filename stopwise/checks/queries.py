"""Data quality queries that run against the export in ``folder``."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stopwise.checks import integrity, reconciliation
from stopwise.models.graph import Models
from stopwise.operators.coercion import coerce_types
from stopwise.parameters import DEFAULT_PARAMETERS as DEFAULTS
from stopwise.parameters import DEFAULT_WINDOW, LoadWindow, ModelParameters
from stopwise.plans.incremental_load import load_changes
from stopwise.plans.model_build import store_model
from stopwise.sources.changes import CHANGE_FEED
from stopwise.sources.core_tables import SOURCE_TABLES
from stopwise.sources.warehouse import Warehouse, open_tables

POSITION_TYPES = {
    f"{event}{field}": "double"
    for event in ("arrival", "departure")
    for field in ("lat", "lng", "distance")
}


def check_ontime_monthly(
    spark: SparkSession,
    folder: str,
    parameters: ModelParameters = DEFAULTS,
    until: datetime = datetime(2023, 12, 31),
) -> DataFrame:
    """Compare monthly counts of raw and resolved stop events."""
    return reconciliation.reconcile_stop_events_by_month(
        Models(open_tables(spark, folder), parameters), until
    )


def check_services_monthly(
    spark: SparkSession,
    folder: str,
    parameters: ModelParameters = DEFAULTS,
    until: datetime = datetime(2023, 11, 30),
) -> DataFrame:
    """Compare monthly counts of valid and enriched services."""
    models = Models(open_tables(spark, folder), parameters)
    return reconciliation.reconcile_services_by_month(
        models, models.service_enriched, until
    )


def check_stored_models(
    spark: SparkSession,
    folder: str,
    parameters: ModelParameters = DEFAULTS,
    window: LoadWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Store two models, load changes into a copy of the export without rebuilding the models, and report staleness."""
    export = open_tables(spark, folder, verify=True)
    warehouse = Warehouse.temporary(spark)
    table_names = [spec.name for spec in SOURCE_TABLES]
    models = Models(export, parameters)
    stored_models = [
        store_model(warehouse, models, model)
        for model in reconciliation.RECONCILED_MODELS
    ]
    load_changes(
        warehouse.copy_from(export, table_names),
        export[CHANGE_FEED],
        window,
        table_names,
    )
    return reconciliation.reconcile_stored_models_by_month(
        Models(warehouse.sources(), parameters), *stored_models
    )


def check_ontime_nulls(
    spark: SparkSession,
    folder: str,
    parameters: ModelParameters = DEFAULTS,
    since: datetime = datetime(2023, 1, 1),
    until: datetime = datetime(2023, 11, 30),
) -> DataFrame:
    """Count stop events with a null planned or actual time, by month."""
    return reconciliation.count_missing_stop_times(
        Models(open_tables(spark, folder), parameters), since, until
    )


def check_valid_consumptions(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Count ticket scans on services that have a passenger list."""
    return reconciliation.count_scans_with_passenger_list(
        Models(open_tables(spark, folder), parameters)
    )


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each table has unique ids and no nulls in its required columns."""
    return integrity.key_report(open_tables(spark, folder))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphan rows for each foreign key. The models drop these rows or leave them unmatched."""
    return integrity.check_foreign_keys(open_tables(spark, folder))


def incident_match_audit(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Count the extra services each monitored incident code flags with substring matching versus exact matching."""
    incidents_df = open_tables(spark, folder)["traffic_control_incidents"]
    return reconciliation.count_incident_code_matches(
        incidents_df, parameters.incidents
    )


def coerce_ontime_positions(
    spark: SparkSession, folder: str, types: Mapping[str, str] = POSITION_TYPES
) -> DataFrame:
    """Cast stop event positions from strings to numbers and count the unparseable values in each row."""
    return coerce_types(
        open_tables(spark, folder, verify=True)["ontime"], types, count_as="bad_values"
    )
