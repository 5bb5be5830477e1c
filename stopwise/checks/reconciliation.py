"""Row count reconciliation between the raw tables and the models."""

from __future__ import annotations

from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame

from stopwise.functions.expressions import literal, named_columns, is_in
from stopwise.functions.times import year_month
from stopwise.models.graph import Models
from stopwise.models.incidents import (
    INCIDENT_CODE_COLUMN,
    get_excluded_service_ids,
    live,
)
from stopwise.models.services import filter_by_period
from stopwise.operators.joins import union_all
from stopwise.parameters import IncidentCodes
from stopwise.sources.core_tables import SERVICES

STOP_TIME_COLUMNS = (
    "stop_arrival_hour",
    "stop_departure_hour",
    "arrivaltime",
    "departuretime",
)
RECONCILED_MODELS = ("service_enriched", "ontime_resolved")


def reconcile_stop_events_by_month(models: Models, until: datetime) -> DataFrame:
    """Compare monthly counts of raw stop events for valid services with row counts in ``ontime_resolved``.

    Unresolved stops decrease the difference, and services with multiple assignments increase it.
    """
    event_counts_df = (
        models.sources["ontime"]
        .groupBy("service_id")
        .agg(*named_columns(rows="count(*)"))
    )
    raw_df = models.weighted_services.join(event_counts_df, "service_id")
    return _compare_by_month(
        raw_df,
        models.resolved_events.withColumnRenamed("assignment_rows", "rows"),
        until,
    )


def reconcile_services_by_month(
    models: Models, service_enriched_df: DataFrame, until: datetime
) -> DataFrame:
    """Compare monthly counts of valid services with ``service_enriched``, which has one row per assignment."""
    raw_df, model_df = (
        df.selectExpr("timestamp", "1 AS rows")
        for df in (models.analysed_services, service_enriched_df)
    )
    return _compare_by_month(raw_df, model_df, until)


def reconcile_stored_models_by_month(
    models: Models, service_enriched_df: DataFrame, ontime_resolved_df: DataFrame
) -> DataFrame:
    """Compare stored, raw and expected (after a rebuild) row counts for each model and month.

    Only currently valid services are counted. Stored services are validated against their stored values, and stored
    events against the current state of their service. ``is_stale`` is true where a rebuild would change the count.
    """
    stored_sources = models.sources.replacing(
        services=service_enriched_df.select(*SERVICES.columns)
    )
    valid_services_df = models.weighted_services

    def count_events_per_valid_service(events_df: DataFrame) -> DataFrame:
        return valid_services_df.join(
            events_df.groupBy("service_id").count(), "service_id"
        )

    count_specs = [
        ("service_enriched", "raw", valid_services_df, "1"),
        (
            "service_enriched",
            "stored",
            Models(stored_sources, models.parameters).analysed_services,
            "1",
        ),
        ("service_enriched", "expected", valid_services_df, "assignment_rows"),
        (
            "ontime_resolved",
            "raw",
            count_events_per_valid_service(models.sources["ontime"]),
            "count",
        ),
        (
            "ontime_resolved",
            "stored",
            count_events_per_valid_service(ontime_resolved_df),
            "count",
        ),
        ("ontime_resolved", "expected", models.resolved_events, "assignment_rows"),
    ]
    counts_df = union_all(
        df.select(
            *named_columns(
                model=literal(model),
                year_month=year_month("timestamp"),
                **{count_type: weight},
            )
        )
        for model, count_type, df, weight in count_specs
    )
    count_columns = named_columns(
        **{
            f"{name}_count": f"nvl(sum({name}), 0)"
            for name in ("raw", "stored", "expected")
        }
    )
    comparison_columns = named_columns(
        difference="stored_count - raw_count", is_stale="stored_count <> expected_count"
    )
    return (
        counts_df.groupBy("model", "year_month")
        .agg(*count_columns)
        .select("*", *comparison_columns)
    )


def count_missing_stop_times(
    models: Models, since: datetime, until: datetime
) -> DataFrame:
    """Count nulls in each planned and actual stop time by month, including circular routes and services with incidents."""
    parameters = models.parameters
    services_df = filter_by_period(models.services_with_country, since, until).filter(
        f"{is_in('status', parameters.past_statuses)} AND {is_in('country_id', parameters.countries)}"
    )
    count_exprs = {
        f"count_null_{name}": f"count(*) - count({name})" for name in STOP_TIME_COLUMNS
    } | {"total": "count(*)"}
    return (
        models.sources["ontime"]
        .groupBy("service_id")
        .agg(*named_columns(**count_exprs))
        .join(services_df, "service_id")
        .groupBy(*named_columns(year_month=year_month("timestamp")))
        .agg(*named_columns(**{name: f"sum({name})" for name in count_exprs}))
    )


def count_scans_with_passenger_list(models: Models) -> DataFrame:
    """Return one row counting scans on services with a passenger list, with and without null-key exclusions.

    An excluding incident with a null ``service_id`` empties the passenger list; ``null_incidents`` shows when that happens.
    """
    excluded_ids_df = get_excluded_service_ids(
        models.sources["traffic_control_incidents"], models.parameters
    )
    scan_counts_df = (
        models.sources["ticket_consumptions"]
        .groupBy("service_id")
        .agg(*named_columns(scans="count(*)"))
    )
    matched_scans_df = scan_counts_df.join(models.listed_services, "service_id").select(
        "scans"
    )
    return (
        union_all(
            [
                matched_scans_df,
                excluded_ids_df.selectExpr("service_id IS NULL AS stray"),
            ]
        )
        .agg(
            *named_columns(
                count_ignoring_null_incidents="nvl(sum(scans), 0)",
                null_incidents="count_if(stray)",
            )
        )
        .selectExpr(
            "if(null_incidents > 0, 0, count_ignoring_null_incidents) AS consumption_count",
            "*",
        )
    )


def count_incident_code_matches(
    incidents_df: DataFrame, monitored_codes: IncidentCodes
) -> DataFrame:
    """Count services matching each monitored code exactly and by substring, and list the other codes that match."""
    codes_sql = f"explode(array({', '.join(f'{code}L' for code in sorted(set(astuple(monitored_codes))))})) AS code"
    matches_df = (
        live(incidents_df)
        .filter("service_id IS NOT NULL")
        .selectExpr("service_id", f"{INCIDENT_CODE_COLUMN} AS seen", codes_sql)
        .filter("contains(string(seen), string(code))")
    )
    return (
        union_all(
            [matches_df, incidents_df.sparkSession.range(1).selectExpr(codes_sql)]
        )
        .groupBy("code")
        .agg(
            *named_columns(
                exact_services="count(DISTINCT service_id) FILTER (WHERE seen = code)",
                substring_services="count(DISTINCT service_id)",
                other_codes="array_join(CAST(sort_array(collect_set(nullif(seen, code))) AS ARRAY<STRING>), ',')",
            )
        )
        .selectExpr(
            "* EXCEPT (other_codes)",
            "substring_services - exact_services AS extra_services",
            "other_codes",
        )
    )


def _compare_by_month(
    raw_df: DataFrame, model_df: DataFrame, until: datetime
) -> DataFrame:
    """Sum ``rows`` in both DataFrames by the month of the service ``timestamp`` and compute the difference."""
    combined_df = union_all(
        [
            raw_df.selectExpr("timestamp", "rows AS raw"),
            model_df.selectExpr("timestamp", "rows AS model"),
        ]
    )
    return (
        filter_by_period(combined_df, until=until)
        .groupBy(*named_columns(year_month=year_month("timestamp")))
        .agg(
            *named_columns(
                raw_count="nvl(sum(raw), 0)", model_count="nvl(sum(model), 0)"
            )
        )
        .selectExpr("*", "model_count - raw_count AS difference")
    )
