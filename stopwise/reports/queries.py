"""Query entry points that run the operational reports on the export in ``folder``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stopwise.models.graph import Models
from stopwise.operators.joins import union_all
from stopwise.parameters import DEFAULT_PARAMETERS as DEFAULTS
from stopwise.parameters import DEFAULT_WINDOW, LoadWindow, ModelParameters
from stopwise.reports import boardings, fleet, overview, punctuality, stop_passes
from stopwise.runtime.session import run_concurrently
from stopwise.sources.changes import REPORTING_FEED, Snapshot
from stopwise.sources.warehouse import Warehouse, open_tables

# The default parameters, and a stricter set covering autumn and winter in three countries as of the end of January.
COMPARISON_PARAMETERS = (
    DEFAULTS,
    ModelParameters(
        now=datetime(2024, 1, 31, 12),
        start=datetime(2023, 9, 1),
        countries=(73, 41, 112),
        past_statuses=(40,),
        future_statuses=(10,),
        delay_limits={73: 3, 41: 10, 112: 15},
        look_back_days=14,
    ),
)


def country_overview(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Summarize past, last month's and future services per country, with mean scores, as of ``parameters.now``."""
    return overview.country_overview(Models(open_tables(spark, folder), parameters))


def report_as_of(
    spark: SparkSession,
    folder: str,
    views: Sequence[ModelParameters] = COMPARISON_PARAMETERS,
) -> DataFrame:
    """Union the country overviews for several parameter sets, each with its own as-of time."""
    return union_all(
        run_concurrently(
            spark, lambda parameters: country_overview(spark, folder, parameters), views
        )
    )


def detect_stop_passes(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Detect whether and when each tracked service passed its stops, from a warehouse's GPS table or an export's feed."""
    tables = open_tables(spark, folder)
    gps_table = Warehouse(spark, folder).table("tracking")
    tracking = (
        gps_table.read()
        if gps_table.exists()
        else Snapshot(tables[REPORTING_FEED], window).current("tracking")
    )
    return stop_passes.stop_passes(
        tracking, tables["services"], tables["route_stops"], tables["track_stops"]
    )


def punctuality_by_country(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Report stop punctuality for all countries, using each country's delay limit in minutes."""
    models = Models(open_tables(spark, folder), parameters)
    events = models.sources["ontime"]
    services = models.services_with_country
    return punctuality.punctuality_by_country(
        events, services, models.stop_directory, parameters.delay_limits
    )


def reconstruct_stop_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return planned stop departures, imputing missing ones from the route or track timetable."""
    export = open_tables(spark, folder)
    tables = (
        export[name] for name in ("ontime", "services", "route_stops", "track_stops")
    )
    return punctuality.reconstruct_departures(*tables)


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return box plot statistics of each route's stop delays over its full history, with approximate quartiles."""
    export = open_tables(spark, folder)
    return punctuality.delay_quantiles(export["ontime"], export["services"])


def approx_distinct_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of drivers, vehicles and routes per operator and month."""
    export = open_tables(spark, folder)
    return fleet.monthly_resources(export["services"], export["service_assignation"])


def stop_candidates(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Return the centroid and boarding count of each cluster of off-stop boardings."""
    return boardings.cluster_centres(
        boarding_density_clusters(spark, folder, parameters)
    )


def boarding_density_clusters(
    spark: SparkSession,
    folder: str,
    parameters: ModelParameters = DEFAULTS,
    metres: float = 25,
    min_scans: int = 5,
) -> DataFrame:
    """Cluster off-stop boardings by density, requiring at least ``min_scans`` within a radius of ``metres``."""
    scans = open_tables(spark, folder)["ticket_consumptions"]
    return boardings.detect_unofficial_stops(scans, parameters, metres, min_scans)
