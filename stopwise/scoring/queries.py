"""Scoring queries over the export in ``folder``. Entity scores are appended to a history table and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopwise.functions.expressions import named_columns
from stopwise.models.graph import Models
from stopwise.operators.distributions import histogram
from stopwise.parameters import DEFAULT_PARAMETERS, DEFAULT_WINDOW, LoadWindow
from stopwise.plans import nightly
from stopwise.scoring.entities import (
    DRIVERS,
    OPERATORS,
    ROUTE_STOPS,
    ROUTES,
    SERVICES,
    Entity,
)
from stopwise.scoring.history import ScoreHistory
from stopwise.scoring.linear import linear_scores
from stopwise.scoring.weights import Weights
from stopwise.sources.changes import CHANGE_FEED
from stopwise.sources.core_tables import SEED_TABLES, SOURCE_TABLES
from stopwise.sources.warehouse import Warehouse, open_tables


def score_services(
    spark: SparkSession, folder: str, weights: Weights = SERVICES.weights
) -> DataFrame:
    """Compute global, punctuality, execution, incident and assignment scores for each past service."""
    return _score_and_record(spark, folder, SERVICES, weights)


def score_routes(
    spark: SparkSession, folder: str, weights: Weights = ROUTES.weights
) -> DataFrame:
    """Compute global, punctuality, execution and demand scores for each route."""
    return _score_and_record(spark, folder, ROUTES, weights)


def score_drivers(
    spark: SparkSession, folder: str, weights: Weights = DRIVERS.weights
) -> DataFrame:
    """Compute global, app usage, conduct and execution scores for each driver."""
    return _score_and_record(spark, folder, DRIVERS, weights)


def score_operators(
    spark: SparkSession, folder: str, weights: Weights = OPERATORS.weights
) -> DataFrame:
    """Compute global, assignment and incident scores for each operator."""
    return _score_and_record(spark, folder, OPERATORS, weights)


def score_route_stops(
    spark: SparkSession, folder: str, weights: Weights = ROUTE_STOPS.weights
) -> DataFrame:
    """Compute global, punctuality, execution and demand scores for each route stop."""
    return _score_and_record(spark, folder, ROUTE_STOPS, weights)


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the histogram and median of the global service score."""
    return histogram(
        _compute_scores(Models(open_tables(spark, folder)), SERVICES, SERVICES.weights),
        "score_global",
    )


def operator_driver_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each operator's global score, driver count and unweighted mean driver score."""
    models = Models(open_tables(spark, folder))
    driver_stats_df = (
        _compute_scores(models, DRIVERS, DRIVERS.weights)
        .groupBy("operator_id")
        .agg(
            *named_columns(
                driver_count="count(*)",
                average_drivers_performance_per_operator="avg(score_global)",
            )
        )
    )
    operator_scores_df = _compute_scores(models, OPERATORS, OPERATORS.weights).select(
        *OPERATORS.key, "score_global"
    )
    return operator_scores_df.join(driver_stats_df, "operator_id", "left").fillna(
        0, "driver_count"
    )


def nightly_refresh(
    spark: SparkSession, folder: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Run the load, model and scoring steps on a temporary copy of the export and return the run's service scores."""
    export = open_tables(spark, folder, verify=True)
    warehouse = Warehouse.temporary(spark).copy_from(
        export, [spec.name for spec in (*SOURCE_TABLES, *SEED_TABLES)]
    )
    return nightly.nightly_refresh(
        warehouse, export[CHANGE_FEED], window, DEFAULT_PARAMETERS
    )[SERVICES.name]


def _compute_scores(models: Models, entity: Entity, weights: Weights) -> DataFrame:
    if entity is SERVICES:
        return linear_scores(
            models.service_features([*entity.key, *weights.features]),
            weights,
            entity.key,
        )
    return linear_scores(getattr(models, entity.model), weights, entity.key)


def _score_and_record(
    spark: SparkSession, folder: str, entity: Entity, weights: Weights
) -> DataFrame:
    models = Models(open_tables(spark, folder))
    history = ScoreHistory(Warehouse.temporary(spark), entity)
    return history.record(
        _compute_scores(models, entity, weights), models.parameters.now
    )
