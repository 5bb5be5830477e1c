"""The nightly pipeline: incremental load, model build and scoring."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from stopwise.errors import ConfigurationError
from stopwise.parameters import LoadWindow, ModelParameters
from stopwise.plans.incremental_load import load_changes
from stopwise.plans.model_build import build_models, model_table
from stopwise.runtime.session import run_concurrently
from stopwise.scoring.entities import ENTITIES, Entity
from stopwise.scoring.history import ScoreHistory
from stopwise.scoring.linear import linear_scores
from stopwise.scoring.weights import Weights
from stopwise.sources.warehouse import Warehouse


def score_models(
    warehouse: Warehouse,
    calculated_at: datetime,
    weights: Mapping[str, Weights] | None = None,
) -> dict[str, DataFrame]:
    """Score the five stored feature tables, append to their score histories, and return the scores by entity name.

    ``weights`` overrides the default weights for the given entities. All weights are validated before any score is
    written.
    """
    resolved = {entity.name: entity.weights for entity in ENTITIES}
    if unknown := sorted(set(weights or {}) - set(resolved)):
        raise ConfigurationError(
            f"there are weights for {', '.join(unknown)}, but only {', '.join(resolved)} are scored"
        )
    resolved.update(weights or {})
    scores = {
        entity.name: linear_scores(
            model_table(warehouse, entity.model).read(),
            resolved[entity.name],
            entity.key,
        )
        for entity in ENTITIES
    }

    def record_scores(entity: Entity) -> DataFrame:
        return ScoreHistory(warehouse, entity).record(
            scores[entity.name], calculated_at
        )

    return dict(
        zip(
            scores,
            run_concurrently(warehouse.spark, record_scores, ENTITIES),
            strict=True,
        )
    )


def nightly_refresh(
    warehouse: Warehouse,
    changes: DataFrame,
    window: LoadWindow,
    parameters: ModelParameters,
    weights: Mapping[str, Weights] | None = None,
) -> dict[str, DataFrame]:
    """Merge a window's changes, rebuild and score all models, and return the stored scores by entity name.

    A failure skips the later stages. Scores use the window's snapshot timestamp, so rerunning the same window is
    idempotent: it produces the same tables and writes no duplicate scores.
    """
    load_changes(warehouse, changes, window)
    build_models(warehouse, warehouse.sources(), parameters)
    return score_models(warehouse, window.snapshot, weights)
