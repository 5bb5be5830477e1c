"""Materialize the ten models as tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from stopwise.functions.expressions import literal, named_columns
from stopwise.models import stop_events
from stopwise.models.graph import Models
from stopwise.operators.joins import union_all
from stopwise.parameters import ModelParameters
from stopwise.runtime.scratch import materialize
from stopwise.runtime.session import run_concurrently
from stopwise.sources.core_tables import SEED_TABLES, SOURCE_TABLES
from stopwise.sources.table import Table
from stopwise.sources.warehouse import Sources, Warehouse

# Models and their entity key columns, grouped by build stage. A model depends only on models in earlier stages.
STAGES: Sequence[Mapping[str, str]] = (
    {"passenger_list": "service_id"},
    {"service_enriched": "id"},
    {"ontime_resolved": "service_id", "features_operator": "operator_id"},
    {"service_stops": "service_id"},
    {
        "features_service": "service_id",
        "features_route": "route_id",
        "features_route_stop": "route_stop_id",
        "features_future_service": "service_id",
    },
    {"features_driver": "driver_id"},
)
SUBJECT_KEYS = {
    model: entity_key for stage in STAGES for model, entity_key in stage.items()
}

log = logging.getLogger(__name__)


class _FullBuildModels(Models):
    """Model graph for a full build, which materializes the stop facts once for reuse across models."""

    @cached_property
    def stop_facts(self) -> DataFrame:
        output_columns = [
            name for name in stop_events.SERVICE_STOP_COLUMNS if name != "driver_id"
        ]
        return materialize(
            super().stop_facts.selectExpr(*output_columns, "pax", "assignment_rows"),
            "stop-facts",
        )

    @cached_property
    def endpoints(self) -> DataFrame:
        return stop_events.endpoints(self.stop_facts)


def model_table(warehouse: Warehouse, model: str) -> Table:
    """Return the warehouse table that stores a model."""
    return warehouse.table(f"models/{model}")


def store_model(warehouse: Warehouse, models: Models, model: str) -> DataFrame:
    """Overwrite a model's table and return the stored rows."""
    table = model_table(warehouse, model)
    table.overwrite(getattr(models, model))
    return table.read()


def build_models(
    warehouse: Warehouse, sources: Sources, parameters: ModelParameters
) -> None:
    """Validate all sources and seeds, then overwrite the model tables stage by stage.

    Each table is overwritten atomically, and a failure skips the later stages. The result depends only on the
    sources and the parameters, so a failed build is safe to rerun.
    """
    spark = warehouse.spark
    list(
        run_concurrently(
            spark, lambda spec: sources[spec.name], (*SOURCE_TABLES, *SEED_TABLES)
        )
    )
    models = _FullBuildModels(sources, parameters)
    for stage in STAGES:
        # Build the plans sequentially first, because doing so materializes intermediate results shared within the stage.
        plans = [
            (model_table(warehouse, model), getattr(models, model)) for model in stage
        ]
        list(run_concurrently(spark, lambda plan: Table.overwrite(*plan), plans))
        log.info("built %s", ", ".join(stage))


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Return the row count and distinct entity count for each stored model."""
    return union_all(
        model_table(warehouse, model)
        .read()
        .agg(
            *named_columns(
                model=literal(model),
                row_count="count(*)",
                entity_count=f"count(DISTINCT {entity_key})",
            )
        )
        for model, entity_key in SUBJECT_KEYS.items()
    )
