"""Driver and vehicle usage by operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stopwise.functions.expressions import named_columns
from stopwise.functions.times import year_month

# HyperLogLog sketches with 2^14 registers have under 1% error. Sparse mode keeps small groups compact and nearly exact.
SKETCH_BITS = 14


def monthly_resources(services: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the assignment count and approximate distinct driver, vehicle and route counts per operator and month."""
    operator_services = services.filter(
        "provider IS NOT NULL AND timestamp IS NOT NULL"
    ).select(
        "route_id",
        *named_columns(
            service_id="id", operator_id="provider", year_month=year_month("timestamp")
        ),
    )
    id_columns = {
        "distinct_drivers": "driver",
        "distinct_vehicles": "vehicle",
        "distinct_routes": "route_id",
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_sketch_agg({col}, {SKETCH_BITS}))"
        for name, col in id_columns.items()
    }
    return (
        assignments.join(operator_services, "service_id")
        .groupBy("operator_id", "year_month")
        .agg(*named_columns(assignation_count="count(*)", **estimates))
    )
