"""Driver, vehicle and operator assignments. A service can have multiple assignments, even multiple accepted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stopwise.functions.expressions import named_columns
from stopwise.operators.ranking import first_per_key
from stopwise.parameters import ModelParameters
from stopwise.sources.codes import ASSIGNMENT_ACCEPTED

_IS_ACCEPTED = f"status = {ASSIGNMENT_ACCEPTED}"


def select_assignments(
    assignments: DataFrame, parameters: ModelParameters
) -> DataFrame:
    """Select the assignments used by the models: all, the latest per service, or the latest accepted per service."""
    if parameters.assignments == "accepted":
        assignments = assignments.filter(_IS_ACCEPTED)
    if parameters.assignments != "all":
        assignments = first_per_key(
            assignments, ["service_id"], "modified DESC NULLS LAST, id DESC"
        )
    return assignments.selectExpr(
        "service_id",
        "id AS assignation_id",
        "driver AS assigned_driver",
        "vehicle AS assigned_vehicle",
        "provider AS assigned_operator",
        "modified AS assignation_modified",
    )


def summarise_assignments(services: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each service's assignment counts, latest assignment and latest accepted assignment."""
    assignment_struct = (
        "struct(modified, id AS assignation_id, driver, vehicle, provider)"
    )
    summary = assignments.groupBy("service_id").agg(
        *named_columns(offered="count(*)", taken=f"count_if({_IS_ACCEPTED})"),
        *named_columns(
            latest=f"max({assignment_struct})",
            accepted=f"max(if({_IS_ACCEPTED}, {assignment_struct}, NULL))",
        ),
    )
    flattened_columns = {
        f"{struct_name}_{field}": f"{struct_name}.{field}"
        for struct_name in ("latest", "accepted")
        for field in ("assignation_id", "driver", "vehicle", "provider")
    }
    return (
        services.selectExpr("id AS service_id")
        .join(summary, "service_id", "left")
        .select(
            "service_id",
            *named_columns(
                assignation_count="nvl(offered, 0)",
                accepted_count="nvl(taken, 0)",
                **flattened_columns,
            ),
        )
    )
