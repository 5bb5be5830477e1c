"""Filter and aggregate traffic control incidents by service."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stopwise.functions.aggregates import sorted_text_list
from stopwise.functions.expressions import named_columns
from stopwise.parameters import ModelParameters

INCIDENT_CODE_COLUMN = "traffic_control_incident_code"


def live(incidents_df: DataFrame) -> DataFrame:
    """Filter out soft-deleted incidents."""
    return incidents_df.filter("deleted_at IS NULL")


def incident_lists(incidents_df: DataFrame) -> DataFrame:
    """Aggregate each service's non-deleted incidents into comma-separated lists of distinct codes and messages."""
    agg_exprs = {
        INCIDENT_CODE_COLUMN: sorted_text_list(INCIDENT_CODE_COLUMN),
        "incident_message": sorted_text_list("message"),
    }
    return live(incidents_df).groupBy("service_id").agg(*named_columns(**agg_exprs))


def contains_code(
    code: int, parameters: ModelParameters, codes_column: str = INCIDENT_CODE_COLUMN
) -> str:
    """Return a SQL predicate that checks a comma-separated list for ``code``.

    Uses exact or substring matching, depending on ``parameters.incident_match``. A null list evaluates to false.
    """
    if parameters.incident_match == "exact":
        return f"coalesce(find_in_set('{code}', {codes_column}) > 0, false)"
    return f"coalesce(contains({codes_column}, '{code}'), false)"


def get_excluded_service_ids(
    incidents_df: DataFrame, parameters: ModelParameters
) -> DataFrame:
    """Return the ``service_id`` of every non-deleted incident with the exact exclusion code, including null IDs."""
    return (
        live(incidents_df)
        .filter(f"{INCIDENT_CODE_COLUMN} = {parameters.incidents.excluding}")
        .select("service_id")
    )
