"""Cleaned service features used as the input to all exploratory analysis."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from stopwise.functions.aggregates import repeatable_mean
from stopwise.functions.expressions import literal, named_columns
from stopwise.operators.coercion import coerce_types
from stopwise.runtime.scratch import materialize

KEY_COLUMN = "assignation_id"
ID_COLUMNS = (KEY_COLUMN, "service_id")

CATEGORICAL_FEATURES = {
    "season_of_year": "string",
    "month_of_year": "int",
    "day_of_week": "int",
    "hour_of_day": "int",
    "driver_id": "bigint",
    "operator_id": "bigint",
    "route_id": "bigint",
}
NUMERIC_FEATURES = ("perc_pressed_play_driver", "num_past_services_driver")
TARGET_COLUMNS = (
    "did_service_end_on_time",
    "did_service_start_on_time",
    "has_reserved_stops_executed",
    "is_play_pressed",
)
CATEGORICAL_AND_TARGET_COLUMNS = (*CATEGORICAL_FEATURES, *TARGET_COLUMNS)
UNKNOWN_CATEGORY = "na"
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in CATEGORICAL_FEATURES)

FEATURE_TYPES = {
    **dict.fromkeys(ID_COLUMNS, "bigint"),
    "timestamp": "timestamp_ntz",
    **CATEGORICAL_FEATURES,
    **dict.fromkeys(NUMERIC_FEATURES, "double"),
    **dict.fromkeys(TARGET_COLUMNS, "int"),
}


def is_last_month(now: datetime) -> str:
    """Return a SQL predicate that tests whether a past service falls within the month before ``now``."""
    return f"timestamp >= {literal(now)} - INTERVAL 1 MONTH"


def clean_features(features_df: DataFrame, now: datetime) -> DataFrame:
    """Drop services with null categorical features, mean-impute numeric features and cast targets to strings.

    A non-null driver implies an assignment, so ``assignation_id`` is a unique key. The filtered rows are materialized,
    so the result is cheap to reuse.
    """
    typed_df = coerce_types(features_df, FEATURE_TYPES).selectExpr(*FEATURE_TYPES)
    complete_df = materialize(typed_df.filter(IS_COMPLETE), "exploration-frame")
    means = complete_df.selectExpr(
        *(f"nvl({repeatable_mean(name)}, 0)" for name in NUMERIC_FEATURES)
    ).first()
    return complete_df.select(
        *ID_COLUMNS,
        "timestamp",
        *CATEGORICAL_FEATURES,
        *named_columns(
            **{
                name: f"nvl({name}, {literal(mean)})"
                for name, mean in zip(NUMERIC_FEATURES, means, strict=True)
            }
        ),
        *named_columns(
            **{
                name: f"nvl(string({name}), '{UNKNOWN_CATEGORY}')"
                for name in TARGET_COLUMNS
            }
        ),
        *named_columns(is_last_month=is_last_month(now)),
    )
