"""Point-in-time driver and route features, using only data before the service date to prevent target leakage.

Each history table has one row per driver or route and ``day``, covering the dates of the given past or future services.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stopwise.functions.expressions import named_columns
from stopwise.operators.joins import skew_lookup_join, union_all
from stopwise.operators.look_back import compute_lookback_sums

DRIVER_SERVICE_FEATURES = {
    "perc_pressed_play_driver": "try_divide(recent_pressed_count, recent_duty_count)",
    "num_past_services_driver": "nvl(earlier_duty_count, 0)",
}
DRIVER_STOP_FEATURES = {
    "perc_stop_on_time_driver": "try_divide(recent_on_time, recent_stops)",
    "perc_reserved_stop_executed_from_on_time_driver": "try_divide(recent_reserved_halted, recent_reserved)",
}
ROUTE_FEATURES = {
    "perc_reserved_stop_executed_from_on_time_route": "try_divide(earlier_reserved_halted, earlier_reserved)",
}
HISTORY_FEATURES = (*DRIVER_SERVICE_FEATURES, *DRIVER_STOP_FEATURES, *ROUTE_FEATURES)


def build_driver_history(
    services_df: DataFrame,
    duties_df: DataFrame,
    stop_aggregates_df: DataFrame | None,
    lookback_days: int,
) -> DataFrame:
    """Compute each driver's past service count and recent app usage.

    If ``stop_aggregates_df`` is provided, also compute recent on-time and reserved-stop execution rates.
    """
    fact_dfs = [
        _add_day_column(duties_df).selectExpr(
            "assigned_driver",
            "day",
            "1 AS duty_count",
            "is_play_pressed AS pressed_count",
        )
    ]
    rolling_columns = ["duty_count", "pressed_count"]
    feature_exprs = dict(DRIVER_SERVICE_FEATURES)
    if stop_aggregates_df is not None:
        measures = ("stops", "on_time", "reserved", "reserved_halted")
        weighted_measures = {
            name: f"{name} * double(assignment_rows)" for name in measures
        }
        driver_stops_df = duties_df.select("service_id", "assigned_driver").join(
            stop_aggregates_df, "service_id"
        )
        fact_dfs.append(
            driver_stops_df.select(
                "assigned_driver", "day", *named_columns(**weighted_measures)
            )
        )
        rolling_columns += weighted_measures
        feature_exprs |= DRIVER_STOP_FEATURES
    facts_df = union_all(fact_dfs).withColumnRenamed("assigned_driver", "driver_id")
    sums_df = compute_lookback_sums(
        _add_day_column(services_df),
        facts_df,
        "driver_id",
        "day",
        days=lookback_days,
        recent=rolling_columns,
        earlier=["duty_count"],
    )
    return sums_df.select("driver_id", "day", *named_columns(**feature_exprs))


def build_route_history(
    services_df: DataFrame, stop_aggregates_df: DataFrame
) -> DataFrame:
    """Compute the fraction of each route's reserved stops where the bus stopped, over all prior days."""
    weighted_measures = {
        name: f"{name} * pow(assignment_rows, 2)"
        for name in ("reserved", "reserved_halted")
    }
    facts_df = stop_aggregates_df.select(
        "route_id", "day", *named_columns(**weighted_measures)
    )
    sums_df = compute_lookback_sums(
        _add_day_column(services_df),
        facts_df,
        "route_id",
        "day",
        earlier=list(weighted_measures),
    )
    return sums_df.select("route_id", "day", *named_columns(**ROUTE_FEATURES))


def join_history_features(
    services_df: DataFrame, history_df: DataFrame, join_key: str
) -> DataFrame:
    """Left join history features. Unmatched services, such as those without a driver, get zero counts and null rates."""
    return (
        skew_lookup_join(
            _add_day_column(services_df), history_df, [join_key, "day"], "left"
        )
        .drop("day")
        .fillna(0, _get_count_columns(history_df))
    )


def _get_count_columns(history_df: DataFrame) -> list[str]:
    return [name for name in history_df.columns if name.startswith("num_")]


def _add_day_column(services_df: DataFrame) -> DataFrame:
    return services_df.selectExpr("*", "date(timestamp) AS day")
