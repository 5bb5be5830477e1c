"""Audits for changes that the incremental load misses by design."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stopwise.functions.expressions import literal, named_columns
from stopwise.operators.joins import skew_lookup_join, union_all
from stopwise.sources.changes import Snapshot
from stopwise.sources.warehouse import Sources


def find_missed_lookup_changes(
    snapshot: Snapshot, warehouse_tables: Sources
) -> DataFrame:
    """Find stored routes, services and bookings that are stale because only a lookup table has changed.

    The load tracks each row's own source table, so a new configuration, assignment or plan reaches the warehouse only
    when the row itself next changes. Returns one row per stale id, with the missed changes' count and latest timestamp.
    """
    booking_plans = snapshot.current("routes_rates_user_plans").select(
        "id", "user_plan_id"
    )
    changed_plans = snapshot.changed("user_plans").selectExpr(
        "id AS user_plan_id", "source_timestamp"
    )

    def find_stale_rows(
        target_table: str, source_table: str, lookup_changes: DataFrame, join_key: str
    ) -> DataFrame:
        return (
            lookup_changes.groupBy(*named_columns(id=join_key))
            .agg(
                *named_columns(
                    changed_rows="count(*)",
                    last_source_timestamp="max(source_timestamp)",
                )
            )
            .join(snapshot.changed(source_table), "id", "left_anti")
            .join(warehouse_tables[target_table].select("id"), "id")
            .selectExpr(f"{literal(target_table)} AS target_table", "*")
        )

    return union_all(
        [
            find_stale_rows(
                "routes",
                "routes",
                snapshot.changed("commuting_routes_data"),
                "route_id",
            ),
            find_stale_rows(
                "services",
                "services",
                snapshot.changed("providers_services"),
                "services_id",
            ),
            find_stale_rows(
                "bookings",
                "routes_rates_user_plans",
                skew_lookup_join(booking_plans, changed_plans, "user_plan_id"),
                "id",
            ),
        ]
    )
