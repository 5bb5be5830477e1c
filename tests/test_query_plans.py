"""Test the models' physical plans with broadcast joins disabled, as if every table were large."""

from __future__ import annotations

import re

import pytest

from stopwise.models.graph import Models
from stopwise.models.passengers import reservations
from stopwise.models.services import filter_by_period
from stopwise.parameters import DEFAULT_WINDOW
from stopwise.plans.incremental_load import CORE_TARGETS, MAPPINGS
from stopwise.plans.model_build import SUBJECT_KEYS
from stopwise.sources.changes import CHANGE_FEED, Snapshot
from stopwise.sources.warehouse import open_tables
from tests.builders import at, service, table

UNSCALABLE_PLAN_PATTERN = re.compile("Cartesian|Broadcast|SinglePartition|EvalPython")


@pytest.fixture
def plan_of(capsys, without_broadcasts):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_model_and_load_plans_have_no_unscalable_operators(
    spark, small_export, plan_of
):
    tables = open_tables(spark, small_export)
    models = Models(tables)
    snapshot = Snapshot(tables[CHANGE_FEED], DEFAULT_WINDOW)
    dfs = {name: getattr(models, name) for name in [*SUBJECT_KEYS, "conduct"]}
    dfs["passenger_counts"] = models.passenger_counts_of(models.listed_services)
    dfs["reservations"] = reservations(
        models.listed_services, tables["bookings"], tables["ticket_consumptions"]
    )
    dfs |= {target: MAPPINGS[target].delta(snapshot) for target in CORE_TARGETS}
    assert {
        name: matches
        for name, df in dfs.items()
        if (matches := UNSCALABLE_PLAN_PATTERN.findall(plan_of(df)))
    } == {}


def test_change_feed_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_export, plan_of
):
    snapshot = Snapshot(open_tables(spark, small_export)[CHANGE_FEED], DEFAULT_WINDOW)
    plan = plan_of(snapshot.changed("tickets").select("id", "route_id"))
    assert (
        "GreaterThan(datastream_metadata.source_timestamp" in plan
        and "EqualTo(source_table,tickets)" in plan
    )
    assert (
        "tickets:struct<id:bigint,route_id:bigint>" in plan
        and "ontime:struct" not in plan
    )


def test_period_filter_prunes_service_date_partitions(spark, warehouse, plan_of):
    warehouse.table("services").overwrite(table(spark, "services", [service(1)]))
    plan = plan_of(
        filter_by_period(warehouse.sources()["services"], since=at("2023-05-15"))
    )
    assert re.search(r"PartitionFilters: .*service_date#\d+ >= 2023-05-15", plan)
