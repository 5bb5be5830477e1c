"""Test jobs end to end on a persisted warehouse: failures, restarts, incremental refreshes and the CLI."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from stopwise.cli import main
from stopwise.models.graph import Models
from stopwise.parameters import DEFAULT_PARAMETERS
from stopwise.plans.model_build import (
    SUBJECT_KEYS,
    build_models,
    model_table,
    store_model,
)
from stopwise.plans.stop_refresh import (
    INPUT_COLUMNS,
    find_affected_services,
    refresh_service_stops,
)
from stopwise.runtime.session import temporary_settings
from stopwise.scoring.entities import ENTITIES, ROUTES
from stopwise.scoring.history import ScoreHistory
from stopwise.sources.warehouse import open_tables
from tests.builders import ROUTE, at, build_change_feed, service, sources, table
from tests.compare import assert_same_rows, rows


@pytest.fixture
def network(spark):
    """Return source tables for three services on two routes, with one stop per service."""
    period = {"start_timestamp": at("2023-01-01"), "end_timestamp": at("2024-01-01")}
    return sources(
        spark,
        routes=[ROUTE, ROUTE | {"id": 2}],
        services=[service(1), service(2, "2023-07-01"), service(3, route_id=2)],
        route_stops=[{"id": id_, "stop_type_id": 1} for id_ in (1, 2, 3)],
        ontime=[{"id": id_, "service_id": id_, "stop_id": id_} for id_ in (1, 2, 3)],
        bookings=[{"id": 1, "route_id": 1, "route_stop_id": 1, **period}],
    )


def test_failed_model_writes_no_table_and_skips_downstream_models(
    spark, warehouse, network, monkeypatch
):
    failing_df = spark.range(0, 8, numPartitions=4).selectExpr(
        "if(id = 7, raise_error('made-up fault'), id) AS service_id"
    )
    monkeypatch.setattr(Models, "service_stops", failing_df)
    with pytest.raises(Exception, match="made-up fault"):
        build_models(warehouse, network, DEFAULT_PARAMETERS)
    built_models = [
        model for model in SUBJECT_KEYS if model_table(warehouse, model).exists()
    ]
    assert built_models == [
        "passenger_list",
        "service_enriched",
        "ontime_resolved",
        "features_operator",
    ]


@pytest.mark.parametrize(
    ("name", "row", "services"),
    [
        ("sites", {"id": 1}, [1, 2, 3]),
        ("routes", {"id": 2}, [3]),
        ("track_stops", {"id": 2}, [2]),
        (
            "bookings",
            {
                "route_id": 1,
                "start_timestamp": at("2023-07-01"),
                "end_timestamp": at("2023-07-01"),
            },
            [2],
        ),
        ("ticket_consumptions", {"service_id": 1}, [1]),
    ],
)
def test_change_affects_only_dependent_services(spark, network, name, row, services):
    changes_by_table = {
        table_name: table(spark, table_name, [row] * (table_name == name)).select(
            *columns
        )
        for table_name, columns in INPUT_COLUMNS.items()
    }
    assert rows(find_affected_services(network, changes_by_table)) == [
        (id_,) for id_ in services
    ]


def test_refresh_handles_reassigned_events_and_null_key_exclusions(
    spark, warehouse, network, caplog
):
    warehouse.copy_from(network, INPUT_COLUMNS)
    stops_table = model_table(warehouse, "service_stops")
    refresh_service_stops(warehouse, DEFAULT_PARAMETERS)

    ontime_merge = warehouse.table("ontime").merge(
        table(spark, "ontime", [{"id": 3, "service_id": 2, "stop_id": 1}]), ["id"]
    )
    with caplog.at_level("INFO", "stopwise"):
        refresh_service_stops(warehouse, DEFAULT_PARAMETERS, {"ontime": ontime_merge})
    assert "recomputing the stop facts of 2 services" in caplog.messages
    assert rows(stops_table.read(), "ontime_id", "service_id", "is_stop_reserved") == [
        (1, 1, 1),
        (2, 2, 0),
        (3, 2, 1),
    ]

    orphan_incident_df = table(
        spark,
        "traffic_control_incidents",
        [{"id": 1, "traffic_control_incident_code": 11}],
    )
    merges = {
        "traffic_control_incidents": warehouse.table("traffic_control_incidents").merge(
            orphan_incident_df, ["id"]
        )
    }
    refresh_service_stops(warehouse, DEFAULT_PARAMETERS, merges)
    assert rows(stops_table.read(), "is_stop_reserved") == [(0,)] * 3

    refreshed_version = stops_table.latest()
    refresh_service_stops(warehouse, DEFAULT_PARAMETERS)
    refresh_service_stops(warehouse, DEFAULT_PARAMETERS, merges)
    assert stops_table.latest() == refreshed_version


def test_refresh_includes_merges_not_passed_by_caller(spark, warehouse, network):
    warehouse.copy_from(network, INPUT_COLUMNS)
    refresh_service_stops(warehouse, DEFAULT_PARAMETERS)
    event_dfs = [
        table(spark, "ontime", [{"id": 10 + id_, "service_id": id_, "stop_id": 1}])
        for id_ in (1, 2)
    ]
    _, last_merge = (
        warehouse.table("ontime").merge(event_df, ["id"]) for event_df in event_dfs
    )

    refresh_service_stops(warehouse, DEFAULT_PARAMETERS, {"ontime": last_merge})

    assert rows(model_table(warehouse, "service_stops").read(), "ontime_id") == [
        (1,),
        (2,),
        (3,),
        (11,),
        (12,),
    ]


def test_report_and_stream_jobs_run_on_persisted_warehouse(
    spark, warehouse, network, tmp_path
):
    warehouse.copy_from(network, INPUT_COLUMNS)
    assert (
        main(["report", warehouse.root, "--query", "punctuality_by_country"], spark)
        == 0
    )
    assert rows(warehouse.table("reports/punctuality_by_country").read()) == [
        (73, 1, 5, 3, 0, 0, 3)
    ]
    assert main(["report", warehouse.root, "--query", "open_tables"], spark) == 1

    for ids in ([1, 2], [2, 3]):
        scans_df = table(
            spark, "ticket_consumptions", [{"id": id_, "service_id": 1} for id_ in ids]
        )
        scans_df.write.mode("append").parquet(str(tmp_path / "ticket_consumptions"))
        assert (
            main(
                [
                    "stream",
                    warehouse.root,
                    "--live",
                    "service_boardings",
                    "--landing",
                    str(tmp_path),
                ],
                spark,
            )
            == 0
        )
    assert rows(
        warehouse.table("live/service_boardings").read(), "service_id", "scan_count"
    ) == [(1, 3)]


def test_assignment_stream_requires_initial_watermark_and_loads_late_changes(
    spark, warehouse, small_export, tmp_path
):
    def write_to_landing(*changes):
        versions = [
            (id_, day, "providers_services", {"id": -id_, "drivers_id": id_})
            for id_, day in changes
        ]
        changes_df = build_change_feed(
            spark, {"providers_services": "id BIGINT, drivers_id BIGINT"}, versions
        )
        changes_df.write.mode("append").parquet(str(tmp_path / "source_changes"))

    stream_args = [
        "stream",
        warehouse.root,
        "--live",
        "assignments",
        "--landing",
        str(tmp_path),
    ]
    assert main(["create", warehouse.root, "--export", small_export], spark) == 0
    write_to_landing((1, "2024-01-14"), (2, "2024-01-20"))
    assert main(stream_args, spark) == 1
    assert main([*stream_args, "--watermark", "2024-01-15"], spark) == 0
    write_to_landing((3, "2024-01-16"), (4, "2024-01-21"))
    assert main(stream_args, spark) == 0
    assert rows(
        warehouse.table("service_assignation").read().filter("id < 0"), "driver"
    ) == [(2,), (3,), (4,)]


def test_report_respects_now_and_parameters_options(
    spark, warehouse, network, tmp_path
):
    def run_overview_report(now, **parameters):
        (tmp_path / "parameters.json").write_text(json.dumps(parameters))
        options = [
            "--query",
            "country_overview",
            "--now",
            now,
            "--parameters",
            str(tmp_path / "parameters.json"),
        ]
        assert main(["report", warehouse.root, *options], spark) == 0
        return rows(
            warehouse.table("reports/country_overview").read(),
            "country_id",
            "past_rows",
            "last_month_rows",
        )

    assignments = [
        {"id": id_, "service_id": id_, "driver": 7, "provider": 1} for id_ in (1, 2, 3)
    ]
    network_with_assignments = network.replacing(
        service_assignation=table(spark, "service_assignation", assignments)
    )
    warehouse.copy_from(network_with_assignments, INPUT_COLUMNS)
    assert run_overview_report("2023-07-01") == [(73, 3, 3)]
    assert run_overview_report("2023-07-02", countries=[73, 41]) == [
        (41, 0, 0),
        (73, 3, 1),
    ]


def test_reconcile_detects_stale_model(spark, warehouse, network):
    def find_stale_months():
        assert main(["reconcile", warehouse.root], spark) == 0
        return rows(
            warehouse.table("reports/stored_models")
            .read()
            .filter("is_stale OR difference <> 0")
        )

    warehouse.copy_from(network, INPUT_COLUMNS)
    for model in ("service_enriched", "ontime_resolved"):
        store_model(warehouse, Models(network), model)
    assert find_stale_months() == []
    warehouse.table("ontime").merge(
        table(spark, "ontime", [{"id": 4, "service_id": 2, "stop_id": 1}]), ["id"]
    )
    assert find_stale_months() == [("ontime_resolved", "2023-07", 2, 1, 2, -1, True)]


def test_sorted_models_preserve_global_order_across_files(
    spark, warehouse, small_export
):
    models = Models(open_tables(spark, small_export))
    for model, column in (
        ("passenger_list", "reservation_id"),
        ("ontime_resolved", "service_id"),
    ):
        with temporary_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            files = sorted(store_model(warehouse, models, model).inputFiles())
        values = [
            value
            for path in files
            for value in pq.read_table(path, columns=[column])[column].to_pylist()
        ]
        assert len(files) > 1 and values == sorted(values)


def test_nightly_job_restart_does_not_duplicate_scores(
    spark, warehouse, small_export, tmp_path, capsys
):
    def run_job(job, *options):
        return main([job, warehouse.root, *map(str, options)], spark)

    nightly_args = [
        "--changes",
        f"{small_export}/source_changes.parquet",
        "--now",
        "2024-01-25",
    ]
    weights_path = tmp_path / "weights.json"
    weights_path.write_text(json.dumps({"routes": [["no_such_feature", "demand", 1]]}))

    assert run_job("create", "--export", small_export) == 0
    assert run_job("nightly", *nightly_args) == 1
    assert "--watermark" in capsys.readouterr().err
    assert (
        run_job(
            "nightly",
            *nightly_args,
            "--watermark",
            "2024-01-15",
            "--weights",
            weights_path,
        )
        == 1
    )
    assert not any(
        ScoreHistory(warehouse, entity).table.exists() for entity in ENTITIES
    )
    features_df = model_table(warehouse, "features_service").read()

    weights_path.write_text(
        json.dumps({"routes": [["route_expected_occupancy", "load", 1]]})
    )
    assert run_job("nightly", *nightly_args, "--weights", weights_path) == 0
    assert run_job("score", "--now", "2024-01-25", "--weights", weights_path) == 0
    assert_same_rows(model_table(warehouse, "features_service").read(), features_df)
    assert "score_load" in ScoreHistory(warehouse, ROUTES).table.read().columns
    for entity in ENTITIES:
        scores_df = ScoreHistory(warehouse, entity).table.read()
        assert scores_df.count() == model_table(warehouse, entity.model).read().count()
