"""Test streaming jobs with late, duplicate and out-of-order rows, restarts and micro-batch failures."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from stopwise.parameters import DEFAULT_PARAMETERS
from stopwise.plans.live_tables import STREAMED_INPUTS, LiveTables
from stopwise.runtime.session import temporary_settings
from stopwise.streaming import operations, upstream
from stopwise.streaming.runner import read_landing, start
from tests.builders import at, build_change_feed, service, sources, table
from tests.compare import rows

INCIDENT_FEED_COLUMNS = {
    "traffic_control_incidents": (
        "id BIGINT, service_id BIGINT, traffic_control_incident_code_id BIGINT, deleted_at TIMESTAMP_NTZ"
    )
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the landing directory, then resume a job from its checkpoint and process all available data."""

    def run(job, batch_df):
        batch_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        writer = job(
            read_landing(spark, str(tmp_path / "landing"), batch_df.schema)
        ).trigger(availableNow=True)
        start(
            spark, writer, str(tmp_path / "checkpoint"), state_partitions=2
        ).awaitTermination()

    return run


def test_incidents_apply_updates_and_deletes_and_ignore_stale_versions_after_failure(
    spark, warehouse, deliver, monkeypatch
):
    versions = warehouse.table("versions")
    by_service = warehouse.table("by_service")

    def build_writer(changes_df):
        return upstream.maintain_live_incidents(
            changes_df, versions, by_service, DEFAULT_PARAMETERS
        )

    def build_changes(*records):
        columns = ("id", "service_id", "traffic_control_incident_code_id", "deleted_at")
        change_events = (
            (
                day,
                f"2024-01-{day}",
                "traffic_control_incidents",
                dict(zip(columns, row)),
            )
            for day, *row in records
        )
        return build_change_feed(spark, INCIDENT_FEED_COLUMNS, change_events)

    def simulate_outage(*_):
        raise OSError("made-up outage")

    deliver(
        build_writer, build_changes((11, 1, 100, 111), (12, 2, 200, 3), (19, 3, 300, 2))
    )
    assert rows(by_service.read()) == [
        (100, 1, "111", True),
        (200, 1, "3", False),
        (300, 1, "2", False),
    ]

    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(versions, "merge", simulate_outage)
        deliver(
            build_writer,
            build_changes(
                (15, 1, 300, 111), (16, 2, 200, 3, at("2024-01-16")), (13, 3, 900, 5)
            ),
        )
    deliver(build_writer, build_changes((11, 1, 100, 111)))
    assert rows(by_service.read()) == [(300, 2, "111,2", True)]


def test_replayed_batch_and_duplicate_event_are_counted_once(
    spark, warehouse, deliver, monkeypatch
):
    totals = warehouse.table("totals")
    services_df = table(spark, "services", [service(1)])
    original_merge = totals.merge

    def build_writer(events_df):
        return operations.maintain_route_punctuality(
            events_df, services_df, totals, late_minutes=5
        )

    def build_events(*delays):
        base_event = {"service_id": 1, "stop_departure_hour": 8 * 3600}
        return table(
            spark,
            "ontime",
            [
                base_event | {"id": delay, "arrivaltime": at(f"2023-06-01 08:0{delay}")}
                for delay in delays
            ],
        )

    def merge_then_fail(*args):
        original_merge(*args)
        raise OSError("made-up outage")

    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(totals, "merge", merge_then_fail)
        deliver(build_writer, build_events(1, 5))
    deliver(build_writer, build_events(5, 9))
    assert rows(totals.read(), "event_count", "late_count", "mean_delay_mins") == [
        (3, 2, 5.0)
    ]


def test_late_arriving_service_updates_history_for_subsequent_days(
    spark, warehouse, deliver
):
    history = warehouse.table("history")
    assignments_df = table(
        spark,
        "service_assignation",
        [{"id": id_, "service_id": id_, "driver": 7} for id_ in range(4)],
    )

    def build_writer(services_df):
        return operations.maintain_driver_history(
            services_df, assignments_df, history, DEFAULT_PARAMETERS
        )

    deliver(
        build_writer,
        table(spark, "services", [service(0, "2023-06-01"), service(1, "2023-06-20")]),
    )
    deliver(
        build_writer,
        table(
            spark,
            "services",
            [
                service(2, "2023-06-01", status=-50, error_type=1),
                service(3, "2023-01-01"),
            ],
        ),
    )

    actual = rows(
        history.read(),
        "service_date",
        "duty_count",
        "num_past_services_driver",
        "perc_pressed_play_driver",
    )
    assert actual == [
        (date(2023, 1, 1), 1, 0, None),
        (date(2023, 6, 1), 2, 1, None),
        (date(2023, 6, 20), 1, 3, 0.5),
    ]


def test_bypassed_boardings_are_deduplicated_across_restarts(
    spark, warehouse, tmp_path
):
    live_tables = LiveTables(warehouse, sources(spark))
    event = {"id": 1, "service_id": 5, "stop_id": 7, "bypassed": True}
    ticket_scan = {
        "id": 2,
        "service_id": 5,
        "route_stop_id": 7,
        "error": False,
        "distance_route_stop": 10,
    }

    def ingest_and_read(**records_by_table):
        for name, records in records_by_table.items():
            table(spark, name, records).coalesce(1).write.mode("append").parquet(
                str(tmp_path / name)
            )
        with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            live_tables.catch_up("bypassed_boardings", str(tmp_path))
        return rows(live_tables.read("bypassed_boardings"), "ontime_id", "boarding_id")

    for name in STREAMED_INPUTS["bypassed_boardings"]:
        (tmp_path / name).mkdir()
    assert ingest_and_read() == []
    assert ingest_and_read(ontime=[event], ticket_consumptions=[ticket_scan]) == [
        (1, 2)
    ]
    assert ingest_and_read(
        ontime=[event], ticket_consumptions=[ticket_scan, ticket_scan | {"id": 3}]
    ) == [(1, 2), (1, 3)]
