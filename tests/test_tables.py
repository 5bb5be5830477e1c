"""Test warehouse tables, seed loading and scratch storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from stopwise.errors import ConfigurationError, ConstraintError, SchemaError, TableError
from stopwise.operators.ranking import sort_by_quantiles
from stopwise.plans.initial_load import create_tables, holiday_calendar, load_seeds
from stopwise.runtime.scratch import (
    LOCAL_FOLDER_VARIABLE,
    materialize,
    release,
    get_shared_folder,
)
from stopwise.runtime.session import temporary_settings
from stopwise.sources.core_tables import ROUTES, SITES
from stopwise.sources.seeds import write_csv
from tests.builders import ROUTE, SITE, service, sources, table
from tests.compare import rows


def test_merge_updates_all_matching_rows_and_is_idempotent(spark, warehouse):
    incidents = warehouse.table("traffic_control_incidents")
    incidents.overwrite(
        table(
            spark,
            incidents.spec.name,
            [{"id": id_, "message": "old"} for id_ in (1, 1, 2, 2)],
        )
    )
    delta_df = table(
        spark, incidents.spec.name, [{"id": 1}, {"id": 3, "message": "new"}]
    )
    expected = [(1, None), (1, None), (2, "old"), (2, "old"), (3, "new")]

    reordered_df = delta_df.select(*reversed(delta_df.columns))
    first_merge = incidents.merge(reordered_df, ["id"])
    merged_once_df = incidents.read()
    second_merge = incidents.merge(reordered_df, ["id"])

    assert (
        first_merge.inserted,
        first_merge.updated,
        second_merge.inserted,
        second_merge.updated,
    ) == (1, 1, 0, 2)
    assert (
        rows(merged_once_df, "id", "message")
        == rows(incidents.read(), "id", "message")
        == expected
    )
    assert rows(first_merge.replaced, "id", "message") == [(1, "old"), (1, "old")]
    assert rows(first_merge.offered, "id", "message") == [(1, None), (3, "new")]
    with pytest.raises(ConstraintError, match="same id"):
        incidents.merge(delta_df.union(delta_df), ["id"])
    with pytest.raises(SchemaError):
        incidents.merge(delta_df.drop("message"), ["id"])


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    services = warehouse.table("services")
    services.overwrite(
        table(
            spark,
            "services",
            [service(1), service(2, "2023-06-02"), service(3, timestamp=None)],
        )
    )
    files_before = set(services.latest().files)

    services.merge(table(spark, "services", [service(2, "2023-06-09")]), ["id"])

    def get_partition_values(files):
        return sorted(
            Path(name).parent.name.removeprefix("service_date=") for name in files
        )

    assert get_partition_values(services.latest().files.keys() & files_before) == [
        "2023-06-01",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    assert get_partition_values(services.latest().files.keys() - files_before) == [
        "2023-06-09"
    ]
    actual = rows(services.read(with_partitions=True), "id", "service_date")
    assert actual == [(1, date(2023, 6, 1)), (2, date(2023, 6, 9)), (3, None)]


def test_stop_events_are_stored_sorted_by_service_id(spark, warehouse):
    events = warehouse.table("ontime")
    events.overwrite(
        table(
            spark,
            "ontime",
            [{"id": id_, "service_id": id_ * 7 % 10} for id_ in range(30)],
        )
    )
    events.merge(
        table(
            spark, "ontime", [{"id": 0, "service_id": 5}, {"id": 99, "service_id": 1}]
        ),
        ["id"],
    )
    service_ids = [row.service_id for row in events.read().collect()]
    assert len(service_ids) == 31 and service_ids == sorted(service_ids)


def test_large_copies_and_merges_are_sorted_without_recomputing_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("stopwise.sources.specs.QUANTILE_BYTES", 0)
    monkeypatch.setattr("stopwise.sources.specs.task_count", lambda *_: 4)
    monkeypatch.setattr(
        type(spark.range(0)),
        "repartitionByRange",
        lambda *_: pytest.fail("whole rows were sampled"),
    )
    service_by_event = {id_: id_ * 7 % 1000 or None for id_ in range(5000)}
    records = [
        {"id": id_, "service_id": service_id}
        for id_, service_id in service_by_event.items()
    ]
    events = warehouse.copy_from(sources(spark, ontime=records), ["ontime"]).table(
        "ontime"
    )

    upserts = {id_: id_ % 900 + 1 for id_ in range(0, 5500, 50)}
    events.merge(
        table(
            spark,
            "ontime",
            [
                {"id": id_, "service_id": new_service_id}
                for id_, new_service_id in upserts.items()
            ],
        ),
        ["id"],
    )

    assert rows(events.read(), "id", "service_id") == sorted(
        (service_by_event | upserts).items()
    )
    file_dfs = [
        spark.read.parquet(f"{warehouse.root}/ontime/data/{name}")
        for name in sorted(events.latest().files)
    ]
    service_ids = [
        row.service_id or 0
        for file_df in file_dfs
        for row in file_df.select("service_id").collect()
    ]
    assert len(file_dfs) == 4 and service_ids == sorted(service_ids)


def test_quantile_sort_splits_hot_key_across_partitions(spark):
    skewed_df = spark.range(5000).selectExpr(
        "id", "if(id % 10 = 0, id, 7) AS service_id"
    )
    partition_ids_df = sort_by_quantiles(
        skewed_df, ["service_id", "id"], skewed_df, 4
    ).selectExpr("spark_partition_id() AS part")
    assert (
        max(count for _, count in rows(partition_ids_df.groupBy("part").count())) < 2000
    )


def test_append_overwrites_replayed_batch_and_allows_new_columns(spark, warehouse):
    log = warehouse.table("log")
    log.append(spark.range(1), "monday")
    log.append(spark.range(1, 9), "tuesday")
    log.append(spark.range(1, 2).selectExpr("id", "'x' AS extra"), "tuesday")
    assert rows(log.read()) == [(0, None), (1, "x")]
    with pytest.raises(SchemaError):
        log.append(spark.range(1).selectExpr("string(id) AS id"), "wednesday")


def test_conflicting_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(TableError, match="no table"):
        warehouse.table("numbers").read()
    warehouse.table("numbers").overwrite(spark.range(1))
    pending_merge = warehouse.table("numbers").prepare_merge(spark.range(5, 6), ["id"])
    warehouse.table("numbers").overwrite(spark.range(2))
    with pytest.raises(TableError, match="another writer"):
        warehouse.table("numbers").publish(pending_merge.version)


def test_create_tables_overwrites_and_applies_defaults_and_column_comments(
    spark, warehouse
):
    create_tables(warehouse, sources(spark, routes=[ROUTE, ROUTE]), [ROUTES])
    create_tables(
        warehouse, sources(spark, routes=[{"id": 2, "on_demand": True}]), [ROUTES]
    )
    routes_df = warehouse.table("routes").read()
    assert rows(routes_df, "id", "circular", "on_demand", "title") == [
        (2, False, True, None)
    ]
    assert routes_df.schema["pax"].metadata == {"comment": "Seats offered."}


def test_rejected_load_leaves_table_unchanged(spark, warehouse):
    valid_sources = sources(spark)
    create_tables(warehouse, valid_sources, [SITES])
    with pytest.raises(ConstraintError, match="name"):
        create_tables(warehouse, sources(spark, sites=[SITE, {"id": 2}]), [SITES])
    with pytest.raises(SchemaError, match="shape is missing"):
        create_tables(
            warehouse,
            valid_sources.replacing(sites=valid_sources["sites"].drop("shape")),
            [SITES],
        )
    assert rows(warehouse.table("sites").read(), "id") == [(1,)]


def test_seeds_round_trip_through_csv(spark, warehouse, tmp_path):
    descriptions = [
        'Día, "grande"',
        " blanks ",
        "two\nlines",
        "dos\r\nlíneas",
        "cr\ronly",
        "back\\slash\\",
        "#1",
        "null",
        '"',
        None,
    ]
    bbox = {"west": 0.1 + 0.2, "east": 1e-7, "north": -0.0, "south": 1 / 3}
    seeds = {
        "city_boxes": [{"city": city, **bbox} for city in (" Añá, ", "")],
        "holidays": [
            {"city": " Añá, ", "date": date(2023, 1, 6), "description": text}
            for text in [*descriptions, ""]
        ],
    }
    for name, records in seeds.items():
        write_csv(table(spark, name, records).coalesce(1), str(tmp_path / name))

    load_seeds(warehouse, {name: str(tmp_path / name) for name in seeds})

    actual = rows(holiday_calendar(warehouse))
    assert actual[0] == ("", *bbox.values(), None, None)
    assert {row[:-1] for row in actual[1:]} == {
        (" Añá, ", *bbox.values(), date(2023, 1, 6))
    }
    assert sorted((row[-1] for row in actual[1:]), key=repr) == sorted(
        [*descriptions, None], key=repr
    )


@pytest.mark.parametrize(
    "record", ["Town,1,2,3", "Town,1,2,3,4,5", "Town,west,2,3,4", "Town,,2,3,4"]
)
def test_malformed_seed_is_rejected(warehouse, tmp_path, record):
    # The records are synthetic and deliberately malformed.
    (tmp_path / "boxes.csv").write_text(f"city,west,east,north,south\n{record}\n")
    with pytest.raises(ConstraintError):
        load_seeds(warehouse, {"city_boxes": str(tmp_path / "boxes.csv")})
    assert not warehouse.table("city_boxes").exists()


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_falls_back_to_env_var_or_warehouse_dir_in_local_mode(
    monkeypatch,
):
    context = SimpleNamespace(master="local[2]")
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "tables"}
    )
    monkeypatch.setenv(LOCAL_FOLDER_VARIABLE, "scratch")
    assert get_shared_folder(session) == "scratch"
    monkeypatch.delenv(LOCAL_FOLDER_VARIABLE)
    assert get_shared_folder(session) == "tables"


def test_release_deletes_only_materialized_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(source_df, "numbers")
    files = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (source_df, materialized_df)
    ]
    release(source_df, materialized_df, materialized_df)
    assert [file.exists() for file in files] == [True, False]


@pytest.mark.parametrize(
    ("name", "cluster_by"), [("ticket_consumptions", []), ("live/scans", ["id"])]
)
def test_merging_latest_keys_rewrites_only_affected_files(
    spark, warehouse, without_broadcasts, name, cluster_by
):
    target = warehouse.table(name, cluster_by)
    ticket_scans_df = table(
        spark, "ticket_consumptions", [{"id": id_} for id_ in range(10_000)]
    ).repartition(16)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_conf):
        target.overwrite(ticket_scans_df)
    files_before = target.latest().files.keys()

    assert target.merge(ticket_scans_df.filter("id >= 9900"), ["id"]).updated == 100

    assert (
        len(files_before) == 16
        and len(files_before - target.latest().files.keys()) <= 2
    )
    assert target.read().count() == 10_000
